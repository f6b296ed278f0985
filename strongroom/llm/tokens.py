"""Tokenize documents and split the token ids into pieces that fit in a training sequence."""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from strongroom.llm.batches import flat_map
from strongroom.llm.columns import text_bytes

ID_BYTES = 4
# A full cache uses about 150 MB per Python worker.
WORD_CACHE_SIZE = 1_000_000
MAX_CACHED_WORD_LENGTH = 32
ENDS_IN_PUNCTUATION = re.compile(rb".*[A-Za-z][.,;:!?]")


class _CachingEncoder(dict):
    """Tokenizer wrapper that maps words to packed token ids, caching them until full with no eviction."""

    def __init__(self, definition: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model

    def encode(self, text: bytes) -> bytes:
        return _pack_ids(
            self._tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids
        )

    def encode_by_word(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))

    def __missing__(self, word: bytes) -> bytes:
        """Encode a word on a cache miss.

        Variants that differ in case or trailing punctuation reuse the base word's ids. Lowercase alphabetic
        words bypass the tokenizer pipeline and go directly to the model.
        """
        if word.isalpha() and word.islower():
            ids = _pack_ids([token.id for token in self._model.tokenize(word.decode())])
        elif word.isalpha():
            ids = self[word.lower()]
        elif ENDS_IN_PUNCTUATION.fullmatch(word):
            ids = self[word[:-1]] + self[word[-1:]]
        else:
            ids = self.encode(word)
        if len(self) < WORD_CACHE_SIZE and len(word) <= MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int,
    eos_token_id: int,
    *,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id`` and split the result into pieces of at most ``max_length`` ids.

    Each output row has the ``doc_id``, the zero-based ``piece`` index, its ``start`` token offset in the
    document, its ``length``, and the ``ids`` packed as little-endian unsigned 32-bit integers. A null or empty
    text produces one piece containing only the EOS token. Every row is encoded, including duplicate rows and
    rows with a null id.

    Args:
        tokenizer_path: path to a ``tokenizers`` JSON file. It only needs to exist on the driver.
        by_word: encode word by word with a per-worker cache. Only valid for tokenizers that drop whitespace,
            lowercase their input and split letters from punctuation, so that a text's ids are the
            concatenation of its words' ids.
    """
    # The broadcast is the size of the tokenizer file. Workers reuse its value, and the encoder cached in it, across tasks.
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )
    eos_bytes = _pack_ids([eos_token_id])

    def tokenize_and_split(doc_id: int | None, text: bytes) -> Iterator[tuple]:
        if "encoder" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encoder"] = _CachingEncoder(
                tokenizer_broadcast.value["definition"]
            )
        encoder = tokenizer_broadcast.value["encoder"]
        ids = (
            encoder.encode_by_word(text) if by_word else encoder.encode(text)
        ) + eos_bytes
        for piece_index, start in enumerate(range(0, len(ids) // ID_BYTES, max_length)):
            piece_ids = ids[start * ID_BYTES : (start + max_length) * ID_BYTES]
            yield doc_id, piece_index, start, len(piece_ids) // ID_BYTES, piece_ids

    texts_df = docs.select(col("doc_id").cast("long"), text_bytes())
    return flat_map(
        texts_df,
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )
