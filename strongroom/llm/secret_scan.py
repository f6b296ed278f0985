"""Detect credentials using known patterns and Shannon entropy.

Any run of hex, base32 or base64 characters is a candidate. Entropy is computed over a sliding window with
incrementally updated character counts, so a random key is found in linear time even inside a long, low-entropy
string. An allow-list suppresses entropy false positives, but never a match of a known pattern.

Each row is scanned independently and in full, without a shuffle, so ids and duplicate rows do not affect the
result. Null and empty texts have no secrets and are left unchanged.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    length,
    lit,
    make_valid_utf8,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from strongroom.llm.batches import merge_spans
from strongroom.llm.columns import (
    evaluate_once,
    replace_spans,
    row_struct,
    text_or_empty,
)

# Patterns for known secret formats. The first capture group is the part to redact.
SECRET_PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"(AKIA[A-Z0-9]{12,})",
    "hex": r"([0-9a-f]{32,})",
}
MIN_SECRET_LENGTH = 8

# Known false positives: UUIDs, plain numbers, words and paths made of words, placeholders and sequential characters.
ALLOW_LIST = (
    r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r"[0-9+/_=-]+",
    r"(?:(?:[A-Z]?[a-z]{2,}+|[A-Z]++(?![a-z0-9])|[a-z](?![A-Za-z]))(?:[0-9]{1,4}(?![A-Za-z0-9]))?"
    r"|[+/_=-]++(?:[0-9]++(?![A-Za-z]))?)++",
    r"(?i:.*(?:example|placeholder|changeme|xxxxxx).*)",
    r"(?i:.*(?:0123456789|abcdefghij).*)",
)

SPAN_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int32()),
        ("end", pa.int32()),
        ("hide_from", pa.int32()),
    ]
)


@dataclass(frozen=True)
class Alphabet:
    """A regex character class and the minimum entropy, in bits per character, at which a window is flagged."""

    characters: str
    min_entropy: float


# Tuned for a window size of 20. Each threshold is about two standard deviations below the mean for random strings.
ALPHABETS = (
    Alphabet("0-9a-fA-F", 2.95),
    Alphabet("A-Z2-7", 3.4),
    Alphabet("A-Za-z0-9+/_-", 3.7),
)


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets by pattern and entropy. Entropy candidates that fully match an ``allowed`` pattern are ignored."""

    window: int = 20
    alphabets: tuple[Alphabet, ...] = ALPHABETS
    allowed: tuple[str, ...] = ALLOW_LIST

    def spans(self, text: Column) -> Column:
        """Return a text's secret spans, sorted by start offset. ``hide_from`` is the offset where redaction begins."""
        prefilter_pattern = "|".join(
            [*SECRET_PATTERNS.values(), *map(self._candidate_pattern, self.alphabets)]
        )

        @arrow_udf(from_arrow_type(pa.list_(SPAN_TYPE)))
        def scan_secrets(texts: pa.Array) -> pa.Array:
            spans_by_row: list[list] = [[]] * len(texts)
            for row_index in np.flatnonzero(
                pc.match_substring_regex(texts, prefilter_pattern)
            ):
                spans_by_row[row_index] = self.scan(texts[row_index].as_py())
            return pa.array(spans_by_row, pa.list_(SPAN_TYPE))

        return scan_secrets(make_valid_utf8(text))

    def scan(self, text: str) -> list[tuple[str, int, int, int]]:
        """Return the secret spans in one text. High-entropy spans have kind ``entropy``, even inside a pattern match."""
        pattern_spans = [
            (kind, match.start(), match.end(), match.start(1))
            for kind, pattern in SECRET_PATTERNS.items()
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[1]) >= MIN_SECRET_LENGTH
        ]
        entropy_spans = [
            ("entropy", start, end, start)
            for start, end in merge_spans(self._random_stretches(text))
        ]
        return sorted(pattern_spans + entropy_spans, key=lambda span: span[1])

    def _candidate_pattern(self, alphabet: Alphabet) -> str:
        """Build the candidate regex. Only trailing ``=`` padding is allowed, so ``name=value`` is not one candidate."""
        return f"[{alphabet.characters}]{{{self.window},}}=*"

    def _random_stretches(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield high-entropy spans, extended over gaps and edges shorter than a window so no part of a key leaks."""
        for alphabet in self.alphabets:
            for candidate in re.finditer(self._candidate_pattern(alphabet), text):
                if any(re.fullmatch(pattern, candidate[0]) for pattern in self.allowed):
                    continue
                entropies = np.fromiter(
                    window_entropies(candidate[0], self.window), float
                )
                starts = candidate.start() + np.flatnonzero(
                    entropies >= alphabet.min_entropy
                )
                for run in np.split(
                    starts, np.flatnonzero(np.diff(starts) >= 2 * self.window) + 1
                ):
                    if len(run):
                        start = int(run[0])
                        end = int(run[-1]) + self.window
                        yield (
                            (
                                candidate.start()
                                if start - candidate.start() < self.window
                                else start
                            ),
                            (
                                candidate.end()
                                if candidate.end() - end < self.window
                                else end
                            ),
                        )


def window_entropies(text: str, window_size: int) -> Iterator[float]:
    """Yield the Shannon entropy of each sliding window in bits per character, using two count updates per step."""
    entropy_terms = [
        0.0,
        *(
            -count / window_size * math.log2(count / window_size)
            for count in range(1, window_size + 1)
        ),
    ]
    counts: Counter[str] = Counter()
    entropy = 0.0
    for position, incoming_char in enumerate(text):
        if position >= window_size:
            outgoing_char = text[position - window_size]
            entropy += (
                entropy_terms[counts[outgoing_char] - 1]
                - entropy_terms[counts[outgoing_char]]
            )
            counts[outgoing_char] -= 1
        entropy += (
            entropy_terms[counts[incoming_char] + 1]
            - entropy_terms[counts[incoming_char]]
        )
        counts[incoming_char] += 1
        if position >= window_size - 1:
            yield entropy


def find_secrets(
    docs: DataFrame, scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` of its secrets."""
    return docs.select("doc_id", evaluate_once(spans=scanner.spans(text_or_empty())))


def redact_secrets(
    docs: DataFrame,
    scanner: SecretScanner = SecretScanner(),
    placeholder: str = "[SECRET]",
) -> DataFrame:
    """Replace each secret with ``placeholder``, keeping all rows. Recompute ``n_chars``, if present, for redacted rows."""
    edits = transform(
        "spans",
        lambda span: struct(
            span["hide_from"].alias("start"),
            span["end"].alias("end"),
            lit(placeholder).alias("replacement"),
        ),
    )
    scanned_df = docs.select(
        row_struct(), evaluate_once(spans=scanner.spans(text_or_empty()))
    )
    redacted_df = scanned_df.withColumn(
        "redacted", replace_spans(make_valid_utf8("row.text"), edits)
    )
    columns = {name: col("row")[name] for name in docs.columns}
    for name, updated_col in {
        "text": col("redacted"),
        "n_chars": length("redacted"),
    }.items():
        if name in columns:
            columns[name] = when(size("spans") > 0, updated_col).otherwise(
                columns[name]
            )
    return redacted_df.select(*[column.alias(name) for name, column in columns.items()])
