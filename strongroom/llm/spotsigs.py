"""SpotSigs fingerprints, after Theobald et al., "SpotSigs" (2008), by built-in functions.

Running prose is full of articles and auxiliary verbs, while menus, banners and lists have few. So a signature
is such an anchor with the chain of content words that follows it, and a text's set of signatures describes
its prose and ignores the frame around it. Case and punctuation play no part.

Equal texts have equal sets, and no set is empty: in a text without anchors every word is one, and a text
without letters or digits, null as empty, is its own signature. A row without an id is grouped with nothing,
and rows that share an id count as one document. An empty table gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    floor,
    get,
    length,
    lit,
    log,
    lower,
    nvl,
    row_number,
    sha2,
    size,
    sort_array,
    transform,
    unhex,
    when,
    xxhash64,
)

from strongroom.llm import linking
from strongroom.llm.columns import (
    TERM_PATTERN,
    evaluate_once,
    index_range,
    let,
    matches,
    text_or_empty,
)
from strongroom.llm.linking import PrefixIndex, JaccardThreshold
from strongroom.llm.storage import Workspace
from strongroom.operators.joins import selective_semi_join, lookup_join

# Articles and auxiliary verbs of English, French, German and Spanish, a language to a line.
ANCHOR_WORDS = """
    a an the is are was were be been has have had will can
    le la les un une des est sont était ont
    der die das den dem ein eine ist sind war hat wird
    el los las una es son fue ha
"""
# Other function words of those languages, which chains skip as they do anchors.
STOP_WORDS = """
    of and or to in on at by for from with as that this it
    de du et ou à au en dans sur par pour avec que qui pas
    und oder zu im auf von für mit als sich nicht
    del y o al por para con se su lo no
"""


@dataclass(frozen=True)
class SpotSigs:
    """Signatures of an anchor and a ``chain`` of content words, taking every ``distance``-th one after it."""

    chain: int = 2
    distance: int = 1
    anchors: tuple[str, ...] = tuple(ANCHOR_WORDS.split())
    skipped: tuple[str, ...] = tuple(STOP_WORDS.split())

    def __post_init__(self):
        if self.chain < 1 or self.distance < 1:
            raise ValueError(
                "a chain needs a word or more, at a distance of one or more"
            )

    def signatures(self, text: Column) -> Column:
        """The 64-bit hashes of a text's distinct signatures, sorted. The end of the text cuts a chain short."""
        is_anchor = _build_word_matcher(self.anchors)
        is_common = _build_word_matcher(self.anchors + self.skipped)

        def signature(anchor: Column, content: Column, first: Column) -> Column:
            links = [
                get(content, first + (link + 1) * self.distance - 1)
                for link in range(self.chain)
            ]
            return xxhash64(lower(concat_ws(" ", anchor, *links)))

        def spotted(words: Column, content: Column) -> Column:
            common_at = F.filter(
                index_range(size(words)), lambda place: is_common(words[place])
            )
            # Before the n-th common word, at some place, stand place - n content words.
            found = transform(
                common_at,
                lambda place, n: when(
                    is_anchor(words[place]), signature(words[place], content, place - n)
                ),
            )
            return F.filter(found, lambda hashed: hashed.isNotNull())

        def of_words(words: Column) -> Column:
            unanchored = transform(
                words, lambda word, place: signature(word, words, place + 1)
            )
            fallback = when(size(words) > 0, unanchored).otherwise(
                array(xxhash64(text))
            )
            anchored = let(
                F.filter(words, lambda word: ~is_common(word)),
                lambda content: spotted(words, content),
            )
            return let(
                anchored, lambda found: when(size(found) > 0, found).otherwise(fallback)
            )

        text = coalesce(text, lit(""))
        return sort_array(array_distinct(let(matches(text, TERM_PATTERN), of_words)))

    def fingerprints(
        self, docs: DataFrame, versions: Sequence[str] = (), similarity: float = 0.8
    ) -> DataFrame:
        """Each row's ``doc_id``, ``n_chars``, ``fingerprint`` and the ``class_id`` of its near duplicates.

        ``versions`` names further columns of text, such as an earlier crawl of each page. For each there is a
        ``<name>_sha256``, a ``<name>_fingerprint``, and as ``near_<name>`` its likeness to the text.
        """
        classes = (
            self.near_duplicates(docs, similarity)
            .groupBy("doc_id")
            .agg(F.min("class_id").alias("class_id"))
        )
        texts = {"fingerprint": text_or_empty()} | {
            f"{name}_fingerprint": nvl(name, lit("")) for name in versions
        }
        signed = docs.select(
            "doc_id",
            length(text_or_empty()).cast("long").alias("n_chars"),
            *[
                sha2(texts[f"{name}_fingerprint"], 256).alias(f"{name}_sha256")
                for name in versions
            ],
            evaluate_once(
                **{name: self.signatures(text) for name, text in texts.items()}
            ),
        )
        near = {
            f"near_{name}": jaccard_similarity(
                col("fingerprint"), col(f"{name}_fingerprint")
            )
            for name in versions
        }
        # Signatures are shuffled as numbers, which take half the room of their text.
        classed = signed.withColumns(near).join(classes, "doc_id", "left")
        return classed.withColumns(
            {name: format_signatures(col(name)) for name in texts}
        )

    def near_duplicates(self, docs: DataFrame, similarity: float = 0.8) -> DataFrame:
        """Each row's ``doc_id``, its ``n_signatures``, and as ``class_id`` the least id that similar sets lead to.

        Sets are partitioned by length so that similar ones lie in the same or adjacent partitions. Each
        partition's index lists only the rarest signatures of a set, and a pair is dropped as soon as the
        signatures left could not make it similar. The classes are exactly those of comparing all pairs.
        """
        threshold = JaccardThreshold.of(similarity)
        with Workspace(docs.sparkSession, "spotsigs") as work:
            signed = docs.select(
                col("doc_id").cast("long"),
                evaluate_once(signatures=self.signatures(text_or_empty())),
            )
            digest = unhex(sha2(format_signatures(col("signatures")), 256))
            sets = work.keep(
                signed.withColumns({"size": size("signatures"), "digest": digest})
            )
            postings = _build_partitioned_postings(
                linking.deduplicate_sets(sets), threshold, work
            )
            classes = _SignatureIndex(sets, postings, threshold, work).components()
        return classes.toDF("doc_id", "n_signatures", "class_id")


class _SignatureIndex(PrefixIndex):
    """Sets of signatures are small enough to be stored whole."""

    def tokens_of(self, ids: DataFrame) -> DataFrame:
        return selective_semi_join(
            self.sets.selectExpr("doc_id", "signatures AS tokens"), ids
        )

    def verify(self, pairs: DataFrame) -> DataFrame:
        return linking.verified(
            pairs, self.sets.select("doc_id", "signatures"), self.threshold
        )


def format_signatures(signatures: Column) -> Column:
    """A set of signatures as text: their hashes in hex, joined by spaces."""
    return concat_ws(" ", transform(signatures, lambda signature: F.hex(signature)))


def jaccard_similarity(one: Column, other: Column) -> Column:
    """The Jaccard similarity of two sets of signatures."""
    return let(
        size(array_intersect(one, other)),
        lambda shared: shared / (size(one) + size(other) - shared),
    )


def _build_word_matcher(words: tuple[str, ...]) -> Callable[[Column], Column]:
    """Listing the usual spellings is much cheaper than putting every word of the corpus in lower case."""
    spellings = sorted(
        {
            spelling
            for word in words
            for spelling in (word.lower(), word.capitalize(), word.upper())
        }
    )
    return lambda word: word.isin(spellings)


def _build_partitioned_postings(
    sets: DataFrame, threshold: JaccardThreshold, work: Workspace
) -> DataFrame:
    """The postings of signatures in order of rarity. Those that only one set has come first and need none."""
    entries = work.keep(sets.drop("digest")).select(
        "doc_id", "size", explode("signatures").alias("signature")
    )
    shared = work.keep(entries.groupBy("signature").count().filter("count > 1"))
    commonest_first = Window.partitionBy("doc_id", "size").orderBy(
        desc("count"), desc("signature")
    )
    own = floor(log("size") / (math.log(threshold.total / threshold.shared) + 1e-9))
    return work.keep(
        lookup_join(entries, shared, ["signature"])
        .withColumn("position", col("size") - row_number().over(commonest_first))
        .filter(threshold.in_prefix(col("position"), col("size")))
        .withColumn("partition", explode(array(own, own + 1)))
        .select(
            xxhash64("signature", "partition").alias("token"),
            "doc_id",
            "size",
            "position",
        )
    )
