"""From the prefix tokens of sets to their exact groups under a Jaccard threshold, by built-in functions.

Two similar sets share a token among the first few of each, in any order that all sets agree on. A posting
records such a token: it has the ``token``, the set's ``doc_id`` and ``size``, and the token's ``position`` in
the ordered set, from 0. The postings of a token are its bucket.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from strongroom.functions.arrays import count_leading_matches
from strongroom.llm.columns import let
from strongroom.llm.storage import Workspace, materialize
from strongroom.operators.frames import first_per_group
from strongroom.operators.graphs import connected_components
from strongroom.operators.joins import lookup_join

POSTINGS_PER_BLOCK = 1000
# A set's parity bitmap has 2 ** BITMAP_BITS words of 64 bits.
BITMAP_BITS = 4


@dataclass(frozen=True)
class JaccardThreshold:
    """A least Jaccard similarity as a ratio of integers, so that no rounding decides a tie."""

    shared: int
    total: int

    @classmethod
    def of(cls, similarity: float) -> JaccardThreshold:
        if not 0 < similarity <= 1:
            raise ValueError("a similarity threshold lies above 0, up to 1")
        return cls(*Fraction(similarity).limit_denominator(10**6).as_integer_ratio())

    def prefix_length(self, size: int) -> int:
        """How many of a set's first tokens must include one of any similar set."""
        return size * (self.total - self.shared) // self.total + 1

    def in_prefix(self, position: Column, size: Column) -> Column:
        """Whether a position is within `prefix_length`."""
        return position.cast("long") * self.total <= size.cast("long") * (
            self.total - self.shared
        )

    def is_met(self, overlap: Column, size_a: Column, size_b: Column) -> Column:
        """Whether two sets that share this many tokens are similar."""
        return (
            overlap.cast("long") * (self.total + self.shared)
            >= (size_a.cast("long") + size_b) * self.shared
        )


def deduplicate_sets(sets: DataFrame) -> DataFrame:
    """For each ``digest``, the row with the least ``doc_id``. Rows that lack either take no part in links."""
    return first_per_group(
        sets.dropna(subset=["doc_id", "digest"]), ["digest"], ["doc_id"]
    )


def join_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Pairs with what ``values``, of a ``doc_id`` and one more column, holds for each end as ``of_a`` and ``of_b``."""
    joined = pairs
    for end in ("a", "b"):
        joined = lookup_join(
            joined, values.toDF(end, f"of_{end}"), [end], skew_from=pairs
        )
    return joined


def verified(
    pairs: DataFrame, tokens: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """The pairs that meet the threshold, given each ``doc_id`` with its array of distinct tokens."""
    overlap = F.size(array_intersect("of_a", "of_b"))
    return (
        join_pair_values(pairs, tokens)
        .filter(threshold.is_met(overlap, F.size("of_a"), F.size("of_b")))
        .select("a", "b")
    )


class PrefixIndex(ABC):
    """Stored ``sets``, each a ``doc_id``, ``size`` and ``digest``, and the stored ``postings`` of the distinct ones."""

    def __init__(
        self,
        sets: DataFrame,
        postings: DataFrame,
        threshold: JaccardThreshold,
        work: Workspace,
    ):
        self.sets = sets
        self.postings = postings
        self.threshold = threshold
        self.work = work

    @abstractmethod
    def tokens_of(self, ids: DataFrame) -> DataFrame:
        """For at least some stored distinct ids, each ``doc_id`` with its set as sorted 64-bit ``tokens``."""

    @abstractmethod
    def verify(self, pairs: DataFrame) -> DataFrame:
        """Those of some stored pairs ``a`` and ``b`` that truly link."""

    def components(self) -> DataFrame:
        """Each set's ``doc_id``, ``size`` and ``component_id``: the least id that links lead to.

        A group of n near copies has n squared links, but n of them connect it. So first each set is compared
        only with the pivot of each of its buckets. Then, in the buckets that still hold several groups, the
        sets outside the largest are compared with those of the other groups. No link between groups is missed.
        """
        work = self.work
        tried = work.keep(self._pairs_with_pivots())
        roots = connected_components(self.verify(tried), work)
        grouped = work.keep(_with_root(self.postings, "doc_id", roots))
        untried = work.keep(
            self._pairs_between_groups(grouped).join(tried, ["a", "b"], "left_anti")
        )
        if not untried.isEmpty():
            further = work.keep(self.verify(untried))
            if not further.isEmpty():
                roots = connected_components(further.union(roots), work)
        members = _with_root(
            work.keep(self.representatives()), "representative_id", roots
        )
        return materialize(
            members.selectExpr("doc_id", "size", "root AS component_id"), "components"
        )

    def links(self) -> DataFrame:
        """Every pair ``a`` below ``b`` of similar sets. Their number is quadratic in a group of near copies."""
        pairs = self.work.keep(
            self._pairs_between_groups(self.postings.withColumn("root", col("doc_id")))
        )
        return materialize(self.verify(pairs).distinct(), "links")

    def representatives(self) -> DataFrame:
        """Each ``doc_id`` and ``size``, with the least id that has the same set as ``representative_id``."""
        members = self.sets.selectExpr(
            "doc_id", "size", "if(doc_id IS NULL, NULL, digest) AS digest"
        )
        least = (
            members.dropna(subset="digest")
            .groupBy("digest")
            .agg(F.min("doc_id").alias("least"))
        )
        represented = lookup_join(members, least, ["digest"], "left")
        return represented.selectExpr(
            "doc_id", "size", "nvl(least, doc_id) AS representative_id"
        )

    def _pairs_with_pivots(self) -> DataFrame:
        """The pivot has the fewest rarer tokens, which among near copies makes it the least edited."""
        pivots = self.postings.groupBy("token").agg(
            F.min(_posting_struct()).alias("other")
        )
        return self._promising(
            lookup_join(self.postings, pivots, ["token"]).withColumn(
                "one", _posting_struct()
            )
        )

    def _pairs_between_groups(self, grouped: DataFrame) -> DataFrame:
        """Large buckets are cut into blocks, which the sets outside the largest group visit in different tasks.

        Many sets can share rare tokens and yet be just too far apart. So the join itself compares parity
        bitmaps, which differ in no more bits than the sets do in tokens, and emits only the pairs that pass.
        """
        mixed = self.work.keep(self._in_mixed_buckets(grouped))
        tokens = self.tokens_of(self.work.keep(mixed.select("doc_id").distinct()))
        bitmaps = self.work.keep(
            tokens.select(
                "doc_id", _parity_bitmap(col("tokens")).alias("bits")
            ).distinct()
        )
        members = self.work.keep(lookup_join(mixed, bitmaps, ["doc_id"]))

        block = pmod(xxhash64("doc_id"), "blocks").alias("block")
        hosts = members.select(
            "token", block, "root", "stays", "bits", _posting_struct().alias("one")
        )
        visitors = members.filter("NOT stays").select(
            "token",
            expr("explode(sequence(0L, blocks - 1)) AS block"),
            col("root").alias("other_root"),
            col("bits").alias("other_bits"),
            _posting_struct().alias("other"),
        )
        differing = expr(
            " + ".join(
                f"bit_count(bits[{i}] ^ other_bits[{i}])"
                for i in range(1 << BITMAP_BITS)
            )
        )
        met = hosts.join(visitors, ["token", "block"]).filter(
            "stays OR root < other_root"
        )
        return self._promising(met, differing)

    def _in_mixed_buckets(self, grouped: DataFrame) -> DataFrame:
        """The postings that could still link two groups, with their bucket's ``blocks`` and whether each ``stays``."""
        smallest = self.postings.groupBy("token").agg(F.min("size").alias("smallest"))
        could_link = self.threshold.is_met(
            col("size") - col("position"), col("size"), col("smallest")
        )
        hopeful = self.work.keep(
            lookup_join(grouped, smallest, ["token"])
            .filter(could_link)
            .drop("smallest")
        )
        buckets = (
            hopeful.groupBy("token", "root")
            .agg(count("*").alias("members"))
            .groupBy("token")
            .agg(
                count("*").alias("groups"),
                F.max(struct("members", "root"))["root"].alias("largest"),
                ceil(F.sum("members") / POSTINGS_PER_BLOCK).alias("blocks"),
            )
            .filter("groups > 1")
        )
        return lookup_join(hopeful, buckets, ["token"]).selectExpr(
            *grouped.columns, "blocks", "root = largest AS stays"
        )

    def _promising(self, rows: DataFrame, differing: Column | int = 0) -> DataFrame:
        """The distinct pairs of postings ``one`` and ``other`` that could overlap enough.

        Only their tokens from here on count, and they are known to differ in so many. A similar pair passes at
        the first token that it shares.
        """
        one, other = col("one"), col("other")
        ends = (one["doc_id"], other["doc_id"])
        sizes = (one["size"], other["size"])
        by_position = F.least(sizes[0] - one["position"], sizes[1] - other["position"])
        by_difference = shiftright(sizes[0] + sizes[1] - differing, 1)
        could_link = self.threshold.is_met(by_position, *sizes) & self.threshold.is_met(
            by_difference, *sizes
        )
        passing = rows.filter((ends[0] != ends[1]) & could_link)
        return passing.select(
            F.least(*ends).alias("a"), greatest(*ends).alias("b")
        ).distinct()


def _with_root(rows: DataFrame, node: str, roots: DataFrame) -> DataFrame:
    return lookup_join(rows, roots.toDF(node, "root"), [node], "left").withColumn(
        "root", coalesce("root", node)
    )


def _posting_struct() -> Column:
    return struct("position", "doc_id", "size")


def _parity_bitmap(tokens: Column) -> Column:
    """Each token flips one bit. Its top bits name the word, so each word comes from one slice of the sorted tokens."""

    def tokens_before(word: Column) -> Column:
        return count_leading_matches(
            tokens, lambda token: shiftright(token, 64 - BITMAP_BITS) < word
        )

    def flip(bits: Column, token: Column) -> Column:
        return bits.bitwiseXOR(
            call_function(
                "shiftleft", lit(1).cast("long"), token.bitwiseAND(63).cast("int")
            )
        )

    def word_between(start: Column, end: Column) -> Column:
        return aggregate(
            F.slice(tokens, start + 1, end - start), lit(0).cast("long"), flip
        )

    words = 1 << BITMAP_BITS
    return let(
        transform(sequence(lit(-words // 2), lit(words // 2)), tokens_before),
        lambda bounds: zip_with(
            F.slice(bounds, 1, words), F.slice(bounds, 2, words), word_between
        ),
    )
