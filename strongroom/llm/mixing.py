"""Sampling a corpus so that its domains reach target shares of the tokens, by built-in functions.

Where a document came from says little about what is in it, and many are a blend. So a classifier, trained
on a labelled table, gives each document a posterior over the domains, and its tokens count towards all of
them in those shares. Projected gradient descent then fits a rate for each document, such that the expected
tokens of each domain meet their target in the least-squares sense. Tokens are words.

A text that is null or has no known word belongs to all domains equally. Rows with the same id and text,
with or without an id, are one document: their tokens add up, and each is drawn as often. Draws depend on
the id, the text and a seed, not on partitioning. An empty table gives no rows. If the labels hold no domain
with a positive target there is nothing to steer by, and every rate is 1.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    explode_outer,
    floor,
    from_json,
    greatest,
    least,
    lit,
    log,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    sqrt,
    transform,
    when,
    xxhash64,
    zip_with,
)

from strongroom.llm.columns import (
    DOCUMENT_KEY_COLUMNS,
    WORD_PATTERN,
    evaluate_once,
    document_key,
    let,
    matches,
    row_struct,
    text_or_empty,
)
from strongroom.llm.storage import materialize

logger = logging.getLogger(__name__)

# Words are hashed into this many features. With MAX_DOMAINS it bounds the classifier at 32 MiB.
NUM_FEATURES = 1 << 16
MAX_DOMAINS = 64
SMOOTHING = 0.5


@dataclass(frozen=True)
class DomainClassifier:
    """Multinomial naive Bayes with equal priors. ``weights`` has each ``feature`` with its ``log_shares``."""

    domains: tuple[str, ...]
    weights: DataFrame

    @classmethod
    def train(
        cls, docs: DataFrame, labels: DataFrame, examples_per_domain: int = 1000
    ) -> DomainClassifier:
        """Learn from the documents to which ``labels`` gives a ``domain``, at most so many of each, picked by hash."""
        known = (
            labels.select(col("doc_id").cast("long"), col("domain").cast("string"))
            .dropna()
            .distinct()
        )
        sizes = dict(known.groupBy("domain").count().take(MAX_DOMAINS + 1))
        if len(sizes) > MAX_DOMAINS:
            raise ValueError(f"the labels have more than {MAX_DOMAINS} domains")
        domains = tuple(sorted(sizes))
        examples = materialize(
            _sample_labels(known, sizes, examples_per_domain), "examples"
        )

        # There are at most examples_per_domain times MAX_DOMAINS examples.
        texts = docs.select("doc_id", "text").join(broadcast(examples), "doc_id")
        words = texts.select(
            "domain", explode(matches(text_or_empty(), WORD_PATTERN)).alias("word")
        )
        per_domain = array(
            *[count_if(col("domain") == domain) for domain in domains]
        ).cast("array<long>")
        counts = materialize(
            words.groupBy(_hashed_feature()).agg(per_domain.alias("counts")),
            "classifier",
        )
        totals = _sum_columns(counts, [col("counts")[i] for i in range(len(domains))])
        log_shares = zip_with(
            "counts",
            _double_array(totals),
            lambda count, total: log(
                (count + SMOOTHING) / (total + SMOOTHING * NUM_FEATURES)
            ),
        )
        return cls(domains, counts.select("feature", log_shares.alias("log_shares")))

    def classify(self, docs: DataFrame) -> DataFrame:
        """Each document's `document_key`, ``doc_id``, ``n_tokens`` and ``posteriors``, in the order of the domains.

        Words are far from independent, so their evidence is tempered by the square root of their number.
        """
        words = docs.select(*document_key(), "doc_id", "text").select(
            *DOCUMENT_KEY_COLUMNS,
            "doc_id",
            explode_outer(matches(text_or_empty(), WORD_PATTERN)).alias("word"),
        )
        evidence = [
            F.sum(col("log_shares")[i]) / sqrt(F.count("*"))
            for i in range(len(self.domains))
        ]
        scores = array(*[coalesce(score, lit(0.0)) for score in evidence]).cast(
            "array<double>"
        )
        # The weights have at most FEATURES rows.
        scored = (
            words.select("*", _hashed_feature())
            .join(broadcast(self.weights), "feature", "left")
            .groupBy(*DOCUMENT_KEY_COLUMNS, "doc_id")
            .agg(F.count("word").alias("n_tokens"), scores.alias("scores"))
        )
        odds = transform("scores", lambda score: exp(score - array_max("scores")))
        posteriors = let(
            odds,
            lambda all_odds: transform(
                all_odds, lambda own: own / _array_sum(all_odds)
            ),
        )
        return scored.withColumn("posteriors", posteriors).drop("scores")


@dataclass(frozen=True)
class MixtureConfig:
    """What the mixed corpus should look like.

    Attributes:
        targets: each domain's weight. Weights are scaled to sum to 1 over the domains that the classifier
            knows and the corpus holds; a domain that is not listed has weight 0.
        max_rate: how often a document may be expected to appear. At 1, none is repeated.
        tokens: the size wanted. By default that of the corpus, or as much of it as ``max_rate`` allows.
        tolerance: fitting ends once no domain's total moves by more than this share of the size in a step.
    """

    targets: Mapping[str, float]
    max_rate: float = 4.0
    tokens: float | None = None
    seed: int = 0
    tolerance: float = 1e-4
    max_steps: int = 100

    def __post_init__(self):
        if self.max_rate <= 0 or any(weight < 0 for weight in self.targets.values()):
            raise ValueError(
                "a mixture needs a positive greatest rate, and weights that are not negative"
            )

    def rates(self, docs: DataFrame, classifier: DomainClassifier) -> DataFrame:
        """What `classify` returns, with each document's ``rate`` and the whole number of ``copies`` drawn for it."""
        classified = materialize(classifier.classify(docs), "posteriors")
        rated = classified.select(
            "*", evaluate_once(rate=self._fit(classified, classifier.domains))
        )
        return rated.withColumn(
            "copies",
            floor(
                col("rate")
                + _deterministic_uniform(*DOCUMENT_KEY_COLUMNS, lit(self.seed))
            ).cast("int"),
        )

    def sample(self, docs: DataFrame, classifier: DomainClassifier) -> DataFrame:
        """The mixed corpus: every row as often as it was drawn."""
        drawn = (
            self.rates(docs, classifier)
            .filter("copies > 0")
            .select(*DOCUMENT_KEY_COLUMNS, "copies")
        )
        rows = docs.select(*document_key(), row_struct()).join(
            drawn, DOCUMENT_KEY_COLUMNS
        )
        return rows.select("row", explode(sequence(lit(1), "copies"))).select("row.*")

    def _fit(self, classified: DataFrame, domains: Sequence[str]) -> Column:
        """Minimise the squared misses of the domains, each divided by the tokens that the domain has.

        With documents weighed by their tokens, a step of length 1 then never overshoots, and is exact if
        every posterior is 0 or 1. A step is one aggregation. A rate follows from the document's posteriors
        and the gradients so far, so no rate is stored or collected.
        """
        posteriors = [col("posteriors")[i] for i in range(len(domains))]
        shares = [col("n_tokens") * posterior for posterior in posteriors]
        leads = [
            when(posterior == array_max("posteriors"), col("n_tokens"))
            for posterior in posteriors
        ]
        sums = _sum_columns(classified, shares + leads)
        supply = sums[: len(domains)]
        led = sums[len(domains) :]
        weights = [
            self.targets.get(domain, 0) if tokens else 0
            for domain, tokens in zip(domains, led, strict=True)
        ]
        if not any(weights):
            return lit(min(1.0, self.max_rate))
        weights = [weight / sum(weights) for weight in weights]
        reachable = min(
            self.max_rate * have / weight
            for have, weight in zip(supply, weights, strict=True)
            if weight
        )
        size = min(sum(supply), reachable) if self.tokens is None else self.tokens

        start = min(size / sum(supply), self.max_rate)
        expected, gradients = [start * have for have in supply], []
        for _ in range(self.max_steps):
            misses = [
                got - size * weight
                for got, weight in zip(expected, weights, strict=True)
            ]
            gradients.append(
                [
                    miss / have if have else 0.0
                    for miss, have in zip(misses, supply, strict=True)
                ]
            )
            rated = classified.select(
                "*", evaluate_once(rate=self._descend(start, gradients))
            )
            before, expected = expected, _sum_columns(
                rated, [col("rate") * share for share in shares]
            )
            if all(
                abs(new - old) <= self.tolerance * size
                for new, old in zip(expected, before, strict=True)
            ):
                break
        logger.info(
            "after %d steps, expecting tokens %s",
            len(gradients),
            dict(zip(domains, expected, strict=True)),
        )
        return self._descend(start, gradients)

    def _descend(self, start: float, gradients: list[list[float]]) -> Column:
        def step(rate: Column, gradient: Column) -> Column:
            own = _array_sum(
                zip_with(
                    "posteriors", gradient, lambda posterior, slope: posterior * slope
                )
            )
            return least(greatest(rate - own, lit(0.0)), lit(float(self.max_rate)))

        return aggregate(
            from_json(lit(json.dumps(gradients)), "array<array<double>>"),
            lit(float(start)),
            step,
        )


def _sample_labels(
    labels: DataFrame, sizes: Mapping[str, int], wanted: int
) -> DataFrame:
    """The labels of each domain with the least hashes. Only a few more than wanted are shuffled to be ranked."""
    size = from_json(lit(json.dumps(sizes)), "map<string, long>")[col("domain")]
    in_the_running = labels.filter(
        _deterministic_uniform("doc_id") * size < 1.25 * wanted + 50
    )
    turn = row_number().over(
        Window.partitionBy("domain").orderBy(_deterministic_uniform("doc_id"), "doc_id")
    )
    return in_the_running.withColumn("turn", turn).filter(col("turn") <= wanted)


def _deterministic_uniform(*columns: Column | str) -> Column:
    """A number from 0 up to 1 that looks random and depends only on the columns."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def _hashed_feature() -> Column:
    return when(col("word").isNotNull(), pmod(xxhash64("word"), NUM_FEATURES)).alias(
        "feature"
    )


def _double_array(values: Sequence[float]) -> Column:
    return array(*map(lit, values)).cast("array<double>")


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0.0), lambda total, number: total + number)


def _sum_columns(rows: DataFrame, columns: Sequence[Column]) -> list[float]:
    """Summed as decimals, so that the order of the rows cannot change a rate."""
    sums = [F.sum(column.cast("decimal(28, 6)")) for column in columns]
    return [float(total or 0) for total in rows.agg(*sums).first()] if sums else []
