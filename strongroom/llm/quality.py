"""Document quality rules, backed by a ledger of per-document metrics and failure bitmasks.

Scanning the text is the expensive step, so it happens once: `build_ledger` computes each document's metrics and
sets one bit per failed rule. A `QualityPolicy` is then just a mask over those bits, so evaluating another policy
or running a rule ablation reads only the ledger, never the corpus.

Rows are evaluated independently, so duplicate rows and rows with a null id get ledger entries like any other. A
null text has no words and fails ``too_few_words``. Empty input produces an empty ledger.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_and,
    bit_count,
    bit_or,
    col,
    concat_ws,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from strongroom.llm.columns import (
    WORD_PATTERN,
    evaluate_once,
    index_range,
    let,
    matches,
    row_struct,
    text_or_empty,
)

REPEAT_WINDOW = 5

# Failure condition for each rule. A rule's position is its bit index in stored ledgers, so add new rules at the end.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_phrases": "100 * n_repeat_words > 20 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "shouting": "100 * n_capitals > 50 * word_chars",
    "word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
    "few_letters": "100 * n_non_letters > 50 * word_chars",
    "duplicate_lines": "100 * n_dup_lines > 30 * n_lines",
    "short_lines": "n_words < 3 * n_lines",
    "no_sentences": "NOT has_sentence_end",
}


def rules_to_bitmask(rules: Iterable[str]) -> int:
    """Return the bitmask for the given rule names."""
    rules = set(rules)
    if unknown := rules - set(RULES):
        raise ValueError(f"unknown quality rules: {', '.join(sorted(unknown))}")
    return sum(1 << bit for bit, name in enumerate(RULES) if name in rules)


@dataclass(frozen=True)
class QualityPolicy:
    """Rejects a document that fails any ``fatal`` rule, or more than ``tolerance`` of the ``warnings``."""

    version: int
    fatal: tuple[str, ...]
    warnings: tuple[str, ...] = ()
    tolerance: int = 1

    def keeps(self, failures: Column) -> Column:
        """Return whether a document with this failure bitmask passes the policy."""
        n_warnings = bit_count(failures.bitwiseAND(rules_to_bitmask(self.warnings)))
        return (failures.bitwiseAND(rules_to_bitmask(self.fatal)) == 0) & (
            n_warnings <= self.tolerance
        )


MINIMAL_POLICY = QualityPolicy(1, fatal=("too_few_words", "repeated_phrases"))
STANDARD_POLICY = QualityPolicy(
    2,
    fatal=(*MINIMAL_POLICY.fatal, "symbols", "shouting", "word_length", "few_letters"),
    warnings=("duplicate_lines", "short_lines", "no_sentences"),
)


def build_ledger(docs: DataFrame, output_path: str) -> DataFrame:
    """Write each document's ``doc_id``, metrics and ``failures`` to a new Parquet directory and read it back."""
    ledger = _evaluate_rules(docs, col("doc_id"), "doc_id")
    ledger.write.parquet(output_path)
    return docs.sparkSession.read.schema(ledger.schema).parquet(output_path)


def apply_policy(
    ledger: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add the policy's pass/fail flag (``kept``) and its ``policy_version`` to a ledger."""
    return ledger.withColumns(
        {"kept": policy.keeps(col("failures")), "policy_version": lit(policy.version)}
    )


def filter_by_policy(
    docs: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return the rows that pass the policy. Each row is carried as a struct alongside its metrics to avoid a shuffle."""
    return (
        apply_policy(_evaluate_rules(docs, row_struct(), "row"), policy)
        .filter("kept")
        .select("row.*")
    )


def compute_rule_ablations(
    ledger: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Report the effect of disabling each ``rule`` under a policy.

    ``n_failing`` is the number of documents that fail the rule. Disabling it would keep ``n_regained`` more
    documents, containing ``words_regained`` words. ``always_with`` and ``ever_with`` are the bitwise AND and OR of
    the failing documents' bitmasks.
    """
    bitmask_counts_df = ledger.groupBy("failures").agg(
        F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    rule_bits = array(
        *[
            struct(lit(name).alias("rule"), lit(rules_to_bitmask([name])).alias("bit"))
            for name in RULES
        ]
    )
    failures = col("failures")
    fails_rule = failures.bitwiseAND(col("bit")) != 0
    is_regained = (
        fails_rule
        & ~policy.keeps(failures)
        & policy.keeps(failures.bitwiseXOR(col("bit")))
    )
    return (
        bitmask_counts_df.select("*", inline(rule_bits))
        .groupBy("rule")
        .agg(
            F.sum(when(fails_rule, col("n_docs")).otherwise(0)).alias("n_failing"),
            F.sum(when(is_regained, col("n_docs")).otherwise(0)).alias("n_regained"),
            F.sum(when(is_regained, col("n_words")).otherwise(0)).alias(
                "words_regained"
            ),
            bit_and(when(fails_rule, failures)).alias("always_with"),
            bit_or(when(fails_rule, failures)).alias("ever_with"),
        )
    )


def _evaluate_rules(
    docs: DataFrame, passthrough_col: Column, passthrough_name: str
) -> DataFrame:
    text = col("text")
    words = col("words")
    lines = col("lines")
    tokenized_df = docs.select(
        passthrough_col.alias(passthrough_name), text_or_empty().alias("text")
    ).select(
        "*",
        evaluate_once(
            words=matches(text, WORD_PATTERN),
            lines=F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        ),
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": _count_characters(text, "[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_window_words(words),
        "n_lines": size(lines),
        "n_capitals": _count_characters(text, r"\p{Lu}"),
        "n_non_letters": _count_characters(text, r"[^\p{L}\s\p{M}]"),
    }
    metrics = {metric: count.cast("long") for metric, count in counts.items()}
    metrics_df = tokenized_df.select(
        passthrough_name,
        evaluate_once(**metrics, has_sentence_end=text.rlike("[.!?。！？]")),
    )
    bitmask_sql = " | ".join(
        f"if({condition}, {rules_to_bitmask([rule])}L, 0L)"
        for rule, condition in RULES.items()
    )
    return metrics_df.withColumn("failures", expr(bitmask_sql))


def _count_characters(text: Column, character_class: str) -> Column:
    return length(concat_ws("", matches(text, f"{character_class}+")))


def _count_repeated_window_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Most texts have no duplicate n-gram hashes and skip the sort."""
    starts = index_range(size(words) - REPEAT_WINDOW + 1)

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def count_repeated_words(hashes: Column) -> Column:
        entries = transform(
            hashes,
            lambda ngram_hash, start: struct(
                ngram_hash.alias("hash"),
                concat_ws(" ", *ngram_at(start)).alias("phrase"),
                start.alias("start"),
            ),
        )
        n_repeated_words = let(
            let(sort_array(entries), _duplicate_window_starts), _count_covered_words
        )
        return when(
            size(array_distinct(hashes)) < size(hashes), n_repeated_words
        ).otherwise(0)

    return let(
        transform(starts, lambda start: xxhash64(*ngram_at(start))),
        count_repeated_words,
    )


def _duplicate_window_starts(entries: Column) -> Column:
    def is_duplicate(entry: Column, i: Column) -> Column:
        prev_entry = get(entries, i - 1)
        next_entry = get(entries, i + 1)
        return entry["phrase"].eqNullSafe(prev_entry["phrase"]) | entry[
            "phrase"
        ].eqNullSafe(next_entry["phrase"])

    return sort_array(F.filter(entries, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    new_word_counts = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW))
    )
    return aggregate(new_word_counts, lit(0), lambda acc, x: acc + x)
