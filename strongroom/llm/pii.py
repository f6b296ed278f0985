"""Removing personal data, and the terms that would give it away, by built-in functions.

Patterns find the protected entities. But a text can still point to a person whose address is gone, by a rare
name or place that the corpus only ever uses near that address. Following Sánchez and Batet, "C-sanitized"
(2016), a term's disclosure of an entity is their pointwise mutual information over the entity's information
content: 0 if they are independent, and 1 if the term occurs only with the entity. A term that discloses too
much is generalised to its stem if that is safe, and removed otherwise.

All probabilities are shares of all rows, repeated rows and rows without an id included, and each row gets a
result. A null text has no spans and stays null. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    forall,
    format_string,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    log,
    lower,
    regexp_replace,
    repeat,
    reverse,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    upper,
    when,
)

from strongroom.functions.arrays import count_leading_matches
from strongroom.llm.columns import (
    DOCUMENT_KEY_COLUMNS,
    TERM_PATTERN,
    evaluate_once,
    document_key,
    let,
    find_match_spans,
    matches,
    array_slice,
    replace_spans,
    text_or_empty,
)
from strongroom.llm.storage import Workspace, materialize
from strongroom.operators.joins import selective_semi_join, lookup_join

STEM_LENGTH = 3


@dataclass(frozen=True)
class PiiDetector:
    """Finds one ``kind`` of entity: the matches of a Java ``pattern`` that are ``valid``.

    Texts without a match of the cheaper ``hint`` are not searched. Mentions with the same ``identity`` are
    one entity.
    """

    kind: str
    pattern: str
    hint: str = ""
    valid: Callable[[Column], Column] = isnotnull
    identity: Callable[[Column], Column] = lower

    def mentions(self, text: Column) -> Column:
        """The spans in a text, each with its ``entity``."""
        found = transform(
            F.filter(
                find_match_spans(text, self.pattern),
                lambda match: self.valid(match["value"]),
            ),
            lambda match: struct(
                lit(self.kind).alias("kind"),
                match["start"].alias("start"),
                match["end"].alias("end"),
                concat(lit(f"{self.kind}:"), self.identity(match["value"])).alias(
                    "entity"
                ),
            ),
        )
        return when(text.rlike(self.hint), found).otherwise(array())


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_valid_ip(value: Column) -> Column:
    return forall(split(value, r"\."), lambda part: part.cast("double") <= 255)


def _is_valid_card(value: Column) -> Column:
    def luhn_share(digit: Column, from_right: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(from_right % 2 == 1, doubled).otherwise(digit).cast("int")

    shares = transform(reverse(matches(value, "[0-9]")), luhn_share)
    checksum = aggregate(shares, lit(0), lambda total, share: total + share)
    return length(_extract_digits(value)).between(13, 19) & (checksum % 10 == 0)


def _is_valid_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


# The possessive repeats and the look-behinds change no match. They keep time linear, and the stack flat, on
# very long runs of letters or digits.
DETECTORS = (
    PiiDetector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    PiiDetector("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"\.[0-9]", _is_valid_ip),
    PiiDetector(
        "card", r"[0-9](?:[\x20-]?[0-9])++", "[0-9]", _is_valid_card, _extract_digits
    ),
    PiiDetector(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+", _is_valid_phone, _extract_digits
    ),
)


@dataclass(frozen=True)
class PiiSanitiser:
    """What to protect, and how strictly.

    Attributes:
        max_disclosure: the share of an entity's information that a term may reveal.
        reach: a term occurs with an entity if it is among this many terms before or after a mention.
        min_support: in how many different texts it must do so. At 1, a rare name is caught even if it stands
            beside the entity only once; more spares rare words that are there by chance. Copies count once.
        everywhere: also sanitise the documents that mention no entity. Otherwise they are left alone.
    """

    detectors: tuple[PiiDetector, ...] = DETECTORS
    max_disclosure: float = 0.9
    reach: int = 10
    min_support: int = 1
    everywhere: bool = False

    def sanitise(self, docs: DataFrame) -> DataFrame:
        """Each row's ``doc_id``, its sanitised ``text``, and the ``spans`` of the original with their ``replacement``.

        Spans are ordered by detector and then by start. Those of revealing terms, of the kind ``term``, come last.
        """
        mentions = concat(
            *[detector.mentions(text_or_empty()) for detector in self.detectors]
        )
        scanned = docs.select(
            *document_key(),
            "doc_id",
            col("text").cast("string"),
            evaluate_once(mentions=mentions),
        )
        scanned = scanned.select(
            "*", evaluate_once(rest=_mask_mentions(text_or_empty(), col("mentions")))
        )
        personal = materialize(scanned.filter("size(mentions) > 0"), "personal")
        revealing = self._revealing_terms(scanned, personal, docs.count())

        treated = scanned if self.everywhere else personal
        located = treated.select(
            *DOCUMENT_KEY_COLUMNS, inline(find_match_spans(col("rest"), TERM_PATTERN))
        )
        terms = located.select(
            *DOCUMENT_KEY_COLUMNS, "start", "end", lower("value").alias("term")
        )
        # Few terms reveal anything, so nearly all are dropped during the scan instead of being shuffled.
        terms = materialize(
            selective_semi_join(terms, revealing.select("term"), exactly=False),
            "candidates",
        )
        span = struct(lit("term").alias("kind"), "start", "end", "replacement")
        added = (
            lookup_join(terms, revealing, ["term"])
            .groupBy(DOCUMENT_KEY_COLUMNS)
            .agg(sort_array(collect_set(span)).alias("added"))
        )
        marked = treated.drop("rest").join(added, DOCUMENT_KEY_COLUMNS, "left")
        if not self.everywhere:
            marked = marked.unionByName(
                scanned.filter("size(mentions) = 0").drop("rest"),
                allowMissingColumns=True,
            )

        def masked(mention: Column) -> Column:
            mask = format_string("[%s]", upper(mention["kind"]))
            return mention.dropFields("entity").withField("replacement", mask)

        spans = concat(transform("mentions", masked), coalesce("added", array()))
        spanned = marked.select("doc_id", "text", evaluate_once(spans=spans))
        return spanned.withColumn("text", replace_spans(col("text"), col("spans")))

    def _revealing_terms(
        self, scanned: DataFrame, personal: DataFrame, n_rows: int
    ) -> DataFrame:
        """Each ``term`` that discloses too much of some entity, with its ``replacement``."""
        with Workspace(scanned.sparkSession, "disclosure") as work:
            in_text = _with_stems(array_distinct(matches(col("rest"), TERM_PATTERN)))
            terms = (
                scanned.select(explode(in_text).alias("term"))
                .groupBy("term")
                .agg(count("*").alias("n_term"))
            )
            mentioned = personal.select(
                explode(array_distinct("mentions.entity")).alias("entity")
            )
            entities = mentioned.groupBy("entity").agg(count("*").alias("n_entity"))
            pairs = work.keep(self._co_occurrences(personal))

            information = log(n_rows / col("n_entity"))
            mutual = log(col("n_both") / col("n_term")) + information
            counted = lookup_join(
                lookup_join(pairs, terms, ["term"]),
                entities,
                ["entity"],
                skew_from=pairs,
            )
            unsafe = work.keep(
                counted.filter(mutual > self.max_disclosure * information)
                .select("term")
                .distinct()
            )

            unsafe_stems = unsafe.selectExpr("term AS stem", "true AS is_unsafe")
            stemmed = unsafe.filter(~col("term").endswith("*")).withColumn(
                "stem", _stem(col("term"))
            )
            replacement = coalesce(
                when(col("is_unsafe").isNull(), col("stem")), lit("[TERM]")
            )
            judged = lookup_join(stemmed, unsafe_stems, ["stem"], "left")
            return materialize(
                judged.select("term", replacement.alias("replacement")), "revealing"
            )

    def _co_occurrences(self, personal: DataFrame) -> DataFrame:
        """In how many rows, ``n_both``, a ``term`` or stem is within reach of an ``entity``."""

        def within_reach(before: Column) -> Column:
            return array_slice(
                col("terms"), greatest(before - self.reach, lit(0)), before + self.reach
            )["value"]

        def nearby(mention: Column) -> Column:
            around = let(
                count_leading_matches(
                    col("terms"), lambda term: term["start"] < mention["start"]
                ),
                within_reach,
            )
            return transform(
                _with_stems(around),
                lambda term: concat_ws(" ", term, mention["entity"]),
            )

        # Pairs are written as text, since only arrays of plain values lose their repeats in linear time.
        pairs = array_distinct(flatten(transform("mentions", nearby)))
        return (
            personal.select(
                "version",
                "mentions",
                evaluate_once(terms=find_match_spans(col("rest"), TERM_PATTERN)),
            )
            .select("version", explode(pairs).alias("pair"))
            .groupBy("pair", "version")
            .count()
            .groupBy("pair")
            .agg(F.sum("count").alias("n_both"), count("*").alias("n_texts"))
            .filter(col("n_texts") >= self.min_support)
            .selectExpr(
                "split(pair, ' ', 2)[0] AS term",
                "split(pair, ' ', 2)[1] AS entity",
                "n_both",
            )
        )


def _mask_mentions(text: Column, mentions: Column) -> Column:
    """The text with spaces over the mentions, so that the terms around them keep their places."""

    def blank(so_far: Column, kind: Column) -> Column:
        edits = transform(
            F.filter(mentions, lambda mention: mention["kind"] == kind),
            lambda mention: mention.withField(
                "replacement", repeat(lit(" "), mention["end"] - mention["start"])
            ),
        )
        return replace_spans(so_far, edits)

    # Mentions of one kind never overlap, so taking the kinds in turn keeps the length.
    return aggregate(array_distinct(mentions["kind"]), text, blank)


def _stem(term: Column) -> Column:
    return when(
        length(term) > STEM_LENGTH, concat(substring(term, 1, STEM_LENGTH), lit("*"))
    )


def _with_stems(terms: Column) -> Column:
    """The distinct terms in lower case, and the stems of those long enough to have one."""
    return let(
        transform(terms, lambda term: lower(term)),
        lambda lowered: array_union(
            lowered, transform(lowered, lambda term: coalesce(_stem(term), term))
        ),
    )
