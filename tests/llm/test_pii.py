"""Test PII entity detection against reference regexes, and disclosure-based redaction. All PII here is synthetic."""

import random
import re
from collections import Counter

from strongroom.llm.pii import PiiSanitiser
from strongroom.llm.queries import personal_data_spans
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    has_python_operator,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_entity_spans(text):
    return tuple(
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )


def test_detected_entities_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        "a@b.c",
        "_d@e.f",
        "@",
        ".",
        " ",
        "-",
        "😀",
        "é",
        "1.2.3.4",
        "0255",
        "256",
    ]
    fragments += ["4111 1111 1111 1111", "+1 (555) 010"]
    documents = [(n, "".join(rng.choices(fragments, k=n % 25))) for n in range(400)]
    documents += [
        (500, "1 " * 20_000),
        (501, "x@y" + ".z" * 20_000),
        (502, "to a@b.c, " * 3000),
        *make_edge_case_documents(),
    ]
    sanitised_df = PiiSanitiser().sanitise(make_documents_df(spark, documents))
    assert not has_python_operator(sanitised_df)
    actual = Counter(
        (row.doc_id, tuple(span[:3] for span in row.spans if span.kind != "term"))
        for row in sanitised_df.collect()
    )
    assert actual == Counter(
        (doc_id, find_entity_spans(text)) for doc_id, text in documents
    )


def build_pii_corpus():
    return [
        (1, "😀 ask Zyxwel at kim@example.org in Harbourgate today"),
        (2, "mail KIM@example.org or visit zyxwel near Harbourgate today"),
        (3, "a lone word beside +1 (555) 010-9999 today"),
        (3, "a lone word beside +1 (555) 010-9999 today"),
        (4, "call +4111 1111 1111 1111 or 10.0.0.1@example.org"),
        *[
            (
                10 + n,
                f"{generate_text(n, 8)} harvest today, ask or mail at a visit in near",
            )
            for n in range(200)
        ],
    ]


def test_quasi_identifiers_are_generalised_or_redacted(spark_at_scale):
    documents = [*build_pii_corpus(), (None, None)]
    rows = (
        PiiSanitiser(min_support=2)
        .sanitise(make_documents_df(spark_at_scale, documents))
        .collect()
    )
    redacted_texts = {
        1: "😀 ask [TERM] at [EMAIL] in har* today",
        2: "mail [EMAIL] or visit [TERM] near har* today",
        3: "a lone word beside [PHONE] today",
        4: "call +[CARD] or [EMAIL]",
    }
    assert Counter(row[:2] for row in rows) == Counter(
        (i, redacted_texts.get(i, text)) for i, text in documents
    )
    (spans,) = (row.spans for row in rows if row.doc_id == 1)
    assert [span[:3] for span in spans] == [
        ("email", 16, 31),
        ("term", 6, 12),
        ("term", 35, 46),
    ]


def test_default_min_support_is_one_document(spark):
    sanitised_df = PiiSanitiser().sanitise(
        make_documents_df(
            spark, [*build_pii_corpus(), (6, "ask Quorlin at q@example.org today")]
        )
    )
    assert (
        sanitised_df.filter("doc_id = 6").first().text == "ask [TERM] at [EMAIL] today"
    )


def test_lower_threshold_redacts_documents_without_entities_only_when_enabled(spark):
    docs_df = make_documents_df(spark, [*build_pii_corpus(), (5, "Zyxwel was here")])

    def get_sanitised_text(**options):
        return (
            PiiSanitiser(**options).sanitise(docs_df).filter("doc_id = 5").first().text
        )

    # The term occurs in 3 of 206 rows, 2 of which contain the entity, so its disclosure is 1 + ln(2/3) / ln(103) = 0.91.
    assert get_sanitised_text(max_disclosure=0.9, everywhere=True) == "[TERM] was here"
    assert get_sanitised_text(max_disclosure=0.92, everywhere=True) == "Zyxwel was here"
    assert get_sanitised_text(max_disclosure=0.9) == "Zyxwel was here"


def test_report_flags_quasi_identifiers_in_documents_without_entities(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", 160)
    make_documents_df(
        session, [*build_pii_corpus(), (5, "Zyxwel was here")]
    ).write.parquet(str(tmp_path / "documents.parquet"))
    spans = dict(
        personal_data_spans(session, str(tmp_path)).select("doc_id", "spans").collect()
    )
    assert (spans[1], spans[5], spans[10]) == (
        "email:16:31,term:6:12,term:35:46",
        "term:0:6",
        "",
    )


def test_handles_empty_input(spark):
    assert PiiSanitiser().sanitise(make_documents_df(spark, [])).count() == 0
