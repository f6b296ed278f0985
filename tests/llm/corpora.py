"""Small synthetic test corpora, including the edge cases that every operator must handle."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

SYLLABLES = {
    "en": "th er on an re he in ed nd ha ing tion".split(),
    "de": "sch ung keit en ver ge ü ß lich ch ä tz".split(),
    "fr": "eau é que ou oi è ment aux ç elle ier ai".split(),
}
STOPWORDS = {
    "en": "the of and a is".split(),
    "de": "der die und das ist".split(),
    "fr": "le la de et un".split(),
}

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row id version spans size shard slot rank words lines kept failures rate copies digest token count turn "
    "start end length offset piece mentions rest redacted component_id _salt _place _range odd.name"
).split()


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate text from random pseudo-words, with about 25% stopwords."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(STOPWORDS[lang])
            if rng.random() < 0.25
            else "".join(rng.choices(SYLLABLES[lang], k=3))
        )
        for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with new tokens."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def make_edge_case_documents() -> list[Document]:
    """Return null, empty, blank, tiny, repetitive, non-ASCII and very long texts, a duplicate row and a null id."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\r\x0b\x0c"),
        (9004, "one"),
        (9005, "ONE"),
        (9006, "ha " * 400),
        (9007, "naïve 😀 İstanbul ΟΔΟΣ é\x00\x1f end " * 30),
        (9008, generate_text(9008, 30_000)),
        (9009, generate_text(9009, 60)),
        (9009, generate_text(9009, 60)),
        (None, generate_text(9010, 60)),
        (-5, None),
    ]


def make_documents_df(
    spark: SparkSession, documents: Iterable[Document], partitions: int = 3
) -> DataFrame:
    """Build a partitioned DataFrame of documents, with some null metadata and extra columns with conflicting names."""
    documents = list(documents)
    table = pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in documents], pa.int64()),
            "text": pa.array([text for _, text in documents], pa.string()),
            "lang": pa.array(
                [("en", "de", None)[n % 3] for n in range(len(documents))], pa.string()
            ),
            "source": pa.array(
                [None if n % 7 == 0 else f"site{n % 5}" for n in range(len(documents))],
                pa.string(),
            ),
            "n_chars": pa.array(
                [None if text is None else len(text) for _, text in documents],
                pa.int64(),
            ),
        }
    )
    return (
        spark.createDataFrame(table)
        .coalesce(partitions)
        .select("*", *[lit("x").alias(name) for name in CONFLICTING_COLUMNS])
    )


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def to_multiset(df: DataFrame) -> Counter:
    """Count the occurrences of each row, converting arrays to tuples."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(map(to_hashable, df.collect()))


def brute_force_components(
    sets: dict[int, set], is_match: Callable[[set, set], bool]
) -> dict[int, int]:
    """Map each id to its connected component by comparing all pairs."""
    components = {doc_id: doc_id for doc_id in sets}
    for a in sets:
        for b in sets:
            if components[a] != components[b] and is_match(sets[a], sets[b]):
                low, high = sorted((components[a], components[b]))
                components = {
                    doc_id: low if root == high else root
                    for doc_id, root in components.items()
                }
    return components


def has_python_operator(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
