"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tradeloom.session import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "row kept score quality secrets licenses fingerprint identity rank tokens domain epoch draw shard slot size key "
    "start length turns bytes features terms component_id group"
).split()

_SYLLABLES = "ba ke li mo nu ra se ti vo wu an er in on ul".split()
_STOP_WORDS = "the of and to in that with".split()


def prose(seed: int, words: int = 120) -> str:
    """Generate deterministic text from pseudo-words and real stop words, with up to three sentences per line."""
    rng = random.Random(seed)
    sampled_words = [
        (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.25
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(words)
    ]
    sentences = [
        " ".join(sampled_words[i : i + 10]).capitalize() + "."
        for i in range(0, words, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


LONG_TEXT = prose(99, 70_000)

EDGE_CASE_ROWS = [
    (1, None, "en", "a", None),
    (2, "", None, "a", 0),
    (3, " \t\n\x0b\x0c\r", "en", None, 6),
    (4, prose(4), "en", "a", 1),
    (4, prose(4), "en", "a", 1),
    (5, prose(4), None, None, None),
    (None, prose(6), "de", "b", 1),
    (7, LONG_TEXT, "en", "b", len(LONG_TEXT)),
    (
        8,
        "Ünï \U0001f600 İstanbul\xa0ΣΟΦΟΣ é \x00 \x1c   <|endoftext|> it's",
        "xx",
        "b",
        1,
    ),
    (None, None, None, None, None),
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    rows = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA).coalesce(2)


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build documents with nulls in every column, empty and very long texts, duplicates and conflicting extra columns."""
    extra_columns = {
        name: lit("extra") for name in [*CONFLICTING_COLUMNS, "dotted.name"]
    }
    return (
        create_local_dataframe(spark, EDGE_CASE_ROWS, DOCUMENTS_SCHEMA)
        .coalesce(2)
        .withColumns(extra_columns)
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
