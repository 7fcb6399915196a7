"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All stages except the
last return the ``documents`` schema. Every stage ignores extra columns, processes texts of any length without
truncation, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse
import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from tradeloom.llm import settings
from tradeloom.llm.mixing import mix_sources
from tradeloom.llm.packing import assemble_sequences
from tradeloom.llm.quality_rules import DEFAULT_RULES, filter_by_quality
from tradeloom.llm.queries import pack_documents, read_corpus_table
from tradeloom.llm.resuming import read_or_compute, compute_table_version
from tradeloom.llm.secret_scan import redact_secrets
from tradeloom.llm.simhash import drop_near_duplicates
from tradeloom.session import build_session, materialize, scratch_scope

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts. Duplicate rows get the same verdict."""
    return filter_by_quality(docs.select(*COLUMNS))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster: the document with the smallest id.

    Null ids sort last. Texts with no words, including null texts, form a single cluster.
    """
    return drop_near_duplicates(
        docs.select(*COLUMNS), settings.SHINGLE_WORDS, settings.MAX_BIT_DISTANCE
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and adjust ``n_chars`` by the change in length.

    All rows are preserved, including duplicates. A null ``text`` or ``n_chars`` stays null.
    """
    text_length = coalesce(length("text"), lit(0))
    redacted_df = redact_secrets(
        docs.select(*COLUMNS, text_length.alias("length_before"))
    )
    return redacted_df.withColumn(
        "n_chars", col("n_chars") + text_length - col("length_before")
    ).select(*COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents without replacement to match the target domain, language and source weights.

    A null language or source is treated as unknown. Rows that share an id are kept or dropped together.
    """
    return mix_sources(docs.select(*COLUMNS), settings.SINGLE_PASS_MIXTURE).select(
        *COLUMNS
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row (null text as empty) and return its segments with their token ids and sequence positions."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("secret_scan", redact),
    ("mix_sources", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each output as Parquet in the shared scratch space."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def resume(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage's output under ``work_dir`` and skip completed stages.

    Changing the input files, settings or rules triggers a full run in a separate subdirectory. Changes to the code or
    to the contents of the tokenizer file are not detected and require a new ``work_dir``.
    """
    config = {name: value for name, value in vars(settings).items() if name.isupper()}
    run_dir = f"{work_dir}/{compute_table_version(spark, f'{sf_dir}/documents.parquet', (config, DEFAULT_RULES))}"
    docs = read_corpus_table(spark, sf_dir, "documents")
    for index, (name, stage) in enumerate(STAGES, 1):
        with scratch_scope(spark):
            docs = read_or_compute(
                spark,
                f"{run_dir}/{index}-{name}",
                functools.partial(stage, spark, docs, sf_dir),
            )
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write one padded row per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--tables", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the sequences as Parquet"
    )
    parser.add_argument(
        "--work",
        help="shared folder that keeps the stages' results, so that a stopped run can go on",
    )
    args = parser.parse_args(argv)
    spark = build_session("corpus-pipeline")
    with scratch_scope(spark):
        segments_df = (
            resume(spark, args.tables, args.work)
            if args.work
            else run(spark, args.tables)
        )
        assemble_sequences(segments_df, settings.DOCUMENT_LIMITS.tokens).write.parquet(
            args.output
        )


if __name__ == "__main__":
    main()
