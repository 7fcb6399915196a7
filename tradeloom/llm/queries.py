"""Predefined corpus queries. Each applies one operator, with the production parameters, to a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    array_remove,
    col,
    concat_ws,
    crc32,
    get,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tradeloom.llm import settings
from tradeloom.llm.columns import null_to_empty, word_count
from tradeloom.llm.license_scan import scan_licenses, strictest_category
from tradeloom.llm.mixing import mix_sources
from tradeloom.llm.packing import (
    build_conversation_examples,
    build_document_examples,
    pack_examples,
)
from tradeloom.llm.pivot_search import PivotIndex, quantize
from tradeloom.llm.quality_classifier import train_quality_classifier
from tradeloom.llm.quality_rules import apply_quality_rules
from tradeloom.llm.secret_scan import PATTERN_KINDS, redact_secrets, scan_secrets
from tradeloom.llm.sharding import assign_shards, text_digest, text_size
from tradeloom.llm.simhash import near_duplicate_groups
from tradeloom.llm.token_ledger import (
    TokenLedger,
    count_tokens,
    build_delete_deltas,
    build_insert_deltas,
    build_update_deltas,
)
from tradeloom.llm.tokens import tokenizer_path
from tradeloom.session import materialize, new_scratch_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet``: documents, labels, conversations or embeddings."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _format_spans(spans: Column, label: str) -> Column:
    return array_join(
        transform(
            spans, lambda span: concat_ws(":", span[label], span.start, span.end)
        ),
        ",",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, their counts, and a digest of the regex-only spans."""
    secrets = col("secrets")
    pattern_spans = F.filter(secrets, lambda span: ~span.confirmed)
    counts = {
        kind: size(secrets) - size(array_remove(secrets.kind, kind))
        for kind in PATTERN_KINDS
    }
    return scan_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count.cast("long").alias(f"n_{kind}") for kind, count in counts.items()),
        sha2(_format_spans(pattern_spans, "kind"), 256).alias("base_sha256"),
        _format_spans(secrets, "kind").alias("spans"),
        (size(secrets) - size(pattern_spans)).cast("long").alias("n_confirmed"),
    )


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into training sequences and return each segment with its ``ids``, checksum and ``loss_mask``."""
    tokenizer = tokenizer_path(settings.TOKENIZER, tokenizer_dir)
    segments = pack_examples(
        build_document_examples(documents),
        tokenizer,
        settings.DOCUMENT_LIMITS,
        settings.END_ID,
    )
    return segments.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "example_tokens AS doc_tokens",
        "sequence_id",
        "`offset`",
        "ids",
        "loss_mask",
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document segment in the packed training sequences."""
    return pack_documents(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids", "loss_mask")


def packed_conversations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each conversation's position in packed sequences that also cap the example and assistant token counts."""
    examples = build_conversation_examples(
        read_corpus_table(spark, data_dir, "conversations")
    )
    tokenizer = tokenizer_path(settings.TOKENIZER, tokenizer_dir)
    segments = pack_examples(
        examples, tokenizer, settings.CONVERSATION_LIMITS, settings.END_ID
    )
    return segments.withColumn("ids_crc32", crc32("ids")).drop("ids", "loss_mask")


def token_totals(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return document, token and byte totals by source, language and tokenizer, after three ledger commits.

    The commits insert all documents, delete those labelled toxic, and update the counts of the remaining documents
    that had secrets redacted.
    """
    tokenizers = [
        tokenizer_path(name, tokenizer_dir) for name in settings.COUNTED_TOKENIZERS
    ]
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", "source"
    )
    toxic_ids = (
        read_corpus_table(spark, data_dir, "labels")
        .filter("toxic = 1")
        .select("doc_id")
    )
    ledger = TokenLedger(spark, new_scratch_path(spark, "ledger"))

    counts = materialize(count_tokens(documents, tokenizers))
    ledger.commit(build_insert_deltas(counts), "ingest")
    ledger.commit(
        build_delete_deltas(counts.join(toxic_ids, "doc_id", "left_semi")),
        "withdraw-toxic",
    )
    docs_with_secrets = materialize(
        scan_secrets(documents).filter("size(secrets) > 0").drop("secrets")
    )
    redacted_docs = materialize(
        redact_secrets(docs_with_secrets.join(toxic_ids, "doc_id", "left_anti"))
    )
    old_counts = counts.join(redacted_docs, "doc_id", "left_semi")
    ledger.commit(
        build_update_deltas(old_counts, count_tokens(redacted_docs, tokenizers)),
        "redact-secrets",
    )
    return ledger.totals()


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, a too-short-or-repetitive flag, its ``kept`` flag and its failed rules."""
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return apply_quality_rules(
        read_corpus_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        *(f"quality.measures.{count} AS {count}" for count in counts),
        "arrays_overlap(quality.failed_rules, array('too_short', 'repeated_phrases')) AS base_failed",
        "quality.kept AS kept",
        "array_join(quality.failed_rules, ',') AS failed_rules",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best license match with its coverage and span, the strictest category, and all spans."""
    licenses = col("licenses")
    best_match = get(
        licenses,
        array_position(licenses.score, array_max(licenses.score)).cast("int") - 1,
    )
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        size(licenses).cast("long").alias("n_matches"),
        *(
            best_match[name].alias(name)
            for name in ("license", "coverage", "matched_words", "start", "end")
        ),
        strictest_category(licenses).alias("category"),
        _format_spans(licenses, "license").alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id among its near duplicates."""
    documents = read_corpus_table(spark, data_dir, "documents")
    groups = near_duplicate_groups(
        documents, settings.SHINGLE_WORDS, settings.MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the weakly supervised classifier and return each document's score and ``kept`` flag."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return train_quality_classifier(documents).score(documents).drop("text")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training mixture: one row per document and epoch, with its mixture tree position and word count."""
    documents = read_corpus_table(spark, data_dir, "documents")
    word_counts = materialize(
        documents.select("doc_id", "lang", "source", word_count("text").alias("tokens"))
    )
    return mix_sources(word_counts, settings.MIXTURE, col("tokens"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot. Shards are balanced by byte size, and identical texts share a shard."""
    text_stats = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        text_size("text").alias("size"),
        crc32(null_to_empty("text").cast("binary")).alias("text_crc32"),
        text_digest("text").alias("digest"),
    )
    sharded_df = assign_shards(
        materialize(text_stats), settings.SHARDS, group=col("digest"), size=col("size")
    )
    return sharded_df.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(null) AS grown_shard",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by inner product for every fiftieth vector, excluding the vector itself."""
    vectors = quantize(read_corpus_table(spark, data_dir, "embeddings"))
    queries = vectors.filter(col("vec_id") % settings.QUERY_EVERY == 0)
    return PivotIndex.build(vectors, settings.NEIGHBOURS).search(
        queries, settings.NEIGHBOURS
    )
