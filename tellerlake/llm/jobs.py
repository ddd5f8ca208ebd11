"""Jobs that run each operator on a corpus directory and return one summary row per document.

The directory contains ``documents.parquet`` and, for some jobs, ``benchmark.parquet`` or
``labels.parquet``. Texts and token ids are reported as SHA-256 digests so runs can be compared.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.llm.byte_pairs import BytePairCodec
from tellerlake.llm.corpus import extract_matches, read_table, text_or_empty
from tellerlake.llm.decontamination import find_contamination
from tellerlake.llm.near_duplicates import near_duplicate_classes
from tellerlake.llm.pseudonyms import pseudonymize
from tellerlake.llm.quality_rules import REPEATED_WORDS, TOO_SHORT, judge_quality
from tellerlake.llm.repeats import remove_repeats
from tellerlake.llm.sharding import plan_shards
from tellerlake.llm.token_counts import count_tokens
from tellerlake.llm.toxicity import score_toxicity, train_toxicity

RANK_FILE = "byte_bpe_50k.tiktoken"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
SHARDS = 8

# Spark redacts config values from logs when the key contains "secret".
KEY_CONF = "spark.tellerlake.pseudonyms.secret"
DEMO_KEY = "a public key for trial runs"


def get_pseudonym_key(spark: SparkSession) -> bytes:
    key = spark.conf.get(KEY_CONF, None)
    if not key:
        warnings.warn(
            f"Anyone can reverse these pseudonyms: set {KEY_CONF}", stacklevel=2
        )
    return (key or DEMO_KEY).encode()


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _joined_sha256(strings: Column, separator: str) -> Column:
    return F.sha2(F.concat_ws(separator, strings), 256)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated passages and hash the remaining words."""
    kept_digest = _joined_sha256(extract_matches(text_or_empty()), " ").alias(
        "kept_sha256"
    )
    return remove_repeats(_read_texts(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", kept_digest
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained with 20% of the labels held out."""
    docs = _read_texts(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out")
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select("doc_id", held_out, "score", "predicted")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its cluster of exact and near duplicates."""
    return near_duplicate_classes(_read_texts(spark, data_dir)).drop("text")


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's best segmentation."""
    return count_tokens(_read_texts(spark, data_dir), PIECE_MODEL_FILE).drop("text")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's overlap with the benchmark and the items it matches."""
    annotated_docs = find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return annotated_docs.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        _joined_sha256(item_ids, ",").alias("items_sha256"),
        "contaminated",
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize each document's text and count the detected values by type."""
    return pseudonymize(_read_texts(spark, data_dir), get_pseudonym_key(spark))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return basic quality metrics and filter results for each document.

    ``base_failed`` flags documents that are too short or repetitive, and ``kept`` flags those that
    pass the quality filter.
    """
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    metric_cols = {name: F.col(name) for name in metrics}
    base_failed = TOO_SHORT.rejects(metric_cols) | REPEATED_WORDS.rejects(metric_cols)
    results = judge_quality(_read_texts(spark, data_dir), report=metrics)
    return results.select("doc_id", *metrics, base_failed.alias("base_failed"), "kept")


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded bytes."""
    encoded = BytePairCodec(spark, RANK_FILE).encode(
        _read_texts(spark, data_dir), round_trip=True
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        _joined_sha256(F.col("token_ids").cast("array<string>"), " ").alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, with a checksum of each text."""
    docs = _read_texts(spark, data_dir).withColumn(
        "text_crc32", F.crc32(text_or_empty().cast("binary"))
    )
    assignment_exprs = ["'bytes' AS law", "shard", "slot", "int(NULL) AS grown_shard"]
    return plan_shards(docs, SHARDS).manifest.selectExpr(
        "doc_id", "size", "text_crc32", *assignment_exprs
    )
