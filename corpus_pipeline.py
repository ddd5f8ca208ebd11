"""Convert raw documents to token ids: filter, deduplicate, decontaminate, pseudonymize and encode.

Each stage reads the full output of the previous one and is materialized before the next starts.
The first stage drops null and empty texts, and long texts are never truncated. The second stage
removes duplicate rows. Null ids and all other columns are passed through unchanged, and an empty
input produces an empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.llm.byte_pairs import BytePairCodec
from tellerlake.llm.corpus import read_table
from tellerlake.llm.decontamination import drop_contaminated
from tellerlake.llm.jobs import RANK_FILE, get_pseudonym_key
from tellerlake.llm.near_duplicates import drop_near_duplicates
from tellerlake.llm.pseudonyms import pseudonymize
from tellerlake.llm.quality_rules import judge_quality
from tellerlake.session import build_session
from tellerlake.sources.scratch import materialize_and_discard


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Pack the non-text columns into a struct so an operator's output cannot overwrite them."""
    return docs.selectExpr("doc_id", "text", "struct(* EXCEPT (text)) AS others")


def _unpack_extra_columns(packed_df: DataFrame, original_df: DataFrame) -> DataFrame:
    columns = {name: F.col("others")[name] for name in original_df.columns} | {
        "text": F.col("text")
    }
    return packed_df.select([column.alias(name) for name, column in columns.items()])


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return _unpack_extra_columns(
        judge_quality(_pack_extra_columns(docs)).filter("kept"), docs
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each cluster."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their content in the benchmark table under ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms, preserving the length of each text."""
    return _unpack_extra_columns(
        pseudonymize(_pack_extra_columns(docs), get_pseudonym_key(spark)), docs
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text with ``token_ids`` and ``n_tokens``, overwriting those columns if present."""
    return BytePairCodec(spark, RANK_FILE).encode(docs).drop("text")


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_dedup", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("pii", replace_personal_data),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the input documents, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    to_discard = []
    for _, stage in STAGES:
        docs = materialize_and_discard(to_discard, stage(spark, docs, sf_dir))
        to_discard = [docs]
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=run.__doc__)
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)
