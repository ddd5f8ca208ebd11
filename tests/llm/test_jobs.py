"""Test corpus jobs against reference SQL, and the full pipeline with one case per stage."""

from __future__ import annotations

import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tellerlake.llm import definitions, jobs
from tellerlake.llm.byte_pairs import BytePairCodec
from tellerlake.llm.corpus import read_table
from tellerlake.llm.feistel import FeistelCipher
from tellerlake.llm.pseudonyms import rewrite
from tellerlake.sources.scratch import materialize
from tests.building import collect_tuples
from tests.comparing import assert_same_table
from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_id, make_text

REFERENCE_QUERIES = {
    jobs.repeated_passages: definitions.REPEATED_PASSAGES,
    jobs.benchmark_overlap: definitions.BENCHMARK_OVERLAP,
    jobs.quality_verdicts: definitions.QUALITY_VERDICTS,
}


@pytest.fixture(scope="module")
def folder(data_root, tmp_path_factory) -> str:
    """Return a directory with the sf0.001 corpus and benchmark, each with edge cases appended."""
    output_dir = tmp_path_factory.mktemp("corpus")
    for name, key in (("documents", "doc_id"), ("benchmark", "item_id")):
        source_table = pq.read_table(
            f"{data_root}/sf0.001/{name}.parquet", columns=[key, "text"]
        )
        rows = source_table.to_pylist()
        rows += [
            {key: -1 - n, "text": text}
            for n, text in enumerate([*EDGE_CASE_TEXTS, "of the"])
        ]
        pq.write_table(pa.Table.from_pylist(rows), output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def keyed_spark(spark):
    session = spark.newSession()
    session.conf.set(jobs.KEY_CONF, "made up for the test")
    return session


@pytest.mark.parametrize("job", REFERENCE_QUERIES)
def test_job_matches_reference_sql(spark, folder, job):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.sql(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        expected = connection.sql(REFERENCE_QUERIES[job]).to_arrow_table()
    assert_same_table(job(spark, folder).toArrow(), expected)


def test_manifest_records_size_and_checksum_per_document(spark, folder):
    docs = read_table(spark, folder, "documents")
    texts = [(text or "").encode() for text in collect_by_id(docs, "text")]
    manifest = collect_by_id(
        jobs.shard_manifest(spark, folder), "size", "text_crc32", "law", "grown_shard"
    )
    assert manifest == [
        (len(text) + 1, zlib.crc32(text), "bytes", None) for text in texts
    ]


def test_warns_when_pseudonym_key_is_missing(spark):
    with pytest.warns(UserWarning, match=jobs.KEY_CONF):
        jobs.get_pseudonym_key(spark)


def test_pipeline_applies_every_stage(keyed_spark, tmp_path):
    # The email address is synthetic.
    pii_text = f"{make_text('mail', 80)} ann@example.test"
    benchmark_text = make_text("item", 20)
    retained_texts = {
        None: make_text("no id", 60),
        1: make_text("copy", 200),
        5: pii_text,
        6: make_text("long", 50_000),
    }
    dropped_texts = {
        2: f"{retained_texts[1]} too",
        3: "short",
        4: f"{make_text(4, 80)} {benchmark_text}",
        7: None,
        8: "",
    }
    ids, texts = zip(
        *retained_texts.items(), *dropped_texts.items(), (1, retained_texts[1])
    )
    passthrough_columns = {
        name: [name] * len(ids)
        for name in ("kept", "n_words", "n_email", "others", "key")
    }
    documents = pa.table({"doc_id": ids, "text": texts, **passthrough_columns})
    pq.write_table(documents, tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )

    result_df = corpus_pipeline.run(keyed_spark, str(tmp_path))
    decoded = (
        BytePairCodec(keyed_spark, jobs.RANK_FILE)
        .decode(F.col("token_ids"))
        .cast("string")
    )
    pseudonymized_text, _ = rewrite(
        pii_text, FeistelCipher(jobs.get_pseudonym_key(keyed_spark))
    )
    assert pseudonymized_text != pii_text
    assert dict(
        collect_tuples(result_df.select("doc_id", decoded))
    ) == retained_texts | {5: pseudonymized_text}
    assert collect_tuples(result_df, *passthrough_columns) == [
        tuple(passthrough_columns)
    ] * len(retained_texts)


def test_stages_accept_empty_input_and_preserve_schema(keyed_spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    docs = materialize(read_table(keyed_spark, data_dir, "documents").limit(0))
    results = [
        stage(keyed_spark, docs, data_dir) for _, stage in corpus_pipeline.STAGES
    ]
    assert all(result_df.isEmpty() for result_df in results)
    assert all(result_df.dtypes == docs.dtypes for result_df in results[:-1])
