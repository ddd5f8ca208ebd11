"""Test all document operators on nulls, duplicates, long texts and column name collisions."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerlake.llm import jobs
from tellerlake.llm.byte_pairs import BytePairCodec
from tellerlake.llm.decontamination import find_contamination
from tellerlake.llm.near_duplicates import near_duplicate_classes
from tellerlake.llm.pseudonyms import pseudonymize
from tellerlake.llm.quality_rules import judge_quality
from tellerlake.llm.repeats import remove_repeats
from tellerlake.llm.sharding import plan_shards
from tellerlake.llm.token_counts import count_tokens
from tellerlake.llm.toxicity import score_toxicity, train_toxicity
from tellerlake.sources.scratch import materialize
from tests.building import make_df, get_physical_plan
from tests.llm.texts import make_text

LONG = make_text("long", 150_000)
TWICE = make_text("twice", 60)
# The phone number at the end of the long text is synthetic.
ROWS = [
    (1, None),
    (2, ""),
    (3, TWICE),
    (3, TWICE),
    (None, "a b"),
    (3, f"{LONG} 202-555-0147"),
]
WORKING_NAMES = (
    "key _work0 _WORK1 row node words start group digest _hash rank spans a.b".split()
)


def decontaminate(docs: DataFrame) -> DataFrame:
    benchmark_df = make_df(
        docs.sparkSession, "item_id int, text string", [(1, TWICE), (2, "555 0147")]
    )
    return find_contamination(docs, benchmark_df)


def score(docs: DataFrame) -> DataFrame:
    examples = [(n, "rude 2025550147" if n % 2 else "kind", n % 2) for n in range(20)]
    labelled_df = make_df(
        docs.sparkSession, "doc_id long, text string, toxic int", examples
    )
    return score_toxicity(docs, train_toxicity(labelled_df, labelled_df))


def encode(docs: DataFrame) -> DataFrame:
    return BytePairCodec(docs.sparkSession, jobs.RANK_FILE).encode(
        docs, round_trip=True
    )


def count(docs: DataFrame) -> DataFrame:
    token_counts_df = count_tokens(docs, jobs.PIECE_MODEL_FILE)
    return token_counts_df.withColumn("n_tokens", F.expr("int(log10(n_tokens + 1))"))


# Maps each name to (operator, output column, expected values for ROWS).
OPERATORS = {
    "repeats": (remove_repeats, "n_removed", [0, 0, 60, 60, 0, 0]),
    "toxicity": (score, "predicted", [0, 0, 0, 0, 0, 1]),
    "token_counts": (count, "n_tokens", [0, 0, 2, 2, 0, 5]),
    "near_duplicates": (near_duplicate_classes, "class_id", [1, 1, 3, 3, None, 3]),
    "decontamination": (decontaminate, "n_hit", [0, 0, 60, 60, 0, 2]),
    "pseudonyms": (
        lambda docs: pseudonymize(docs, b"key"),
        "n_phone",
        [0, 0, 0, 0, 0, 1],
    ),
    "quality": (judge_quality, "kept", [False, False, True, True, False, True]),
    "byte_pairs": (encode, "decoded", [(text or "").encode() for _, text in ROWS]),
    "sharding": (
        lambda docs: plan_shards(docs, 8).manifest,
        "size",
        [len((text or "").encode()) + 1 for _, text in ROWS],
    ),
}


@pytest.fixture(scope="module")
def docs(unhelpful_spark) -> DataFrame:
    rows = [(index, *row) for index, row in enumerate(ROWS)]
    return materialize(
        make_df(unhelpful_spark, "place int, doc_id long, text string", rows)
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_edge_case_rows_and_column_collisions(docs, name):
    operator, column, expected = OPERATORS[name]
    sentinel = F.when(F.col("place") > 0, F.create_map("place", "place"))
    input_df = docs.select(
        "*",
        *(
            sentinel.alias(column_name)
            for column_name in (*WORKING_NAMES, column.upper())
        ),
    )
    result_df = operator(input_df)
    if name in ("decontamination", "quality", "sharding"):
        assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
    table = result_df.toArrow().sort_by("place")
    assert (
        table[column].to_pylist() == expected
        and column.upper() not in table.column_names
    )
    for column_name in WORKING_NAMES:
        assert table[column_name].to_pylist() == [
            None,
            *([(n, n)] for n in range(1, len(ROWS))),
        ]


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(docs, name):
    operator, column, _ = OPERATORS[name]
    assert operator(docs.where("place < 0")).toArrow()[column].to_pylist() == []
