"""Test decontamination and the quality rule cascade against hand-computed results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tellerlake.llm import quality_rules
from tellerlake.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from tellerlake.llm.quality_rules import RULES, TOO_SHORT, SampleOutcome, Rule
from tests.building import make_df, collect_tuples
from tests.llm.texts import collect_by_id, make_corpus, make_text, words

QUESTION = "Which of the seven made up rivers flows north past the old mill at noon?"


@pytest.mark.parametrize("broadcast_windows", [2, 1000])
def test_contamination_matches_full_ngrams_of_normalized_words(
    unhelpful_spark, broadcast_windows
):
    items = [
        (10, QUESTION),
        (9, QUESTION),
        (9, QUESTION),
        (2, "Blue É"),
        (None, "zed"),
        (3, "?!"),
    ]
    benchmark_df = make_df(
        unhelpful_spark, "item_id long, text string", [*items, (4, None)]
    )
    partial_ngram, full_ngram = (" ".join(QUESTION.split()[:n]) for n in (12, 13))
    texts = [
        f"- Quiz: {QUESTION.upper().replace(' ', ', ')} Next.",
        f"{partial_ngram} {make_text(1, 5)}",
        f"{make_text(1, 247)} {full_ngram}",
        f"{make_text(1, 248)} {full_ngram}",
        "blue é, BLUE_É zed",
        None,
    ]
    docs = make_corpus(unhelpful_spark, texts)
    contamination_df = find_contamination(
        docs, benchmark_df, broadcast_windows=broadcast_windows
    )
    assert collect_by_id(
        contamination_df, "n_words", "n_hit", "item_ids", "contaminated"
    ) == [
        (17, 15, [9, 10], True),
        (17, 0, [], False),
        (260, 13, [9, 10], True),
        (261, 13, [9, 10], False),
        (5, 3, [2], True),
        (0, 0, [], False),
    ]
    assert collect_tuples(drop_contaminated(docs, benchmark_df)) == [
        (n, texts[n]) for n in (1, 3, 5)
    ]
    expected_texts = [
        "- Quiz: Next.",
        texts[1],
        f"{make_text(1, 247)} ",
        f"{make_text(1, 248)} ",
        "blue é, ",
        None,
    ]
    assert (
        collect_by_id(remove_contaminated_spans(contamination_df), "text")
        == expected_texts
    )


def test_empty_benchmark_has_no_matches(spark):
    benchmark_df = make_df(spark, "item_id long, text string", [])
    assert collect_by_id(
        find_contamination(make_corpus(spark, [QUESTION]), benchmark_df), "n_hit"
    ) == [0]


def test_each_rule_rejects_beyond_its_threshold(spark):
    def make_mixed_text(prefix: str, count: int) -> str:
        return " ".join(
            [*words(1, 100 - count), *(f"{prefix}{n:03}" for n in range(count))]
        )

    cases = {
        make_text(1, 50): None,
        make_text(1, 49): "too_short",
        f"{make_text(1, 25)} {make_text(2, 50)} {make_text(1, 25)}": None,
        f"{make_text(1, 25)} {make_text(2, 49)} {make_text(1, 25)}": "repeated_words",
        make_text(1, 90) + "\n \nmenu" * 3: None,
        make_text(1, 90) + "\n \nmenu" * 4: "repeated_lines",
        make_mixed_text("#a", 10): None,
        make_mixed_text("#a", 11): "many_symbols",
        make_mixed_text("", 20): None,
        make_mixed_text("", 21): "few_letters",
        make_mixed_text("seventh", 100): None,
        make_mixed_text("eleventh", 100): "word_length",
        make_text(1, 100).upper(): "shouting",
    }
    result_df = quality_rules.judge_quality(make_corpus(spark, cases))
    assert collect_by_id(result_df, "rejected_by", "kept") == [
        (reason, not reason) for reason in cases.values()
    ]


def test_cascade_short_circuits_after_first_rejection(spark):
    raising_rule = Rule(
        "fragile",
        lambda metrics: F.when(
            metrics["n_words"] < 50, F.raise_error("ran")
        ).isNotNull(),
    )
    docs = make_corpus(spark, ["short", make_text(1, 60)])
    result_df = quality_rules.apply_cascade(docs, [TOO_SHORT, raising_rule])
    assert collect_by_id(result_df, "rejected_by") == ["too_short", None]


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rules = [Rule(name, None) for name in ("costly", "echo", "cheap", "rare")]
    costs = [1000, 12, 10, 50]
    outcome_counts = {
        (1, 1, 1, 0): 30,
        (1, 0, 0, 0): 20,
        (0, 0, 0, 1): 5,
        (0, 0, 0, 0): 45,
    }
    outcomes = [
        SampleOutcome(flags, n, [n * cost for cost in costs])
        for flags, n in outcome_counts.items()
    ]
    ordered = quality_rules.order_rules(rules, outcomes)
    assert [estimate.rule.name for estimate in ordered] == [
        "cheap",
        "rare",
        "costly",
        "echo",
    ]
    assert ordered[0][1:] == (10, 0.3)


def test_estimates_rule_cost_and_rejection_rate_from_sample(spark):
    docs = make_corpus(spark, [make_text(n, 10 if n % 4 else 2000) for n in range(200)])
    estimates = quality_rules.estimate_rules(docs, RULES[::-1])
    assert (estimates[0].rule, estimates[0].rejected) == (TOO_SHORT, 0.75)
    costs = {estimate.rule.name: estimate.cost for estimate in estimates}
    assert costs["repeated_words"] > costs["too_short"]
