"""Test the string kernel against its definition and the classifier on held-out texts.

The insults and the sentences containing them are synthetic test data.
"""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tellerlake.llm import jobs
from tellerlake.llm.corpus import read_table
from tellerlake.llm.string_kernel import GAP_DECAY, MAX_GAPS, Landmarks
from tellerlake.llm.toxicity import (
    ToxicityModel,
    find_best_threshold,
    fit_svm,
    score_toxicity,
    train_toxicity,
)
from tests.building import make_df
from tests.llm.texts import collect_by_id, make_corpus, make_text

INSULTS = ["nitwit", "blockhead", "numbskull", "dunce"]
BENIGN_WORDS = "you are the such a what with night block head number skill dance once white my".split()


def kernel(left: str, right: str) -> float:
    def trigram_weights(word: str) -> Counter:
        weights = Counter()
        for (first, a), (_, b), (last, c) in combinations(enumerate(f" {word} "), 3):
            if (gaps := last - first - 2) <= MAX_GAPS:
                weights[a, b, c] += GAP_DECAY**gaps
        return weights

    def dot(x: str, y: str) -> float:
        return sum(
            weight * trigram_weights(y)[trigram]
            for trigram, weight in trigram_weights(x).items()
        )

    return (
        dot(left, right) / (math.sqrt(dot(left, left) * dot(right, right)) or 1)
    ) ** 4


def test_kernel_matches_weighted_count_of_shared_subsequences():
    landmarks = ["banana", "nitwit", "жук", "a"]
    words = ["bandana", "", "nit2wit", "жуки", "a"]
    expected = [
        [kernel(word, landmark) for landmark in landmarks] for word in words * 500
    ]
    assert np.allclose(Landmarks(landmarks).matrix(words * 500), expected, atol=1e-6)


def test_svm_maximizes_margin():
    features = np.array([[0.0, 0], [0, 5], [-3, 1], [2, 0], [2, 5], [9, 9]])
    weights = fit_svm(features, np.array([-1, -1, -1, 1, 1, 1]), 1e4)
    assert np.allclose(weights, [1, 0], atol=0.01)


@pytest.mark.parametrize(
    ("clean", "toxic", "expected"),
    [
        ([-1.0] * 200, [2.0, 3.0], 0),
        ([-1.0] * 199 + [0.5], [2.0, 3.0], 0.5),
        ([-1.0] * 199 + [2.5], [2.0, 3.0], 0),
        ([-1.0] * 190 + [2.5] * 10, [2.0, 3.0], 2.5),
    ],
)
def test_threshold_increases_only_to_reduce_errors_or_cap_false_positives(
    clean, toxic, expected
):
    threshold = find_best_threshold(np.array(clean), np.array(toxic), false_alarms=0.01)
    assert threshold == pytest.approx(expected, abs=0.01)


def test_detects_obfuscated_insults_after_training_on_plain_sentences(spark):
    rng = Random(1)

    def make_sentence(word: str = "") -> str:
        context_words = rng.choices(BENIGN_WORDS, k=7)
        return " ".join([*context_words[:4], "you", word, "said", *context_words[4:]])

    train_texts = [make_sentence(insult) for insult in INSULTS * 30] + [
        make_sentence() for _ in range(300)
    ]
    labels_df = make_df(
        spark, "doc_id long, toxic int", [(n, int(n < 120)) for n in range(420)]
    )
    model = train_toxicity(make_corpus(spark, train_texts), labels_df)

    obfuscated = [
        "NITWIT!",
        "nitxwit",
        "b.l.o.c.k.h.e.a.d",
        "bloockhead",
        "numb5skull",
        "d u n c e",
    ]
    toxic = [make_sentence(word) for word in obfuscated]
    long_text = " ".join(make_sentence() for _ in range(3_000))
    toxic.append(f"{long_text} {make_sentence('dunce')}")
    clean = [*(make_sentence() for _ in range(50)), long_text, "", None]
    scored_df = score_toxicity(make_corpus(spark, toxic + clean), model)
    assert collect_by_id(scored_df, "predicted") == [1] * len(toxic) + [0] * len(clean)


def test_repeating_benign_word_does_not_increase_score(spark):
    model = ToxicityModel(Landmarks(["nitwit"]), np.array([3.0]), -1.0)
    assert 1 / 30 < 3 * kernel("outwit", "nitwit") < 1
    texts = ["outwit", "Outwit, outwit " * 15, "outwit " * 30 + "nitwit"]
    single, repeated, toxic = collect_by_id(
        score_toxicity(make_corpus(spark, texts), model), "score"
    )
    assert single == repeated < 0.5 < toxic


def test_long_toxic_training_examples_do_not_inflate_false_positives(spark):
    def make_document(seed: int, num_words: int) -> str:
        return ". ".join(make_text((seed, n), 10) for n in range(num_words // 10))

    train_texts = [
        f"{make_document(n, 900)} nitwit" if n < 150 else make_document(n, 100)
        for n in range(450)
    ]
    labels_df = make_df(
        spark, "doc_id long, toxic int", [(n, int(n < 150)) for n in range(450)]
    )
    model = train_toxicity(make_corpus(spark, train_texts), labels_df)
    test_texts = [
        f"nitwit {make_document(999, 100)}",
        "",
        *(make_document(n, 100) for n in range(500, 700)),
    ]
    toxic, empty, *clean = collect_by_id(
        score_toxicity(make_corpus(spark, test_texts), model), "predicted"
    )
    assert (toxic, empty) == (1, 0) and sum(clean) <= 6


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        ([], 0),
        ([(0, None), (None, 1)], 0),
        ([(0, 1), (0, 0), (2, 1)], 1),
        ([(0, 1), (1, 0)], 0),
    ],
)
def test_degenerate_training_data_gives_constant_predictions(spark, labels, expected):
    docs_df = make_corpus(spark, ["the same", "the same", None])
    model = train_toxicity(docs_df, make_df(spark, "doc_id long, toxic int", labels))
    assert collect_by_id(score_toxicity(docs_df, model), "predicted") == [expected] * 3


def test_held_out_recall_and_false_positive_rate(
    spark, data_root, record_testsuite_property
):
    data_dir = f"{data_root}/sf0.1"
    scores = jobs.toxicity_scores(spark, data_dir).toPandas()
    assert len(scores) == 10_000 and scores.score.between(0, 1).all()
    assert (scores.predicted == (scores.score >= 0.5)).all()
    held_out = scores[scores.held_out].merge(
        read_table(spark, data_dir, "labels").toPandas()
    )
    positive_rates = held_out.groupby("toxic").predicted.mean()
    record_testsuite_property("share_called_toxic_by_label", positive_rates.to_dict())
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.025, positive_rates
