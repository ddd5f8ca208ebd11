"""Toxicity scoring with a support vector machine (SVM) and a subsequence string kernel.

The kernel between two sentences is the word kernel from ``string_kernel`` summed over all pairs of
their distinct words. The Nyström method approximates it with a few hundred landmark-word features,
on which a linear SVM is fitted. A text gets its maximum sentence score; scoring needs no shuffle.

Labels may apply to a single sentence or a longer text, as in multiple-instance learning: every
sentence of a clean text is clean, and a toxic text has at least one toxic sentence. Training
alternates between refitting and selecting one sentence per text in Spark: the hardest negative, or
the first confident positive. Positives are also augmented by inserting a character into each word.
"""

from __future__ import annotations

import math
import zlib
from dataclasses import dataclass, replace
from itertools import pairwise
from string import ascii_lowercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tellerlake.llm.batches import chunked_udf, split_words, make_struct_array
from tellerlake.llm.corpus import valid_utf8_text, with_struct_fields
from tellerlake.llm.string_kernel import Landmarks
from tellerlake.sources.scratch import staged

EXAMPLES_PER_CLASS = 4_000
NUM_LANDMARKS = 256
TRAINING_ROUNDS = 3
SVM_PENALTY = 30.0
MAX_FALSE_POSITIVE_RATE = 0.01
# Margin of a sentence with no similarity to any landmark.
CLEAN_MARGIN = -1.0
# Margin at or above which a toxic sentence has zero hinge loss.
CONFIDENT_MARGIN = 1.0
# Minimum log-likelihood ratio for a landmark word; one word in 10,000 reaches it by chance.
MIN_EVIDENCE = 7.0
SENTENCE_WORDS = 40
# Each distinct word in a chunk is scored once, so large chunks save work.
SCORING_BYTES = 16 << 20

# Matches the space between two standalone letters.
_LETTER_SPACING_PATTERN = r" (?=\p{L}(?![\p{L}\p{N}]))(?<=(?<!\S)\p{L} )"


def _collapse_spaced_letters() -> Column:
    return F.regexp_replace(valid_utf8_text(), _LETTER_SPACING_PATTERN, "")


def _obfuscate_sentence(sentence: list[str]) -> list[str]:
    """Insert a character into each multi-character word, seeded by the sentence's content.

    If any toxic word were left intact, the model would not need to learn the obfuscated ones.
    """
    alphabet = ascii_lowercase + digits
    seed = zlib.crc32(" ".join(sentence).encode())

    def insert_char(word: str) -> str:
        pos_hash, char_index = divmod(zlib.crc32(word.encode(), seed), len(alphabet))
        pos = 1 + pos_hash % (len(word) - 1)
        return word[:pos] + alphabet[char_index] + word[pos:]

    return [insert_char(word) if len(word) > 1 else word for word in sentence]


class _Sentences:
    """Texts split into sentences at ``.!?`` or line breaks, lowercased and stripped of punctuation.

    An empty sentinel word is appended so that every text has at least one sentence. Words are
    deduplicated within a sentence so that repeating a benign word cannot produce a toxic score.
    """

    def __init__(self, texts: pa.Array):
        terminated_texts = pc.binary_join_element_wise(
            pc.replace_substring(texts, "\n", ". "), ".", " "
        )
        tokens, text_bounds = split_words(terminated_texts)
        raw_vocabulary = tokens.dictionary
        token_ids = tokens.indices.to_numpy()
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(raw_vocabulary), r"[^\pL\pN]+", ""
        )
        normalized = normalized.dictionary_encode()
        self.vocabulary = normalized.dictionary
        word_ids = normalized.indices.to_numpy()[token_ids]
        is_sentence_end = pc.match_substring_regex(raw_vocabulary, "[.!?]$").to_numpy(
            zero_copy_only=False
        )
        is_sentence_start = np.r_[True, is_sentence_end[token_ids]]
        bounds = np.flatnonzero(is_sentence_start)
        for i in np.flatnonzero(np.diff(bounds) > SENTENCE_WORDS):
            is_sentence_start[bounds[i] : bounds[i + 1] : SENTENCE_WORDS] = True
        dedup_keys = np.cumsum(is_sentence_start[:-1]) * len(self.vocabulary) + word_ids
        unique_indices = np.sort(np.unique(dedup_keys, return_index=True)[1])
        self.words = word_ids[unique_indices]
        self.text_bounds = np.searchsorted(unique_indices, text_bounds)
        self._bounds = np.searchsorted(
            unique_indices, np.flatnonzero(is_sentence_start)
        )
        self._firsts = np.searchsorted(self._bounds, self.text_bounds)

    def highest(self, word_scores: np.ndarray) -> np.ndarray:
        """Return the maximum sentence score for each text."""
        return np.maximum.reduceat(self._sums(word_scores), self._firsts[:-1])

    def picked(
        self, word_scores: np.ndarray, thresholds: np.ndarray
    ) -> list[np.ndarray]:
        """Return the word IDs of one sentence per text.

        Selects the first sentence to reach the text's threshold, falling back to the top-scoring one.
        """
        capped_scores = np.minimum(
            self._sums(word_scores), np.repeat(thresholds, np.diff(self._firsts))
        )
        selected = (
            start + capped_scores[start:end].argmax()
            for start, end in pairwise(self._firsts)
        )
        return [self.words[self._bounds[i] : self._bounds[i + 1]] for i in selected]

    def _sums(self, word_scores: np.ndarray) -> np.ndarray:
        return np.add.reduceat(word_scores[self.words], self._bounds[:-1])


@dataclass(frozen=True)
class ToxicityModel:
    """Kernel SVM whose sentence margin is a weighted sum of word-landmark kernels plus a bias."""

    landmarks: Landmarks
    weights: np.ndarray
    bias: float

    def _word_scores(self, words: pa.Array) -> np.ndarray:
        return np.concatenate(
            [block @ self.weights for block in self.landmarks.kernel(words)]
        )

    def margins(self, texts: pa.Array) -> pa.Array:
        sentences = _Sentences(texts)
        return pa.array(
            sentences.highest(self._word_scores(sentences.vocabulary)) + self.bias
        )

    def scored(self, texts: pa.Array) -> pa.StructArray:
        scores = np.round((1 + np.tanh(self.margins(texts))) / 2, 9)
        return make_struct_array(
            score=pa.array(scores), predicted=pa.array(np.int32(scores >= 0.5))
        )

    def lessons(self, texts: pa.Array, labels: pa.Array) -> pa.ListArray:
        """Select each text's training sentences and return their landmark kernel vectors."""
        sentences = _Sentences(texts)
        labels = labels.to_numpy(zero_copy_only=False)
        scores = self._word_scores(sentences.vocabulary)
        vocabulary = sentences.vocabulary
        # Require a confident margin, or a word that barely passes by chance would reinforce itself.
        selected = []
        thresholds = np.where(labels, CONFIDENT_MARGIN - self.bias, np.inf)
        for word_ids, is_toxic in zip(sentences.picked(scores, thresholds), labels):
            selected.append(words := vocabulary.take(word_ids).to_pylist())
            if is_toxic:
                selected.append(_obfuscate_sentence(words))
        kernel = self.landmarks.matrix(
            [word for sentence in selected for word in sentence]
        )
        sentence_kernels = np.add.reduceat(
            kernel, np.cumsum([0, *map(len, selected[:-1])])
        )
        offsets = np.cumsum([0, *(1 + labels)], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, pa.array(list(sentence_kernels)))


def _nystrom_map(landmarks: Landmarks) -> np.ndarray:
    """Return the projection from kernel vectors to features whose dot products approximate the kernel."""
    eigvals, eigvecs = np.linalg.eigh(
        landmarks.matrix(landmarks.words).astype(np.float64)
    )
    return eigvecs[:, eigvals > 1e-4] / np.sqrt(eigvals[eigvals > 1e-4])


def fit_svm(features: np.ndarray, signs: np.ndarray, penalty: float) -> np.ndarray:
    """Fit an L2-regularized linear SVM with squared hinge loss and return its weights.

    The bias is fixed: fitting it on hard examples alone could classify an empty sentence as toxic.
    """
    signed_features = features * signs[:, None]
    target_margins = 1 - signs * CLEAN_MARGIN
    ridge = np.eye(signed_features.shape[1]) / (2 * penalty)

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ ridge @ weights
            + np.square(np.maximum(target_margins - signed_features @ weights, 0)).sum()
        )

    weights, improvement = np.zeros(signed_features.shape[1]), np.inf
    while improvement > 1e-6:
        # The Newton step is the exact solution for the active set (rows currently inside the margin).
        is_active = signed_features @ weights <= target_margins
        active_rows = signed_features[is_active]
        newton_weights = np.linalg.solve(
            ridge + active_rows.T @ active_rows,
            active_rows.T @ target_margins[is_active],
        )
        best_weights = min(
            (weights + (newton_weights - weights) / 2**n for n in range(8)),
            key=objective,
        )
        weights, improvement = best_weights, objective(weights) - objective(
            best_weights
        )
    return weights


def find_best_threshold(
    clean_margins: np.ndarray, toxic_margins: np.ndarray, false_alarms: float
) -> float:
    """Return the lowest non-negative margin threshold that minimizes the balanced error rate.

    ``false_alarms`` caps the false positive rate. The SVM's own decision boundary is fitted on single
    sentences, and the maximum over a long text's many sentences is more likely to exceed it.
    """
    clean_margins, toxic_margins, step = (
        np.sort(clean_margins),
        np.sort(toxic_margins),
        1e-3,
    )
    min_threshold = max(
        np.quantile(clean_margins, 1 - false_alarms, method="lower") + step, 0
    )
    thresholds = np.maximum(clean_margins + step, min_threshold)
    fnr, tnr = (
        np.searchsorted(margins, thresholds) / len(margins)
        for margins in (toxic_margins, clean_margins)
    )
    return float(thresholds[np.argmin(fnr - tnr)])


def _distinct_words(texts: pa.Array) -> pa.ListArray:
    sentences = _Sentences(texts)
    ids_per_text = [
        np.unique(sentences.words[slice(*bounds)])
        for bounds in pairwise(sentences.text_bounds)
    ]
    offsets = np.cumsum([0, *map(len, ids_per_text)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, sentences.vocabulary.take(np.concatenate(ids_per_text))
    )


def _select_indicative_words(counts: DataFrame, max_words: int) -> dict[str, float]:
    """Return the words most significantly associated with toxic texts, with initial weights."""
    # Use a word-level base rate; a text-level one would bias all words to the class with longer texts.
    toxic_rate, vocab_size = counts.selectExpr(
        "try_divide(sum(bad), sum(bad + good))", "count(*)"
    ).first()
    if toxic_rate in (None, 0, 1):
        return {}

    def log_likelihood_term(count_col: str, expected_rate: float) -> Column:
        return F.expr(
            f"if({count_col} = 0, 0, {count_col} * ln({count_col} / (bad + good) / {expected_rate}d))"
        )

    ranked = (
        counts.filter(F.col("bad") > toxic_rate * (F.col("bad") + F.col("good")))
        .withColumn(
            "evidence",
            log_likelihood_term("bad", toxic_rate)
            + log_likelihood_term("good", 1 - toxic_rate),
        )
        .orderBy(F.desc("evidence"), "word")
        .take(max_words)
    )

    def compute_weight(row: Row) -> float:
        log_odds = math.log(
            (row.bad / toxic_rate + 1) / (row.good / (1 - toxic_rate) + 1)
        )
        # Shrink weak evidence: by chance alone, one word reaches a ratio of about log(vocab_size).
        return log_odds * min(row.evidence / math.log(1 + vocab_size), 1) ** 2

    # Relax the cutoff for small training sets, where few words are significant.
    cutoff = min(MIN_EVIDENCE, max((row.evidence for row in ranked), default=0) / 8)
    return {row.word: compute_weight(row) for row in ranked if row.evidence >= cutoff}


def _build_initial_model(
    examples: DataFrame, num_landmarks: int
) -> ToxicityModel | None:
    """Build a model from toxic words weighted by log odds and similar clean words at zero weight."""
    word_col = F.explode(chunked_udf(_distinct_words, "array<string>")("text")).alias(
        "word"
    )
    word_counts = (
        examples.select("toxic", word_col)
        .filter("length(word) BETWEEN 1 AND 64")
        .groupBy("word")
        .agg(
            F.count_if("toxic").alias("bad"), F.count_if(~F.col("toxic")).alias("good")
        )
    )
    with staged(examples.sparkSession, word_counts) as staged_counts:
        word_weights = _select_indicative_words(
            staged_counts, num_landmarks - num_landmarks // 4
        )
        if not word_weights:
            return None
        weights = np.array(list(word_weights.values()))
        seed_model = ToxicityModel(Landmarks(list(word_weights)), weights, 0.0)
        candidates = staged_counts.filter(
            (F.col("good") > 1) & ~F.col("word").isin(list(word_weights))
        )
        confusion = chunked_udf(seed_model.margins, "double")("word") * F.ln("good")
        ranked = candidates.withColumn("confusion", confusion).orderBy(
            F.desc("confusion"), "word"
        )
        clean_words = [row.word for row in ranked.take(num_landmarks // 4)]
    padded_weights = np.r_[weights, np.zeros(len(clean_words))]
    return ToxicityModel(
        Landmarks([*word_weights, *clean_words]), padded_weights, -weights.max() / 2
    )


def _sample_examples(docs: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    shuffled_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
    )
    toxic_sample, clean_sample = (
        shuffled_labels.filter(condition).limit(per_class)
        for condition in ("toxic", "NOT toxic")
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(toxic_sample.union(clean_sample)), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max(_collapse_spaced_letters()).alias("text"))
    )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_class: int = EXAMPLES_PER_CLASS,
    num_landmarks: int = NUM_LANDMARKS,
    rounds: int = TRAINING_ROUNDS,
    penalty: float = SVM_PENALTY,
    false_alarms: float = MAX_FALSE_POSITIVE_RATE,
) -> ToxicityModel:
    """Fit a model to the texts whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Up to ``examples_per_class`` texts per class are sampled by ID hash. Each round collects up to
    two vectors of length ``num_landmarks`` per text to the driver. Finally, the bias is calibrated
    on the full example texts with ``find_best_threshold``.

    Null labels and IDs are dropped. Rows are deduplicated by ID, keeping the lexicographically
    greatest text, and an ID is toxic if any of its labels is. If a class is missing or no word is
    discriminative, the model returns a constant score: toxic if most examples are, otherwise clean.
    """
    with staged(
        docs.sparkSession, _sample_examples(docs, labels, examples_per_class)
    ) as examples:
        model = _build_initial_model(examples, num_landmarks)
        if model is None:
            mostly_toxic = examples.selectExpr(
                "2 * count_if(toxic) > count(*)"
            ).first()[0]
            return ToxicityModel(
                Landmarks([""]), np.zeros(1), 1.0 if mostly_toxic else -1.0
            )

        nystrom = _nystrom_map(model.landmarks)
        clean_features = []
        for _ in range(rounds):
            kernels_col = chunked_udf(model.lessons, "array<array<float>>")(
                "text", "toxic"
            )
            selected = examples.select(
                "doc_id", "toxic", F.explode(kernels_col).alias("kernels")
            )
            selected = selected.toArrow().sort_by("doc_id")
            features = np.stack(selected["kernels"].to_numpy()) @ nystrom
            is_toxic = selected["toxic"].to_numpy()
            # Clean sentence labels are certain, so accumulate negatives across rounds.
            clean_features.append(features[~is_toxic])
            train_features = np.vstack([features[is_toxic], *clean_features])
            signs = np.where(np.arange(len(train_features)) < is_toxic.sum(), 1, -1)
            weights = nystrom @ fit_svm(train_features, signs, penalty)
            model = replace(model, weights=weights, bias=CLEAN_MARGIN)

        scored_examples = examples.select(
            chunked_udf(model.margins, "double")("text"), "toxic"
        ).toArrow()
        margins, is_toxic = (column.to_numpy() for column in scored_examples.columns)
        threshold = find_best_threshold(
            margins[~is_toxic], margins[is_toxic], false_alarms
        )
        return replace(model, bias=model.bias - threshold)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1, with 0.5 at the decision boundary) and ``predicted`` (0 or 1) columns.

    Only the text column is read. Null or empty text is scored as an empty sentence, and long text is
    not truncated. Rows are scored independently, regardless of ID or duplicates. Existing columns
    with these names are overwritten, and empty input produces empty output.
    """
    score_udf = chunked_udf(model.scored, "score double, predicted int", SCORING_BYTES)
    return with_struct_fields(docs, score_udf(_collapse_spaced_letters()))
