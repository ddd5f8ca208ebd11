"""Count tokens for a unigram tokenizer without materializing them.

An Aho-Corasick automaton finds every occurrence of a vocabulary piece. A Viterbi pass over the
matches stores only the score and token count of the best segmentation ending at each position, so
no lattice or backtracking is needed. Counting does not require a shuffle.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Mapping
from functools import cached_property, lru_cache
from itertools import chain
from operator import itemgetter

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tellerlake.llm.batches import chunked_udf
from tellerlake.llm.corpus import valid_utf8_text
from tellerlake.llm.vocabularies import read_vocabulary

# SentencePiece's space marker, and its unknown-character penalty relative to the lowest piece score.
SPACE = "▁"
UNKNOWN_PENALTY = 10.0

WORD_CACHE_SIZE = 1 << 19

_WORD_PATTERN = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_WORD_BOUNDARY_PATTERN = re.compile(f"[^{SPACE}]{SPACE}")


class UnigramCounter:
    """Counts the tokens in the best segmentation of normalized text, given per-piece scores.

    Follows the SentencePiece and Hugging Face unigram models. A segmentation is replaced only by a
    strictly better one, so ties go to the longest final piece. With ``byte_fallback``, an
    out-of-vocabulary character counts as one token per UTF-8 byte; otherwise, consecutive unknown
    characters are fused into one token. Scores accumulate in double precision, as in Hugging Face.
    SentencePiece uses single precision and may pick a worse segmentation for very large sums.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        self._byte_fallback = byte_fallback
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._alphabet = {piece for piece in scores if len(piece) == 1}
        self._word_by_word = SPACE in scores and not any(
            map(_WORD_BOUNDARY_PATTERN.search, scores)
        )
        self._pieces = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._pieces.add_word(piece, (len(piece), score, 1, False))
        self._pieces.make_automaton()

    def count(self, text: str) -> int:
        # If no piece crosses a word boundary, words can be counted and cached independently.
        if self._word_by_word:
            return sum(map(self._remembered, _WORD_PATTERN.findall(text)))
        return self._viterbi(text)

    @cached_property
    def _remembered(self) -> Callable[[str], int]:
        return lru_cache(WORD_CACHE_SIZE)(self._viterbi)

    def _matches(self, text: str) -> Iterable[tuple[int, tuple[int, float, int, bool]]]:
        """Return ``(end_pos, (length, score, num_tokens, fuse_unknown))`` for each match.

        Matches are ordered by the position of their last character, then longest first.
        """
        known_matches = self._pieces.iter(text)
        if self._alphabet.issuperset(text):
            return known_matches
        fuse_unknown = not self._byte_fallback
        unknown_matches = (
            (
                pos,
                (
                    1,
                    self._unknown_score,
                    1 if fuse_unknown else len(character.encode()),
                    fuse_unknown,
                ),
            )
            for pos, character in enumerate(text)
            if character not in self._alphabet
        )
        return sorted(chain(known_matches, unknown_matches), key=itemgetter(0))

    def _viterbi(self, text: str) -> int:
        # Entry i covers the prefix ending at character i. The sentinel at -1 is the empty prefix.
        best_scores = [-math.inf] * len(text) + [0.0]
        counts = [0] * len(best_scores)
        in_unknown_run = [False] * len(best_scores)
        for end_pos, (length, score, num_tokens, fuse_unknown) in self._matches(text):
            prev_pos = end_pos - length
            if (total_score := best_scores[prev_pos] + score) > best_scores[end_pos]:
                best_scores[end_pos] = total_score
                counts[end_pos] = counts[prev_pos] + (
                    0 if fuse_unknown and in_unknown_run[prev_pos] else num_tokens
                )
                in_unknown_run[end_pos] = fuse_unknown
        return counts[len(text) - 1]


def piece_scores(model: SentencePieceProcessor) -> dict[str, float]:
    """Map each piece to its score, excluding reserved pieces that cannot match text."""
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    return {
        model.id_to_piece(token_id): model.get_score(token_id)
        for token_id in range(model.get_piece_size())
        if not any(check(token_id) for check in reserved_checks)
    }


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Add an ``n_tokens`` column using a SentencePiece model's normalizer, pieces and scores.

    The pieces are always treated as a unigram vocabulary. For a BPE model, the result is the length
    of the best-scoring segmentation, not the count that BPE merges would produce.

    Null or empty text has 0 tokens, and long text is not truncated. Rows are counted independently,
    regardless of ID or duplicates. An existing ``n_tokens`` column is overwritten, and empty input
    produces empty output.
    """
    model = SentencePieceProcessor(model_proto=read_vocabulary(model_file))
    byte_fallback = any(map(model.is_byte, range(model.get_piece_size())))
    counter = UnigramCounter(piece_scores(model), byte_fallback)

    def count_batch(texts: pa.Array) -> pa.Array:
        counts = [counter.count(model.normalize(text)) for text in texts.to_pylist()]
        return pa.array(counts, pa.int64())

    return docs.withColumn(
        "n_tokens", chunked_udf(count_batch, "long")(valid_utf8_text())
    )
