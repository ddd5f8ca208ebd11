"""Test token counting and byte-pair encoding (BPE) against reference tokenizer libraries."""

from __future__ import annotations

import base64
import hashlib
import struct
from random import Random

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from tellerlake.llm import jobs
from tellerlake.llm.byte_pairs import SPLIT_PATTERN, BytePairCodec, split_segments
from tellerlake.llm.corpus import read_table
from tellerlake.llm.token_counts import UnigramCounter, count_tokens, piece_scores
from tellerlake.llm.vocabularies import read_vocabulary
from tests.building import make_df
from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_id, make_corpus, make_text

# Appending this protobuf field to a SentencePiece model sets its model type to unigram.
AS_UNIGRAM = b"\x12\x02\x18\x01"


def unigram_model(scores: dict[str, float], byte_fallback: bool) -> Unigram:
    byte_pieces = (
        [(f"<0x{byte:02X}>", 0.0) for byte in range(256)] if byte_fallback else []
    )
    return Unigram([("<unk>", 0.0), *byte_pieces, *scores.items()], 0, byte_fallback)


@pytest.fixture(scope="module")
def library() -> tiktoken.Encoding:
    lines = map(bytes.split, read_vocabulary(jobs.RANK_FILE).splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.dictionaries(
        st.text("ab▁é", min_size=1, max_size=3), st.integers(-3, -1), min_size=1
    ),
    st.text("ab▁é😀", max_size=20),
    st.booleans(),
)
def test_counts_match_reference_for_ties_and_unknown_characters(
    scores, text, byte_fallback
):
    expected = unigram_model(scores, byte_fallback).tokenize(text)
    assert UnigramCounter(scores, byte_fallback).count(text) == len(expected)


def test_tie_break_prefers_longest_last_piece_over_fewest_pieces():
    scores = {"a": -1, "b": -1, "cd": -2, "abc": -3, "d": -1}
    assert UnigramCounter(scores, False).count("abcd") == 3


def test_token_counts_match_sentencepiece(spark, tmp_path, data_root):
    # The model marks whitespace pieces with a sentinel score of -1e9. SentencePiece sums in
    # float32, where all later scores would be lost to rounding, so substitute a normal score.
    sentinel, replacement = (
        b"\x15" + struct.pack("<f", score) for score in (-1e9, -4e4)
    )
    proto = (
        read_vocabulary(jobs.PIECE_MODEL_FILE).replace(sentinel, replacement)
        + AS_UNIGRAM
    )
    (tmp_path / "unigram.model").write_bytes(proto)
    texts = [
        *EDGE_CASE_TEXTS,
        "<s> It's 2024, isn't it?</s>",
        *(make_text(n, 20) for n in range(200)),
    ]
    texts += collect_by_id(
        read_table(spark, f"{data_root}/sf0.01", "documents"), "text"
    )

    counts = collect_by_id(
        count_tokens(make_corpus(spark, texts), f"{tmp_path}/unigram.model"), "n_tokens"
    )
    model = SentencePieceProcessor(model_proto=proto)
    assert counts == [len(model.encode(text or "")) for text in texts]


def test_document_token_counts_match_unigram_tokenizer(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    processor = SentencePieceProcessor(
        model_proto=read_vocabulary(jobs.PIECE_MODEL_FILE)
    )
    model = unigram_model(piece_scores(processor), byte_fallback=True)
    texts = collect_by_id(read_table(spark, data_dir, "documents"), "text")
    expected = [len(model.tokenize(processor.normalize(text))) for text in texts]
    assert (
        collect_by_id(jobs.unigram_token_counts(spark, data_dir), "n_tokens")
        == expected
    )


@settings(deadline=None, database=None, max_examples=500)
@given(st.text("astl'1٣ \n\t \x1c\x85.é😀", max_size=30), st.integers(1, 5))
def test_segments_split_only_at_regex_match_boundaries(text, length):
    pretokenize = regex.compile(SPLIT_PATTERN).findall
    assert [
        piece
        for segment in split_segments(text, length)
        for piece in pretokenize(segment)
    ] == pretokenize(text)


@pytest.mark.parametrize("segment_chars", [3, 1 << 15])
def test_token_ids_match_tiktoken_and_round_trip(spark, library, segment_chars):
    random_text = "".join(Random(1).choices("ab 's\n\t.1é😀", k=3_000))
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|> they'll",
        random_text,
        make_text(1, 20_000),
        "ab" * 50_000,
    ]
    codec = BytePairCodec(spark, jobs.RANK_FILE, segment_chars)
    encoded_df = codec.encode(make_corpus(spark, texts))
    encoded_df = encoded_df.withColumn("back", codec.decode(F.col("token_ids")))
    for text, (ids, count, decoded) in zip(
        texts, collect_by_id(encoded_df, "token_ids", "n_tokens", "back")
    ):
        assert ids == library.encode_ordinary(text or "")
        assert (count, decoded) == (len(ids), (text or "").encode())


def test_encodes_whitespace_run_too_long_for_tiktoken(spark):
    text = " " * 1_100_000 + "end"
    encoded_df = BytePairCodec(spark, jobs.RANK_FILE).encode(
        make_corpus(spark, [text]), round_trip=True
    )
    assert collect_by_id(encoded_df, "decoded") == [text.encode()]


def test_decode_returns_raw_bytes_or_null_for_invalid_ids(spark, library):
    partial_char_ids = library.encode_ordinary("😀")[:1]
    id_arrays = [partial_char_ids, [], None, [None], [-1], [10**6]]
    ids_df = make_df(spark, "doc_id int, ids array<int>", enumerate(id_arrays))
    decoded_df = ids_df.withColumn(
        "raw", BytePairCodec(spark, jobs.RANK_FILE).decode(F.col("ids"))
    )
    assert collect_by_id(decoded_df, "raw") == [
        "😀".encode()[:3],
        b"",
        None,
        None,
        None,
        None,
    ]


def test_round_trip_job_hashes_token_ids_and_decoded_bytes(spark, library, data_root):
    def compute_digests(text: str) -> tuple:
        ids = " ".join(map(str, library.encode_ordinary(text)))
        return tuple(
            hashlib.sha256(value.encode()).hexdigest() for value in (ids, text)
        )

    data_dir = f"{data_root}/sf0.001"
    result = collect_by_id(
        jobs.byte_pair_round_trip(spark, data_dir), "ids_sha256", "decoded_sha256"
    )
    assert result == list(
        map(
            compute_digests,
            collect_by_id(read_table(spark, data_dir, "documents"), "text"),
        )
    )
