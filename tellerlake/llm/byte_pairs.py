"""Byte-level BPE encoding and decoding using tiktoken and a local rank file.

Both run in a single pass without a shuffle. The vocabulary is broadcast and built once per worker.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession

from tellerlake.llm.batches import chunked_udf, make_struct_array
from tellerlake.llm.corpus import valid_utf8_text, with_struct_fields
from tellerlake.llm.vocabularies import read_vocabulary

# The pre-tokenization pattern used to build the rank files. Tokens never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A match always ends where whitespace begins, and where punctuation follows a letter or digit.
# SPLIT_PATTERN only looks ahead after whitespace, so the two sides can be encoded independently.
_SAFE_BOUNDARY = re.compile(r"(?<=\S)(?=[ \t-\r])|(?<=[A-Za-z0-9])(?=[!-/:-@\[-`{-~])")

SEGMENT_CHARS = 1 << 15


def split_segments(text: str, segment_chars: int) -> Iterator[str]:
    """Split text at the first safe boundary after every ``segment_chars`` characters."""
    start = 0
    while boundary := _SAFE_BOUNDARY.search(text, start + segment_chars):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _encode_segment(
    encoding: tiktoken.Encoding, segment: str, segment_chars: int
) -> list[int]:
    if len(segment) <= 2 * segment_chars:
        return encoding.encode_ordinary(segment)
    # tiktoken's regex engine overflows its stack on very long whitespace runs, so pre-tokenize
    # long segments without a safe boundary here and use tiktoken only for the BPE merges.
    matches = regex.finditer(SPLIT_PATTERN, segment)
    return [
        token for match in matches for token in encoding._encode_single_piece(match[0])
    ]


def _encode(
    encoding: tiktoken.Encoding, texts: pa.Array, segment_chars: int
) -> pa.ListArray:
    ids = [
        np.concatenate(
            [
                np.array(_encode_segment(encoding, segment, segment_chars), np.int32)
                for segment in segments
            ]
        )
        for segments in (
            split_segments(text, segment_chars) for text in texts.to_pylist()
        )
    ]
    return pa.array(ids, pa.list_(pa.int32()))


def _decode(encoding: tiktoken.Encoding, ids: pa.ListArray) -> pa.BinaryArray:
    def decode_row(row: pa.Array | None) -> bytes | None:
        if row is None or row.null_count:
            return None
        try:
            return encoding.decode_bytes(row.to_numpy().tolist())
        except (KeyError, OverflowError):
            return None

    return pa.array([decode_row(row.values) for row in ids], pa.binary())


class BytePairCodec:
    """BPE codec backed by a rank file with one base64-encoded token and its rank per line.

    No special tokens are defined, so strings that look like them are encoded as ordinary text.
    """

    def __init__(
        self, spark: SparkSession, rank_file: str, segment_chars: int = SEGMENT_CHARS
    ):
        fields = read_vocabulary(rank_file).split()
        ranks = dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
        encoding = tiktoken.Encoding(
            rank_file, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._encoding = spark.sparkContext.broadcast(encoding)
        self._segment_chars = segment_chars

    def encode(self, docs: DataFrame, round_trip: bool = False) -> DataFrame:
        """Add ``token_ids`` and ``n_tokens``, plus the ``decoded`` bytes if ``round_trip`` is set.

        Null or empty text produces no tokens. Long text is encoded in segments, which does not
        change the resulting ids. Rows are encoded independently, regardless of id or duplicates.
        Existing columns with these names are overwritten, and empty input returns no rows.
        """
        encoding = self._encoding
        segment_chars = self._segment_chars

        def encode_chunk(texts: pa.Array) -> pa.StructArray:
            ids = _encode(encoding.value, texts, segment_chars)
            extra_fields = (
                {"decoded": _decode(encoding.value, ids)} if round_trip else {}
            )
            return make_struct_array(
                token_ids=ids,
                n_tokens=ids.value_lengths().cast(pa.int64()),
                **extra_fields,
            )

        schema = "token_ids array<int>, n_tokens long" + (
            ", decoded binary" if round_trip else ""
        )
        return with_struct_fields(
            docs, chunked_udf(encode_chunk, schema)(valid_utf8_text())
        )

    def decode(self, token_ids: Column) -> Column:
        """Decode token ids to bytes, which may end in an incomplete UTF-8 character.

        Returns null if the array is null or contains a null or unknown id.
        """
        encoding = self._encoding
        return chunked_udf(lambda ids: _decode(encoding.value, ids), "binary")(
            token_ids
        )
