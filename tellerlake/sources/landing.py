"""Exactly-once ingestion of CSV files from a landing folder, with support for schema drift.

Spark's CSV source binds columns by position and needs one schema for all files, so this module
streams the files as text instead. The first pass extracts each file's header; the second parses the
lines and maps fields to columns by name. Both are ordinary splittable scans, regardless of the
number of distinct headers.

Files must be UTF-8 with LF or CRLF line endings. Fields may be double-quoted, with embedded quotes
escaped by a backslash. Multiline records are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from fnmatch import fnmatchcase
from itertools import chain, count, groupby
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tellerlake.names import TEMP_PREFIX
from tellerlake.session import batched_listing_settings, preferring
from tellerlake.sources.extract import PROVENANCE_COLUMNS
from tellerlake.sources.files import FileSystem
from tellerlake.sources.tables import (
    ALL_FILES_OPTIONS,
    LOAD_ID,
    AppendTable,
    empty_dataframe,
)
from tellerlake.streaming.runner import drain

MAX_FILES_PER_LOAD = 10_000
CSV_GLOBS = ("*.csv", "*.CSV", "*.csv.gz", "*.csv.bz2")

# Within a run, arrival order is defined by file path. Timestamps in subfolder or file names
# therefore determine which record is first for a given key.
LANDING_ORDER = ("ingestion_date", "file_path", "row_id")

BYTE_ORDER_MARK = "\ufeff"
BLANK_CHARS = f" \t\r{BYTE_ORDER_MARK}"
_FIELD_PATTERN = r'("(?:[^"\\]++|\\.)*+"|[^,]*),'

_SPLITS_SCHEMA = pa.schema(
    {
        "uri": pa.string(),
        "offset": pa.int64(),
        "file_name": pa.string(),
        "file_path": pa.string(),
        "first_record": pa.int64(),
        "first_row_id": pa.int64(),
        "places": pa.list_(pa.int32()),
    }
)
_LINE_NUMBERS_SCHEMA = pa.schema(
    {
        "uri": pa.string(),
        "offset": pa.int64(),
        "file_name": pa.string(),
        "shift": pa.int64(),
        "expected_fields": pa.int32(),
    }
)


def _split_fields(line: Column) -> Column:
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN))


def _has_content() -> Column:
    return F.ltrim(F.col("value"), F.lit(BLANK_CHARS)) != ""


def _record_text() -> Column:
    text = F.col("value")
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def header_names(line: Column) -> Column:
    """Parse a header line into an ordered array of column names."""
    stripped = F.regexp_replace(line, f"\\A{BYTE_ORDER_MARK}|\r\\z", "")
    return F.transform(
        _split_fields(stripped),
        lambda field: F.when(
            field.like('"%"'), F.regexp_replace(field, r'\A"|"\z|\\(["\\])', "$1")
        ).otherwise(field),
    )


def extend_column_mapping(
    existing_mapping: Mapping[str, str],
    headers: Iterable[str],
    expected: Collection[str],
    reserved: Collection[str] = (),
) -> dict[str, str]:
    """Extend a mapping of header names to stored column names.

    Spark column names are case-insensitive. A header that would collide with another column, or
    with an ``expected``, ``reserved`` or temporary name, gets a numeric suffix: ``Email`` becomes
    ``Email_2``.
    """
    mapping = dict(existing_mapping)
    used = {
        name.lower()
        for name in (
            *mapping.values(),
            *expected,
            *reserved,
            *PROVENANCE_COLUMNS,
            LOAD_ID,
        )
    }
    for header in headers:
        if header and header not in mapping:
            unsuffixed = [] if header.lower().startswith(TEMP_PREFIX) else [header]
            candidates = chain(
                unsuffixed, (f"{header}_{suffix}" for suffix in count(2))
            )
            unique_name = next(name for name in candidates if name.lower() not in used)
            mapping[header] = header if header in expected else unique_name
            used.add(mapping[header].lower())
    return mapping


def ingested_headers(table: AppendTable) -> DataFrame:
    """Return the name, path and ``header`` of every file ingested into a table."""
    reader = table.spark.read.schema(
        "file_name string, file_path string, header array<string>"
    )
    return reader.json(f"{table.path}/headers")


def describe_splits(lines_df: DataFrame) -> list[Row]:
    """Return each split's first line ID, line count and header (if any), sorted by file and offset.

    This collects one small row per split. The driver already holds a list of splits to plan the scan.
    """
    is_header_candidate = (F.col("offset") == 0) & _has_content()
    # Including collect_set makes Spark use hash aggregation instead of sorting all lines.
    splits_df = lines_df.groupBy("uri", F.col("offset").alias("split")).agg(
        F.collect_set("offset")[0].alias("offset"),
        F.min("line").alias("first_line"),
        F.count("*").alias("lines"),
        F.min_by("value", F.when(is_header_candidate, F.col("line"))).alias("header"),
    )
    summary_df = splits_df.withColumn("header", header_names(F.col("header"))).drop(
        "split"
    )
    return sorted(summary_df.collect(), key=lambda row: (row.uri, row.offset))


@dataclass
class LandingFolder:
    """A feed's landing folder and the raw text table it is ingested into.

    ``expected`` lists the columns that downstream steps read, and ``reserved`` the columns they add;
    neither declares a schema. Only files whose names match one of the ``patterns`` are read. With
    ``escaped_names``, the patterns are ignored and file names are percent-decoded before being stored.
    """

    folder: str
    table: AppendTable
    expected: Collection[str] = ()
    reserved: Collection[str] = ()
    escaped_names: bool = False
    patterns: Sequence[str] = CSV_GLOBS

    def ingest(self, ingestion_time: datetime) -> None:
        """Append the records from all unprocessed files, including those in subfolders."""
        stream_df = self._lines()
        drain(
            stream_df,
            f"{self.table.path}/progress",
            lambda df, load: self._load(df, load, ingestion_time),
        )
        if not self.table.exists():
            self._load(
                empty_dataframe(self.table.spark, stream_df.schema),
                "empty",
                ingestion_time,
            )

    def passed_over(self) -> list[str]:
        """List files that are skipped because they match no pattern or Spark treats them as hidden."""
        if self.escaped_names:
            return []

        def is_included(path: str) -> bool:
            *_, name = segments = path.split("/")
            is_hidden = any(
                s.startswith(".") or s.startswith("_") and "=" not in s
                for s in segments
            )
            return not is_hidden and any(
                fnmatchcase(name, pattern) for pattern in self.patterns
            )

        paths = FileSystem(self.table.spark, self.folder).below(self.folder, deep=True)
        return [f"{self.folder}/{path}" for path in paths if not is_included(path)]

    def set_aside_malformed(self, malformed_table: AppendTable) -> None:
        """Append new records whose field count differs from their header's to ``malformed_table``.

        ``ingest`` still loads these records, padded or truncated to fit the header.
        """

        def append_malformed(batch_df: DataFrame, load: str) -> None:
            lines_df = batch_df.withColumn("line", F.monotonically_increasing_id())
            layouts = []
            for uri, splits in groupby(
                describe_splits(lines_df), lambda split: split.uri
            ):
                preceding_lines, header = 0, None
                for split in splits:
                    header = header or split.header or ()
                    line_offset = preceding_lines + 1 - split.first_line
                    values = (
                        uri,
                        split.offset,
                        self._place(uri)["file_name"],
                        line_offset,
                        len(header),
                    )
                    layouts.append(dict(zip(_LINE_NUMBERS_SCHEMA.names, values)))
                    preceding_lines += split.lines
            layouts_df = batch_df.sparkSession.createDataFrame(
                pa.Table.from_pylist(layouts, _LINE_NUMBERS_SCHEMA)
            )
            records_df = lines_df.join(layouts_df, ["uri", "offset"]).filter(
                _has_content()
            )
            field_counts_df = records_df.select(
                "file_name",
                F.expr("line + shift AS line_number"),
                "expected_fields",
                F.size(_split_fields(_record_text())).alias("found_fields"),
                _record_text().alias("raw_line"),
            )
            malformed_table.append(
                field_counts_df.filter("found_fields != expected_fields"), load
            )

        stream_df = self._lines()
        drain(stream_df, f"{malformed_table.path}/progress", append_malformed)
        if not malformed_table.exists():
            append_malformed(
                empty_dataframe(malformed_table.spark, stream_df.schema), "empty"
            )

    def _lines(self) -> DataFrame:
        spark = self.table.spark
        FileSystem(spark, self.folder).make_folder(self.folder)
        glob_filter = "*" if self.escaped_names else f"{{{','.join(self.patterns)}}}"
        reader = spark.readStream.options(
            **ALL_FILES_OPTIONS, maxFilesPerTrigger=MAX_FILES_PER_LOAD
        )
        with preferring(spark, batched_listing_settings(spark)):
            lines_df = reader.text(
                self.folder, lineSep="\n", pathGlobFilter=glob_filter
            )
        return lines_df.selectExpr(
            "value",
            "_metadata.file_path AS uri",
            "_metadata.file_block_start AS offset",
            "_metadata.file_modification_time AS update_date",
        )

    def _place(self, uri: str) -> dict[str, str]:
        folder, _, name = unquote(uri).rpartition("/")
        name = unquote(name) if self.escaped_names else name
        return {"file_name": name, "file_path": f"{folder}/{name}"}

    def _note_headers(self, splits: Sequence[Row], load: str) -> None:
        fs = self.table.notes.files
        path = f"{self.table.path}/headers/{load}.json"
        header_splits = (split for split in splits if split.header)
        headers = [
            self._place(split.uri) | {"header": split.header} for split in header_splits
        ]
        if not fs.exists(path):
            fs.write_text(path, "\n".join(map(json.dumps, headers)))

    def _load(self, batch_df: DataFrame, load: str, ingestion_time: datetime) -> None:
        # A load's splits are fixed, so line IDs are stable across both passes and task retries.
        lines_df = batch_df.filter(_has_content()).withColumn(
            "line", F.monotonically_increasing_id()
        )
        splits = describe_splits(lines_df)
        self._note_headers(splits, load)

        metadata = self.table.notes
        headers = (name for split in splits for name in split.header or ())
        columns = extend_column_mapping(
            metadata.get("columns", {}), headers, self.expected, self.reserved
        )
        is_retry = metadata.get("load") == load
        first_row_id = metadata.get("first_row_id" if is_retry else "next_row_id", 0)
        next_row_id = first_row_id + sum(
            split.lines - (split.offset == 0) for split in splits
        )
        metadata.set(
            columns=columns,
            load=load,
            first_row_id=first_row_id,
            next_row_id=next_row_id,
        )

        max_fields = max((len(split.header or ()) for split in splits), default=1)
        layouts_df = batch_df.sparkSession.createDataFrame(
            self._layouts(splits, columns, first_row_id)
        )
        fields = F.from_csv(
            _record_text(), ", ".join(f"c{i} string" for i in range(max_fields))
        )
        records_df = (
            lines_df.join(layouts_df, ["uri", "offset"])
            .filter("line >= first_record")
            .withColumn("fields", fields)
            .withColumn("fields", F.expr("array(fields.*)"))
            .select(
                F.expr("first_row_id + (line - first_record) AS row_id"),
                *[
                    F.expr(f"get(fields, places[{index}])").alias(name)
                    for index, name in enumerate(columns.values())
                ],
                "file_name",
                "file_path",
                F.lit(ingestion_time).alias("ingestion_date"),
                "update_date",
            )
        )
        self.table.append(records_df, load)

    def _layouts(
        self, splits: Sequence[Row], headers: Collection[str], row_id: int
    ) -> pa.Table:
        """Build a lookup table of column positions and starting row IDs for each split."""
        header_by_uri = {
            split.uri: split.header for split in splits if split.offset == 0
        }
        layouts = []
        for split in splits:
            header, header_lines = header_by_uri[split.uri], int(split.offset == 0)
            layouts.append(
                {
                    "uri": split.uri,
                    "offset": split.offset,
                    **self._place(split.uri),
                    "first_record": split.first_line + header_lines,
                    "first_row_id": row_id,
                    "places": [
                        header.index(name) if name in header else None
                        for name in headers
                    ],
                }
            )
            row_id += split.lines - header_lines
        return pa.Table.from_pylist(layouts, _SPLITS_SCHEMA)
