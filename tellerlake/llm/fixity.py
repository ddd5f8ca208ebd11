"""Audit two replicas of a web archive using Merkle trees.

The leaves of a replica's tree are its records. The levels above are progressively wider offset
ranges, files, file groups and the root. A node is identified by its ``path`` from the root, which
depends only on file names and offsets, so two trees align even where the replicas differ. A tree
is much smaller than its replica, and can be built where the replica is stored and saved for reuse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.sources.scratch import discard_materialized, materialize, scratch_folder

FILE_GROUPS = 1024
# Ranges span 16 MiB, 1 MiB or 64 KiB. Records are assigned to ranges by their start offset.
RANGE_BITS = (24, 20, 16)
LEAF_DEPTH = len(RANGE_BITS) + 3


def _sha256(*parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", *parts), 256)


def _parent_path(depth: int) -> Column:
    return F.slice("path", 1, depth - 1)


class MerkleTree:
    """The Merkle tree of a replica, stored as one Parquet table per level."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    @classmethod
    def build(cls, records: DataFrame, folder: str | None = None) -> MerkleTree:
        """Build a tree from ``warc.scan_archives`` output in a new ``folder`` or scratch space."""
        spark = records.sparkSession
        tree = cls(spark, folder or scratch_folder(spark, "merkle"))
        offsets = [
            F.lpad(F.hex(F.shiftright("offset", n)), 12, "0") for n in (*RANGE_BITS, 0)
        ]
        path = F.array(
            F.pmod(F.crc32("file"), F.lit(FILE_GROUPS)).cast("string"), "file", *offsets
        )
        leaf_hash = _sha256(F.lit("record"), F.col("length"), F.hex("digest"))
        leaves = records.select(
            path.alias("path"),
            leaf_hash.alias("hash"),
            "file",
            "offset",
            "length",
            "intact",
            "url",
        )
        leaves.distinct().write.parquet(tree._table(LEAF_DEPTH))
        for depth in range(LEAF_DEPTH, 0, -1):
            child = F.concat_ws("=", F.element_at("path", -1), "hash")
            node_hash = _sha256(F.lit("node"), F.sort_array(F.collect_list(child)))
            parents = (
                tree.level(depth)
                .groupBy(_parent_path(depth))
                .agg(node_hash)
                .toDF("path", "hash")
            )
            parents.write.parquet(tree._table(depth - 1))
        return tree

    def level(self, depth: int) -> DataFrame:
        leaf_fields = (
            ", file string, offset long, length long, intact boolean, url string"
        )
        schema = "path array<string>, hash string" + (
            leaf_fields if depth == LEAF_DEPTH else ""
        )
        return self._spark.read.schema(schema).parquet(self._table(depth))

    def root(self) -> str | None:
        """Return the root hash over all file names and contents, or None if there are no files."""
        return self.level(0).agg(F.first("hash")).first()[0]

    def _table(self, depth: int) -> str:
        return f"{self._folder}/depth-{depth}"


def _find_mismatches(
    trees: list[MerkleTree], depth: int, parent_mismatches: DataFrame | None
) -> DataFrame:
    """Return children of ``parent_mismatches`` whose hashes differ, as ``first`` and ``second``."""

    def read_nodes(tree: MerkleTree, alias: str) -> DataFrame:
        nodes = tree.level(depth)
        if parent_mismatches is not None:
            parents = parent_mismatches.selectExpr("path AS parent")
            nodes = nodes.join(
                parents, _parent_path(depth) == F.col("parent"), "left_semi"
            )
        return nodes.selectExpr("path", f"struct(* EXCEPT (path)) AS {alias}")

    first, second = map(read_nodes, trees, ("first", "second"))
    return materialize(
        first.join(second, "path", "full").filter("NOT first.hash <=> second.hash")
    )


def compare_replicas(first: MerkleTree, second: MerkleTree) -> DataFrame:
    """Return one row for each ``file`` and ``offset`` where the replicas differ.

    The comparison starts at the roots and descends only into mismatched nodes. Each row has the
    ``length`` and ``url`` of the byte range, taken from an intact copy if available, and its status
    in the ``first`` and ``second`` replica: intact, damaged or missing. This identifies which bytes
    to copy from which replica. Deleted or inserted bytes shift later records, which are then
    reported as missing at their own offsets. Corruption common to both replicas is visible only in
    their scans.

    Identical replicas produce no rows. If one replica is empty, every range is reported as missing
    from it. Identical records are distinguished by offset. A file listed twice is deduplicated if
    its contents match; otherwise each version is compared. Other scan columns are ignored.
    """
    mismatches = _find_mismatches([first, second], 0, None)
    for depth in range(1, LEAF_DEPTH + 1):
        parent_mismatches = mismatches
        mismatches = _find_mismatches([first, second], depth, mismatches)
        discard_materialized(parent_mismatches)

    def build_status_expr(side: str) -> str:
        return f"if({side} IS NULL, 'missing', if({side}.intact, 'intact', 'damaged'))"

    preferred_copy = F.expr("if(first.intact OR second IS NULL, first, second)")
    return mismatches.withColumn("best", preferred_copy).selectExpr(
        *(f"best.{name}" for name in ("file", "offset", "length", "url")),
        *(f"{build_status_expr(side)} AS {side}" for side in ("first", "second")),
    )
