"""Near-duplicate clustering with Order MinHash and banded alignment; see ``order_minhash``.

Texts that share a sketch go to the same bucket. The clusters equal those from aligning every pair
in every bucket, but are computed without generating all pairs or capping bucket sizes:

1. Texts with the same words are deduplicated into a single node.
2. Each bucket member is aligned with the bucket's pivot (its most central member) and assigned to
   the *family*, or initial cluster, of the most central pivot it matches. This takes linear work
   regardless of family size.
3. In buckets with several families, members outside the largest family are compared with the rest
   in tiles of bounded size. An exact bound on short bitmaps filters out most members, so texts are
   fetched and aligned only for the remaining candidates.
4. The final clusters are the connected components of all the resulting edges.

The tile count grows with the product of a bucket's sizes inside and outside its largest family.
Buckets that would need many tiles, typically due to shared boilerplate, are first pruned of members
that share too few k-mers with any other family.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerlake.llm.batches import chunked_udf
from tellerlake.llm.corpus import (
    row_key,
    unused_column_name,
    valid_utf8_text,
    with_struct_fields,
    join_findings,
)
from tellerlake.llm.order_minhash import OrderMinHash
from tellerlake.operators.graph import connected_components
from tellerlake.operators.joins import find_hot_keys, lookup, salted_join
from tellerlake.sources.scratch import (
    discard_materialized,
    materialize,
    materialize_and_discard,
)

# Approximate k-mers per block, including a fixed overhead per member. A tile has two blocks.
BLOCK_KMERS = 500_000
MEMBER_KMERS = 500
# At or above this tile count, counting a bucket's k-mers is cheaper than the tiles it may prune.
MANY_TILES = 100


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` of each shared ``bucket``, with the bucket's most central node as
    ``pivot`` and that pivot's ``centrality``. The result is materialized.
    """
    entries = nodes.select("node", F.explode("buckets").alias("bucket"))
    bucket_sizes = materialize(entries.groupBy("bucket").count().filter("count > 1"))
    # An original document shares more sketches than any of its edited copies.
    scored_nodes = materialize(
        lookup(entries, bucket_sizes, ["bucket"], "inner", spread_by="node")
        .groupBy("node")
        .agg(
            F.sum("count").alias("centrality"), F.collect_set("bucket").alias("buckets")
        )
    )
    scored_entries = scored_nodes.select(
        "node", "centrality", F.explode("buckets").alias("bucket")
    )
    most_central = F.expr("max(struct(centrality, node AS pivot)) AS central")
    pivots = materialize(
        scored_entries.groupBy("bucket").agg(most_central).select("bucket", "central.*")
    )
    members = lookup(
        scored_entries.drop("centrality"), pivots, ["bucket"], spread_by="node"
    )
    return materialize_and_discard([bucket_sizes, scored_nodes, pivots], members)


def _find_pivot_edges(
    others: DataFrame, texts: DataFrame, scheme: OrderMinHash
) -> DataFrame:
    pairs = others.select("pivot", "centrality", "node").distinct()
    text_pairs = lookup(
        pairs.join(texts.select("node", "text"), "node"),
        texts.selectExpr("node AS pivot", "text AS pivot_text"),
        ["pivot"],
        "inner",
        spread_by="node",
        skewed_like=others,
    )
    verify_udf = chunked_udf(scheme.verified, "boolean").asNondeterministic()
    return materialize(
        text_pairs.filter(verify_udf("text", "pivot_text")).drop("text", "pivot_text")
    )


def _layouts(members: DataFrame, block_kmers: int) -> DataFrame:
    """Count blocks ``inside`` and ``outside`` the largest family of each multi-family bucket."""
    family_weights = members.groupBy("bucket", "family").agg(
        F.sum(F.col("length") + MEMBER_KMERS).alias("weight"),
        F.min("length").alias("shortest"),
    )
    layouts = family_weights.groupBy("bucket").agg(
        F.max(F.struct("weight", "family"))["family"].alias("largest"),
        F.ceil(F.max("weight") / block_kmers).alias("inside"),
        F.ceil((F.sum("weight") - F.max("weight")) / block_kmers).alias("outside"),
        F.min("shortest").alias("shortest"),
    )
    return materialize(layouts.filter("outside > 0"))


def _prune_large_buckets(
    members: DataFrame, large_buckets: DataFrame, texts: DataFrame, scheme: OrderMinHash
) -> DataFrame:
    """Drop large-bucket members that cannot align with another family; materialize the result."""
    flagged = lookup(
        members,
        large_buckets.select("bucket", "shortest"),
        ["bucket"],
        spread_by="node",
    )
    nodes = (
        flagged.filter("shortest IS NOT NULL")
        .select("node", F.xxhash64("family"))
        .distinct()
    )
    kmer = F.explode(chunked_udf(scheme.listed, "array<long>")("text")).alias("kmer")
    kmers = materialize(
        texts.join(nodes.toDF("node", "part"), "node").select("node", "part", kmer)
    )
    shared_kmers = (
        kmers.groupBy("kmer")
        .agg(F.expr("min(part) != max(part) AS shared"))
        .filter("shared")
    )
    shared_counts = (
        lookup(kmers, shared_kmers, ["kmer"], "left_semi", spread_by="node")
        .groupBy("node")
        .count()
    )

    similarity = scheme.similarity
    length = F.col("length")
    min_match_length = F.greatest("shortest", similarity * length)
    min_overlap = (length + min_match_length) * similarity / (1 + similarity) - 1e-9
    is_candidate = F.isnull("shortest") | (F.col("count") >= min_overlap)
    candidates = flagged.join(shared_counts, "node", "left").filter(is_candidate)
    return materialize_and_discard([kmers], candidates.select(members.columns))


def _assign_tiles(members: DataFrame, layouts: DataFrame) -> DataFrame:
    """Replicate each member once per ``tile`` of its ``block``, for buckets that have a layout.

    Members outside the largest family are assigned to the first blocks. A tile pairs one of those
    blocks with itself or any later block.
    """
    block_expr = (
        "if(family = largest, outside + pmod(draw, inside), pmod(draw, outside))"
    )
    partner_expr = "explode(sequence(0, outside - 1 + if(block < outside, inside, 0)))"
    return (
        lookup(members, layouts, ["bucket"], "inner", spread_by="node")
        .withColumn("draw", F.xxhash64("node", "bucket"))
        .withColumn("block", F.expr(block_expr))
        .withColumn("partner", F.expr(partner_expr))
        .withColumn(
            "tile", F.xxhash64("bucket", F.sort_array(F.array("block", "partner")))
        )
    )


def _find_edges_in_tiles(
    tiled: DataFrame, texts: DataFrame, scheme: OrderMinHash
) -> DataFrame:
    """Return the edges between families as ``src`` and ``dst``."""

    def collect_tile_members(df: DataFrame, *extra_cols: str) -> DataFrame:
        family_hash = F.xxhash64("family").alias("part")
        member = F.struct(
            "length", "node", "family", family_hash, "block", "parities", *extra_cols
        )
        return df.groupBy("tile").agg(
            F.sort_array(F.collect_list(member)).alias("members")
        )

    candidate_indices = chunked_udf(scheme.screened, "array<int>")("members")
    candidates = (
        collect_tile_members(tiled)
        .withColumn("places", candidate_indices)
        .selectExpr("tile", "inline(transform(places, place -> members[place]))")
    )
    edge_indices = chunked_udf(scheme.linked, "array<array<int>>")("members")
    edge_expr = "struct(members[link[0]].family AS src, members[link[1]].family AS dst)"
    return (
        collect_tile_members(
            candidates.join(texts.select("node", "text"), "node"), "text"
        )
        .withColumn("links", edge_indices)
        .selectExpr(f"inline(transform(links, link -> {edge_expr}))")
    )


def _find_cross_cluster_edges(
    non_pivot_members: DataFrame,
    texts: DataFrame,
    scheme: OrderMinHash,
    block_kmers: int,
) -> DataFrame:
    members = materialize(non_pivot_members)
    layouts = _layouts(members, block_kmers)
    large_buckets = layouts.filter(f"outside * (outside + inside) >= {MANY_TILES}")
    intermediates = [members, layouts]
    if not large_buckets.isEmpty():
        members = _prune_large_buckets(members, large_buckets, texts, scheme)
        layouts = _layouts(members, block_kmers)
        intermediates += [members, layouts]
    return materialize_and_discard(
        intermediates,
        _find_edges_in_tiles(_assign_tiles(members, layouts), texts, scheme),
    )


def _cluster_documents(
    docs: DataFrame, scheme: OrderMinHash, block_kmers: int
) -> DataFrame:
    """Materialize each document's ``key`` with its cluster's minimum key as ``component``."""
    keyed = docs.select(row_key().alias("key"), valid_utf8_text().alias("text"))
    sketch = chunked_udf(scheme.sketched, "digest binary, buckets array<long>")("text")
    sketches = materialize(with_struct_fields(keyed, sketch).drop("text"))
    nodes = materialize(
        sketches.groupBy("digest").agg(
            F.min("key").alias("node"), F.first("buckets").alias("buckets")
        )
    )
    members = _get_bucket_members(nodes)
    non_pivots = members.filter("node != pivot")

    candidate_texts = keyed.toDF("node", "text").dropDuplicates(["node"])
    candidate_texts = candidate_texts.join(members.select("node").distinct(), "node")
    features = chunked_udf(scheme.outlined, "length long, parities binary")("text")
    texts = materialize(with_struct_fields(candidate_texts, features))
    pivot_edges = _find_pivot_edges(non_pivots, texts, scheme)

    families = pivot_edges.groupBy("node").agg(
        F.expr("max(struct(centrality, pivot)).pivot AS family")
    )
    node_features = texts.drop("text").join(families, "node", "left")
    node_features = node_features.withColumn("family", F.coalesce("family", "node"))
    non_pivot_members = non_pivots.select("bucket", "node").join(node_features, "node")
    cross_edges = _find_cross_cluster_edges(
        non_pivot_members, texts, scheme, block_kmers
    )
    discard_materialized(members, texts)

    components = connected_components(
        cross_edges.union(pivot_edges.select("pivot", "node"))
    )
    representatives = nodes.join(components, "node", "left")
    representatives = representatives.selectExpr(
        "digest", "coalesce(component, node) AS component"
    )
    doc_digests = sketches.select("key", "digest")
    clusters = salted_join(
        doc_digests.distinct(),
        representatives,
        ["digest"],
        "inner",
        "key",
        find_hot_keys(doc_digests, ["digest"]),
    )
    return materialize_and_discard(
        [sketches, nodes, pivot_edges, cross_edges, components], clusters.drop("digest")
    )


def near_duplicate_classes(
    docs: DataFrame,
    scheme: OrderMinHash = OrderMinHash(),
    block_kmers: int = BLOCK_KMERS,
) -> DataFrame:
    """Add ``class_id``, the minimum document id in each document's near-duplicate cluster.

    ``block_kmers`` bounds the memory of a comparison task, and has no effect on the result.

    Null, empty and blank texts are treated as duplicates of each other. Long texts are aligned
    without truncation. Duplicate rows share a cluster, and null ids sort first. An existing
    ``class_id`` column is replaced, and empty input produces empty output.
    """

    def to_class_id_struct(finding: Column) -> Column:
        return F.struct(finding["component"]["doc_id"].alias("class_id"))

    return join_findings(
        docs, _cluster_documents(docs, scheme, block_kmers), to_class_id_struct
    )


def drop_near_duplicates(
    docs: DataFrame,
    scheme: OrderMinHash = OrderMinHash(),
    block_kmers: int = BLOCK_KMERS,
) -> DataFrame:
    """Return the row with the minimum id in each ``near_duplicate_classes`` cluster, unchanged.

    Ties on id are broken by the text hash, then by the remaining column values.
    """
    key_col = unused_column_name(docs)
    keyed = docs.withColumn(key_col, row_key())
    rank_col = unused_column_name(keyed)
    tiebreaker = F.expr("to_json(struct(* EXCEPT (text)))")
    ranked = keyed.withColumn(rank_col, tiebreaker).withColumn(
        rank_col, F.row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
    )
    representatives = (
        _cluster_documents(docs, scheme, block_kmers)
        .filter("key = component")
        .select("key")
        .toDF(key_col)
    )
    return (
        ranked.filter(F.col(rank_col) == 1)
        .join(representatives, key_col)
        .drop(key_col, rank_col)
    )
