"""Test generic operators against brute-force results and check partition balance under key skew."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations, product
from random import Random

import pytest
from pyspark.sql import functions as F

from tellerlake.operators import graph, joins
from tellerlake.operators.dedup import first_per_key, last_per_key
from tellerlake.operators.ordered import (
    RunningAggregate,
    with_running_aggregates,
    assign_slices,
)
from tellerlake.operators.similarity import pairs_within_one_edit
from tellerlake.sources.scratch import materialize
from tests.building import make_df, get_physical_plan, collect_tuples


def make_skewed_df(spark, num_rows: int = 60_000):
    """Build a DataFrame where 1/3 of keys are 0, 1/6 are null and the rest are evenly spread."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN id % 5000 END AS key"
    return materialize(spark.range(num_rows).selectExpr("id", key_expr))


def test_first_and_last_treat_null_as_one_key(spark):
    df = make_df(
        spark, "key string, n int", [("a", 2), ("a", 1), (None, 4), (None, 3), ("", 5)]
    )
    assert collect_tuples(first_per_key(df, ["key"], ["n"])) == [
        (None, 3),
        ("", 5),
        ("a", 1),
    ]
    assert collect_tuples(last_per_key(df, ["key"], ["n"])) == [
        (None, 4),
        ("", 5),
        ("a", 2),
    ]


def test_partial_deduplication_runs_before_shuffle(spark):
    plan = get_physical_plan(first_per_key(make_skewed_df(spark), ["key"], ["id"]))
    assert "row_number(), 1, Partial" in plan.partition("Exchange")[2]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(unhelpful_spark, how):
    skewed_df = make_skewed_df(unhelpful_spark)
    lookup_df = make_df(
        unhelpful_spark, "key bigint, v int", [(0, 1), (0, 2), (None, 3), (7, 4)]
    )
    salted_df = joins.lookup(skewed_df, lookup_df, ["key"], how, spread_by="id")
    assert "_salt" in get_physical_plan(salted_df)
    assert collect_tuples(salted_df) == collect_tuples(
        skewed_df.join(lookup_df, "key", how)
    )


def test_salting_distributes_hot_and_null_keys_across_partitions(unhelpful_spark):
    session = unhelpful_spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    lookup_df = session.range(5000).toDF("key")
    joined_df = joins.lookup(
        make_skewed_df(session), lookup_df, ["key"], spread_by="id"
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 6_000


@pytest.mark.parametrize("hot_side", [0, 1])
def test_skew_inner_join_distributes_hot_key_on_either_side(unhelpful_spark, hot_side):
    session = unhelpful_spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    left_df, right_df = (
        session.range(50_000 if side == hot_side else 2).selectExpr(
            "id < 0 AS key", f"id AS {name}"
        )
        for side, name in enumerate("ab")
    )
    joined_df = joins.skew_inner_join(left_df, right_df, ["key"], ("a", "b"))
    partition_sizes = [
        size
        for _, size in collect_tuples(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert (
        sum(partition_sizes) == joined_df.distinct().count() == 100_000
        and max(partition_sizes) < 50_000
    )


def test_broadcast_depends_on_input_size(spark):
    session = spark.newSession()
    counts_df = make_skewed_df(session).groupBy("key").count()
    assert joins.fits_broadcast(counts_df)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    assert not joins.fits_broadcast(counts_df)


def test_flag_key_exists_preserves_input_rows(spark):
    child_df = make_df(spark, "id int, key string", [(1, "a"), (2, "b"), (3, None)])
    parent_keys_df = joins.distinct_keys(
        make_df(spark, "key string", [("a",), ("a",), (None,)]), "key"
    )
    flagged_df = joins.flag_key_exists(
        child_df, parent_keys_df, "key", "known", spread_by="id"
    )
    assert collect_tuples(flagged_df, "id", "known") == [
        (1, True),
        (2, False),
        (3, False),
    ]


@pytest.mark.parametrize("keys", [["a", "b"], []])
def test_running_aggregates_match_brute_force(spark, keys):
    rng = Random(3)
    choice = rng.choice
    rows = []
    for n in rng.sample(range(-600, 600), 1200):
        a = choice(["x", "x", None])
        b = choice([None, "x", str(n % 40)])
        rows.append((a, b, choice([None, 1, 2]), n, choice([None, n])))
    agg_funcs = {"sum": sum, "max": max, "min": min}
    frames = ["through", "before", "after", "whole"]
    aggregates = {
        f"{func_name}_{frame}": RunningAggregate(func_name, F.col("value"), frame)
        for func_name, frame in product(agg_funcs, frames)
    }
    input_df = materialize(
        make_df(spark, "a string, b string, t int, id int, value bigint", rows)
    )

    groups, expected = defaultdict(list), []
    for row in sorted(rows, key=lambda row: (row[2] or 0, row[3])):
        groups[row[: len(keys)]].append(row)
    for group in groups.values():
        for n, row in enumerate(group):
            windows = [group[: n + 1], group[:n], group[n + 1 :], group]
            window_values = [
                [record[4] for record in window if record[4] is not None]
                for window in windows
            ]
            results = [
                agg_func(values) if values else None
                for agg_func in agg_funcs.values()
                for values in window_values
            ]
            expected.append((row[3], *results))

    assert (
        assign_slices(input_df, keys, ["t", "id"]).agg(F.max("_slice")).first()[0] > 2
    )
    result_df = with_running_aggregates(input_df, keys, ["t", "id"], **aggregates)
    assert collect_tuples(result_df, "id", *aggregates) == sorted(expected)


def test_hot_key_with_identical_timestamps_is_split_across_slices(spark):
    df = make_skewed_df(spark).withColumn("instant", F.lit(0))
    slice_counts_df = (
        assign_slices(df, ["key"], ["instant", "id"]).groupBy("key", "_slice").count()
    )
    assert slice_counts_df.agg(F.max("count")).first()[0] < 8_000


def test_slicing_plan_stays_small_with_many_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "50000")
    totals_df = with_running_aggregates(
        make_skewed_df(session),
        ["key"],
        ["id"],
        total=RunningAggregate("sum", F.col("id")),
    )
    assert len(get_physical_plan(totals_df)) < 20_000


def make_graph_edges(seed: int) -> list[tuple[int, int]]:
    """Build a shuffled 400-node path, a star, a cycle, random edges, a self-loop and a duplicate."""
    rng = Random(seed)
    path_nodes = rng.sample(range(400), 400)
    edges = list(zip(path_nodes, path_nodes[1:])) + [
        (400, leaf) for leaf in range(401, 900)
    ]
    edges += [(900 + n, 900 + (n + 1) % 70) for n in range(70)]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(130)
    ]
    return [*edges, (2000, 2000), edges[0][::-1]]


def search(
    edges: list[tuple[int, int]], sources: set[int]
) -> dict[int, tuple[int, int]]:
    neighbours = defaultdict(set)
    for src, dst in edges:
        if src != dst:
            neighbours[src].add(dst)
            neighbours[dst].add(src)
    visited = frontier = {
        source: (0, source) for source in sources if source in neighbours
    }
    while frontier:
        candidates = [
            (neighbour, (hops + 1, source))
            for node, (hops, source) in frontier.items()
            for neighbour in neighbours[node]
        ]
        frontier = {
            node: label
            for node, label in sorted(candidates)[::-1]
            if node not in visited
        }
        visited = visited | frontier
    return visited


def test_connected_components_match_brute_force(unhelpful_spark):
    edges, root_by_node = make_graph_edges(1), {}
    for node in sorted({node for edge in edges for node in edge}):
        if node not in root_by_node:
            root_by_node |= dict.fromkeys(search(edges, {node}), node)
    component_sizes = Counter(root_by_node.values())
    result_df = graph.connected_components(
        make_df(unhelpful_spark, "src int, dst int", edges)
    )
    assert collect_tuples(result_df) == sorted(
        (node, root, component_sizes[root]) for node, root in root_by_node.items()
    )


def test_nearest_sources_match_brute_force_on_long_paths(spark):
    edges = make_graph_edges(2)
    sources = {edges[0][0], 500, 450, 900, 1003, 1100, 2000, 3000}
    result_df = graph.nearest_sources(
        make_df(spark, "src int, dst int", edges),
        make_df(spark, "node int", zip(sources)),
    )
    assert collect_tuples(result_df) == sorted(
        (node, *label) for node, label in search(edges, sources).items()
    )


def test_graphs_without_edges(spark):
    edges_df = make_df(spark, "src int, dst int", [])
    assert graph.connected_components(edges_df).isEmpty()
    assert graph.nearest_sources(edges_df, make_df(spark, "node int", [(1,)])).isEmpty()


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def test_pairs_within_one_edit_match_brute_force(unhelpful_spark):
    rng = Random(5)
    rows = [
        (
            n,
            rng.choice([1, 1, 2, None]),
            "".join(rng.choices("aá😀 ", k=rng.randrange(6))),
        )
        for n in range(600)
    ]
    expected = [
        (left[0], right[0], edit_distance(left[2], right[2]))
        for left, right in combinations(rows, 2)
        if left[1] and left[1] == right[1] and edit_distance(left[2], right[2]) <= 1
    ]
    people_df = make_df(unhelpful_spark, "id int, born int, name string", rows)
    pairs_df = pairs_within_one_edit(people_df, "id", "born", "name")
    assert (
        collect_tuples(pairs_df.selectExpr("a.id AS one", "b.id AS other", "distance"))
        == expected
    )


def test_pairs_within_one_edit_handles_very_long_strings(spark):
    long_text = "".join(f"{n}\n" for n in range(1_000))
    names = [
        long_text,
        long_text[:2_000] + "𝄞" + long_text[2_000:],
        f"x{long_text}x",
        long_text * 50,
    ]
    people_df = make_df(
        spark, "id int, born int, name string", [(n, 1, names[n]) for n in range(4)]
    )
    pairs_df = pairs_within_one_edit(people_df, "id", "born", "name")
    assert collect_tuples(
        pairs_df.selectExpr("a.id AS one", "b.id AS other", "distance")
    ) == [(0, 1, 1)]
