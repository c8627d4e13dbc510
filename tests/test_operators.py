"""Test the skew-safe operators against Python reference results and check their query plans."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from tablegraph import PlanError
from tablegraph.operators.dedup import (
    max_row_per_key,
    most_frequent_per_key,
    min_row_per_key,
)
from tablegraph.operators.endpoints import count_dangling_edges, flag_missing_endpoints
from tablegraph.operators.joins import lookup_join, tiled_join
from tablegraph.operators.ordering import (
    with_lead,
    with_global_row_number,
    with_lag,
    with_group_row_number,
)
from tablegraph.operators.pairs import pairs_within_distance, project_memberships
from tablegraph.operators.reach import count_reachable
from tablegraph.operators.skew import find_hot_keys
from tablegraph.plans import crime
from tablegraph.scratch import save, scratch_scope, get_shared_folder
from tablegraph.session import run_concurrently, session_settings
from tablegraph.sources import read_table
from tests.comparison import assert_rows_equal, get_test_data_dir

SKEWED_ROWS = [
    *((1, n) for n in range(60)),
    *[(1, 0)] * 30,
    *[(None, 0)] * 20,
    *((k, 0) for k in range(2, 30)),
]


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_builtin_join(table, either_size, how):
    df = table(SKEWED_ROWS, "k int, v int")
    lookup_df = table(
        [(k, f"n{k}") for k in range(0, 20)] + [(None, "x")], "k int, name string"
    )
    assert_rows_equal(
        lookup_join(df, lookup_df, "k", how), df.join(lookup_df, "k", how).collect()
    )


def test_lookup_join_distributes_identical_hot_key_rows_across_partitions(
    spark, as_if_large
):
    df = spark.range(4_000, numPartitions=4).select(F.lit(1).alias("k"))
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_join(df, spark.range(3).selectExpr("int(id) AS k"), "k")
        partition_counts = joined_df.groupBy(F.spark_partition_id()).count().collect()
    assert len(partition_counts) > 1
    assert sum(row["count"] for row in partition_counts) == 4_000


def test_lookup_join_rejects_mismatched_key_types(table, as_if_large):
    with pytest.raises(PlanError):
        lookup_join(table(SKEWED_ROWS, "k int, v int"), table([(1,)], "k bigint"), "k")


def test_find_hot_keys_returns_only_frequent_keys(table, as_if_large):
    df = table(SKEWED_ROWS, "k int, v int")
    hot_keys = find_hot_keys(df, ["k"])
    assert_rows_equal(
        df.filter(hot_keys.contains(["k"])).select("k").distinct(), [(1,), (None,)]
    )


def test_tiled_join_matches_builtin_join(table, either_size):
    left = table(list(set(SKEWED_ROWS)), "k int, a int")
    right = table([(k, n) for k in (1, 2, None, 99) for n in range(17)], "k int, b int")
    assert_rows_equal(tiled_join(left, right, "k"), left.join(right, "k").collect())


def test_deduplication_preserves_whole_rows(table):
    df = table(
        [(1, None, 9), (1, "a", 1), (1, "a", 1), (1, "b", None)],
        "k int, a string, b int",
    )
    assert_rows_equal(min_row_per_key(df, "k", n=F.count("*")), [(1, None, 9, 4)])
    assert_rows_equal(max_row_per_key(df, "k"), [(1, "b", None)])
    assert_rows_equal(max_row_per_key(df, "k", ["b"]), [(1, None, 9)])
    assert_rows_equal(
        most_frequent_per_key(df.drop("b"), "k", "a"), [(1, "a", 2, 4, 3)]
    )


@pytest.mark.parametrize("n_rows", [0, 1, 500])
def test_global_row_numbers_are_contiguous_across_partitions(spark, table, n_rows):
    values = random.Random(3).sample(range(-(10**12), 10**12), n_rows)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = with_global_row_number(
            table([(v,) for v in values], "v bigint"), ["v"], "n", start=10
        )
    assert_rows_equal(
        numbered_df, [(v, n) for n, v in enumerate(sorted(values), start=10)]
    )


def test_group_row_numbers_restart_per_group(table, either_size):
    group_sizes = {"hot": 40, "cold": 3, "": 1}
    df = table(
        [(g, -n) for g, size in group_sizes.items() for n in range(size)],
        "g string, v int",
    )
    expected = [(g, -n, n + 1) for g, size in group_sizes.items() for n in range(size)]
    assert_rows_equal(with_group_row_number(df, "g", [F.desc("v")], "rank"), expected)


@pytest.mark.parametrize("same_ids", [True, False])
def test_missing_endpoints_are_flagged_on_every_edge(table, either_size, same_ids):
    known_ids = [1, 1, 2, 3, None, 0]
    pairs = [*SKEWED_ROWS, *[(99, 1)] * 20, (2, None)]
    edges = table(pairs, "a int, b int")
    ids = table([(k,) for k in known_ids], "id bigint")
    end_ids = ids if same_ids else ids.select(ids.id.cast("string"))
    expected = [
        (a, b, a is None or a not in known_ids, b is None or b not in known_ids)
        for a, b in pairs
    ]
    assert_rows_equal(flag_missing_endpoints(edges, "a", ids, "b", end_ids), expected)
    dangling = [row for row in expected if None not in row and (row[2] or row[3])]
    assert count_dangling_edges(edges, "a", ids, "b", end_ids) == len(dangling)


def test_large_edge_tables_are_not_shuffled_for_a_few_unknown_ids(spark):
    edges = spark.range(5_000_000).selectExpr("id AS a", "id + 3 AS b")
    ids = spark.range(5_000_000)
    flagged_df = flag_missing_endpoints(edges, "a", ids, "b", ids)
    assert "Exchange hashpartitioning" not in get_executed_plan(flagged_df)
    assert_rows_equal(
        flagged_df.filter("end_missing").select("b"),
        [(5_000_000 + n,) for n in range(3)],
    )


def test_count_reachable_handles_more_than_64_categories(table, either_size):
    rng = random.Random(2)
    memberships = [(c, 0) for c in range(130)] + [
        (rng.randrange(140), m % 25) for m in range(150)
    ]
    target_edges = [(0, t) for t in range(30)] + [
        (rng.randrange(30), t) for t in range(15, 75)
    ]
    expected = []
    for category in range(135):
        members = {m for c, m in memberships if c == category}
        expected.append(
            (category, len(members), len({t for m, t in target_edges if m in members}))
        )
    counts_df = count_reachable(
        table([(c,) for c in range(135)], "category int"),
        table([*memberships, (1, None), (None, 1)], "category int, member int"),
        table(target_edges * 2, "member int, target int"),
    )
    assert_rows_equal(counts_df, expected)


def test_lag_and_lead_cross_partition_boundaries_in_hot_groups(table, either_size):
    groups = {
        "hot": range(0, 100, 2),
        "warm": range(14),
        "cold": range(3),
        "single": range(1),
    }
    df = table(
        [(g, t) for g, times in groups.items() for t in times], "g string, t int"
    )
    expected_lag = [
        (g, b, a) for g, times in groups.items() for a, b in pairwise([None, *times])
    ]
    expected_lead = [
        (g, a, b) for g, times in groups.items() for a, b in pairwise([*times, None])
    ]
    assert_rows_equal(with_lag(df, "g", ["t"], {"other": "t"}), expected_lag)
    assert_rows_equal(with_lead(df, "g", ["t"], {"other": "t"}), expected_lead)


def test_projection_counts_all_pairs_in_large_groups(table, either_size):
    groups = {1: range(23), 2: range(20, 25), 3: [0, 1], 4: [7]}
    rows = [(g, m) for g, members in groups.items() for m in members]
    counts, strengths = Counter(), Counter()
    for members in groups.values():
        for pair in combinations(members, 2):
            counts[pair] += 1
            strengths[pair] += 1 / (len(members) - 1)
    memberships = table(rows * 2 + [(None, 1), (1, None)], "g int, m int")
    expected = [(*pair, counts[pair], strengths[pair]) for pair in counts]
    assert_rows_equal(project_memberships(memberships, "g", "m"), expected)


def test_pairs_within_distance_handles_poles_antimeridian_and_duplicate_points(
    table, either_size
):
    rng = random.Random(5)
    points = [(12.0, 34.0)] * 12 + [
        (90.0, 0.0),
        (90.0, 180.0),
        (0.0, 180.0),
        (0.0, -180.0),
    ]
    for _ in range(40):
        points.append((90 - rng.random() * 0.002, rng.uniform(-180, 180)))
        latitude = rng.uniform(-0.001, 0.001)
        points.append((latitude, rng.choice([-1, 1]) * (180 - rng.random() * 0.001)))
        points.append((45 + rng.random() * 0.003, 45 + rng.random() * 0.003))

    def great_circle_distance_m(a, b):
        def to_unit_vector(latitude, longitude):
            lat_rad = math.radians(latitude)
            lon_rad = math.radians(longitude)
            cos_lat = math.cos(lat_rad)
            return (
                cos_lat * math.cos(lon_rad),
                cos_lat * math.sin(lon_rad),
                math.sin(lat_rad),
            )

        return (
            2
            * 6_371_000
            * math.asin(math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2)
        )

    rows = [(i, *point) for i, point in enumerate(points)]
    df = table(rows, "id int, latitude double, longitude double")
    actual = {
        row[:2]: row.distance_m for row in pairs_within_distance(df, 100).collect()
    }
    distances = {
        (i, j): great_circle_distance_m(a, b)
        for (i, a), (j, b) in combinations(enumerate(points), 2)
    }
    assert actual == pytest.approx(
        {pair: m for pair, m in distances.items() if m <= 100}, abs=1e-6
    )


def test_save_writes_to_shared_folder(spark):
    saved = save(spark.range(5), total=F.sum("id"))
    assert (saved.count, saved.figures["total"]) == (5, 10)
    assert str(saved.folder).startswith(spark.conf.get("spark.checkpoint.dir"))
    saved.discard()
    assert not saved.folder.exists()
    assert get_shared_folder(spark).exists()


def test_scratch_scope_cleans_up_tables_from_all_its_threads(spark):
    unscoped_table = save(spark.range(1))
    with scratch_scope():
        scoped_tables = run_concurrently(spark, lambda n: save(spark.range(n)), [1, 2])
        assert all(saved.folder.exists() for saved in scoped_tables)
    assert not any(saved.folder.exists() for saved in scoped_tables)
    assert unscoped_table.folder.exists()


def test_export_plans_prune_columns_push_down_filters_and_shuffle_at_most_once(spark):
    graph = crime.CRIME_PLAN.apply(
        read_table(spark, get_test_data_dir("sf0.001"), "crime_reports")
    )
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 1_000}):
        plans = {spec: get_executed_plan(spec.table(df)) for spec, df in graph.items()}
    assert [plan.count("Exchange") for plan in plans.values()] == [1, 1, 1, 0, 0]
    assert "partial_min" in plans[crime.CASE]
    assert (
        "PushedFilters: [IsNotNull(unique_key), IsNotNull(primary_type)]"
        in plans[crime.TYPE]
    )
    assert (
        "ReadSchema: struct<unique_key:bigint,primary_type:string>" in plans[crime.TYPE]
    )
    assert not any("Python" in plan for plan in plans.values())
