"""Tests for the generic operators against single-task reference implementations, with hot keys, ties and nulls."""

import math
import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lit, spark_partition_id, struct

from patronage.operators import joins
from patronage.operators.clipping import clip_outliers
from patronage.operators.components import connected_components
from patronage.operators.joins import (
    compute_hot_key_splits,
    join_lookup,
    semi_join,
    with_constants,
    filter_new_keys,
)
from patronage.operators.quantiles import exact_quantiles, median, nearest_rank
from patronage.operators.running import (
    with_previous,
    with_running_max,
    with_running_sums,
)
from patronage.operators.search import with_search_position
from tests.support import (
    assert_rows,
    assert_same_table,
    frame,
    get_physical_plan,
    collect_sorted_rows,
    reference_sigma_clip,
)


@pytest.fixture(scope="module")
def events(spark):
    """Return skewed events: a third of the rows share one key, and half of those have the same time."""
    rng = random.Random(0)
    rows = []
    for event_id in range(3000):
        key = rng.choice([0, rng.randrange(1, 300), rng.choice([None, 1, 2, 3])])
        time = rng.choice([50, rng.choice([None, *range(100)])])
        rows.append((event_id, key, time, rng.choice([None, *range(-5, 50)])))
    return frame(spark, "id bigint, key bigint, time bigint, value bigint", rows)


@pytest.fixture(scope="module")
def spark_with_all_tasks(spark):
    """Return a session with automatic broadcast joins and partition coalescing disabled, so skew is visible."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def largest_task_share(df):
    partition_sizes = [
        count for _, count in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize(("by", "order"), [(["key"], ["time"]), ([], ["time", "key"])])
def test_running_sums_match_window_sum(events, by, order):
    group_window = Window.partitionBy(*by)
    to_date, ties, overall = (
        F.sum(coalesce("value", lit(0))).over(window)
        for window in (
            group_window.orderBy(*order),
            Window.partitionBy(*by, *order),
            group_window,
        )
    )
    sums_df = with_running_sums(
        events, by, order, {"sum": col("value")}, ["earlier", "to_date", "overall"]
    )
    actual = sums_df.select("id", "earlier.sum", "to_date.sum", "overall.sum")
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        events.select("id", to_date - ties, to_date, overall)
    )


def test_running_max_matches_window_max(events):
    expected = events.withColumn(
        "highest", F.max("value").over(Window.partitionBy("key").orderBy("time"))
    )
    assert_same_table(with_running_max(events, ["key"], ["time"], "value"), expected)


def test_previous_row_matches_window_lag(events):
    previous = lag(struct("time", "id", "value")).over(
        Window.partitionBy("key").orderBy("time", "id")
    )
    actual = with_previous(events, ["key"], ["time", "id"], carry=["value"])
    assert_same_table(actual, events.withColumn("previous", previous))


@pytest.mark.parametrize("time", ["id", "0"])
def test_running_sums_spread_single_group_across_partitions_even_with_ties(
    spark_with_all_tasks, time
):
    df = spark_with_all_tasks.range(40_000).selectExpr(
        "id", "1 AS key", f"{time} AS time"
    )
    sums_df = with_running_sums(df, ["key"], ["time"], {"rows": lit(1)}).checkpoint()
    assert largest_task_share(sums_df) < 0.3


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark_at_scale, how):
    key_expr = "CASE id % 4 WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 2 THEN id % 500 END AS key"
    facts = spark_at_scale.range(20_000).selectExpr("id", key_expr)
    lookup = spark_at_scale.range(0, 400, 2).selectExpr(
        "id AS key", "id * 10 AS payload"
    )
    assert {0, 1} <= set(compute_hot_key_splits(facts, "key"))
    assert_same_table(
        join_lookup(facts, lookup, "key", how, spread_by="id"),
        facts.join(lookup, "key", how),
    )


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_salted_join_spreads_hot_key_across_partitions(spark_with_all_tasks, hot_key):
    facts = spark_with_all_tasks.range(100_000).selectExpr(
        "id", f"if(id % 2 = 0, {hot_key}, id) AS key"
    )
    lookup = spark_with_all_tasks.range(100_000).selectExpr("id AS key")
    assert largest_task_share(facts.join(lookup, "key", "left")) > 0.5
    assert (
        largest_task_share(join_lookup(facts, lookup, "key", "left", spread_by="id"))
        < 0.25
    )


def test_salted_key_count_depends_on_shuffle_partitions(spark):
    session = spark.newSession()
    facts = session.range(600_000).selectExpr("id % 300 AS key")
    session.conf.set("spark.sql.shuffle.partitions", "8")
    assert compute_hot_key_splits(facts, "key") == {}
    session.conf.set("spark.sql.shuffle.partitions", "400")
    assert len(compute_hot_key_splits(facts, "key")) == 300


def test_filter_new_keys_checks_small_batch_against_large_table(spark):
    df = frame(spark, "note string, id bigint", [("old", 5), ("new", -1)])
    assert collect_sorted_rows(filter_new_keys(df, spark.range(3_000_000), "id")) == [
        ("new", -1)
    ]


def test_semi_join_with_many_keys_prefilters_before_shuffle(spark_at_scale):
    stored_df = spark_at_scale.range(50_000).selectExpr(
        "string(id % 7) AS shop", "id", "id * 2 AS payload"
    )
    keys_df = spark_at_scale.range(-5000, 60_000, 3).selectExpr(
        "id", "string(id % 5) AS shop"
    )
    actual = semi_join(stored_df, keys_df, ["id", "shop"])
    assert_same_table(
        actual,
        stored_df.join(keys_df, ["id", "shop"], "left_semi").select(stored_df.columns),
    )
    assert get_physical_plan(actual).index("SortMergeJoin") < get_physical_plan(
        actual
    ).index("BroadcastHashJoin")


def test_anti_join_is_exact_despite_filter_false_positives(spark_at_scale, monkeypatch):
    monkeypatch.setattr(joins, "_FILTER_WORD_BITS", 4)
    unmatched_df = joins.anti_join(
        spark_at_scale.range(3000), spark_at_scale.range(0, 3000, 5)
    )
    assert sorted(row.id for row in unmatched_df.collect()) == [
        key for key in range(3000) if key % 5
    ]


def test_with_constants_adds_nulls_for_empty_table(spark):
    assert collect_sorted_rows(
        with_constants(spark.range(1), frame(spark, "a int, b string", []))
    ) == [(0, None, None)]


def test_binary_search_counts_elements_at_or_below_value(spark):
    arrays = [None, *([2 * (i // 2) for i in range(length)] for length in range(8))]
    df = frame(
        spark,
        "items array<int>, value int",
        [(a, v) for a in arrays for v in (None, *range(-1, 8))],
    )
    for items, value, position in collect_sorted_rows(
        with_search_position(df, "found", "items", "value", 7)
    ):
        assert position == (
            0 if value is None else sum(item <= value for item in items or [])
        )


def test_filter_on_search_position_keeps_plan_small(spark):
    df = spark.range(10).selectExpr("sequence(0, id) AS items", "id AS value")
    assert (
        len(
            get_physical_plan(
                with_search_position(df, "found", "items", "value", 255).filter(
                    "found > 3"
                )
            )
        )
        < 5000
    )


@pytest.mark.parametrize("refine", [False, True])
def test_quantiles_are_exact_for_every_group(spark, refine):
    rng = random.Random(1)
    groups = {
        "four": [1.0, 2.0, 3.0, 4.0],
        "one": [7.5],
        "one bucket": [1 + rng.random() * 1e-9 for _ in range(200)],
        "one bucket in parts": [1 + rng.random() * 1e-4 for _ in range(200)],
        "signed": [
            rng.uniform(-1, 1) * 10 ** rng.randrange(-5, 300) for _ in range(501)
        ],
        "tied": [0.0] * 400 + [-0.0] * 50 + [5.0] * 113,
        None: [1.0, 2.0, math.inf],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ] + [("nulls", None)]
    fractions = (0, 0.2, 0.5, 0.8, 1)
    specs = {f"q{i}": nearest_rank("value", q) for i, q in enumerate(fractions)} | {
        "median": median("value")
    }
    actual = exact_quantiles(
        frame(spark, "name string, value double", rows), specs, ["name"], refine=refine
    )
    assert {name: quantiles for name, *quantiles in actual.collect()} == {
        name: [
            *(
                sorted(values)[math.floor((len(values) - 1) * q + 0.5)]
                for q in fractions
            ),
            statistics.median(values),
        ]
        for name, values in groups.items()
    }


@pytest.mark.parametrize("max_task_edges", [30, 10_000])
def test_connected_components_of_chain_star_and_pair_graphs(spark, max_task_edges):
    chain = random.Random(2).sample(range(200), 200)
    star = [2**63 - 1, *range(1000, 1100)]
    pairs = [[-node, -node - 1] for node in range(1, 40, 2)]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *map(tuple, pairs * 2),
        (5000, 5000),
    ]
    members = {}
    for node, component in collect_sorted_rows(
        connected_components(frame(spark, "a bigint, b bigint", edges), max_task_edges)
    ):
        members.setdefault(component, []).append(node)
    assert sorted(map(sorted, members.values())) == sorted(
        map(sorted, [chain, star, *pairs])
    )
    assert all(component in nodes for component, nodes in members.items())


@pytest.mark.parametrize("max_task_values", [0, 57, 10_000])
def test_single_task_and_distributed_clipping_match_reference(spark, max_task_values):
    groups = {
        "ladder": [*range(100, 155), *(10**power for power in (3, 5, 7, 9))],
        "exactly three deviations": [0] * 17 + [3, -3],
        "low outlier": [1000, 1001] * 20 + [1],
        "equal": [1_234_567_891] * 30,
        "single": [5],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ] + [("nulls", None)]
    df = frame(spark, "name string, amount double", rows)
    clipped_df = clip_outliers(df, col("name"), col("amount"), 3.0, max_task_values)
    actual = clipped_df.select(
        "group", "passes", "kept", "removed", "mean", "deviation", "maximum"
    )
    assert_rows(
        actual,
        [(name, *reference_sigma_clip(values)) for name, values in groups.items()],
    )
