"""Tests for best-fit-decreasing bin packing and shard assignment."""

import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from patronage.llm import sharding
from patronage.llm.best_fit import best_fit_decreasing, balanced_capacity
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, with_clashing_columns
from tests.support import collect_sorted_rows

rng = random.Random(23)
ROWS = [
    (doc_id, f"é{rng.randrange(4)}" + "x" * rng.randrange(400))
    for doc_id in range(1500)
]


def reference_bin_packing(sizes, capacity):
    free_space, assignments = [], [None] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        _, best_bin = min(
            ((space, i) for i, space in enumerate(free_space) if space >= sizes[item]),
            default=(0, len(free_space)),
        )
        free_space += [capacity] * (best_bin == len(free_space))
        free_space[best_bin] -= sizes[item]
        assignments[item] = best_bin
    return assignments


def get_shard_sizes(rows):
    """Return sorted shard sizes in bytes, asserting that slots are contiguous and identical texts share a shard."""
    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    shards_by_checksum = defaultdict(set)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        shard_sizes[row.shard] += row.size
        shards_by_checksum[row.text_crc32].add(row.shard)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_checksum.values())
    assert sorted(shard_sizes) == list(range(len(shard_sizes)))
    return sorted(shard_sizes.values())


def test_best_fit_tree_matches_linear_search_reference():
    local_rng = random.Random(24)
    for _ in range(200):
        sizes = [
            local_rng.randint(1, local_rng.choice([5, 60, 130]))
            for _ in range(local_rng.randrange(120))
        ]
        assert best_fit_decreasing(sizes, 100) == reference_bin_packing(sizes, 100)


def test_best_fit_tree_stays_balanced_on_sorted_inserts():
    sizes = list(range(30_001, 60_000))
    assert len(set(best_fit_decreasing(sizes, 60_000))) == len(sizes)


def test_fixed_bin_count_loads_differ_by_at_most_largest_item():
    local_rng = random.Random(25)
    for _ in range(200):
        sizes = [
            local_rng.randint(8, local_rng.choice([8, 50, 900]))
            for _ in range(local_rng.randrange(1, 120))
        ]
        loads = [0] * 8
        for size, bin_index in zip(
            sizes, best_fit_decreasing(sizes, balanced_capacity(sizes, 8), 8)
        ):
            loads[bin_index] += size
        assert max(loads) - min(loads) <= max(sizes)
        assert loads.count(0) == max(8 - len(sizes), 0)


def test_shards_are_balanced_after_multilevel_packing(spark_at_scale, monkeypatch):
    monkeypatch.setattr(sharding, "_ITEMS_PER_SHARD", 1)
    shard_sizes = get_shard_sizes(
        sharding.plan_shards(
            make_documents(spark_at_scale, ROWS), shards=2, lane_items=24
        ).collect()
    )
    assert len(shard_sizes) == 2
    assert shard_sizes[-1] - shard_sizes[0] <= sum(shard_sizes) * 4 / 24 + 1


def test_skewed_group_gets_dedicated_shard_and_other_shards_are_balanced(spark):
    rows = ROWS + [(7, "y" * 200)] * 750
    plans = [
        sharding.plan_shards(make_documents(spark, rows).repartition(n), shards=8).drop(
            "row_no"
        )
        for n in (1, 5)
    ]
    *other_sizes, largest_size = get_shard_sizes(plans[0].collect())
    assert (len(other_sizes), largest_size) == (7, 750 * 201)
    assert other_sizes[-1] - other_sizes[0] < 0.005 * other_sizes[0]
    assert collect_sorted_rows(plans[0]) == collect_sorted_rows(plans[1])


@pytest.mark.parametrize("lane_items", [200, 10_000])
def test_fixed_capacity_shard_count_is_near_optimal(spark, lane_items):
    shard_sizes = get_shard_sizes(
        sharding.plan_shards(
            make_documents(spark, ROWS), capacity=5_000, lane_items=lane_items
        ).collect()
    )
    assert shard_sizes[-1] <= 5_000
    assert len(shard_sizes) <= sum(shard_sizes) / 5_000 + 2


def test_edge_case_rows_have_sizes_and_checksums(spark):
    plan = sharding.plan_shards(
        make_documents(spark, EDGE_CASE_ROWS), shards=20
    ).collect()
    assert len(get_shard_sizes(plan)) == len({row[1] or "" for row in EDGE_CASE_ROWS})
    assert Counter((row.doc_id, row.size, row.text_crc32) for row in plan) == Counter(
        (
            (doc_id, 1, 0)
            if text is None
            else (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        )
        for doc_id, text, *_ in EDGE_CASE_ROWS
    )


def test_written_shards_contain_every_row_in_slot_order(spark, tmp_path):
    docs = with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS))
    sharded_df = sharding.with_shards(
        docs.withColumn("slot", docs.lang), shards=3, group="source"
    )
    sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "shards")).drop("shard", "slot")
    ) == collect_sorted_rows(docs)
    sources = []
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        rows = [
            row
            for file in sorted(shard_dir.glob("*.parquet"))
            for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert [row["slot"] for row in rows] == list(range(len(rows)))
        sources += {row["source"] for row in rows}
    assert len(sources) == len(set(sources))


def test_empty_corpus_has_no_shards(spark):
    assert (
        collect_sorted_rows(
            sharding.with_shards(make_documents(spark, []), capacity=10)
        )
        == []
    )


@pytest.mark.parametrize(
    "wrong", [{}, {"shards": 0}, {"capacity": -1}, {"shards": 2, "capacity": 9}]
)
def test_rejects_invalid_sharding_arguments(spark, wrong):
    with pytest.raises(ValueError, match="either"):
        sharding.plan_shards(make_documents(spark, []), **wrong)
