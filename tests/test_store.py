"""Tests for the table store used by incremental and streaming jobs."""

import random
from functools import partial

import pytest

from patronage import cli
from patronage.sources import key_ranges
from patronage.sources import store as store_module
from patronage.sources.scratch import stage
from patronage.sources.store import MAX_CHANGES, Store
from tests.support import frame, get_physical_plan, collect_sorted_rows


@pytest.fixture
def prices(spark):
    return lambda *rows: frame(spark, "item string, price int", list(rows))


def test_changes_apply_in_order_and_persist_after_reopening(spark, tmp_path, prices):
    store = Store(spark, str(tmp_path))
    store.apply(
        "first",
        lambda: store.upsert("prices", prices(("a", 1), ("b", 1), ("c", 1)), ["item"]),
    )
    first_snapshot = store.read("prices")
    store.apply(
        "a name/with: odd-signs",
        lambda: store.upsert("prices", prices(("a", 2), ("d", 2)), ["item"]),
    )
    store.apply(
        "third",
        lambda: store.withdraw("prices", prices(("b", 0), ("d", 0)).select("item")),
    )
    store.apply("fourth", lambda: store.append("prices", prices(("b", 4))))

    reopened = Store(spark, str(tmp_path))
    assert not reopened.apply(
        "a name/with: odd-signs", lambda: pytest.fail("applied twice")
    )
    assert collect_sorted_rows(reopened.read("prices")) == [
        ("a", 2),
        ("b", 4),
        ("c", 1),
    ]
    assert collect_sorted_rows(first_snapshot) == [("a", 1), ("b", 1), ("c", 1)]


def test_accumulated_changes_are_compacted(spark, tmp_path, prices):
    store = Store(spark, str(tmp_path))
    store.append("prices", prices(("a", 0), ("b", 0)), divided_by=["item"])
    for price in range(1, 17):
        store.upsert("prices", prices(("a", price)), ["item"], divided_by=["item"])
    assert collect_sorted_rows(store.read("prices")) == [("a", 16), ("b", 0)]
    assert (
        len({file.partition("/item=")[0] for file in store.read("prices").inputFiles()})
        == 1
    )


def test_interrupted_load_stays_invisible_after_next_commit(spark, tmp_path, prices):
    store = Store(spark, str(tmp_path))

    def write_then_fail():
        store.upsert("prices", prices(("a", 99)), ["item"])
        store.append("other", prices(("z", 99)))
        raise ConnectionError

    store.apply("first", lambda: store.append("prices", prices(("a", 1))))
    with pytest.raises(ConnectionError):
        store.apply("second", write_then_fail)
    assert collect_sorted_rows(store.read("prices")) == [("a", 1)]

    restarted = Store(spark, str(tmp_path))
    assert restarted.apply(
        "second", lambda: restarted.append("prices", prices(("b", 2)))
    )
    assert collect_sorted_rows(restarted.read("prices")) == [("a", 1), ("b", 2)]
    assert not restarted.has("other")


def test_upsert_rejects_different_key_columns(spark, tmp_path, prices):
    store = Store(spark, str(tmp_path))
    store.append("prices", prices(("a", 1)))
    store.upsert("prices", prices(("a", 2)), ["item"])
    with pytest.raises(ValueError, match="key"):
        store.upsert("prices", prices(("a", 3)), ["price"])


def test_compaction_merges_small_changes_without_rewriting_large_change(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path))
    rng = random.Random(0)
    store.upsert(
        "prices",
        spark.range(40_000).selectExpr("id AS item", "hash(id) AS price"),
        ["item"],
    )
    expected = dict(store.read("prices").collect())
    for price in range(18):
        items = rng.sample(range(-2, 6), 2)
        changes_df = frame(
            spark, "item bigint, price int", [(item, price) for item in items]
        ).coalesce(1)
        if price % 3:
            store.upsert("prices", changes_df, ["item"])
            expected |= dict.fromkeys(items, price)
        else:
            store.withdraw("prices", changes_df.select("item"))
            expected = {
                item: price for item, price in expected.items() if item not in items
            }
    assert store.expire() == []
    assert dict(store.read("prices").collect()) == expected
    folders = {folder.name for folder in (tmp_path / "prices").iterdir()}
    assert "change_no=1" in folders
    assert len(folders) <= MAX_CHANGES


def test_expire_deletes_own_superseded_changes_and_lists_others(
    spark, tmp_path, prices, capsys
):
    first_store = Store(spark, str(tmp_path))
    first_store.apply("1", partial(first_store.replace, "prices", prices(("a", 1))))
    second_store = Store(spark, str(tmp_path))
    for price in (2, 3):
        second_store.apply(
            str(price), partial(second_store.replace, "prices", prices(("a", price)))
        )
    assert second_store.expire() == [f"{tmp_path}/prices/change_no=1"]
    assert sorted(folder.name for folder in (tmp_path / "prices").iterdir()) == [
        "change_no=1",
        "change_no=3",
    ]
    assert cli.main(["--quiet", "superseded", str(tmp_path)]) == 0
    assert capsys.readouterr().out == f"{tmp_path}/prices/change_no=1\n"


@pytest.mark.parametrize("keys_per_filter", [10**6, 150])
def test_lookup_prunes_key_ranges_without_shuffling_stored_rows(
    spark_at_scale, tmp_path, monkeypatch, keys_per_filter
):
    monkeypatch.setattr(key_ranges, "KEYS_PER_FILTER", keys_per_filter)
    monkeypatch.setattr(key_ranges, "_FEW_TASKS", 1)
    store = Store(spark_at_scale, str(tmp_path))
    plans = []
    store.append("sales", spark_at_scale.range(-(2**23), 2**25, 2**10), ranged_by="id")
    files_to_corrupt = [
        file
        for file in tmp_path.rglob("*.parquet")
        if file.parent.name[-2:] not in ("=2", "=5")
    ]
    assert len(files_to_corrupt) == 8
    for file in files_to_corrupt:
        file.write_text("deliberately corrupted for the test")

    monkeypatch.setattr(
        store_module,
        "stage",
        lambda df: plans.append(get_physical_plan(df)) or stage(df),
    )
    lookup_keys = [
        range_id * 2**22 + step * 2**9 for range_id in (2, 5) for step in range(100)
    ]
    actual = store.candidates(
        "sales",
        frame(spark_at_scale, "id bigint", [(key,) for key in [*lookup_keys, None]]),
    )
    assert sorted(row.id for row in actual.collect()) == lookup_keys[::2]
    assert len(plans) == (2 if keys_per_filter < len(lookup_keys) else 1)
    assert not any("hashpartitioning(id" in plan for plan in plans)
