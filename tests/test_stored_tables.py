from pathlib import Path

import pytest
from pyspark.sql.functions import col

from eralens.jobs import upserts
from eralens.operators.projection import split_by_range
from eralens.queries import releases
from eralens.sources.tables import SCHEMAS, read_table
from eralens.storage.store import TableStore
from tests.support import assert_same_rows, create_df, run_duckdb_query


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "a [store]"))


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_df(spark, rows, "key string, value int").coalesce(1)


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_upsert_replaces_or_deletes_all_rows_for_key(store, pairs):
    with store.commit() as commit:
        commit.upsert(
            "t", pairs(("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)), ["key"]
        )
    previous_snapshot = store.snapshot()
    with store.commit() as commit:
        delete_keys = pairs(("b", 0), ("a", 0)).select("key")
        commit.upsert("t", pairs(("a", 6), (None, 7)), ["key"], remove=delete_keys)

    assert collect_sorted_rows(store.read("t")) == [("a", 6), ("c", 4), (None, 7)]
    assert collect_sorted_rows(store.snapshot().read("t", matching=delete_keys)) == [
        ("a", 6)
    ]
    assert previous_snapshot.read("t").count() == 5


def test_failed_commit_leaves_all_tables_unchanged(spark, store, pairs):
    with store.commit() as commit:
        commit.append("log", pairs(("a", 1)))
        commit.replace("total", pairs(("all", 1)))
    with pytest.raises(KeyboardInterrupt), store.commit() as commit:
        commit.append("log", pairs(("b", 2)))
        commit.replace("total", pairs(("all", 3)))
        raise KeyboardInterrupt

    reopened = TableStore(spark, store.root.uri)
    assert collect_sorted_rows(reopened.read("log")) == [("a", 1)]
    assert collect_sorted_rows(reopened.read("total")) == [("all", 1)]
    assert len(reopened.unused_folders()) == 2


def test_concurrent_write_conflict_fails_later_commit(store, pairs):
    with pytest.raises(FileExistsError), store.commit() as slow_commit:
        slow_commit.append("t", pairs(("slower", 1)))
        with store.commit() as fast_commit:
            fast_commit.append("t", pairs(("faster", 1)))
    assert collect_sorted_rows(store.read("t")) == [("faster", 1)]


def test_deltas_are_compacted_when_larger_than_base(store, pairs):
    for value, key in enumerate("abac"):
        with store.commit() as commit:
            commit.upsert("t", pairs((key, value)), ["key"])
    assert len(store.snapshot().folders("t")) < 4
    assert collect_sorted_rows(store.read("t")) == [("a", 2), ("b", 1), ("c", 3)]


def test_small_commits_are_compacted_without_rewriting_base(spark, store, pairs):
    base = spark.range(0, 100_000, 1, 1).selectExpr(
        "string(id) AS key", "hash(id) AS value"
    )
    with store.commit() as commit:
        commit.upsert("t", base, ["key"])
    (base_dir,) = store.snapshot().folders("t")
    for index in range(70):
        with store.commit() as commit:
            delete_keys = pairs((str(index), 0)).select("key")
            commit.upsert("t", pairs(("newest", index)), ["key"], remove=delete_keys)
            if index < 20:
                commit.append("log", pairs(("entry", index)))
    snapshot = store.snapshot()
    assert snapshot.folders("t")[0].uri == base_dir.uri
    assert max(len(snapshot.folders(name)) for name in ("t", "log")) <= 16
    assert store.read("t").count() == 100_000 - 70 + 1
    assert collect_sorted_rows(store.read("t").filter("key = 'newest'")) == [
        ("newest", 69)
    ]
    assert sorted(row.value for row in store.read("log").collect()) == list(range(20))


def test_read_returns_highest_version_per_key_across_commits(spark, store):
    batches = [
        [
            ("a", 5, "first"),
            ("b", None, "undated"),
            ("c", 1, "alone"),
            (None, 2, "kept"),
        ],
        [("a", 4, "late"), ("b", 0, "dated"), (None, 1, "late")],
        [("a", 5, "tied"), ("b", None, "late"), ("d", None, "new")],
    ]
    expected = {}
    for rows in batches * 2:
        with store.commit() as commit:
            batch = create_df(
                spark, rows, "key string, version int, note string"
            ).coalesce(1)
            commit.add_versions("t", batch, ["key"], ["version"])
        for row in rows:
            candidates = expected.get(row[0], row), row
            expected[row[0]] = max(
                candidates, key=lambda r: -1 if r[1] is None else r[1]
            )
        assert collect_sorted_rows(store.read("t")) == sorted(
            expected.values(), key=repr
        )
        lookup_keys = create_df(spark, [("a",)], "key string")
        assert collect_sorted_rows(
            store.snapshot().read("t", matching=lookup_keys)
        ) == [("a", 5, "first")]
    assert len(store.snapshot().folders("t")) < 6


def test_merge_latest_does_not_read_existing_rows(spark, store):
    def merge_batch(*rows):
        records = [(*row, "e1", "train", [0.5], None) for row in rows]
        upserts.merge_latest(
            store, create_df(spark, records, SCHEMAS["feature_records"])
        )

    merge_batch((1, 2, "a"), (2, 1, "b"))
    store_dir = Path(store.root.uri.removeprefix("file:"))
    original_files = {path: path.read_bytes() for path in store_dir.rglob("*.parquet")}
    assert original_files
    # Deliberately corrupt the stored files so that any attempt to read them fails.
    for path in original_files:
        path.write_bytes(b"not Parquet")
    merge_batch((3, 1, "a"), (4, 2, "b"))
    for path, content in original_files.items():
        path.write_bytes(content)
    assert collect_sorted_rows(
        store.read(upserts.LATEST_RECORDS_TABLE).select("id", "row_id")
    ) == [("a", 1), ("b", 4)]


def test_missing_table_error_includes_table_name(store):
    with pytest.raises(LookupError, match="no table named 'means'"):
        store.read("means")


def make_out_of_order_batches(spark, tables):
    """Split the records into three batches and return them out of order, with one replayed."""
    records = read_table(spark, tables, "feature_records")
    first, second, third = split_by_range(records, col("row_id"), 3)
    return [third, first, third, second]


def test_latest_records_ignore_batch_order_and_replays(spark, store, handmade_tables):
    for batch in make_out_of_order_batches(spark, handmade_tables):
        upserts.merge_latest(store, batch)
    expected = run_duckdb_query(handmade_tables, releases.LATEST_RECORDS_SQL)
    assert_same_rows(store.read(upserts.LATEST_RECORDS_TABLE), expected)
    missing_id_rows = run_duckdb_query(
        handmade_tables, "FROM feature_records WHERE coalesce(id, '') = ''"
    )
    assert_same_rows(store.read(upserts.MISSING_ID_TABLE), missing_id_rows)


def test_refreshed_means_ignore_batch_order_and_replays(spark, store, handmade_tables):
    for batch in make_out_of_order_batches(spark, handmade_tables):
        upserts.refresh_era_means(store, batch)
    expected = run_duckdb_query(handmade_tables, releases.CURRENT_ERA_MEANS_SQL)
    assert_same_rows(upserts.read_stored_era_means(store), expected)


def test_superseded_outlier_does_not_affect_refreshed_means(spark, store):
    batches = [
        [
            (1, 1, "a", "e1", [1e300]),
            (2, 1, "b", "e1", [0.25]),
            (3, 1, "c", "e2", [7.0]),
        ],
        [(4, 2, "a", "e1", [0.5]), (5, 2, "c", "e1", [0.75])],
    ]
    for rows in batches:
        records = [(*row[:4], "train", row[4], None) for row in rows]
        upserts.refresh_era_means(
            store, create_df(spark, records, SCHEMAS["feature_records"]), width=1
        )
    assert upserts.read_stored_era_means(store).collect() == [("e1", 0, 3, 0.5)]
