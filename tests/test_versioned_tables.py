"""Tests for the keyed table commit log: time travel, version expiry, partial failures, and the betting lines table."""

import datetime as dt
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rinkline.jobs.lines import LineTable
from rinkline.session import MAX_BROADCAST_BYTES_KEY, TABLE_PARTS_KEY
from rinkline.sources import commit_log, keyed_table, storage
from rinkline.sources.commit_log import CommitLog
from rinkline.sources.keyed_table import KeyedTable
from rinkline.sources.storage import create_local_dataframe
from tests.made_up import MATCH_DAY, parse_date, make_rows


def stop(*_):
    raise InterruptedError


def list_partition_dirs(table_dir: Path) -> set[str]:
    return {
        str(path.relative_to(table_dir))
        for path in table_dir.glob("data/*/version=*/part=*")
    }


@pytest.fixture
def counting(spark, configure, tmp_path) -> KeyedTable:
    """Return a single-partition table with six versions, each setting the same key's value to its version number."""
    configure({TABLE_PARTS_KEY: "1"})
    table = KeyedTable(spark, str(tmp_path), ["key"], snapshot_every=2)
    table.upsert_each(
        spark.range(6).selectExpr("'a' AS key", "id AS value", "id"),
        "id",
        list("uvwxyz"),
    )
    return table


def test_keyed_table_reads_only_committed_updates(
    spark, configure, monkeypatch, tmp_path
):
    configure({TABLE_PARTS_KEY: "1"})
    table = KeyedTable(spark, str(tmp_path), ["key"], snapshot_every=3)
    expected = {}
    for version, keys in enumerate(["ab", "bc", "", "a", "d", "b"]):
        update = dict.fromkeys(keys, version)
        table.upsert(
            create_local_dataframe(spark, update.items(), "key string, value int")
        )
        expected |= update
        assert dict(table.read().collect()) == expected
    assert {Path(file).parents[1].name for file in table.read().inputFiles()} == {
        "version=4",
        "version=5",
    }
    assert dict(table.read(version=2).collect()) == {"a": 0, "b": 1, "c": 1}

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CommitLog, "commit", stop)
        table.upsert(
            create_local_dataframe(
                spark, [("a", -1), ("z", -1)], "key string, value int"
            )
        )
    assert (dict(table.read().collect()), table.unused_folders()) == (expected, [])
    table.upsert(create_local_dataframe(spark, [("a", 9)], "key string, value int"))
    assert dict(table.read().collect()) == expected | {"a": 9}
    assert len(table.unused_folders()) == 1


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_upsert_replaces_all_rows_for_grouped_key(
    spark, configure, tmp_path, broadcast_bytes
):
    configure({TABLE_PARTS_KEY: "1", MAX_BROADCAST_BYTES_KEY: broadcast_bytes})
    table, expected = (
        KeyedTable(spark, str(tmp_path), ["key"], snapshot_every=3, grouped=True),
        {},
    )
    for update in (
        {"a": [1, 1, 2], "b": [3, 4], "c": [5]},
        {"a": [6, 7]},
        {"d": [8, 8]},
        {"b": [9]},
    ):
        deletes_df = (
            create_local_dataframe(spark, [("c",)], "key string")
            if "d" in update
            else None
        )
        rows = [(key, value) for key, values in update.items() for value in values]
        table.upsert(
            create_local_dataframe(spark, rows, "key string, value int"), deletes_df
        )
        expected |= update | ({"c": []} if deletes_df else {})
        assert sorted(table.read().collect()) == [
            (key, value) for key in sorted(expected) for value in expected[key]
        ]
    assert {Path(file).parents[1].name for file in table.read().inputFiles()} == {
        "version=3"
    }


def test_single_key_read_and_compaction_touch_one_partition(spark, configure, tmp_path):
    configure({TABLE_PARTS_KEY: "8"})
    table = KeyedTable(spark, str(tmp_path), ["id"], snapshot_every=2)
    table.upsert(spark.range(400).withColumn("value", F.lit(0)))
    configure({TABLE_PARTS_KEY: "3"})
    for value in (1, 2):
        table.upsert(spark.range(1).withColumn("value", F.lit(value)))
    partition_df = table.read(spark.range(1))
    assert len({path.name for path in tmp_path.glob("data/*/version=[12]/part=*")}) == 1
    assert [Path(file).parents[1].name for file in partition_df.inputFiles()] == [
        "version=2"
    ]
    assert partition_df.count() < 100
    assert dict(table.read().collect()) == dict.fromkeys(range(400), 0) | {0: 2}


def test_read_is_bounded_and_expiry_preserves_rows_after_500_versions(
    spark, configure, monkeypatch, tmp_path
):
    configure({TABLE_PARTS_KEY: "3"})
    table = KeyedTable(spark, str(tmp_path), ["key"], snapshot_every=4)
    keys = [-1, *(i % 37 for i in range(499))]
    changes = create_local_dataframe(
        spark,
        [(key, i, i) for i, key in enumerate(keys)],
        "key int, value int, step int",
    )
    table.upsert_each(changes.filter("step < 498"), "step", [""] * 498)
    for step in (498, 499):
        table.upsert(changes.filter(F.col("step") == step).drop("step"))

    exists_calls = []
    with monkeypatch.context() as patch:
        patch.setattr(
            commit_log,
            "exists",
            lambda *args: exists_calls.append(args) or storage.exists(*args),
        )
        patch.delattr(keyed_table, "matching_paths")
        assert len(table.read().inputFiles()) <= 3 * 4
    assert len(exists_calls) < 30

    assert table.expire(3) == []
    assert table.log.versions() == range(497, 500)
    for version in table.log.versions():
        assert dict(table.read(version=version).collect()) == {
            key: i for i, key in enumerate(keys[: version + 1])
        }
    assert list_partition_dirs(tmp_path) == set().union(
        *(table.log.read(v).paths() for v in range(497, 500))
    )
    for version, reason in ((496, "expired"), (500, "not been stored")):
        with pytest.raises(FileNotFoundError, match=reason):
            table.read(version=version)


def test_no_version_rewrites_entire_table(spark, configure, tmp_path):
    configure({TABLE_PARTS_KEY: "4"})
    table = KeyedTable(spark, str(tmp_path), ["id"], snapshot_every=2)
    table.upsert_each(
        spark.range(280).selectExpr("id", "id % 7 AS step"), "step", [""] * 7
    )
    dir_counts_by_version = [
        list(map(len, table.log.read(version).folders)) for version in range(1, 7)
    ]
    assert all(
        dir_counts.count(1) <= 2 and max(dir_counts) <= 4
        for dir_counts in dir_counts_by_version
    )
    assert table.read().count() == 280


def test_upsert_persists_deletes_and_evolves_schema(spark, counting):
    updates_df = create_local_dataframe(
        spark, [("b", 1, "new")], "key string, value long, note string"
    )
    counting.upsert(updates_df, removed=updates_df.selectExpr("'a' AS key"))
    for _ in range(2):
        counting.upsert(updates_df.drop("note"))
    actual = [counting.read(version=version).collect() for version in (5, 6, 8)]
    assert actual == [[("a", 5)], [("b", 1, "new")], [("b", 1, None)]]
    assert spark.read.parquet(*counting.read().inputFiles()).count() == 1


def test_interrupted_expiry_leaves_retained_versions_readable(counting, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            keyed_table, "release", lambda *args: storage.release(*args) and stop()
        )
        counting.expire(1)
    assert [
        counting.read(version=version).first().value
        for version in counting.log.versions()
    ] == [2, 3, 4, 5]
    counting.expire(1)
    assert (
        list(counting.log.versions()),
        counting.read().first().value,
        len(counting.unused_folders()),
    ) == ([5], 5, 1)


def test_expiry_lists_but_does_not_delete_dirs_from_previous_runs(
    spark, counting, monkeypatch, tmp_path
):
    assert not storage.release(spark, f"{next(tmp_path.glob('data/*'))}/../../_log")
    monkeypatch.setattr(storage, "_made_here", set())
    paths_before = set(tmp_path.rglob("*"))
    unused_dirs = counting.expire(2)
    assert (len(unused_dirs), unused_dirs) == (4, counting.unused_folders())
    assert paths_before < set(tmp_path.rglob("*"))
    assert (list(counting.log.versions()), counting.read().first().value) == ([4, 5], 5)


def test_version_cannot_be_committed_twice(counting):
    with pytest.raises(FileExistsError):
        counting.log.commit(counting.log.read())


def test_line_table_uses_latest_valid_document_per_day(spark, dataset, tmp_path):
    def make_doc(
        doc_id: int, league: str, day: int, *points: float, status: int = 200
    ) -> tuple:
        markets = [
            {"key": "totals", "outcomes": [{"point": point}]} for point in points
        ]
        body = json.dumps([{"home_team": "A", "bookmakers": [{"markets": markets}]}])
        return (
            doc_id,
            league,
            MATCH_DAY,
            status,
            dt.datetime(2026, 2, day, 23, tzinfo=dt.UTC),
            body,
        )

    def commit(*docs: tuple) -> list[dt.date]:
        return lines.commit(
            dataset(odds_docs=make_rows("odds_docs", *docs)).read("odds_docs")
        )

    lines = LineTable(spark, str(tmp_path))
    assert (commit(), lines.history().count()) == ([], 0)
    initial_docs = [
        make_doc(1, "N", 1, 9),
        make_doc(2, "N", 1, 5, 6),
        make_doc(3, "S", 1, 4),
        make_doc(4, "S", 2, 7, status=500),
    ]
    assert (commit(*initial_docs), commit(*initial_docs)) == (
        [parse_date("2026-02-01"), parse_date("2026-02-02")],
        [],
    )
    late_stale_doc = make_doc(0, "N", 1, 1)
    late_new_doc = make_doc(5, "W", 2, 8)
    no_quotes_doc = make_doc(6, "S", 5)
    assert commit(late_stale_doc, late_new_doc, no_quotes_doc) == [
        parse_date("2026-02-05")
    ]
    lines.table.expire(2)
    actual = sorted(
        lines.history().select("version", "league", "quotes", "total_line").collect()
    )
    assert actual == [
        (2, "N", 2, 5.5),
        (2, "S", 1, 4),
        (3, "N", 2, 5.5),
        (3, "W", 1, 8),
    ]
    with pytest.raises(FileNotFoundError, match="expired"):
        lines.read(1)
