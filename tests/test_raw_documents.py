"""Tests for loading saved responses. All responses, including the corrupt ones, are synthetic."""

import gzip
import json
import os
from pathlib import Path
from urllib.parse import quote

import pytest

from rinkline.jobs.raw_documents import load_responses
from rinkline.plans.catalog import QUERIES
from rinkline.session import LOADED_DOCUMENTS_KEY
from rinkline.sources.documents import DOCUMENT_VALIDATORS
from rinkline.sources.responses import (
    WHOLE_FILE_SEPARATOR,
    LINES,
    RECORDS,
    read_responses,
)
from rinkline.sources.tables import Tables
from tests.comparing import assert_same_rows, run_reference_sql
from tests.made_up import write_tables

FETCH_METADATA = {
    "league": 'a,"body":b',
    "odds_date": "2026-02-22",
    "game_id": "7",
    "fetched_at": "2026-01-05T03:00:00.000001Z",
}


def make_json_record(body: str | None, **metadata) -> str:
    metadata_json = json.dumps(metadata, default=lambda value: value.isoformat())
    return metadata_json if body is None else f'{metadata_json[:-1]}, "body":{body}}}'


def save(base_dir: Path, records: list[str], separator: str) -> str:
    (base_dir / "nested").mkdir(parents=True)
    for path, file_records in (
        (base_dir / "a.json", records[::2]),
        (base_dir / "nested" / "b.json", records[1::2]),
    ):
        path.write_bytes(separator.join(file_records).encode() + b"\n")
    return str(base_dir)


def test_document_tables_round_trip_through_response_files(
    spark, awkward, awkward_rows, configure, tmp_path
):
    source_dirs = {
        name: save(
            tmp_path / name,
            [make_json_record(**row) for row in awkward_rows[name]],
            RECORDS,
        )
        for name in DOCUMENT_VALIDATORS
    }
    loaded = load_responses(spark, source_dirs, str(tmp_path / "loaded"), RECORDS)
    assert loaded.count() == sum(
        len(awkward_rows[name]) for name in DOCUMENT_VALIDATORS
    )

    configure({LOADED_DOCUMENTS_KEY: str(tmp_path / "loaded")})
    input_without_documents = write_tables(
        tmp_path / "input", **awkward_rows | dict.fromkeys(DOCUMENT_VALIDATORS, [])
    )
    for name in ("schedule_board", "game_context", "roster_players", "odds_quotes"):
        assert_same_rows(
            QUERIES[name](spark, input_without_documents),
            run_reference_sql(name, awkward),
        )


def test_load_validates_each_response_and_is_idempotent(spark, tmp_path):
    cases = [
        (
            "landing",
            '{"homeTeam": {"abbrev": "A"}, "awayTeam": {"abbrev": 5}}',
            "ok",
            1,
        ),
        (
            "right_rail",
            '{"gameInfo": {"homeTeam": {"scratches": [{}, 7]}, "awayTeam": {"scratches": [{}]}}}',
            "ok",
            3,
        ),
        ("play_by_play", '{"rosterSpots": "none", "body": {"doc_id": 99}}', "ok", 0),
        ("Landing", None, "unknown_kind", None),
        *(
            ("landing", body, "unreadable", None)
            for body in (None, "", "[]", '"{}"', '{"a": {}', "<p>}</p>")
        ),
        *(
            ("landing", body, "unreadable", None)
            for body in ("{}}", '{}, "doc_id": 99', '{"a": "\t"}', "{'a': 1}")
        ),
    ]
    records = [
        make_json_record(body, doc_id=doc_id, doc_kind=kind, **FETCH_METADATA)
        for doc_id, (kind, body, *_) in enumerate(cases)
    ]
    odds = [
        make_json_record("[]", doc_id=status, http_status=status, **FETCH_METADATA)
        for status in (200, 404)
    ]
    source_dirs = {
        "game_docs": save(tmp_path / "games", [*records, "", '{"doc_id": 5'], LINES),
        "odds_docs": save(tmp_path / "odds", odds, LINES),
    }
    for _ in range(2):
        loaded = load_responses(spark, source_dirs, str(tmp_path / "loaded"))
    actual = loaded.selectExpr("coalesce(doc_id, 999)", "verdict", "items").collect()
    extra_expected = [(200, "ok", 0), (404, "failed", None), (999, "bad_record", None)]
    assert sorted(actual) == [
        *((doc_id, *case[2:]) for doc_id, case in enumerate(cases)),
        *extra_expected,
    ]
    assert (
        loaded.filter("unix_micros(fetched_at) = 1767582000000001").count()
        == len(cases) + 2
    )

    quarantine = spark.read.parquet(
        str(tmp_path / "loaded" / "quarantine" / "game_docs")
    ).select("doc_id", "body")
    rejected_bodies = {
        doc_id: body
        for doc_id, (_, body, status, _) in enumerate(cases)
        if status != "ok"
    }
    assert dict(quarantine.collect()) == rejected_bodies | {None: '{"doc_id": 5'}


def write_raw_files(base_dir: Path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(content)
        os.utime(base_dir / name, (1_000, 1_000))
    return str(base_dir)


@pytest.mark.parametrize("table", DOCUMENT_VALIDATORS)
def test_whole_file_responses_match_source_table(
    spark, awkward, awkward_rows, table, tmp_path
):
    def build_partition_path(row: dict) -> str:
        names = [*(name for name in row if name not in ("doc_id", "body")), "doc_id"]
        return (
            "/".join(f"{name}={quote(str(row[name]), safe='+ ')}" for name in names)
            + ".json"
        )

    source_dir = write_raw_files(
        tmp_path,
        {
            build_partition_path(row): row["body"].encode()
            for row in awkward_rows[table]
            if row["body"]
        },
    )
    actual = read_responses(spark, source_dir, table, WHOLE_FILE_SEPARATOR).drop("file")
    assert sorted(actual.collect()) == sorted(
        Tables(spark, awkward).read(table).filter("body <> ''").collect()
    )


def test_whole_file_load_defaults_metadata_and_records_quarantined_paths(
    spark, tmp_path
):
    partition = "league=A%2FB+/odds_date=2026-02-22"
    valid_files = {
        f"{partition}/morning.json": b"[\r\n]",
        f"{partition}/evening.json.gz": gzip.compress(b"[\r\n]"),
        f"{partition}/fetched_at=1970-01-01T00%3A00%3A05.json": b"[]",
        f"{partition}/fetched_at=1970-01-01T01%3A00%3A07+01%3A00/a.json": b"[]",
        f"{partition}/fetched_at=1970-01-02/a.json": b"[]",
    }
    rejection_reasons = {
        f"{partition}/http_status=429/a.json": "failed",
        f"{partition}/cut off.json": "unreadable",
        f"{partition}/fetched_at=noon/a.json": "bad_record",
        "league=A/a.json": "bad_record",
    }
    ids_by_run = []
    for run_dir in (tmp_path / "first", tmp_path / "second"):
        source_dir = write_raw_files(
            run_dir / "saved",
            valid_files
            | dict.fromkeys(rejection_reasons, b"[{")
            | {f"{partition}/empty.json": b""},
        )
        load_responses(
            spark, {"odds_docs": source_dir}, str(run_dir), WHOLE_FILE_SEPARATOR
        )
        stored = spark.read.parquet(f"{run_dir}/odds_docs").selectExpr(
            "unix_seconds(fetched_at)", "league", "doc_id"
        )
        rows = sorted(stored.collect())
        assert [row[:2] for row in rows] == [
            (seconds, "A/B+") for seconds in (5, 7, 1_000, 1_000, 86_400)
        ]
        rejected = spark.read.parquet(f"{run_dir}/quarantine/odds_docs").select(
            "file", "verdict"
        )
        assert dict(rejected.collect()) == {
            f"file:{source_dir}/{name}": reason
            for name, reason in rejection_reasons.items()
        }
        ids_by_run.append({row.doc_id for row in rows})
    assert ids_by_run[0] == ids_by_run[1]
    assert len(ids_by_run[0]) == len(valid_files)


def test_load_rejects_unknown_table(spark):
    with pytest.raises(ValueError, match="odds_docs"):
        load_responses(spark, {"weather": "nowhere"}, "nowhere")
