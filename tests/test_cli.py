import pytest

from rinkline.cli import main
from rinkline.jobs.incremental import fixture_table
from rinkline.jobs.lines import LineTable
from rinkline.plans.catalog import QUERIES
from rinkline.streaming.live_tables import ScratchCounts
from tests.made_up import make_edge_case_tables, make_rows, make_series


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)


def test_query_writes_result_to_parquet(spark, dataset, tmp_path):
    main(
        [
            "query",
            "pair_baseline",
            "--input",
            dataset(games=make_series("A", "B", 3)).folder,
            "--output",
            str(tmp_path),
        ]
    )
    assert [
        row.meetings
        for row in spark.read.parquet(str(tmp_path / "pair_baseline")).collect()
    ] == [3, 3]


def test_stream_processes_available_data_and_terminates(spark, dataset, tmp_path):
    data = dataset(scratches=make_rows("scratches", (1, "7", "home", "Ann")))
    main(
        ["stream", "scratch_counts", "--input", data.folder, "--output", str(tmp_path)]
    )
    assert tuple(ScratchCounts(data, str(tmp_path)).read().first()) == ("7", 1, 0)


def test_merge_creates_target_table(spark, dataset, tmp_path):
    data = dataset(schedule_docs=make_edge_case_tables()["schedule_docs"])
    main(["merge", "fixtures", "--input", data.folder, "--output", str(tmp_path)])
    assert fixture_table(spark, str(tmp_path)).read().count() == 3


def test_forecasts_single_match_without_documents(dataset, capsys):
    input_dir = dataset(games=make_series("A", "B", 12)).folder
    main(
        [
            "forecast",
            "a",
            "b",
            "01.03.26",
            "--input",
            input_dir,
            "--model",
            "small=extra_trees",
            "--set",
            "home_sog=50",
        ]
    )
    assert "extra_trees" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="no_history"):
        main(["forecast", "A", "C", "2026-03-01", "--input", input_dir])


def test_responses_are_loaded_and_counted(spark, capsys, tmp_path):
    # Synthetic response with a malformed body.
    metadata = '"doc_id": 1, "game_id": "7", "doc_kind": "landing", "fetched_at": "2026-01-05T03:00:00Z"'
    (tmp_path / "saved.json").write_text(f'{{{metadata}, "body": <html>}}')
    main(
        [
            "responses",
            "--table",
            f"game_docs={tmp_path}/saved.json",
            "--output",
            str(tmp_path / "loaded"),
        ]
    )
    assert "unreadable" in capsys.readouterr().out


def test_merges_lines_and_expires_old_versions(spark, awkward, capsys, tmp_path):
    main(["merge", "lines", "--input", awkward, "--output", str(tmp_path)])
    main(["expire", "--table", str(tmp_path / "lines"), "--keep", "2"])
    assert (
        len(LineTable(spark, str(tmp_path)).versions()),
        capsys.readouterr().out,
    ) == (2, "")
