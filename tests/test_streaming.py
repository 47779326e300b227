"""Check that streaming results match batch results regardless of arrival order or restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from rinkline.plans import streams
from rinkline.streaming import ingest, sinks
from tests.comparing import assert_same_rows, run_reference_sql
from tests.made_up import make_series, team, write_part, write_tables

STREAM_SOURCE_TABLES = {
    "stream_games_ingest": "games",
    "stream_season_table": "games",
    "stream_team_fatigue": "games",
    "stream_pair_forecast": "games",
    "stream_line_movement": "odds_docs",
    "stream_game_context": "game_docs",
    "stream_scratch_counts": "scratches",
}


def start_and_stop_after_writing(stream, write, *settings, start=sinks.start):
    """Start a stream that fails after writing a micro-batch but before Spark commits it to the checkpoint."""

    def write_then_fail(batch_df, batch_id):
        write(batch_df, batch_id)
        raise InterruptedError("stopped on purpose")

    return start(stream, write_then_fail, *settings)


@pytest.mark.parametrize(("name", "source"), STREAM_SOURCE_TABLES.items())
def test_out_of_order_stream_matches_batch_after_restart(
    spark, awkward_rows, monkeypatch, tmp_path, name, source
):
    shuffled_rows = random.Random(5).sample(
        awkward_rows[source], len(awkward_rows[source])
    )
    query = getattr(streams, name)
    output_dir = str(tmp_path / "output")
    input_dir = write_tables(
        tmp_path / "input", **{**awkward_rows, source: shuffled_rows[::2]}
    )
    assert_same_rows(
        query(spark, input_dir, output_dir), run_reference_sql(name, input_dir)
    )

    write_part(tmp_path / "input", "second", **{source: shuffled_rows[1::2]})
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        for module in (sinks, ingest):
            patch.setattr(module, "start", start_and_stop_after_writing)
        query(spark, input_dir, output_dir)
    assert_same_rows(
        query(spark, input_dir, output_dir), run_reference_sql(name, input_dir)
    )


@pytest.mark.parametrize("name", ["stream_team_fatigue", "stream_pair_forecast"])
def test_stream_matches_batch_when_history_exceeds_state_limit(spark, tmp_path, name):
    games = make_series("A", "B", 900, 0.4)
    query = getattr(streams, name)
    output_dir = str(tmp_path / "output")
    input_dir = write_tables(
        tmp_path / "input",
        teams=[team("A"), team("B", lon=40.0)],
        games=games[::3] + games[1::3],
    )
    query(spark, input_dir, output_dir)
    write_part(tmp_path / "input", "late", games=games[2::3])
    assert_same_rows(
        query(spark, input_dir, output_dir), run_reference_sql(name, input_dir)
    )
