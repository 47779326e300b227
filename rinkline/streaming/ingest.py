"""Streaming ingestion and cleaning of games."""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rinkline.dataset import Dataset
from rinkline.operators.games import with_base_columns, with_load_status
from rinkline.sources.storage import write_table
from rinkline.streaming.sinks import start


@dataclass(frozen=True)
class GameIngest:
    """Appends incoming games to `arrived_games`, under `area=accepted` or, with their status, `area=quarantine`.

    Writes are idempotent: each micro-batch overwrites its own directory, so retries never lose or duplicate games.
    """

    name: ClassVar[str] = "arrived_games"

    data: Dataset
    folder: str

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query, or resume it from its checkpoint."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            write_table(
                self._cleaned(batch_df),
                self.folder,
                f"{self.name}/batch={batch_id}",
                partition_by="area",
            )

        return start(
            self.data.stream("games"),
            write_batch,
            f"{self.folder}/{self.name}/_checkpoint",
            interval,
        )

    def read(self) -> DataFrame:
        """Read all ingested games. Filtering on `area` prunes the scan to the accepted or quarantine partitions."""
        schema = self._cleaned(self.data.read("games")).schema
        return (
            self.data.spark.read.schema(schema)
            .parquet(f"{self.folder}/{self.name}")
            .drop("batch")
        )

    def _cleaned(self, games: DataFrame) -> DataFrame:
        cleaned_df = with_base_columns(
            with_load_status(games, self.data.teams, self.data.aliases)
        )
        return cleaned_df.withColumn(
            "area", F.expr("if(status = 'kept', 'accepted', 'quarantine')")
        )
