"""Read landing zone files as streams and run streaming queries over them."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from yieldloom.sources.schemas import Table
from yieldloom.sources.store import Store


@dataclass(frozen=True)
class LandingZone:
    """A streaming source for Parquet files under ``<folder>/<table name>/``, listed recursively.

    Attributes:
        folder: The landing folder. A table's subfolder must exist before its stream starts.
        interval: Processing-time trigger interval, such as ``"5 minutes"``. If unset, the stream
            processes all available files and stops, which suits scheduled runs.
        files_per_batch: Maximum number of files per table in each micro-batch.
    """

    folder: str
    interval: str | None = None
    files_per_batch: int | None = None

    def stream(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read the table's landing files as a streaming DataFrame with its declared schema."""
        reader = spark.readStream.schema(table.ddl).option("recursiveFileLookup", True)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(f"{self.folder}/{table.name}")

    def start(
        self,
        store: Store,
        name: str,
        stream_df: DataFrame,
        batch_handler: Callable[[DataFrame], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Pass each micro-batch to ``batch_handler``, resuming from the checkpoint in ``store``."""
        return self.start_numbered(
            store,
            name,
            stream_df,
            lambda batch_df, _: batch_handler(batch_df),
            output_mode,
        )

    def start_numbered(
        self,
        store: Store,
        name: str,
        stream_df: DataFrame,
        batch_handler: Callable[[DataFrame, int], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Like :meth:`start`, but also pass the batch ID, which is stable across replays."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", store.output_path(f"checkpoints/{name}"))
            .trigger(**trigger)
            .foreachBatch(batch_handler)
            .start()
        )
