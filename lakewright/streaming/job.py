"""Base classes for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lakewright.sinks.keyed import KeyedTable


class StreamJob(ABC):
    """Base class for a streaming job that maintains its tables and checkpoint under ``root``.

    Spark logs a micro-batch's offsets before running it and commits it afterwards. If the job stops in between,
    Spark replays the same input with the same batch id, so batch writes must be idempotent.

    Jobs do not set watermarks, because out-of-order rows must never be dropped. Where the required state
    is as large as the data, it is kept in the job's own Parquet tables rather than the state store.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's main output table."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a ``trigger_interval`` such as ``"1 minute"``, or with ``availableNow`` by default."""
        trigger_options = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(**trigger_options)
            .foreachBatch(self.write_batch)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream_df).awaitTermination()


class UpsertJob(StreamJob):
    """Maintains one table keyed by ``keys``. Each batch upserts the rows updated by a streaming aggregation."""

    output_mode = "update"
    keys: tuple[str, ...]
    schema: StructType

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.table = KeyedTable(spark, f"{root}/table", self.schema, self.keys)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has_applied(batch_id):
            # The state store commits a batch only when its rows are consumed, so a replayed batch must still be read.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.table.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()
