"""Base class for streaming jobs that incrementally maintain a result table."""

from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterflow.operators.frames import cached
from meterflow.sources.dated_table import DatedTable, Grain, AppendOnlyTable
from meterflow.streaming.running import process_available_batches


class LiveTable(ABC):
    """A streaming result, stored in one directory with its state tables and checkpoint."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def update(self, stream: DataFrame) -> None:
        """Process all stream input that has arrived since the last call."""

        def apply_cached(batch: DataFrame, batch_id: int) -> None:
            with cached(batch):
                self.apply(batch, batch_id)

        process_available_batches(
            self.select(stream), apply_cached, f"{self._folder}/progress"
        )

    @abstractmethod
    def select(self, df: DataFrame) -> DataFrame:
        """Filter and project the input using only stateless, row-level transformations."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of selected rows. Replaying the latest batch must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""

    def _table(
        self,
        name: str,
        schema_ddl: str,
        dated_by: str,
        grain: Grain = "day",
        bucketed_by: Sequence[str] = (),
    ) -> DatedTable:
        path = f"{self._folder}/{name}"
        schema = StructType.fromDDL(schema_ddl)
        return DatedTable(self._spark, path, schema, dated_by, grain, bucketed_by)

    def _ledger(self, name: str, schema_ddl: str, dated_by: str) -> AppendOnlyTable:
        path = f"{self._folder}/{name}"
        schema = StructType.fromDDL(schema_ddl)
        return AppendOnlyTable(self._spark, path, schema, dated_by)


def append_new_reads(
    table: AppendOnlyTable, reads: DataFrame, batch_id: int
) -> Collection[str]:
    """Append the reads not seen in earlier batches and return the batch's day partitions.

    Duplicates of a read share its timestamp, so deduplication only scans those partitions.
    """
    days = table.periods_of(reads)
    if days:
        existing = table.read(days).filter(F.col("batch_id") < batch_id)
        new_reads = reads.distinct().join(existing, "read_id", "left_anti")
        table.put_batch(
            new_reads.withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id
        )
    return days
