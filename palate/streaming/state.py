"""State tables of the streaming jobs.

``BatchRing`` keeps the per-batch counters of the last ``slots`` batches.
Batch ``b`` owns slot ``b % slots`` and replaces it as a unit, so a retried
batch overwrites its own rows, state never holds more than ``slots`` batches,
and nothing is deleted: a slot is reused by batch ``b + slots``, after every
window that needs ``b`` (ending at most at ``b + W - 1 < b + slots``) has been
written.  Readers filter on the stored ``batch_no``, so a slot whose batch was
empty or is stale is never mistaken for another batch.

The place of a batch depends on the number of slots.  A ring with ``kept_count``
stores that number beside its slots and goes on with it when it is opened again
with another one, so that no batch is lost.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class BatchRing:
    def __init__(self, spark: SparkSession, path: str, slots: int, schema: str, kept_count: bool = False):
        if slots < 1:
            raise ValueError("a ring needs at least one slot")
        self.spark = spark
        self.path = path.rstrip("/")
        self.slots = self._stored_count(slots) if kept_count else slots
        self.schema = schema

    def _stored_count(self, slots: int) -> int:
        """The number of slots the ring was made with; stores ``slots`` for a new ring."""
        path = f"{self.path}-slots"
        try:
            return self.spark.read.schema("slots INT").parquet(path).first()["slots"]
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
        self.spark.createDataFrame([(slots,)], "slots INT").coalesce(1).write.parquet(path)
        return slots

    def _slot(self, batch_no: int) -> str:
        return f"{self.path}/slot={batch_no % self.slots}"

    def write(self, rows: DataFrame, batch_no: int) -> None:
        """Replace batch ``batch_no``'s slot with ``rows`` (may be empty)."""
        rows.withColumn("batch_no", F.lit(batch_no).cast("bigint")).write.mode("overwrite").parquet(
            self._slot(batch_no)
        )

    def read(self, first: int, last: int) -> DataFrame:
        """Rows of batches ``first .. last`` (negative batch numbers skipped)."""
        first = max(first, 0)
        batches = range(first, last + 1)
        if last - first + 1 > self.slots:
            raise ValueError("the range holds more batches than the ring keeps")
        paths = sorted({self._slot(b) for b in batches})
        return (
            self.spark.read.schema(self.schema)
            .parquet(*paths)
            .where(F.col("batch_no").between(first, last))
        )
