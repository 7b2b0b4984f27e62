"""An upsert sink for micro-batches on plain Parquet: a log partitioned by batch id.

Each micro-batch writes its rows into its own ``batch_id=<n>`` partition with
dynamic partition overwrite, so a batch replayed after a failure rewrites exactly
the same partition and nothing is counted twice. The current table is the row of
the latest batch for every key (upsert semantics). No row is ever rewritten in
place, so a reader never sees a half-written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH = "batch_id"


def append_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own partition of the log (idempotent)."""
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(root)
    )


def read_log(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Every row of the log with its batch id; empty (with the given schema) before the
    first batch has been written."""
    full = StructType(list(schema.fields) + [StructField(BATCH, LongType(), True)])
    try:
        return spark.read.schema(full).parquet(root)
    except Exception as exc:  # the folder does not exist before the first batch
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], full)
        raise


def latest_row(log: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: the row of its latest batch.

    A max_by aggregate rather than a window: it combines on every map task, so a key
    written by many batches ships one row per task to the shuffle.
    """
    values = [c for c in log.columns if c not in keys and c != BATCH]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_row"))
    return latest.select(*[F.col(c) if c in keys else F.col("_row")[c].alias(c) for c in log.columns if c != BATCH])
