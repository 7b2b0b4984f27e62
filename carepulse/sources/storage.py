"""Where jobs write: the shared warehouse folder, table writes and lineage cuts.

Outputs and streaming checkpoints live under one warehouse folder that every
executor can reach. It is taken from the session: ``spark.carepulse.warehouse`` if
set, else a ``carepulse`` folder inside the cluster's ``spark.checkpoint.dir``.
Only a local-mode session with neither setting falls back to a fresh temporary
folder; on a cluster that is an error, because a machine-local folder is not
shared and would not survive the loss of an executor.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WAREHOUSE_CONF = "spark.carepulse.warehouse"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def warehouse(spark: SparkSession) -> str:
    """The shared folder for job outputs, resolved once per session."""
    base = spark.conf.get(WAREHOUSE_CONF, None)
    if base:
        return base.rstrip("/")
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if configured:
        base = configured.rstrip("/") + "/carepulse"
    elif current:
        base = current.rstrip("/") + "/carepulse"
    elif _is_local(spark):
        base = tempfile.mkdtemp(prefix="carepulse-")
    else:
        raise RuntimeError(
            "set spark.checkpoint.dir (or spark.carepulse.warehouse) to a folder shared by the cluster"
        )
    spark.conf.set(WAREHOUSE_CONF, base)
    return base


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure reliable checkpoints have a shared folder; returns it."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = warehouse(spark) + "/checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame to the shared checkpoint folder and drop its lineage.

    Used between rounds of iterative jobs so plans stay small and a lost executor
    recomputes from the last checkpoint, not from the raw tables.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written_step(df: DataFrame) -> DataFrame:
    """A step's rows as a table in a new folder of the warehouse, read back.

    Like :func:`cut_lineage`, but columnar and compressed, with a size that the planner knows,
    and without the constraints of the plan behind it, which pile up over many rounds."""
    path = f"{warehouse(df.sparkSession)}/steps/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_location(spark: SparkSession, name: str, source: str | None = None) -> str:
    """Location of an output table in the warehouse; with a source folder, the table
    built from that folder (so runs over different inputs never overwrite each other)."""
    base = f"{warehouse(spark)}/tables/{name}"
    return f"{base}/{source_tag(source)}" if source else base


def source_tag(*parts: str) -> str:
    """A short stable tag for a set of inputs, used to keep outputs of different
    inputs (for example two data folders) apart."""
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:12]


def write_table(
    df: DataFrame,
    name: str,
    partition_by: list[str] | None = None,
    location: str | None = None,
    replace_partitions: bool = False,
    source: str | None = None,
) -> DataFrame:
    """Write a DataFrame as a table and return the table read back (so callers continue
    from the written data). :func:`stored_table` reads it later.

    Rows go to a new folder, and only when all are written does one small file name that
    folder as the table's version. So a write that fails leaves the last table as it was, and
    whoever is reading it reads on. Earlier versions are kept.

    By default the whole table is replaced. With ``replace_partitions`` only the
    partitions present in `df` are replaced and all others are kept, so reloading a
    day rewrites that day alone.
    """
    spark = df.sparkSession
    path = location or table_location(spark, name, source)
    version = f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.partitionBy(*(partition_by or [])).parquet(f"{path}/rows/version={version}")
    replaces = F.array(*[F.lit(c) for c in partition_by or []]) if replace_partitions else F.lit(None)
    row = spark.range(0, 1, 1, 1).select(F.lit(version).alias("version"), replaces.cast("array<string>").alias("replaces"))
    row.write.mode("append").parquet(f"{path}/versions")
    if replace_partitions:
        return stored_table(spark, path)
    return spark.read.parquet(f"{path}/rows/version={version}")


def stored_table(spark: SparkSession, location: str) -> DataFrame:
    """The table that :func:`write_table` last wrote to a location: its last whole version, with
    the partitions that later versions replaced."""
    log = spark.read.schema("version string, replaces array<string>").parquet(f"{location}/versions")
    whole = log.where(F.col("replaces").isNull()).agg(F.max("version").alias("whole"))
    live = log.join(whole, F.col("whole").isNull() | (F.col("version") >= F.col("whole")))
    versions = live.select("version", "replaces").orderBy("version").collect()  # a row per reload
    if not versions:
        raise FileNotFoundError(f"no table has been written to {location}")
    folders = [f"{location}/rows/version={v.version}" for v in versions]
    if len(folders) == 1:
        return spark.read.parquet(folders[0])
    rows = spark.read.option("basePath", f"{location}/rows").parquet(*folders)
    keys = versions[-1].replaces
    latest = rows.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.max("version").alias("_version"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return rows.join(latest, [F.col("version") == F.col("_version"), *same], "left_semi").drop("version")
