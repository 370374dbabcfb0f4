"""Batch logs: idempotent micro-batch sinks and the keyed views that read them.

``BatchLog.write(df, batch_id)`` writes ``<root>/batch_id=<n>/`` with overwrite, so
when Structured Streaming replays an unfinished micro-batch after a restart it
rewrites the same folder instead of adding rows. Readers see the log through a
view that keeps, per key, the newest version: the latest batch, or the highest
version columns such as (issued_at, forecast_id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class BatchLog:
    """Parquet parts of one logical table, one folder per micro-batch id."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write(self, df: DataFrame, batch_id: int, partition_by: list[str] | None = None) -> None:
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.root}/batch_id={batch_id}")

    def exists(self) -> bool:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(path) and len(fs.listStatus(path)) > 0

    def read(self, schema: StructType | None = None) -> DataFrame:
        """All logged rows with their ``batch_id``; an empty frame of ``schema`` before the first batch."""
        if not self.exists():
            if schema is None:
                raise FileNotFoundError(self.root)
            return self.spark.createDataFrame([], schema).withColumn("batch_id", F.lit(None).cast("long"))
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.root).withColumn("batch_id", F.col("batch_id").cast("long"))


def newest_batch(log: BatchLog) -> DataFrame | None:
    """The rows of the highest batch id in the log, read from that one folder; None before the first batch."""
    if not log.exists():
        return None
    jvm = log.spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(log.root)
    fs = path.getFileSystem(log.spark.sparkContext._jsc.hadoopConfiguration())
    ids = [int(st.getPath().getName().split("=", 1)[1]) for st in fs.listStatus(path)
           if st.isDirectory() and st.getPath().getName().startswith("batch_id=")]
    if not ids:
        return None
    newest = max(ids)
    return log.spark.read.parquet(f"{log.root}/batch_id={newest}").withColumn("batch_id", F.lit(newest).cast("long"))


def latest_per_key(log: DataFrame, keys: list[str], version: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``version`` tuple (then the latest batch)."""
    cols = [c for c in log.columns if c not in keys and c != "batch_id"]
    best = log.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.struct(*version, "batch_id")).alias("_row"))
    return best.select(*keys, "_row.*")


def latest_group(log: DataFrame, group: list[str], version: list[str]) -> DataFrame:
    """All rows of each group's newest version: a refetched group's older rows disappear together."""
    newest = log.groupBy(*group).agg(F.max(F.struct(*version)).alias("_v"))
    cond = [log[g].eqNullSafe(newest[g]) for g in group] + [F.struct(*[log[v] for v in version]) == newest["_v"]]
    return log.join(newest, cond, "left_semi")


def run_available(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> None:
    """Process every file available now in micro-batches, then stop; progress and state go to ``checkpoint``."""
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
