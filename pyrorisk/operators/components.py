"""Tables staged on shared storage, and connected components of a table of links."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyrorisk.session import checkpoint_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder under ``spark.checkpoint.dir`` and read back.

    Later steps start from the files, also when an executor that computed them is lost.
    """
    folder = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _with_least(links: DataFrame) -> DataFrame:
    """``links`` (u, v) with ``least``, the smallest of u and all its neighbours v."""
    least = links.groupBy("u").agg(F.min("v").alias("_v"))
    return links.join(least, "u").withColumn("least", F.least("u", "_v")).drop("_v")


def connected_components(links: DataFrame) -> DataFrame:
    """node and root, the smallest node that it is connected with, for every node of ``links`` (u, v).

    Each turn links larger neighbours, then smaller ones, to the least neighbour until
    every component is a star around its root. Minima are combined before they are
    shuffled, so a component may hold any share of the nodes.
    """
    links = staged(links.filter("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _with_least(both).filter("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        smaller = _with_least(larger)
        links = staged(smaller.select("u", F.col("least").alias("v"))
                       .union(smaller.filter("v <> least").select("v", "least")).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("u").alias("node"), F.col("v").alias("root")).union(links.select("v", "v").distinct())
