"""Access to the landed tables of one data folder, and shared derived inputs."""

from __future__ import annotations

import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthstat.sources.tables import read_table


class Landed:
    """The landed tables under ``data_dir`` (``<data_dir>/<table>.parquet``)."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def market_series(self) -> DataFrame:
        return self.table("market_series")

    def version(self, *names: str) -> str:
        """Label of the present files of the named tables: it changes when any of them does."""
        sc = self.spark.sparkContext
        found = []
        for name in sorted(names):
            path = sc._jvm.org.apache.hadoop.fs.Path(f"{self.data_dir}/{name}.parquet")
            fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
            found += sorted((str(f.getPath()), f.getLen(), f.getModificationTime()) for f in fs.listStatus(path))
        return hashlib.sha256(repr(found).encode()).hexdigest()[:20]

    def latest_fetch(self, *names: str) -> object:
        """The latest fetched_at across the named tables: the moment of the last ingestion.

        Used as the default ``as_of`` of jobs that would otherwise read the clock.
        One scalar comes back to the driver.
        """
        frames = [self.table(n).select(F.max("fetched_at").alias("t")) for n in names]
        union = frames[0]
        for f in frames[1:]:
            union = union.unionByName(f)
        return union.agg(F.max("t")).first()[0]
