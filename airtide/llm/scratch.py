"""What several corpus jobs share: tables kept during a run, the documents table, repeatable chance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtide.sources.tables import fresh_dir


def kept(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` once and returns a scan of it, which survives lost executors.

    The folder is new, lies under ``spark.checkpoint.dir`` and is removed when the session's JVM ends.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """The given columns of the ``documents`` table below ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet").select(*columns)


def chance(*keys: Column) -> Column:
    """A number from 0 to below 1 that looks random but is always the same for the same keys."""
    return F.pmod(F.xxhash64(*keys), F.lit(1 << 52)) / F.lit(float(1 << 52))
