"""Reading and publishing tables.

A *root* is a folder holding one Parquet dataset per relation,
``<root>/<name>.parquet``. A *warehouse* is a folder where jobs keep the
tables they own: raw tables partitioned by day, marts, quarantine tables and
reports. Writes go through Spark's file committers, so a lost executor only
causes its task to be retried.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one relation of a root folder."""
    return spark.read.parquet(table_path(root, name))


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def table_names(spark: SparkSession, root: str) -> list[str]:
    """Names of the relations in a root folder, in order."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/*.parquet")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return sorted(f.getPath().getName().removesuffix(".parquet") for f in found)


def read_path(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a dataset can be listed at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def register_tables(spark: SparkSession, root: str, names) -> None:
    """Publish relations of a root folder as temporary views under their names."""
    for n in names:
        read_table(spark, root, n).createOrReplaceTempView(n)


def materialize_table(df: DataFrame, path: str, partition_by=()) -> DataFrame:
    """Rebuild a table in full at ``path`` and return a scan of what was written."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for job scratch data (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a folder that every executor can reach")
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared root, for one run."""
    return f"{shared_root(spark)}/airtide/{label}-{uuid.uuid4().hex[:12]}"


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (scratch copies), through Hadoop's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)
