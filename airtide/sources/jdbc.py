"""Landing results in a relational database for dashboards to read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite", properties: dict | None = None,
               batchsize: int = 10_000, num_partitions: int | None = None) -> None:
    """Write ``df`` to ``table`` over JDBC in batches, from at most ``num_partitions`` connections.

    Capping the connections keeps a large cluster from overwhelming the
    database; each task inserts its rows in batches of ``batchsize``.
    """
    opts = {"batchsize": str(batchsize), **(properties or {})}
    if num_partitions:
        opts["numPartitions"] = str(num_partitions)
    df.write.jdbc(url, table, mode=mode, properties=opts)


def export_marts(marts: dict[str, DataFrame], url: str, properties: dict | None = None,
                 num_partitions: int | None = 8) -> None:
    """Copy each mart (name to frame) to the database table of the same name, replacing it."""
    for name, df in marts.items():
        write_jdbc(df, url, name, "overwrite", properties, num_partitions=num_partitions)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              num_partitions: int = 8) -> DataFrame:
    """Scan a database table, split into ``num_partitions`` range queries on a numeric column.

    Without a partition column the scan is a single query, which suits only small tables.
    """
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties or {})
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                           numPartitions=num_partitions, properties=properties or {})
