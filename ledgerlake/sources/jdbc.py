"""Extract a query result from a relational database in parallel.

Spark's JDBC source splits the read into ``partitions`` range queries over a
numeric column, so each executor pulls one slice instead of one client
pulling everything. Not exercised in the tests: no database server may run
beside them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_query_source(spark: SparkSession, url: str, query: str, partition_column: str, lower: int, upper: int,
                      partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Read the result of ``query`` split on ``partition_column`` into ``partitions`` slices."""
    reader = (spark.read.format("jdbc")
              .option("url", url)
              .option("dbtable", f"({query}) AS extracted")
              .option("partitionColumn", partition_column)
              .option("lowerBound", lower)
              .option("upperBound", upper)
              .option("numPartitions", partitions))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
