"""Reconciliation of two tables, such as the production and development versions of one table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def compare_tables(
    spark: SparkSession, prod_table: str, dev_table: str, columns: Sequence[str]
) -> DataFrame:
    """Return the value combinations of `columns` whose row counts (`prod_rows`, `dev_rows`) differ between the tables.

    The comparison is null-safe. Aggregating the union avoids a join and combines duplicates before the shuffle.
    """
    prod_df, dev_df = (
        spark.table(name).select(*columns) for name in (prod_table, dev_table)
    )
    union_df = prod_df.withColumn("_is_new", F.lit(False)).union(
        dev_df.withColumn("_is_new", F.lit(True))
    )
    counts = (
        F.count_if(~union_df["_is_new"]).alias("prod_rows"),
        F.count_if("_is_new").alias("dev_rows"),
    )
    return union_df.groupBy(*columns).agg(*counts).filter("prod_rows != dev_rows")
