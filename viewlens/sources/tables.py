"""Access to the project's Parquet tables, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewlens.session import work_root

TABLES = ("trend_log", "trend_lines", "img_train", "img_test", "scored_lines")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; Parquet keeps pushdown and pruning.

    Also makes sure the session has its shared checkpoint folder, which the
    jobs use to cut lineage.
    """
    work_root(spark)
    return spark.read.parquet(table_path(folder, name))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when its scan has fewer splits.

    CPU-heavy row parsing (regular expressions, wide pixel rows) runs one
    task per split; a small file with one row group would otherwise parse on
    one core. Large inputs already have more splits than cores and are left
    alone, so no shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_spread(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """:func:`read_table` followed by :func:`spread`, for tables parsed row by row."""
    return spread(read_table(spark, folder, name))
