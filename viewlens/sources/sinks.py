"""Text and table sinks used by the report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.session import list_dirs, path_exists, read_marker, write_marker


def write_text_lines(df: DataFrame, path: str, line_col: str = "line",
                     order_col: str | None = None) -> None:
    """Write one text line per row; with ``order_col`` the part files follow that order.

    A range-partitioned sort makes part-00000, part-00001, ... hold
    consecutive stretches of the order, so reading the files in name order
    gives the lines in order without funnelling them through one task.
    """
    out = df
    if order_col is not None:
        out = out.orderBy(order_col)
    out.select(F.col(line_col).cast("string")).write.mode("overwrite").text(path)


class SnapshotTable:
    """A Parquet table kept as numbered, committed snapshots.

    Each merge writes a whole new snapshot folder ``v=<n>`` and then a commit
    marker ``_commits/<n>``; readers take the highest committed snapshot.
    A job that dies before its marker leaves an invisible folder, and redoing
    version ``n`` from snapshot ``n - 1`` rewrites the same content, which is
    what makes reruns and replayed stream batches harmless.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version:012d}"

    def versions(self) -> list[int]:
        committed = []
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(f"{self.root}/_commits")
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(hpath):
            committed = sorted(int(s.getPath().getName()) for s in fs.listStatus(hpath)
                               if s.getPath().getName().isdigit())
        return committed

    def latest_version(self) -> int | None:
        versions = self.versions()
        return versions[-1] if versions else None

    def read(self, version: int | None = None) -> DataFrame | None:
        if version is None:
            version = self.latest_version()
        if version is None or not path_exists(self.spark, self._commit_path(version)):
            return None
        return self.spark.read.parquet(f"{self.root}/v={version:012d}")

    def read_at_most(self, version: int) -> DataFrame | None:
        """The newest committed snapshot with a number not above ``version``."""
        older = [v for v in self.versions() if v <= version]
        return self.read(older[-1]) if older else None

    def commit(self, df: DataFrame, version: int) -> DataFrame:
        """Write ``df`` as snapshot ``version`` (replacing a partial one) and commit it."""
        path = f"{self.root}/v={version:012d}"
        df.write.mode("overwrite").parquet(path)
        write_marker(self.spark, self._commit_path(version), "committed")
        return self.spark.read.parquet(path)


def is_committed(spark: SparkSession, root: str, version: int) -> bool:
    return read_marker(spark, f"{root.rstrip('/')}/_commits/{version:012d}") is not None


__all__ = ["write_text_lines", "SnapshotTable", "is_committed", "list_dirs"]
