"""Exactly-once incremental loading of raw trending files into a typed table.

The target lives under one root folder:

* ``records/load=<n>`` - accepted rows of load ``n`` (with ``arrived_at``);
* ``quarantine/load=<n>`` - rejected lines of load ``n``;
* ``files/load=<n>`` - the files load ``n`` took;
* ``_commits/<n>`` - written last; a load without it never happened.

Readers see committed loads only. A run that stops before its commit marker
leaves folders that are invisible and are overwritten by the next run, which
reuses the same load number, so reruns and interrupted runs end with the
same table and each file is loaded exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.session import fresh_dir, path_exists, write_marker
from viewlens.sources import trending as lines_reader
from viewlens.sources.tables import read_spread, read_table

RECORD_SCHEMA = ("source_file string, line_no int, video_id string, trending_date date, "
                 "category string, views bigint, country string, arrived_at timestamp")
QUARANTINE_SCHEMA = "source_file string, line_no int, line string, arrived_at timestamp"
FILES_SCHEMA = "source_file string, arrived_at timestamp"


def committed_loads(spark: SparkSession, root: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(f"{root}/_commits")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(int(s.getPath().getName()) for s in fs.listStatus(hpath)
                  if s.getPath().getName().isdigit())


def _read_committed(spark: SparkSession, path: str, schema: str, loads: list[int]) -> DataFrame:
    if not loads or not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return (spark.read.schema(f"{schema}, load long").parquet(path)
            .where(F.col("load").isin(loads)).drop("load"))


def loaded_records(spark: SparkSession, root: str) -> DataFrame:
    return _read_committed(spark, f"{root}/records", RECORD_SCHEMA, committed_loads(spark, root))


def quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    return _read_committed(spark, f"{root}/quarantine", QUARANTINE_SCHEMA, committed_loads(spark, root))


def loaded_files(spark: SparkSession, root: str) -> DataFrame:
    return _read_committed(spark, f"{root}/files", FILES_SCHEMA, committed_loads(spark, root))


def load_new_files(spark: SparkSession, lines: DataFrame, root: str,
                   max_files: int | None = None) -> int:
    """Load the files of ``lines`` that no committed load took; returns the files loaded.

    Files are taken oldest first (arrived_at, then source_file); with
    ``max_files`` only that many are loaded by this call.
    """
    loads = committed_loads(spark, root)
    done = loaded_files(spark, root).select("source_file")
    files = (lines.select("source_file", "arrived_at").distinct()
             .join(done, "source_file", "left_anti"))
    if max_files is not None:
        files = files.orderBy("arrived_at", "source_file").limit(max_files)
    files = files.checkpoint()
    n_files = files.count()
    if n_files == 0:
        return 0
    load = (loads[-1] if loads else 0) + 1
    pending = lines.join(files.select("source_file"), "source_file", "left_semi")
    tagged = lines_reader.classify_lines(pending).checkpoint()
    (tagged.where(F.col("outcome") != lines_reader.REJECTED)
     .select(*lines_reader.RECORD_COLUMNS, "arrived_at")
     .write.mode("overwrite").parquet(f"{root}/records/load={load}"))
    (tagged.where(F.col("outcome") == lines_reader.REJECTED)
     .select("source_file", "line_no", "line", "arrived_at")
     .write.mode("overwrite").parquet(f"{root}/quarantine/load={load}"))
    files.write.mode("overwrite").parquet(f"{root}/files/load={load}")
    write_marker(spark, f"{root}/_commits/{load}", "committed")
    return n_files


def trending_incremental_load(spark: SparkSession, folder: str, root: str | None = None,
                              max_files: int | None = None) -> DataFrame:
    """Load every not-yet-loaded file of ``trend_lines`` and return the target table.

    With ``max_files`` the files go in loads of that many, oldest first.
    """
    root = root or fresh_dir(spark, "trending_incremental_load")
    lines = read_spread(spark, folder, "trend_lines")
    while load_new_files(spark, lines, root, max_files) and max_files is not None:
        pass
    return loaded_records(spark, root)
