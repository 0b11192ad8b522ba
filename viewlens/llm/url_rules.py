"""URL filter: longest matching allow or block rule by a sorted range join.

A rule names a host and the start of a path, such as ``example.org/es/``. It
fits that host and all its subdomains. With the host's labels reversed
(``org.example``) followed by the path, all addresses under a rule lie in one
interval of the sorted keys, and the intervals of two rules are nested or
apart. One sweep over the sorted starts, ends and addresses therefore needs
only a stack of open rules; its top is the longest rule that fits.

Addresses are looked up once per distinct resolution that the rules can tell
apart (so many labels, so many path characters), not once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewlens.session import work_root
from viewlens.sources.tables import read_table

# (host, path, verdict)
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3)).otherwise("")


def _key(site: Column, path: Column) -> Column:
    """Sort key: reversed host, a zero byte, path; binary, so that it sorts by bytes."""
    return F.concat(site.cast("binary"), F.lit(b"\x00"), path.cast("binary"))


def _reversed(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def rule_stack(rules: DataFrame) -> DataFrame:
    """(at, top): the innermost open rule from key ``at`` up to the next one.

    Of equal rules one stays, and block wins over allow. The depth of nesting
    is a running count of starts less ends; the top after an event is the
    last rule that was opened at the depth reached.
    """
    single = (rules.where(F.col("host").isNotNull()).groupBy("host", F.coalesce("path", F.lit("")).alias("path"))
              .agg(F.max("verdict").alias("verdict"))
              .withColumn("key", _key(F.array_join(_reversed(F.col("host")), "."), F.col("path"))))
    rule = F.struct(F.concat("host", "path").alias("rule"), F.col("verdict"))
    starts = single.select("host", F.col("key").alias("at"), F.lit(1).alias("step"), rule.alias("rule"))
    ends = single.select("host", F.concat("key", F.lit(b"\xff")).alias("at"), F.lit(-1).alias("step"),
                         F.lit(None).cast(starts.schema["rule"].dataType).alias("rule"))
    deep = starts.union(ends).withColumn(
        "depth", F.sum("step").over(Window.partitionBy("host").orderBy("at")))
    top = F.last("rule", ignorenulls=True).over(Window.partitionBy("host", "depth").orderBy("at"))
    return deep.select("at", F.when(F.col("depth") > 0, top).alias("top"))


def sweep(places: DataFrame, stack: DataFrame) -> DataFrame:
    """``places`` (with a key column ``at``) with ``top``, the stack's top there, or null.

    Both sides are sorted together over range partitions. A partition starts
    with what was open at the end of the ones before it.
    """
    spark = places.sparkSession
    work_root(spark)
    opened = stack.select("at", F.struct("top").alias("state"))
    events = places.unionByName(opened, allowMissingColumns=True)
    placed = (events.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "at")
              .withColumn("part", F.spark_partition_id()).checkpoint())
    last = placed.groupBy("part").agg(F.max_by("state", F.when(F.col("state").isNotNull(), F.col("at"))).alias("end"))
    before = last.select("part", F.last("end", ignorenulls=True).over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    order = Window.partitionBy("part").orderBy("at", F.col("state").isNull())
    return (placed.join(before, "part")
            .withColumn("now", F.coalesce(F.last("state", ignorenulls=True).over(order), "before"))
            .where(F.col("state").isNull())
            .withColumn("top", F.col("now.top"))
            .drop("part", "before", "now", "state"))


def judge_urls(urls: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule`` and ``verdict``.

    The longest rule that fits decides, of equally long ones that of the more
    specific host. Without one, ``rule`` is null and ``verdict`` is
    ``default``. A null url, or one without ``://``, has empty host and path.
    Columns of these names that ``urls`` already has are replaced.
    """
    added = ("host", "path", "rule", "verdict")
    rest = [c for c in urls.columns if c not in added]
    own = [f"c{i}" for i in range(len(rest))]  # so that no name can clash
    rows = urls.select(*(F.col(c).alias(o) for c, o in zip(rest, own)), url_host(F.col(url)).alias("host"),
                       url_path(F.col(url)).alias("path"))
    labels, length = rules.agg(F.max(F.size(F.split("host", r"\."))), F.max(F.length("path"))).first()
    # Labels and path characters beyond those of any rule cannot change which rules fit.
    site = F.slice(_reversed(F.col("host")), 1, labels or 0)
    start = F.substring("path", 1, length or 0)
    rows = rows.withColumns({"_site": F.array_join(site, "."), "_start": start})
    distinct = rows.select("_site", "_start").distinct()
    parents = F.transform(F.sequence(F.lit(1), F.greatest(F.size(F.split("_site", r"\.")), F.lit(1))),
                          lambda n: F.array_join(F.slice(F.split("_site", r"\."), 1, n), "."))
    places = (distinct.withColumn("_parent", F.explode(parents))
              .withColumn("at", _key(F.col("_parent"), F.col("_start"))))
    found = (sweep(places, rule_stack(rules)).where(F.col("top").isNotNull())
             .groupBy("_site", "_start")
             .agg(F.max_by("top", F.struct(F.length("top.rule"), F.length("_parent"))).alias("top")))
    return (rows.join(found, ["_site", "_start"], "left")
            .withColumns({"rule": F.col("top.rule"), "verdict": F.coalesce("top.verdict", F.lit(default))})
            .select(*own, *added).toDF(*rest, *added))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """(page_id, host, path, rule, verdict) for the address of every page."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
