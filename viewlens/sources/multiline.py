"""Trending records that a line break inside quoted text has split over several lines.

Such a record begins on a line that ends within an open quote, goes on over
lines that stay within quotes at their end, and ends on the first line that
doesn't. That next line is the same for each possible beginning before it, so
the lines of a file fall into stretches that can be joined independently of
each other, however long the file is. A line that is a record of its own ends a
stretch, so an unclosed quote swallows no good records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlens.functions.text import (csv_ends_in_open_quote, csv_fields, csv_is_well_formed, drop_trailing_cr,
                                     unquote_csv_field)
from viewlens.session import work_root
from viewlens.sources.trending import ACCEPTED, N_FIELDS, classify_lines

DESCRIPTION = 16
MULTILINE_COLUMNS = ["source_file", "line_no", "last_line_no", "video_id", "trending_date", "category", "views",
                     "country", "description"]


def _counts_before(lines: DataFrame, counted: list[str]) -> DataFrame:
    """Replaces each boolean column in ``counted`` by the number of earlier lines of the file where it is true.

    A file is spread over tasks: each counts within its own piece, and totals
    per piece give what lies before it.
    """
    tasks = max(lines.sparkSession.sparkContext.defaultParallelism,
                int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    placed = (lines.repartitionByRange(tasks, "source_file", "line_no")
              .withColumn("piece", F.spark_partition_id()).checkpoint())
    earlier = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    number = lambda name: F.col(name).cast("long")
    pieces = placed.groupBy("source_file", "piece").agg(*[F.sum(number(name)).alias(name) for name in counted])
    offsets = pieces.select("source_file", "piece", *[
        F.coalesce(F.sum(name).over(earlier("source_file").orderBy("piece")), F.lit(0)).alias(f"{name}_offset")
        for name in counted])
    within = placed.withColumns({name: F.coalesce(
        F.sum(number(name)).over(earlier("source_file", "piece").orderBy("line_no")), F.lit(0)) for name in counted})
    return within.join(offsets, ["source_file", "piece"]).withColumns(
        {name: F.col(name) + F.col(f"{name}_offset") for name in counted}).drop(
        "piece", *[f"{name}_offset" for name in counted])


def _stretches(lines: DataFrame) -> DataFrame:
    """(source_file, stretch, chain, begins, lines) of each stretch in which a record may end.

    ``begins`` holds (line_no, shared) of the lines on which that record may
    begin. A shared line may also be the last one of the record before;
    stretches with such a line between them have the same ``chain``.
    """
    text = drop_trailing_cr("line")
    continued = F.concat(F.lit('"'), text)  # the line as read from within a quoted field
    alone = F.col("outcome") == ACCEPTED
    read = classify_lines(lines.select("source_file", "line_no", "line")).select(
        "source_file", "line_no", F.when(~alone, text).alias("text"),
        (~alone & csv_ends_in_open_quote(text)).alias("opens"),
        (~alone & csv_is_well_formed(drop_trailing_cr(continued))).alias("closes"),
        (alone | ~csv_ends_in_open_quote(continued)).alias("cuts"))
    shared = F.col("opens") & F.col("closes")
    counted = _counts_before(read.withColumns({"stretch": F.col("cuts"), "chain": F.col("cuts") & ~shared}),
                             ["stretch", "chain"]).where("text is not null")
    # The line that ends a stretch may begin a record that ends in the next one.
    own = counted.withColumns({"begins": F.col("opens") & ~F.col("cuts"), "ends": F.col("closes")})
    carried = counted.where("opens and cuts").withColumns(
        {"stretch": F.col("stretch") + 1, "chain": F.lit(None).cast("long"), "begins": F.lit(True), "ends": F.lit(False)})
    members = own.unionByName(carried)
    keys = ["source_file", "stretch"]
    # Only stretches with both a beginning and an end are put together, from their first beginning on.
    whole = (members.groupBy(*keys).agg(F.max("ends").alias("ended"), F.max("chain").alias("chain"),
                                        F.min(F.when(F.col("begins"), F.col("line_no"))).alias("first_line"))
             .where("ended and first_line is not null").drop("ended"))
    begins = F.sort_array(F.collect_list(F.when(F.col("begins"), F.struct("line_no", F.col("closes").alias("shared")))))
    return (members.drop("chain").join(whole, keys).where("line_no >= first_line").groupBy(*keys, "chain")
            .agg(begins.alias("begins"), F.sort_array(F.collect_list(F.struct("line_no", "text"))).alias("lines")))


def multiline_records(lines: DataFrame) -> DataFrame:
    """Records that span two or more successive lines, none of which is a record of its own.

    ``line_no`` and ``last_line_no`` are the first and last line;
    ``description`` keeps its line breaks. Of records that share a line the
    upper one counts.
    """
    work_root(lines.sparkSession)
    # Every further line on which a record may begin closes a field and opens another, so a beginning
    # with more of them after it than a record has fields can't be right.
    possible = F.slice("begins", F.greatest(F.lit(1), F.size("begins") - N_FIELDS + 1), N_FIELDS)
    tried = _stretches(lines).select("source_file", "stretch", "chain", "lines", F.explode(possible).alias("begin"))
    joined = tried.select(
        "source_file", "stretch", "chain", "begin.*", F.element_at("lines", -1)["line_no"].alias("last_line_no"),
        F.array_join(F.filter("lines", lambda line: line["line_no"] >= F.col("begin.line_no"))["text"], "\n").alias("text"))
    description = unquote_csv_field(F.get(csv_fields(drop_trailing_cr("text")), F.lit(DESCRIPTION)))
    found = classify_lines(joined, "text").where(F.col("outcome") == ACCEPTED).withColumn("description", description)
    record = F.struct(*MULTILINE_COLUMNS[1:])
    ends = found.groupBy("source_file", "chain", "stretch").agg(
        F.min(F.when(F.col("shared"), record)).alias("upper"), F.min(F.when(~F.col("shared"), record)).alias("lower"))
    # A record that begins on a shared line counts unless the one before has taken that line. In a row of
    # such records every second one counts, from the last that counts in any case.
    in_chain = Window.partitionBy("source_file", "chain").orderBy("stretch")
    follows = F.coalesce(F.lag("stretch").over(in_chain) == F.col("stretch") - 1, F.lit(False))
    settled = (ends.withColumn("follows", follows)
               .withColumn("sure", F.max(F.when(~F.col("follows") | F.col("lower").isNotNull(), F.col("stretch"))).over(in_chain))
               .withColumn("counts", (F.col("stretch") - F.col("sure")) % 2 == 0)
               .withColumn("free", ~F.col("follows") | ~F.lag("counts").over(in_chain)))
    chosen = F.when(F.col("free") & F.col("upper").isNotNull(), F.col("upper")).otherwise(F.col("lower"))
    return settled.select("source_file", chosen.alias("record")).where("record is not null").select("source_file", "record.*")
