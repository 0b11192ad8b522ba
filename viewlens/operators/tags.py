"""Tags that trending videos carry together more often than by chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlens.functions.text import duck_trim, java_trim
from viewlens.session import work_root

NO_TAGS = "[none]"


def video_tags(trending: DataFrame) -> DataFrame:
    """(video_id, tag): the distinct tags of each video over all its rows, trimmed and in lower case.

    Ids left as ``#NAME?`` by a spreadsheet error stand for different videos and are ignored.
    """
    # A video mostly repeats its tags each day: drop repeats before splitting.
    lists = trending.select(java_trim("video_id").alias("video_id"), "tags").where("video_id != '#NAME?'").distinct()
    tags = lists.select("video_id", F.explode(F.split("tags", r"\|")).alias("tag"))
    return (tags.select("video_id", F.lower(java_trim("tag")).alias("tag"))
            .where(~F.col("tag").isin("", NO_TAGS)).distinct())


def tag_pair_associations(trending: DataFrame, min_percent: int = 1) -> DataFrame:
    """(tag_a, tag_b, n_a, n_b, n_both, lift) of tags that ``min_percent`` % of the videos with tags carry together.

    ``lift`` is how many times more often the pair occurs than if its tags
    were independent. Only tags that are frequent enough themselves are
    paired, so a video with very many rare tags adds no pairs.
    """
    work_root(trending.sparkSession)
    tags = video_tags(trending).checkpoint()
    videos = tags.select("video_id").distinct().count()
    enough = F.col("n") * 100 >= F.lit(videos * min_percent)
    counts = tags.groupBy("tag").agg(F.count("*").alias("n")).where(enough)
    lists = (tags.join(counts.select("tag"), "tag").groupBy("video_id")
             .agg(F.sort_array(F.collect_list("tag")).alias("tags")))
    firsts = lists.select("tags", F.posexplode("tags").alias("i", "tag_a"))
    pairs = (firsts.select("tag_a", F.explode(F.slice("tags", F.col("i") + 2, F.size("tags"))).alias("tag_b"))
             .groupBy("tag_a", "tag_b").agg(F.count("*").alias("n")).where(enough).withColumnRenamed("n", "n_both"))
    return (pairs.join(counts.toDF("tag_a", "n_a"), "tag_a").join(counts.toDF("tag_b", "n_b"), "tag_b")
            .select("tag_a", "tag_b", "n_a", "n_b", "n_both",
                    (F.col("n_both") * F.lit(float(videos)) / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift")))


TAG_PAIR_ASSOCIATIONS_SQL = f"""
WITH tagged AS (
  SELECT DISTINCT video_id, tag FROM (
    SELECT {duck_trim('video_id')} AS video_id, lower({duck_trim('part')}) AS tag
    FROM (SELECT video_id, unnest(string_split(tags, '|')) AS part FROM trend_log))
  WHERE video_id <> '#NAME?' AND tag NOT IN ('', '{NO_TAGS}')),
total AS (SELECT count(DISTINCT video_id) AS n FROM tagged),
counts AS (SELECT tag, count(*) AS n FROM tagged GROUP BY tag),
pairs AS (
  SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_both
  FROM tagged a JOIN tagged b ON a.video_id = b.video_id AND a.tag < b.tag GROUP BY ALL)
SELECT tag_a, tag_b, a.n AS n_a, b.n AS n_b, n_both, n_both * total.n::DOUBLE / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN counts a ON a.tag = tag_a JOIN counts b ON b.tag = tag_b CROSS JOIN total
WHERE n_both * 100 >= total.n
"""
