"""Raw trending CSV lines into typed records.

Each trending file has a header and 18 comma-separated fields per record:
video_id, trending_date, title, channel_title, category_id, category,
publish_time (ending in 000Z), tags, views, likes, dislikes, comment_count,
thumbnail_link, comments_disabled, ratings_disabled, video_error_or_removed,
description, country.

Every line lands in exactly one of three outputs:

* :func:`csv_records` - well-formed CSV records (strict 18-field reader);
* :func:`recovered_records` - records whose columns were shifted by
  unquoted commas, re-anchored on the publish-time field ending in ``000Z``;
* :func:`rejected_lines` - headers, blanks, fragments, stray text and rows
  with unreadable views or dates.

All three come from one pass, :func:`classify_lines`, that tags each line with
its outcome; no join between the outputs is needed. Everything is a column
expression, so parsing runs in generated code on the executors and scales
with the number of input splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlens.functions.text import (
    QUOTED_FIELD, csv_fields, drop_trailing_cr, duck_trim, java_trim, parse_bigint_digits,
    parse_iso_date, unquote_csv_field,
)

N_FIELDS = 18
# 0-based positions of the fields the analytics read.
VIDEO_ID, TRENDING_DATE, CATEGORY, VIEWS, COUNTRY = 0, 1, 5, 8, 17
# Text that ends the publish-time field and anchors the repair of shifted rows.
ANCHOR = "000Z"

RECORD_COLUMNS = ["source_file", "line_no", "video_id", "trending_date", "category",
                  "views", "country"]
ACCEPTED, RECOVERED, REJECTED = "csv", "recovered", "rejected"


def _empty_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def classify_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Tag every raw line with ``outcome`` and the parsed record columns.

    ``outcome`` is ``'csv'`` for a strict 18-field record with digit views
    and an ISO date, ``'recovered'`` for a line the anchor rule repairs, and
    ``'rejected'`` otherwise. Record columns are null for rejected lines.
    Input columns are kept.

    The line is scanned once for its fields; the strict check then works on
    that array (exactly 18 fields that join back to the line, every field
    starting with a quote being a closed quoted field), so the expensive
    regular expression runs once per line. Intermediate columns are separate
    projections, so Catalyst keeps each computed once.
    """
    staged = (lines.withColumn("_text", drop_trailing_cr(F.col(line_col)))
              .withColumn("_fields", csv_fields(F.col("_text"))))
    fields = F.col("_fields")
    well_formed = ((F.size(fields) == N_FIELDS)
                   & (F.array_join(fields, ",") == F.col("_text"))
                   & ~F.exists(fields, lambda f: f.startswith('"') & ~f.rlike(QUOTED_FIELD)))
    staged = staged.withColumn("_csv", F.when(well_formed, F.transform(
        fields, lambda f: java_trim(unquote_csv_field(f)))))

    def field(i: int) -> Column:
        return F.get(F.col("_csv"), i)

    csv_views = parse_bigint_digits(field(VIEWS))
    csv_date = parse_iso_date(field(TRENDING_DATE))
    staged = (staged.withColumn("_c_views", csv_views).withColumn("_c_date", csv_date)
              .withColumn("_csv_ok", F.col("_csv").isNotNull() & F.col("_c_views").isNotNull()
                          & F.col("_c_date").isNotNull()))

    text = F.col("_text")
    tokens = F.split(text, ",", -1)
    before = F.split(F.substring_index(text, ANCHOR, 1), ",", -1)
    after = F.split(text.substr(F.instr(text, ANCHOR) + len(ANCHOR), F.lit(1 << 30)), ",", -1)
    recover = ~F.col("_csv_ok") & (F.instr(text, ANCHOR) > 0)
    staged = (staged.withColumn("_tok", F.when(recover, tokens))
              .withColumn("_before", F.when(recover, before))
              .withColumn("_after", F.when(recover, after)))
    r_date = parse_iso_date(java_trim(F.get(F.col("_tok"), 1)))
    r_views = parse_bigint_digits(java_trim(F.get(F.col("_after"), 2)))
    staged = (staged.withColumn("_r_date", r_date).withColumn("_r_views", r_views)
              .withColumn("_r_ok", F.col("_r_date").isNotNull() & F.col("_r_views").isNotNull()
                          & (F.size(F.col("_before")) >= 2)))
    outcome = (F.when(F.col("_csv_ok"), F.lit(ACCEPTED))
               .when(F.col("_r_ok"), F.lit(RECOVERED))
               .otherwise(F.lit(REJECTED)))
    staged = staged.withColumn("outcome", outcome)
    is_csv = F.col("outcome") == ACCEPTED
    is_rec = F.col("outcome") == RECOVERED
    values = {
        "video_id": (field(VIDEO_ID), java_trim(F.get(F.col("_tok"), 0))),
        "trending_date": (F.col("_c_date"), F.col("_r_date")),
        "category": (_empty_to_null(field(CATEGORY)),
                     _empty_to_null(java_trim(F.element_at(F.col("_before"), -2)))),
        "views": (F.col("_c_views"), F.col("_r_views")),
        "country": (field(COUNTRY), java_trim(F.element_at(F.col("_tok"), -1))),
    }
    for name, (from_csv, from_anchor) in values.items():
        staged = staged.withColumn(name, F.when(is_csv, from_csv).when(is_rec, from_anchor))
    return staged.drop(*[c for c in staged.columns if c.startswith("_")])


def csv_records(lines: DataFrame) -> DataFrame:
    """Records of well-formed CSV lines (strict reader)."""
    return (classify_lines(lines).where(F.col("outcome") == ACCEPTED)
            .select(*RECORD_COLUMNS))


def recovered_records(lines: DataFrame) -> DataFrame:
    """Records the strict reader rejects but the ``000Z`` anchor rule repairs."""
    return (classify_lines(lines).where(F.col("outcome") == RECOVERED)
            .select(*RECORD_COLUMNS))


def all_records(lines: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Records from both readers: the input of the overlap and growth jobs."""
    return (classify_lines(lines).where(F.col("outcome") != REJECTED)
            .select(*RECORD_COLUMNS, *extra))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines neither reader accepts, exactly as stored."""
    return (classify_lines(lines).where(F.col("outcome") == REJECTED)
            .select("source_file", "line_no", "line"))


def as_trending_rows(records: DataFrame) -> DataFrame:
    """Parsed records in the column layout of the typed trending log."""
    return records.select("video_id", "trending_date", "category", "views", "country")


# Reference SQL (DuckDB dialect) for the three outputs over the raw lines.
# RE2 has no possessive quantifiers but also never backtracks, so the field
# pattern is written plainly there.
_DUCK_FIELD = '(?:"(?:[^"]|"")*"|[^,"][^,]*)?'
_DUCK_CLASSIFIED = f"""
WITH base AS (
  SELECT source_file, line_no, line, regexp_replace(line, '\\r$', '') AS t FROM trend_lines
), csv AS (
  SELECT *, regexp_full_match(t, '{_DUCK_FIELD}(?:,{_DUCK_FIELD}){{17}}') AS csv_ok,
         list_transform(regexp_extract_all(',' || t, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda f: {duck_trim('CASE WHEN starts_with(f, \'"\') THEN replace(substring(f, 2, length(f) - 2), \'""\', \'"\') ELSE f END')}) AS flds,
         string_split(t, ',') AS toks,
         string_split(string_split(t, '000Z')[1], ',') AS btoks,
         string_split(substring(t, instr(t, '000Z') + 4), ',') AS atoks
  FROM base
), parsed AS (
  SELECT *,
    flds[1] AS c_video, CASE WHEN regexp_full_match(flds[2], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                             THEN try_strptime(flds[2], '%Y-%m-%d')::DATE END AS c_date,
    nullif(flds[6], '') AS c_cat,
    CASE WHEN regexp_full_match(flds[9], '[0-9]+') THEN TRY_CAST(flds[9] AS BIGINT) END AS c_views,
    flds[18] AS c_country,
    {duck_trim('toks[1]')} AS r_video,
    CASE WHEN regexp_full_match({duck_trim('toks[2]')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN try_strptime({duck_trim('toks[2]')}, '%Y-%m-%d')::DATE END AS r_date,
    CASE WHEN len(btoks) >= 2 THEN nullif({duck_trim('btoks[len(btoks) - 1]')}, '') END AS r_cat,
    CASE WHEN regexp_full_match({duck_trim('atoks[3]')}, '[0-9]+')
         THEN TRY_CAST({duck_trim('atoks[3]')} AS BIGINT) END AS r_views,
    {duck_trim('toks[len(toks)]')} AS r_country
  FROM csv
), tagged AS (
  SELECT *, CASE
    WHEN csv_ok AND c_date IS NOT NULL AND c_views IS NOT NULL THEN 'csv'
    WHEN instr(t, '000Z') > 0 AND r_date IS NOT NULL AND len(btoks) >= 2 AND r_views IS NOT NULL
      THEN 'recovered'
    ELSE 'rejected' END AS outcome
  FROM parsed
)
"""

TRENDING_CSV_INGEST_SQL = _DUCK_CLASSIFIED + """
SELECT source_file, line_no, c_video AS video_id, c_date AS trending_date, c_cat AS category,
       c_views AS views, c_country AS country
FROM tagged WHERE outcome = 'csv'
"""

TRENDING_RAGGED_RECOVER_SQL = _DUCK_CLASSIFIED + """
SELECT source_file, line_no, r_video AS video_id, r_date AS trending_date, r_cat AS category,
       r_views AS views, r_country AS country
FROM tagged WHERE outcome = 'recovered'
"""

MALFORMED_LINE_FILTER_SQL = _DUCK_CLASSIFIED + """
SELECT source_file, line_no, line FROM tagged WHERE outcome = 'rejected'
"""

# Records of both readers with the arrival time of their file: what an
# exactly-once load of every file yields.
LOADED_RECORDS_SQL = _DUCK_CLASSIFIED + """
SELECT source_file, line_no,
       CASE outcome WHEN 'csv' THEN c_video ELSE r_video END AS video_id,
       CASE outcome WHEN 'csv' THEN c_date ELSE r_date END AS trending_date,
       CASE outcome WHEN 'csv' THEN c_cat ELSE r_cat END AS category,
       CASE outcome WHEN 'csv' THEN c_views ELSE r_views END AS views,
       CASE outcome WHEN 'csv' THEN c_country ELSE r_country END AS country,
       l.arrived_at
FROM tagged JOIN trend_lines l USING (source_file, line_no)
WHERE outcome <> 'rejected'
"""

# The outcome of every raw line, as the CTE chain ending in ``tagged``.
LINE_OUTCOMES_SQL = _DUCK_CLASSIFIED
