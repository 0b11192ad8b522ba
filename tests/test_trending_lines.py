"""Raw trending lines: strict CSV reader, anchor recovery and rejects."""

import datetime as dt

from viewlens.sources import trending as reader

HEADER = ("video_id,trending_date,title,channel_title,category_id,category,publish_time,tags,"
          "views,likes,dislikes,comment_count,thumbnail_link,comments_disabled,ratings_disabled,"
          "video_error_or_removed,description,country")
TAIL = "0,0,0,u,F,F,F,d"

# Made-up lines in the layout of a trending file, one per parsing case.
LINES = [
    HEADER,
    f"r2,2024-01-01,t,c,1,Music,2023-12-31T00:00:00.000Z,x,20,{TAIL},GB",
    f'r3,2024-01-01,"a ""b"", c",c,1,Music,2023-12-31T00:00:00.000Z,x,30,{TAIL},GB',
    f"r4,2024-01-01,a, b,c,1,Music,2023-12-31T00:00:00.000Z,x,40,{TAIL},GB",
    f'r5,2024-01-01,t,c,1,Music,2023-12-31T00:00:00.000Z,"x,y",50,{TAIL},GB',
    f"r6,2024-01-01,t,c,1,Music,2023-12-31T00:00:00.000Z,x,60,0,0,0,u,F,F,F,see 000Z here,GB",
    "stray continuation text",
    "",
    f"r9,2024-01-01,t,c,1,Music,2023-12-31T00:00:00.000Z,x,1.2M,{TAIL},GB",
    f"r10,2024-02-30,t,c,1,Music,2023-12-31T00:00:00.000Z,x,7,{TAIL},GB",
    f"r11,2024-01-01,t,c,1, ,2023-12-31T00:00:00.000Z,x,8,{TAIL}, us \r",
    f'r12,2024-01-01,"unclosed,c,1,Music,2023-12-31T00:00:00.000Z,x,9,{TAIL},GB',
    f'r13,2024-01-01,"t"x,c,1,Music,2023-12-31T00:00:00.000Z,x,10,{TAIL},GB',
]


def _lines(spark):
    rows = [("f.csv", i + 1, line) for i, line in enumerate(LINES)]
    return spark.createDataFrame(rows, "source_file string, line_no int, line string")


def test_each_line_lands_in_exactly_one_output(spark):
    tagged = {r.line_no: r for r in reader.classify_lines(_lines(spark)).collect()}
    outcome = {n: r.outcome for n, r in tagged.items()}
    assert outcome[1] == "rejected"          # header
    assert outcome[2] == "csv" and outcome[3] == "csv"
    assert outcome[4] == "recovered"         # unquoted comma before the anchor
    assert outcome[5] == "csv" and outcome[6] == "csv"
    assert outcome[7] == "rejected" and outcome[8] == "rejected"
    assert outcome[9] == "rejected"          # views not digits
    assert outcome[10] == "rejected"         # no such date
    assert outcome[11] == "csv"
    assert outcome[12] == "recovered"        # unclosed quote fails the reader, anchor recovers
    assert outcome[13] == "recovered"        # text after a closing quote fails the reader
    views = {n: r.views for n, r in tagged.items()}
    assert [views[n] for n in (2, 3, 4, 5, 6)] == [20, 30, 40, 50, 60]
    assert tagged[3].video_id == "r3" and tagged[2].trending_date == dt.date(2024, 1, 1)


def test_trim_and_empty_category(spark):
    row = [r for r in reader.csv_records(_lines(spark)).collect() if r.line_no == 11][0]
    assert row.category is None              # blank category becomes null
    assert row.country == "us"               # trimmed, case kept, CR dropped


def test_outputs_partition_the_lines(spark):
    df = _lines(spark)
    n = (reader.csv_records(df).count() + reader.recovered_records(df).count()
         + reader.rejected_lines(df).count())
    assert n == len(LINES)


def test_rejected_lines_are_kept_as_stored(spark):
    rejected = {r.line_no: r.line for r in reader.rejected_lines(_lines(spark)).collect()}
    assert rejected[1] == HEADER and rejected[8] == ""
