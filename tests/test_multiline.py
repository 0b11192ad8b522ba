"""Records split over several lines, against a plain reading of each file from its top."""

import csv
import io
import random

from tests.compare import assert_same_rows, data_dir
from viewlens.plans import trending
from viewlens.sources.multiline import multiline_records
from viewlens.sources.trending import csv_records


def fields_of(text):
    """The fields of well-formed CSV text and the positions of line breaks within quotes, or None."""
    fields, breaks, i = [], set(), 0
    while True:
        if text[i:i + 1] == '"':
            i, value = i + 1, ""
            while True:
                if i >= len(text):
                    return None
                if text[i] == '"' and text[i + 1:i + 2] == '"':
                    value, i = value + '"', i + 2
                elif text[i] == '"':
                    i += 1
                    break
                else:
                    breaks |= {i} if text[i] == "\n" else set()
                    value, i = value + text[i], i + 1
            if i < len(text) and text[i] != ",":
                return None
        else:
            end = text.find(",", i)
            end = len(text) if end < 0 else end
            value, i = text[i:end], end
        fields.append(value)
        if i == len(text):
            return fields, breaks
        i += 1


def plain_records(rows, accepted, longest=12):
    """(source_file, first line, last line, description) by trying every run of lines in turn."""
    files = {}
    for file, number, line in rows:
        files.setdefault(file, []).append((number, line[:-1] if line.endswith("\r") else line))
    for file, lines in files.items():
        lines.sort()
        i = 0
        while i < len(lines):
            for j in range(i + 1, min(i + longest, len(lines)) + 1):
                run = lines[i:j]
                if any((file, number) in accepted for number, _ in run):
                    break
                text = "\n".join(line for _, line in run)
                parsed = fields_of(text) if j > i + 1 else None
                if parsed and len(parsed[0]) == 18 and len(parsed[1]) == text.count("\n"):
                    fields = [field.strip() for field in parsed[0]]
                    if fields[8].isdigit() and len(fields[1]) == 10 and fields[1].startswith("2026-01-0"):
                        yield file, run[0][0], run[-1][0], parsed[0][16]
                        i = j - 1
                        break
            i += 1


def record(title="t", description="d", views="5", day="2026-01-02"):
    values = ["id", day, title, "c", "1", "Music", "x.000Z", "tag", views, "1", "1", "1", "l", "F", "F", "F", description, "GB"]
    out = io.StringIO()
    csv.writer(out, lineterminator="").writerow(values)
    return out.getvalue()


def compare(spark, texts):
    rows = [(f"f{i}", n, line) for i, text in enumerate(texts) for n, line in enumerate(text.split("\n"), 1)]
    lines = spark.createDataFrame(rows, "source_file string, line_no int, line string")
    accepted = {(r.source_file, r.line_no) for r in csv_records(lines).collect()}
    got = multiline_records(lines).select("source_file", "line_no", "last_line_no", "description").collect()
    want = list(plain_records(rows, accepted))
    assert_same_rows(got, want)
    return want


def test_records_by_hand(spark):
    tail = ',"d\n",GB'
    shared = record(description="x").replace(",x,GB", ',",GB')  # ends a record and begins another
    head = record(description="a\nb").split("\n")[0]
    texts = [
        record(description='one\ntwo, "three"\n\nfour'), record(title="a\nb", description="c\r\nd"),
        head + "\n" + record() + "\nb\",GB",                 # a good record in between
        record(views="many", description="a\nb"), "stray\n" + record(description="a\nb") + "\n\nstray",
        head + "\n" + record(description="a\nb"),            # begins again before it has ended
        "\n".join([head, shared, shared, shared, 'end",GB']), "\n".join([shared, shared, head, 'end",GB']),
        "id,2026-01-02" + tail, "", "\"", record(description="a\nb") + "\r"]
    found = compare(spark, texts)
    assert ("f0", 1, 4, 'one\ntwo, "three"\n\nfour') in found and ("f1", 1, 3, "c\nd") in found
    assert [row[1:3] for row in found if row[0] == "f6"] == [(1, 2), (3, 4)]
    assert not {"f2", "f3", "f8", "f9", "f10"} & {row[0] for row in found}


def test_random_pieces_match_plain_reading(spark):
    rng = random.Random(5)
    whole = [record(description="a\nb"), record(title="x\ny", description="a\n\nb"), record(), record(views="n"),
             record(description="x").replace(",x,GB", ',",GB')]
    pieces = [line for text in whole for line in text.split("\n")] + ['"', ',"', '",', "", "stray", 'a",b,"c', 'b",GB']
    texts = ["\n".join(rng.choice(whole) if rng.random() < 0.4 else rng.choice(pieces) for _ in range(10)) for _ in range(300)]
    assert len(compare(spark, texts)) > 100


def test_table_gives_split_records_once(spark):
    folder = data_dir("sf0.01")
    rows = trending.trending_multiline_recover(spark, folder).collect()
    assert rows and all("\n" in r.description and len(r.country.strip()) == 2 for r in rows)
    assert len({(r.source_file, r.line_no) for r in rows}) == len(rows)
