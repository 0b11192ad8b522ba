"""The line reader against a plain-Python statement of its rules, on generated lines.

All lines here are made up for the test: random trending-like records with
quoted fields, doubled quotes, shifted commas, stray anchors, carriage
returns, padding and broken quoting.
"""

import datetime as dt
import random
import re

from viewlens.sources import trending as reader

PAD = "".join(chr(c) for c in range(0x21))


def jtrim(s):
    return s.strip(PAD)


def csv_split(line):
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                k = line.find('"', j)
                if k == -1:
                    return None
                if k + 1 < n and line[k + 1] == '"':
                    buf.append(line[j:k] + '"')
                    j = k + 2
                    continue
                buf.append(line[j:k])
                i = k + 1
                break
            fields.append("".join(buf))
            if i == n:
                return fields
            if line[i] != ",":
                return None
            i += 1
            if i == n:
                fields.append("")
                return fields
        else:
            k = line.find(",", i)
            if k == -1:
                fields.append(line[i:])
                return fields
            fields.append(line[i:k])
            i = k + 1


def digits(s):
    if not re.fullmatch(r"[0-9]+", s):
        return None
    v = int(s)
    return v if v < 2 ** 63 else None


def iso_date(s):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def expected(line):
    text = line[:-1] if line.endswith("\r") else line
    f = csv_split(text)
    if f is not None and len(f) == 18:
        f = [jtrim(x) for x in f]
        views, date = digits(f[8]), iso_date(f[1])
        if views is not None and date is not None:
            return ("csv", f[0], date, f[5] or None, views, f[17])
    if "000Z" in text:
        toks = text.split(",")
        before = text.split("000Z", 1)[0].split(",")
        after = text.split("000Z", 1)[1].split(",")
        date = iso_date(jtrim(toks[1])) if len(toks) > 1 else None
        views = digits(jtrim(after[2])) if len(after) > 2 else None
        if date is not None and views is not None and len(before) >= 2:
            return ("recovered", jtrim(toks[0]), date, jtrim(before[-2]) or None, views,
                    jtrim(toks[-1]))
    return ("rejected", None, None, None, None, None)


def quote(s):
    return '"' + s.replace('"', '""') + '"'


def make_line(rng):
    kind = rng.random()
    if kind < 0.05:
        return ""
    if kind < 0.08:
        return "some stray log text, with a comma"
    title = rng.choice(["plain", "with, comma", 'say "hi"', "a,b,c", "tail\t"])
    views = rng.choice(["120", " 42 ", "1.2M", "", "99999999999999999999", "007"])
    date = rng.choice(["2024-01-05", "2024-02-30", "2024-1-05", " 2024-03-01", "x"])
    country = rng.choice(["GB", " US", "gb\t", "\x01FR\x02", "DE "])
    category = rng.choice(["Music", " People & Blogs ", "", "Sports"])
    desc = rng.choice(["d", "see 000Z here", 'q "x" y', "multi, part"])
    fields = ["vid" + str(rng.randint(0, 9)), date, title, "chan", "10", category,
              "2024-01-01T00:00:00.000Z", "a|b", views, "1", "2", "3", "http://t",
              "False", "False", "False", desc, country]
    out = []
    for i, f in enumerate(fields):
        if ("," in f or '"' in f) and rng.random() < 0.7:
            out.append(quote(f))
        elif rng.random() < 0.05:
            out.append(quote(f))
        else:
            out.append(f)
    line = ",".join(out)
    r = rng.random()
    if r < 0.05:
        line = line.replace('"', "", 1)
    elif r < 0.08:
        line = line + "\r"
    elif r < 0.10:
        line = line + "\r\r"
    elif r < 0.12:
        line = line[: len(line) // 2]
    elif r < 0.14:
        line = '"x"y,' + line
    return line


def test_generated_lines_follow_the_rules(spark):
    rng = random.Random(11)
    lines = [make_line(rng) for _ in range(600)]
    df = spark.createDataFrame([("f", i, t) for i, t in enumerate(lines)],
                               "source_file string, line_no int, line string")
    got = {r.line_no: (r.outcome, r.video_id, r.trending_date, r.category, r.views, r.country)
           for r in reader.classify_lines(df).collect()}
    outcomes = set()
    for i, line in enumerate(lines):
        want = expected(line)
        outcomes.add(want[0])
        assert got[i] == want, (line, got[i], want)
    assert outcomes == {"csv", "recovered", "rejected"}
