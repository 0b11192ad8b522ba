"""Prediction parsing and overlap/growth against plain Python on generated rows.

All rows are made up for the test: saved-output lines with varied spacing
and noise, and small trending logs with padded, case-varied keys, repeats
and null categories or views.
"""

import datetime as dt
import random
import re
from decimal import ROUND_HALF_UP, Decimal

from viewlens.operators import growth, overlap

PAD = "".join(chr(c) for c in range(0x21))


def _random_log(rng, n=300):
    countries = ["GB", " GB", "gb", "US", "US\t", "DE"]
    cats = ["Music", "Music ", "Sports", None]
    rows = []
    for _ in range(n):
        day = dt.date(2024, 1, 1) + dt.timedelta(days=rng.randint(0, 5))
        views = rng.choice([None, 0, 5, 10, 100, 5000])
        rows.append((rng.choice(countries), f"v{rng.randint(0, 25)}", rng.choice(cats), day, views))
    rows += rows[:20]
    return rows


def test_overlap_and_growth_random(spark):
    rng = random.Random(9)
    for _ in range(3):
        rows = _random_log(rng)
        df = spark.createDataFrame(rows, "country string, video_id string, category string, "
                                         "trending_date date, views bigint")
        got = {r.category: (r.total, r.shared, r.pct) for r in overlap.category_overlap(df, "GB", "US").collect()}
        a, b = {}, {}
        for c, v, cat, _, _ in rows:
            if cat is None:
                continue
            c, v, cat = c.strip(PAD), v.strip(PAD), cat.strip(PAD)
            if c == "GB":
                a.setdefault(cat, set()).add(v)
            elif c == "US":
                b.setdefault(cat, set()).add(v)
        want = {}
        for cat in set(a) | set(b):
            total = len(a.get(cat, set()))
            shared = len(a.get(cat, set()) & b.get(cat, set()))
            pct = 0.0 if total == 0 else float(
                Decimal(repr(100.0 * shared / total)).quantize(Decimal("0.1"), ROUND_HALF_UP))
            want[cat] = (total, shared, pct)
        assert got == want

        got_g = {(r.country, r.video_id): (r.v1, r.v2, r.pct)
                 for r in growth.view_growth_pct(growth.first_two_views(df)).collect()}
        per = {}
        for c, v, _, day, views in rows:
            if views is not None:
                per.setdefault((c.strip(PAD), v.strip(PAD)), []).append((day, views))
        want_g = {}
        for key, apps in per.items():
            if len(apps) < 2:
                continue
            (_, v1), (_, v2) = sorted(apps)[:2]
            pct = (v2 - v1) * 100.0 / v1 if v1 != 0 else (float("inf") if v2 > 0 else None)
            want_g[key] = (v1, v2, pct)
        assert got_g.keys() == want_g.keys()
        for key, (v1, v2, pct) in want_g.items():
            g = got_g[key]
            assert g[:2] == (v1, v2)
            assert (g[2] is None and pct is None) or g[2] == pct
