"""Bucketed sequence operators against whole-key brute force, with a hot key."""

import random

import pandas as pd
from pyspark.sql import functions as F

from roadspeed.operators import sequence


def make_rows(seed=7):
    rnd = random.Random(seed)
    rows = []
    for key, n in ((1, 400), (2, 40), (3, 5)):   # key 1 is hot
        t = 0
        for _ in range(n):
            t += rnd.choice([0, 60, 600, 1800, 4000, 90000])
            rows.append((key, t * 1_000_000, float(rnd.randint(0, 40))))
    return rows


def frame(spark, rows):
    return spark.createDataFrame(rows, "k long, us long, v double")


def test_previous_row_matches_lag(spark):
    rows = make_rows()
    df = frame(spark, rows).distinct()
    bucket = F.floor(F.col("us") / F.lit(3600 * 1_000_000)).cast("bigint")
    out = sequence.previous_row(df, ["k"], ["us", "v"], ["us", "v"], bucket).toPandas()
    pdf = pd.DataFrame(sorted(set(rows)), columns=["k", "us", "v"]).sort_values(["k", "us", "v"])
    pdf["prev_us"] = pdf.groupby("k")["us"].shift(1)
    pdf["prev_v"] = pdf.groupby("k")["v"].shift(1)
    got = out.sort_values(["k", "us", "v"]).reset_index(drop=True)
    exp = pdf.reset_index(drop=True)
    assert got["prev_us"].fillna(-1).tolist() == exp["prev_us"].fillna(-1).tolist()
    assert got["prev_v"].fillna(-1).tolist() == exp["prev_v"].fillna(-1).tolist()


def test_running_max_matches_cummax(spark):
    rows = make_rows(3)
    df = frame(spark, sorted(set(rows)))
    bucket = F.floor(F.col("us") / F.lit(7200 * 1_000_000)).cast("bigint")
    out = sequence.running_max(df, ["k"], ["us", "v"], "v", bucket, "m").toPandas()
    pdf = pd.DataFrame(sorted(set(rows)), columns=["k", "us", "v"]).sort_values(["k", "us", "v"])
    pdf["m"] = pdf.groupby("k")["v"].cummax()
    got = out.sort_values(["k", "us", "v"])["m"].tolist()
    assert got == pdf["m"].tolist()


def test_trailing_range_stats_match_brute_force(spark):
    rows = sorted(set(make_rows(11)))
    out = sequence.trailing_range_stats(frame(spark, rows), ["k"], "us", "v", 3600).collect()
    got = {(r.k, r.us, r.v): (r.window_n, r.window_avg) for r in out}
    for k, us, v in rows:
        peers = [x for (kk, uu, x) in rows if kk == k and us - 3600 * 1_000_000 <= uu <= us]
        n, avg = got[(k, us, v)]
        assert n == len(peers)
        assert abs(avg - sum(peers) / len(peers)) < 1e-9
