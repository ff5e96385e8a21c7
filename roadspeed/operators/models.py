"""Learning from history: profile similarity, k-means clusters, speed and
congestion models.

Region profiles are 24-value vectors (mean usable speed per hour of day), one
per region, so their number grows with regions, not with readings.  The
readings themselves are only aggregated (hash aggregates with map-side
partial steps), and model tables are joined back to rows through bounded
broadcasts.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roadspeed.functions.times import iso_dow
from roadspeed.operators.joins import bounded_broadcast
from roadspeed.sinks.tables import stored

# Ship this module's functions to Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HOURS = 24


# ---------------------------------------------------------------- similarity

def standardized(vectors: DataFrame) -> DataFrame:
    """Centre each profile and scale it to unit length; constant profiles drop out.

    The Pearson correlation of two profiles is then the dot product of their
    standardized vectors.
    """
    mean = F.aggregate("profile", F.lit(0.0), lambda acc, x: acc + x) / F.lit(float(HOURS))
    centred = vectors.withColumn("_c", F.transform("profile", lambda x: x - mean))
    norm = F.sqrt(F.aggregate("_c", F.lit(0.0), lambda acc, x: acc + x * x))
    varies = F.array_max("profile") > F.array_min("profile")
    return (centred.where(varies).withColumn("_norm", norm)
            .select("_REGION_ID", F.transform("_c", lambda x: x / F.col("_norm")).alias("z")))


def _tile_top(k: int):
    def top(pdf: pd.DataFrame) -> pd.DataFrame:
        q = pdf[pdf["side"] == 0]
        c = pdf[pdf["side"] == 1]
        if q.empty or c.empty:
            return pd.DataFrame({"_REGION_ID": [], "partner_id": [], "corr": []})
        zq = np.vstack(q["z"].to_numpy())
        zc = np.vstack(c["z"].to_numpy())
        corr = np.clip(zq @ zc.T, -1.0, 1.0)
        qid = q["_REGION_ID"].to_numpy()
        cid = c["_REGION_ID"].to_numpy()
        corr[qid[:, None] == cid[None, :]] = -np.inf
        # Few candidates reach a region's k-th best correlation; only those are sorted: by correlation, then smaller partner id.
        least = np.partition(corr, -k, axis=1)[:, -k] if len(cid) > k else np.full(len(qid), -np.inf)
        row, col = np.nonzero((corr >= least[:, None]) & np.isfinite(corr))
        order = np.lexsort((cid[col], -corr[row, col], row))
        row, col = row[order], col[order]
        best = np.arange(len(row)) - np.searchsorted(row, row) < k
        row, col = row[best], col[best]
        return pd.DataFrame({"_REGION_ID": qid[row], "partner_id": cid[col], "corr": corr[row, col]})
    return top


def profile_similarity(vectors: DataFrame, k: int = 5, tile_rows: int = 4096) -> DataFrame:
    """For each region, the ``k`` partners with the highest profile correlation.

    Exact, and computed in tiles: regions are hashed into blocks, each
    (query block, candidate block) tile is one group holding at most two
    blocks of vectors, and each tile keeps only its best ``k`` partners per
    region.  No task holds all regions and no row per pair is ever emitted.
    """
    z = standardized(vectors)
    n = z.count()
    blocks = max(1, math.ceil(n / tile_rows))
    z = z.withColumn("_block", F.pmod(F.xxhash64("_REGION_ID"), F.lit(blocks)).cast("int"))
    others = F.sequence(F.lit(0), F.lit(blocks - 1))
    as_query = z.select("_REGION_ID", "z", F.col("_block").alias("qb"),
                        F.explode(others).alias("cb"), F.lit(0).alias("side"))
    as_cand = z.select("_REGION_ID", "z", F.explode(others).alias("qb"),
                       F.col("_block").alias("cb"), F.lit(1).alias("side"))
    tiles = as_query.unionByName(as_cand)
    best = tiles.groupBy("qb", "cb").applyInPandas(
        _tile_top(k), "_REGION_ID long, partner_id long, corr double")
    w = Window.partitionBy("_REGION_ID").orderBy(F.desc("corr"), F.asc("partner_id"))
    return (best.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("_REGION_ID", "rank", "partner_id", "corr"))


# ---------------------------------------------------------------- k-means

def _nearest(profiles: pd.Series, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The profiles as a matrix, each one's nearest centre (ties to the smaller index) and its squared distance."""
    points = np.vstack(profiles.to_numpy())
    distances = ((points[:, None, :] - centres) ** 2).sum(axis=2)
    return points, distances.argmin(axis=1), distances.min(axis=1)


def _round(points: DataFrame, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Members and sums of each centre's cluster, and the profile farthest from its centre (ties to the smaller id).

    Every task returns one row.
    """

    def tally(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sizes, sums, far = np.zeros(len(centres), np.int64), np.zeros(centres.shape), []
        for frame in frames:
            found, cluster, distance = _nearest(frame["profile"], centres)
            sizes += np.bincount(cluster, minlength=len(centres))
            np.add.at(sums, cluster, found)
            ids = frame["_REGION_ID"].to_numpy()
            i = np.lexsort((ids, -distance))[0]
            far.append((-distance[i], ids[i], found[i]))
        if far:
            distance, region, profile = min(far, key=lambda f: f[:2])
            yield pd.DataFrame({"sizes": [sizes], "sums": [sums.ravel()], "distance": [distance], "region": [region], "profile": [profile]})

    rows = points.mapInPandas(tally, "sizes array<long>, sums array<double>, distance double, region long, profile array<double>").collect()
    far = min(rows, key=lambda r: (r["distance"], r["region"]))
    return (np.sum([r["sizes"] for r in rows], axis=0), np.sum([r["sums"] for r in rows], axis=0).reshape(centres.shape),
            np.array(far["profile"]))


def kmeans(points: DataFrame, k: int = 8) -> DataFrame:
    """Lloyd's k-means to a fixed point over ``(_REGION_ID, profile)``.

    Only the ``k`` centres, and one row of sums per task, travel between
    iterations.  Start: farthest-point seeding from the smallest id.  An emptied
    cluster is reseeded with the point farthest from its centre.  Stops when the
    centres no longer move, so every centre is the mean of its members and every
    point's centre is a nearest one.  That always happens, since each round brings
    the points closer to their centres, but the number of rounds grows with the points.

    The points are checkpointed: sums over rows in another order would differ in their
    last digits, and centres that never repeat exactly would seem to move for ever.
    """
    from roadspeed.session import checkpoint_root

    checkpoint_root(points.sparkSession)
    points = points.select("_REGION_ID", "profile").checkpoint(eager=True)
    k = min(k, points.count())
    if k == 0:
        return points.select("_REGION_ID", F.lit(0).alias("cluster"),
                             F.lit(0.0).alias("distance"), F.col("profile").alias("centre"))
    centres = np.array([points.orderBy("_REGION_ID").first()["profile"]])
    while len(centres) < k:
        centres = np.vstack([centres, _round(points, centres)[2]])
    seen = set()
    while centres.tobytes() not in seen:
        seen.add(centres.tobytes())
        sizes, sums, far = _round(points, centres)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], far)

    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            _, cluster, distance = _nearest(frame["profile"], centres)
            yield pd.DataFrame({"_REGION_ID": frame["_REGION_ID"], "cluster": cluster, "distance": distance,
                                "centre": list(centres[cluster])})

    return points.mapInPandas(assign, "_REGION_ID long, cluster int, distance double, centre array<double>")


# ---------------------------------------------------------------- speed and congestion

def with_features(rows: DataFrame) -> DataFrame:
    """Adds ``dow`` (1 = Monday), ``hour``, ``month`` and ``year`` from ``ts``."""
    return (rows.withColumn("dow", iso_dow(F.col("ts"))).withColumn("hour", F.hour("ts"))
            .withColumn("month", F.month("ts")).withColumn("year", F.year("ts")))


def feature_table(rows: DataFrame) -> DataFrame:
    """The compact feature rows a model reads several times, written once.

    Training and scoring passes read the few columns that they need instead of
    parsing text again, and a lost executor costs a re-read, not a re-parse.
    """
    return stored(with_features(rows).select("TIME", "_REGION_ID", "SPEED", "dow", "hour", "month", "year"), "features")


def training_cells(train: DataFrame, value: str) -> DataFrame:
    """Sum ``s`` of ``value`` and number of rows ``n`` per (region, weekday, hour).

    Written once: the sums of coarser levels are sums of these, so the readings
    themselves are aggregated in one pass for all levels.
    """
    return stored(train.groupBy("_REGION_ID", "dow", "hour").agg(F.sum(value).alias("s"), F.count(F.lit(1)).alias("n")), "cells")


def _level(cells: DataFrame, *keys: str) -> DataFrame:
    return cells.groupBy(*keys).agg(F.sum("s").alias("s"), F.sum("n").alias("n"))


def speed_forecast(rows: DataFrame, train_years=(2013, 2017), test_year: int = 2018,
                   prior_weight: float = 20.0) -> DataFrame:
    """Speed learnt as a hierarchy of shrunken means, scored on the test year
    against the training mean of (region, weekday, hour).

    The (region, hour) mean is shrunk toward the region's mean, the
    (region, weekday, hour) mean toward that, and a (region, month) offset of
    the residuals, itself shrunk toward zero, adds the season.  Each level
    holds ``prior_weight`` pseudo-observations of its parent, so sparse cells
    lean on their parents instead of over-fitting a handful of readings.
    Every model table has one row per cell and reaches the test rows through
    a bounded broadcast.
    """
    data = feature_table(rows)
    train = data.where(F.col("year").between(*train_years))
    test = data.where(F.col("year") == test_year)
    m = F.lit(prior_weight)
    cells = training_cells(train, "SPEED")
    g = cells.agg(F.sum("s") / F.sum("n")).first()[0] or 0.0

    reg = _level(cells, "_REGION_ID").select(
        "_REGION_ID", ((F.col("s") + m * g) / (F.col("n") + m)).alias("p_reg"),
        (F.col("s") / F.col("n")).alias("reg_avg"))
    rh = (_level(cells, "_REGION_ID", "hour").join(reg, "_REGION_ID")
          .select("_REGION_ID", "hour", ((F.col("s") + m * F.col("p_reg")) / (F.col("n") + m)).alias("p_rh")))
    cell = (cells.join(rh, ["_REGION_ID", "hour"])
            .select("_REGION_ID", "dow", "hour",
                    ((F.col("s") + m * F.col("p_rh")) / (F.col("n") + m)).alias("p_cell"),
                    (F.col("s") / F.col("n")).alias("cell_avg")))

    def predict(df: DataFrame) -> DataFrame:
        return (df.join(bounded_broadcast(cell), ["_REGION_ID", "dow", "hour"], "left")
                .join(bounded_broadcast(rh), ["_REGION_ID", "hour"], "left")
                .join(bounded_broadcast(reg), "_REGION_ID", "left")
                .withColumn("_base", F.coalesce("p_cell", "p_rh", "p_reg", F.lit(g)))
                .withColumn("_avg", F.coalesce("cell_avg", "reg_avg", F.lit(g))))

    season = (predict(train).groupBy("_REGION_ID", "month")
              .agg(F.sum(F.col("SPEED") - F.col("_base")).alias("r"), F.count(F.lit(1)).alias("n"))
              .select("_REGION_ID", "month", (F.col("r") / (F.col("n") + m)).alias("shift")))
    scored = (predict(test).join(bounded_broadcast(season), ["_REGION_ID", "month"], "left")
              .withColumn("pred", F.col("_base") + F.coalesce("shift", F.lit(0.0))))
    return (scored.groupBy("_REGION_ID")
            .agg(F.count(F.lit(1)).alias("n_test"),
                 F.avg(F.abs(F.col("SPEED") - F.col("pred"))).alias("mae_model"),
                 F.avg(F.abs(F.col("SPEED") - F.col("_avg"))).alias("mae_baseline")))


def congestion_classifier(rows: DataFrame, below: float = 15.0, train_years=(2013, 2017),
                          test_year: int = 2018, prior_weight: float = 20.0) -> DataFrame:
    """Chance of congestion (speed below ``below``) per region, weekday, hour and month.

    A hierarchy of smoothed rates learnt on the training years: the
    (region, hour) rate is shrunk toward the region's rate, the
    (region, weekday, hour) rate toward that, and a (region, month) factor
    scales the result.  Each level has ``prior_weight`` pseudo-observations
    of its parent.  Scores every test-year row.
    """
    data = feature_table(rows).withColumn("_y", (F.col("SPEED") < below).cast("double"))
    train = data.where(F.col("year").between(*train_years))
    test = data.where(F.col("year") == test_year)
    m = F.lit(prior_weight)
    cells = training_cells(train, "_y")
    g = cells.agg(F.sum("s") / F.sum("n")).first()[0] or 0.0

    reg = _level(cells, "_REGION_ID").select("_REGION_ID", ((F.col("s") + m * g) / (F.col("n") + m)).alias("p_reg"))
    rh = (_level(cells, "_REGION_ID", "hour").join(reg, "_REGION_ID")
          .select("_REGION_ID", "hour", ((F.col("s") + m * F.col("p_reg")) / (F.col("n") + m)).alias("p_rh")))
    rdh = (cells.join(rh, ["_REGION_ID", "hour"])
           .select("_REGION_ID", "dow", "hour", ((F.col("s") + m * F.col("p_rh")) / (F.col("n") + m)).alias("p_cell")))
    month = (train.join(bounded_broadcast(rh), ["_REGION_ID", "hour"])
             .groupBy("_REGION_ID", "month")
             .agg(F.sum("_y").alias("k"), F.sum("p_rh").alias("e"))
             .select("_REGION_ID", "month",
                     ((F.col("k") + m) / (F.col("e") + m)).alias("f_month")))

    scored = (test.join(bounded_broadcast(rdh), ["_REGION_ID", "dow", "hour"], "left")
              .join(bounded_broadcast(rh), ["_REGION_ID", "hour"], "left")
              .join(bounded_broadcast(reg), "_REGION_ID", "left")
              .join(bounded_broadcast(month), ["_REGION_ID", "month"], "left"))
    p = F.coalesce("p_cell", "p_rh", "p_reg", F.lit(g)) * F.coalesce("f_month", F.lit(1.0))
    return scored.select("TIME", "_REGION_ID", (F.col("_y") > 0).alias("label"),
                         F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0)).alias("probability"))


def baseline_congestion_scores(rows: DataFrame, below: float = 15.0, train_years=(2013, 2017),
                               test_year: int = 2018) -> DataFrame:
    """Test rows scored by the plain training congestion rate of (region, hour)."""
    data = with_features(rows).withColumn("_y", (F.col("SPEED") < below).cast("double"))
    train = data.where(F.col("year").between(*train_years))
    test = data.where(F.col("year") == test_year)
    rate = train.groupBy("_REGION_ID", "hour").agg(F.avg("_y").alias("score"))
    return (test.join(bounded_broadcast(rate), ["_REGION_ID", "hour"], "left")
            .select((F.col("_y") > 0).alias("label"), F.coalesce("score", F.lit(0.0)).alias("score")))


def auc(scored: DataFrame, score: str = "score", label: str = "label") -> float:
    """Area under the ROC curve, ties counted half, from per-score counts."""
    counts = (scored.groupBy(score)
              .agg(F.count_if(F.col(label)).alias("pos"), F.count_if(~F.col(label)).alias("neg")))
    w = Window.orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    acc = counts.withColumn("neg_below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    r = acc.agg(F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0)).alias("num"),
                F.sum("pos").alias("p"), F.sum("neg").alias("n")).first()
    if not r["p"] or not r["n"]:
        return float("nan")
    return float(r["num"]) / (float(r["p"]) * float(r["n"]))
