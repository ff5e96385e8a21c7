"""Models: exact similarity, k-means fixed point, forecast and classifier laws."""

import numpy as np
from pyspark.sql import functions as F

from roadspeed.operators import history_stats, models
from roadspeed.plans import inputs


def vectors(spark, data_root, sf="sf0.01"):
    return history_stats.profile_vectors(inputs.history(spark, f"{data_root}/{sf}")).cache()


def test_similarity_matches_brute_force(spark, data_root):
    vec = vectors(spark, data_root)
    ids = [r._REGION_ID for r in vec.collect()]
    mat = {r._REGION_ID: np.array(r.profile) for r in vec.collect()}
    # small tiles force several blocks
    got = {(r._REGION_ID, r.rank): (r.partner_id, r.corr)
           for r in models.profile_similarity(vec, tile_rows=7).collect()}
    for a in ids:
        if np.std(mat[a]) == 0:
            continue
        cands = []
        for b in ids:
            if b != a and np.std(mat[b]) > 0:
                cands.append((-np.corrcoef(mat[a], mat[b])[0, 1], b))
        cands.sort()
        for rank, (neg, b) in enumerate(cands[:5], start=1):
            pid, corr = got[(a, rank)]
            assert abs(corr + neg) < 1e-9
            assert pid == b or abs(-neg - dict((bb, -nn) for nn, bb in cands)[pid]) < 1e-12


def test_kmeans_is_a_fixed_point(spark, data_root):
    vec = vectors(spark, data_root)
    out = models.kmeans(vec, k=4).collect()
    pts = {r._REGION_ID: np.array(r.profile) for r in vec.collect()}
    centres = {r.cluster: np.array(r.centre) for r in out}
    assert sorted(centres) == list(range(min(4, len(pts))))
    for c, centre in centres.items():
        members = [pts[r._REGION_ID] for r in out if r.cluster == c]
        assert members and np.allclose(np.mean(members, axis=0), centre, rtol=1e-9, atol=1e-9)
    for r in out:
        d = {c: float(np.sum((pts[r._REGION_ID] - v) ** 2)) for c, v in centres.items()}
        assert d[r.cluster] <= min(d.values()) * (1 + 1e-9) + 1e-12
        assert abs(d[r.cluster] - r.distance) <= 1e-9 * max(1.0, d[r.cluster])


def test_forecast_and_classifier_laws(spark, data_root):
    rows = history_stats.usable_timed(inputs.history(spark, f"{data_root}/sf0.01"))
    fc = models.speed_forecast(rows)
    r = fc.agg(F.sum(F.col("mae_model") * F.col("n_test")), F.sum(F.col("mae_baseline") * F.col("n_test"))).first()
    assert r[0] <= 1.02 * r[1]
    scored = models.congestion_classifier(rows)
    assert scored.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    a_model = models.auc(scored.withColumnRenamed("probability", "score"))
    a_base = models.auc(models.baseline_congestion_scores(rows))
    assert a_model >= a_base - 0.02


def test_kmeans_goes_on_until_nothing_moves(spark):
    """Evenly filled lines need more rounds the more points they hold; this one needs over 200."""
    points = spark.range(6000).select(F.col("id").alias("_REGION_ID"), F.array(F.sqrt("id")).alias("profile"))
    rows = models.kmeans(points, k=16).toPandas()
    value, centre = np.sqrt(rows["_REGION_ID"].to_numpy()), np.array([c[0] for c in rows["centre"]])
    means = rows.assign(value=value).groupby("cluster")["value"].transform("mean")
    assert rows["cluster"].nunique() == 16 and np.allclose(means, centre, rtol=1e-9)
    assert (np.abs(value - centre) <= np.abs(value[:, None] - np.unique(centre)).min(axis=1) + 1e-9).all()


def test_similarity_sends_each_region_to_few_tiles(spark):
    """1,500 made-up regions fit in one tile, so none is copied; equal correlations go by the smaller id."""
    hours = F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.when(h == F.col("id") % 3, 2.0).otherwise(1.0))
    found = models.profile_similarity(spark.range(1500).select(F.col("id").alias("_REGION_ID"), hours.alias("profile")))
    assert "sequence(0, 0" in found._jdf.queryExecution().analyzed().toString()
    assert [r.partner_id for r in found.where("_REGION_ID = 3").orderBy("rank").collect()] == [0, 6, 9, 12, 15]


def test_model_passes_read_only_their_columns(spark):
    rows = spark.sql("SELECT '06/01/2018 01:00:00 PM' AS TIME, id % 3 AS _REGION_ID, double(id) AS SPEED, "
                     "timestamp_ntz'2018-06-01 13:00:00' AS ts FROM range(9)")
    data = models.feature_table(rows)
    assert "ReadSchema: struct<SPEED:double>" in data.select("SPEED")._jdf.queryExecution().toString()
    cells = models.training_cells(data, "SPEED")
    assert sorted(map(tuple, cells.collect())) == [(0, 5, 13, 9.0, 3), (1, 5, 13, 12.0, 3), (2, 5, 13, 15.0, 3)]
