"""The spread model against NumPy closed forms on the sf0.01 training rows."""

from __future__ import annotations

import math
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchup_analytics.config import FEATURE_TWINS, FEATURES
from matchup_analytics.operators import model as mdl
from matchup_analytics.plans import features
from matchup_analytics.plans import model as plans


@pytest.fixture(scope="module")
def training(spark, sf_dir):
    rows = plans.training_rows(spark, sf_dir)
    return plans.store_rows(rows)


@pytest.fixture(scope="module")
def arrays(training):
    pdf = training.select(*FEATURES, "label").toPandas()
    return pdf[FEATURES].to_numpy(float), pdf["label"].to_numpy(float)


def ridge_closed_form(x, y, alpha=1.0):
    mx, my = x.mean(0), y.mean()
    xc, yc = x - mx, y - my
    w = np.linalg.solve(xc.T @ xc + alpha * np.eye(x.shape[1]), xc.T @ yc)
    return w, my - mx @ w


def t_two_sided(t, dof, steps=20000):
    """Two-sided p-value of Student's t by integrating the density (no SciPy needed)."""
    t = abs(t)
    c = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(dof * math.pi)
    xs = np.linspace(0.0, t, steps + 1)
    dens = c * (1 + xs * xs / dof) ** (-(dof + 1) / 2)
    area = (xs[1] - xs[0]) * (dens.sum() - (dens[0] + dens[-1]) / 2)
    return max(0.0, 1.0 - 2.0 * area)


def test_ridge_matches_closed_form(spark, training, arrays):
    x, y = arrays
    w, b = ridge_closed_form(x, y)
    got = {r.feature: r.coef for r in mdl.ridge_coefficients(spark, training).collect()}
    np.testing.assert_allclose([got[f] for f in FEATURES], w, rtol=1e-6, atol=1e-8)
    assert got["intercept"] == pytest.approx(b, rel=1e-6, abs=1e-8)


def test_ols_is_minimum_norm_with_shared_twins(spark, training, arrays):
    x, y = arrays
    design = np.column_stack([x, np.ones(len(y))])
    beta = np.linalg.pinv(design) @ y
    rows = {r.feature: r for r in mdl.ols_inference(spark, training).collect()}
    np.testing.assert_allclose([rows[f].coef for f in FEATURES], beta[:-1], rtol=1e-6, atol=1e-8)
    assert rows["intercept"].coef == pytest.approx(beta[-1], rel=1e-6, abs=1e-8)
    for twin, (base, sign) in FEATURE_TWINS.items():
        assert rows[twin].coef == pytest.approx(sign * rows[base].coef)
        assert rows[twin].p_value == pytest.approx(rows[base].p_value)
    # p-values from t = coef / se of the independent fit, rows - rank degrees of freedom
    independent = [f for f in FEATURES if f not in FEATURE_TWINS]
    xi = np.column_stack([x[:, [FEATURES.index(f) for f in independent]], np.ones(len(y))])
    bi, *_ = np.linalg.lstsq(xi, y, rcond=None)
    resid = y - xi @ bi
    dof = len(y) - xi.shape[1]
    se = np.sqrt(np.diag(np.linalg.inv(xi.T @ xi)) * (resid @ resid) / dof)
    for f, coef, s in zip(independent + ["intercept"], bi, se):
        assert rows[f].p_value == pytest.approx(t_two_sided(coef / s, dof), abs=1e-4)


def test_feature_importance_order(spark, training):
    ranked = mdl.feature_importance(mdl.ols_inference(spark, training)).orderBy("rank").collect()
    assert [r.rank for r in ranked] == list(range(1, len(FEATURES) + 2))
    assert ranked[-1].feature == "intercept"
    sizes = [abs(r.coef) for r in ranked[:-1]]
    assert sizes == sorted(sizes, reverse=True)


def test_folds_partition_rows_evenly_and_repeat(training):
    folded = mdl.kfold_assign(training)
    sizes = {r.fold: r["count"] for r in folded.groupBy("fold").count().collect()}
    assert set(sizes) == set(range(5))
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert sum(sizes.values()) == training.count()
    first = sorted((r.game_url, r.row_key, r.fold) for r in folded.collect())
    again = sorted((r.game_url, r.row_key, r.fold) for r in mdl.kfold_assign(training.repartition(3)).collect())
    assert first == again


def test_folds_use_a_fixed_number_of_buckets(training):
    first, fixed = (
        sorted((r.game_url, r.row_key, r.fold) for r in folded.collect())
        for folded in (mdl.kfold_assign(training), mdl.kfold_assign(training, buckets=65_536))
    )
    assert first == fixed


def test_cross_validation_matches_per_fold_fits(training):
    folded = mdl.kfold_assign(training).cache()
    pdf = folded.select(*FEATURES, "label", "fold").toPandas()
    metrics = {r.fold: r for r in mdl.cross_validate(folded).collect()}
    per_fold = []
    for f in range(5):
        test = pdf[pdf.fold == f]
        train = pdf[pdf.fold != f]
        w, b = ridge_closed_form(train[FEATURES].to_numpy(float), train["label"].to_numpy(float))
        e = test["label"].to_numpy(float) - (test[FEATURES].to_numpy(float) @ w + b)
        mse, mae = float(np.mean(e * e)), float(np.mean(np.abs(e)))
        r2 = 1 - mse / float(np.var(test["label"].to_numpy(float)))
        m = metrics[f]
        assert (m.rows, m.mse, m.mae, m.r2) == (len(test), pytest.approx(mse), pytest.approx(mae), pytest.approx(r2))
        assert m.mae ** 2 <= m.mse + 1e-9 and m.r2 <= 1
        per_fold.append((mse, mae, r2))
    mean = metrics[-1]
    assert mean.rows == len(pdf)
    assert mean.mse == pytest.approx(np.mean([p[0] for p in per_fold]))
    assert mean.r2 == pytest.approx(np.mean([p[2] for p in per_fold]))


def test_saved_model_predicts_the_same(spark, sf_dir):
    rows = plans.model_roundtrip(spark, sf_dir).collect()
    assert rows
    assert all(r.prediction == pytest.approx(r.reloaded_prediction, abs=1e-9) for r in rows)
    assert {r.n_games for r in rows} == {10}


def test_training_job_writes_every_output(spark, sf_dir):
    out = tempfile.mkdtemp(prefix="train-")
    paths = plans.run_train_spread_model(spark, sf_dir, out)
    report = spark.read.parquet(paths["report"]).first()
    feature_rows = features.game_features(spark, sf_dir).count()
    assert report.rows == plans.training_set(spark, sf_dir).count()
    assert report.dropped_for_missing == feature_rows - report.rows
    assert spark.read.parquet(paths["cv_metrics"]).count() == 6
    assert spark.read.parquet(paths["coefficients"]).count() == len(FEATURES) + 1
    pipeline, names, n = plans.load_model(spark, paths["model"])
    assert names == FEATURES and n == 10


def test_folds_spread_many_copies_of_one_row(training):
    hot = training.limit(1).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(600)))).drop("_copy")
    folded = mdl.kfold_assign(training.unionByName(hot))
    sizes = [r["count"] for r in folded.groupBy("fold").count().collect()]
    assert sum(sizes) == training.count() + 600 and max(sizes) - min(sizes) <= 1
    first = hot.first()
    per_fold = folded.where((F.col("game_url") == first.game_url) & (F.col("row_key") == first.row_key)) \
        .groupBy("fold").count().collect()
    counts = sorted(r["count"] for r in per_fold)
    assert len(counts) == 5 and counts[-1] - counts[0] <= 1
