"""The spread model: training rows, folds, ridge and least-squares fits, metrics.

The saved ridge model is an MLlib ``LinearRegression`` with the
normal-equation solver, which makes one distributed pass to build the small
Gram matrix and solves it on the driver; the least-squares report solves the
same kind of Gram matrix directly, at any rank.  Cross-validation goes further: one aggregation pass builds the
Gram matrix of every fold at once (``groupBy(fold)``), each fold's training
system is the total minus that fold, and one more pass scores all folds —
two passes over the data however many folds there are.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import FEATURES, FOLD_SEED, N_FOLDS, RIDGE_ALPHA
from ..functions.stats import t_two_sided_p
from ..session import stage_table

LABEL = "label"
# Buckets used to give every row an exact position in a seeded random order.
# Their number is fixed, so that folds don't depend on the number of rows.
ORDER_BUCKETS = 65_536


def training_set(features: DataFrame, feature_cols=FEATURES, label_col: str = "point_differential",
                 keep=("game_url", "row_key")) -> DataFrame:
    """The model features as doubles and the label; rows with any null dropped."""
    keep_cols = [c for c in keep if c in features.columns]
    cols = [F.col(c).cast("double").alias(c) for c in feature_cols]
    out = features.select(*keep_cols, *cols, F.col(label_col).cast("double").alias(LABEL))
    return out.dropna(subset=list(feature_cols) + [LABEL])


def dropped_rows(features: DataFrame, training: DataFrame) -> int:
    """How many feature rows were left out for missing values."""
    return features.count() - training.count()


def kfold_assign(training: DataFrame, k: int = N_FOLDS, seed: int = FOLD_SEED, buckets: int = ORDER_BUCKETS) -> DataFrame:
    """Each row gets one fold in 0..k-1; fold sizes differ by at most one.

    Rows are put in a seeded random order (a hash of seed and row content)
    and dealt round-robin, copies of one row on consecutive positions.  No
    step sorts or numbers a large group in one task:

    * copies are counted per content hash first (map-side partial
      aggregation, so a row stored a million times becomes one count);
    * distinct hashes are ordered inside a fixed number of hash buckets
      and offset by the sizes of the earlier
      buckets, a table with one row per bucket;
    * each copy's index among its copies comes from per-(hash, input
      partition) counts plus a row number inside one input partition.

    Copies are identical, so which copy gets which of its folds does not
    matter; the multiset of (row, fold) pairs is fixed by the seed.  The
    rows, with their input partition and row ids, are written once to the
    checkpoint folder so that every branch of the plan sees the same ids.
    """
    key_cols = [c for c in ("game_url", "row_key") if c in training.columns]
    h = F.xxhash64(F.lit(seed), *key_cols, *[F.col(c) for c in FEATURES if c in training.columns])
    rows = stage_table(
        training.withColumns({"_h": h, "_pid": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}),
        "fold_rows")
    # Start of every distinct content in the seeded order.
    copies = rows.groupBy("_h").agg(F.count(F.lit(1)).alias("_c")).withColumn(
        "_b", F.pmod(F.col("_h"), F.lit(buckets)))
    within = Window.partitionBy("_b").orderBy("_h").rowsBetween(Window.unboundedPreceding, -1)
    copies = copies.withColumn("_in_b", F.coalesce(F.sum("_c").over(within), F.lit(0)))
    sizes = copies.groupBy("_b").agg(F.sum("_c").alias("_n"))
    offsets = sizes.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_b", "_off")
    # The offsets table has one row per bucket (bounded above), so broadcasting it is safe.
    starts = copies.join(F.broadcast(offsets), "_b").select("_h", (F.col("_off") + F.col("_in_b")).alias("_start"))
    # Index of each copy among the copies of its content.
    per_part = rows.groupBy("_h", "_pid").agg(F.count(F.lit(1)).alias("_pc"))
    before = Window.partitionBy("_h").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    per_part = per_part.withColumn("_pbefore", F.coalesce(F.sum("_pc").over(before), F.lit(0))).drop("_pc")
    local = Window.partitionBy("_h", "_pid").orderBy("_id")
    out = (
        rows.withColumn("_local", F.row_number().over(local) - 1)
        .join(per_part, ["_h", "_pid"])
        .join(starts, "_h")
    )
    position = F.col("_start") + F.col("_pbefore") + F.col("_local")
    return out.withColumn("fold", F.pmod(position, F.lit(k)).cast("int")).drop(
        "_h", "_pid", "_id", "_local", "_pbefore", "_start")


def ridge_reg_param(training: DataFrame, alpha: float = RIDGE_ALPHA, label: str = LABEL) -> float:
    """MLlib's regParam that matches the penalty alpha * |w|^2 on unscaled data.

    MLlib divides the squared error by 2n and standardises the label inside
    its solver, so the equivalent parameter is alpha * stddev_pop(y) / n.
    """
    row = training.agg(F.count(F.lit(1)).alias("n"), F.stddev_pop(label).alias("sd")).first()
    if not row["n"]:
        raise ValueError("no training rows")
    return alpha * float(row["sd"] or 0.0) / float(row["n"])


def fit_ridge(training: DataFrame, feature_cols=FEATURES, alpha: float = RIDGE_ALPHA) -> PipelineModel:
    """Ridge regression with intercept on unscaled features."""
    reg = ridge_reg_param(training, alpha)
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features", handleInvalid="skip")
    lr = LinearRegression(
        featuresCol="features", labelCol=LABEL, predictionCol="prediction",
        regParam=reg, elasticNetParam=0.0, standardization=False,
        fitIntercept=True, solver="normal",
    )
    return Pipeline(stages=[assembler, lr]).fit(training)


def coefficients(model: PipelineModel, feature_cols=FEATURES):
    """Rows (feature, coef) in feature order, then 'intercept'."""
    lr = model.stages[-1]
    rows = [(f, float(c)) for f, c in zip(feature_cols, lr.coefficients.toArray())]
    rows.append(("intercept", float(lr.intercept)))
    return rows


def ridge_coefficients(spark, training: DataFrame, feature_cols=FEATURES, alpha: float = RIDGE_ALPHA) -> DataFrame:
    model = fit_ridge(training, feature_cols, alpha)
    return spark.createDataFrame(coefficients(model, feature_cols), "feature string, coef double")


def regression_metrics(predictions: DataFrame, label: str = LABEL, prediction: str = "prediction",
                       group_by=()) -> DataFrame:
    """rows, mse, mae and r2 = 1 - mse / population variance of the labels."""
    e = F.col(label) - F.col(prediction)
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.avg(e * e).alias("mse"),
        F.avg(F.abs(e)).alias("mae"),
        F.var_pop(label).alias("_var"),
    ]
    grouped = predictions.groupBy(*group_by).agg(*aggs) if group_by else predictions.agg(*aggs)
    return grouped.withColumn("r2", 1 - F.try_divide(F.col("mse"), F.col("_var"))).drop("_var")


def line_metrics(predictions: DataFrame) -> DataFrame:
    """Per season: predicted and real margins of the favourite against the betting line.

    ``predictions`` has season, home_team, away_team, spread, favored_team, and
    label and prediction as away minus home margins.
    """
    at_home = F.col("favored_team") == F.col("home_team")
    lined = predictions.where(F.col("spread").isNotNull() & (at_home | (F.col("favored_team") == F.col("away_team"))))
    sign = F.when(at_home, -1.0).otherwise(1.0)
    margins = lined.select(
        "season", (-F.col("spread")).alias("line"),
        (sign * F.col(LABEL)).alias("actual"), (sign * F.col("prediction")).alias("predicted"))
    over = (F.col("predicted") > F.col("line")) & (F.col("actual") > F.col("line"))
    under = (F.col("predicted") < F.col("line")) & (F.col("actual") < F.col("line"))
    totals = margins.groupBy(F.col("season").cast("int").alias("season")).agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("actual") == F.col("line")).alias("pushes"),
        F.count_if(over | under).alias("correct"),
        F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("model_mae"),
        F.avg(F.abs(F.col("line") - F.col("actual"))).alias("line_mae"),
    )
    hit_rate = F.try_divide(F.col("correct"), F.col("games") - F.col("pushes"))
    return totals.select("season", "games", "pushes", "correct", hit_rate.alias("hit_rate"), "model_mae", "line_mae")


# ---------------------------------------------------------------------------
# Cross-validation from per-fold Gram matrices


def _gram_aggs(feature_cols):
    p = len(feature_cols)
    x = [F.col(c) for c in feature_cols]
    y = F.col(LABEL)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy"), F.sum(y * y).alias("syy")]
    aggs += [F.sum(x[i]).alias(f"sx{i}") for i in range(p)]
    aggs += [F.sum(x[i] * y).alias(f"sxy{i}") for i in range(p)]
    aggs += [F.sum(x[i] * x[j]).alias(f"sxx{i}_{j}") for i in range(p) for j in range(i, p)]
    return aggs


def _unpack(row, p):
    sx = np.array([row[f"sx{i}"] for i in range(p)], dtype=float)
    sxy = np.array([row[f"sxy{i}"] for i in range(p)], dtype=float)
    sxx = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            sxx[i, j] = sxx[j, i] = row[f"sxx{i}_{j}"]
    return {"n": float(row["n"]), "sy": float(row["sy"]), "syy": float(row["syy"]), "sx": sx, "sxy": sxy, "sxx": sxx}


def solve_ridge(stats, alpha: float):
    """Ridge with an unpenalised intercept from summed statistics."""
    n = stats["n"]
    mx = stats["sx"] / n
    my = stats["sy"] / n
    a = stats["sxx"] - n * np.outer(mx, mx)
    b = stats["sxy"] - n * mx * my
    w = np.linalg.solve(a + alpha * np.eye(len(b)), b)
    return w, float(my - mx @ w)


def gram_by(df: DataFrame, key: str, feature_cols=FEATURES):
    """Summed statistics of every group of ``key``: {key value: stats}."""
    p = len(feature_cols)
    rows = df.groupBy(key).agg(*_gram_aggs(feature_cols)).collect()
    return {r[key]: _unpack(r, p) for r in rows}


def combine_stats(parts):
    out = {"n": 0.0, "sy": 0.0, "syy": 0.0}
    for s in parts:
        for k in ("n", "sy", "syy"):
            out[k] += s[k]
        for k in ("sx", "sxy", "sxx"):
            out[k] = out[k] + s[k] if k in out else s[k].copy()
    return out


def score_with(df: DataFrame, key: str, coefs: dict, feature_cols=FEATURES) -> DataFrame:
    """Adds ``prediction`` using the coefficient set of each row's ``key``."""
    pred = None
    for value, (w, b) in coefs.items():
        expr = F.lit(float(b))
        for c, wj in zip(feature_cols, w):
            expr = expr + F.col(c) * F.lit(float(wj))
        pred = F.when(F.col(key) == value, expr) if pred is None else pred.when(F.col(key) == value, expr)
    return df.withColumn("prediction", pred)


def cross_validate(folded: DataFrame, alpha: float = RIDGE_ALPHA, feature_cols=FEATURES, k: int = N_FOLDS) -> DataFrame:
    """Per-fold ridge metrics (fit on the other folds) and their unweighted means (fold -1)."""
    stats = gram_by(folded, "fold", feature_cols)
    total = combine_stats(stats.values())
    coefs = {}
    for f in range(k):
        if f not in stats:
            continue
        train = {key: total[key] - stats[f][key] for key in total}
        coefs[f] = solve_ridge(train, alpha)
    scored = score_with(folded, "fold", coefs, feature_cols)
    per_fold = regression_metrics(scored, group_by=["fold"]).select(
        F.col("fold").cast("int"), F.col("rows").cast("bigint"), "mse", "mae", "r2"
    )
    mean = per_fold.agg(
        F.lit(-1).cast("int").alias("fold"), F.sum("rows").cast("bigint").alias("rows"),
        F.avg("mse").alias("mse"), F.avg("mae").alias("mae"), F.avg("r2").alias("r2"),
    )
    return per_fold.unionByName(mean)


# ---------------------------------------------------------------------------
# Fits from sums of parts


def season_sums(training: DataFrame, feature_cols=FEATURES) -> DataFrame:
    """One row per season with the sums that a fit needs; sums of several seasons can be added."""
    return training.where(F.col("season").isNotNull()).groupBy("season").agg(*_gram_aggs(feature_cols))


def rolling_coefficients(sums: DataFrame, years: int = 5, alpha: float = RIDGE_ALPHA, feature_cols=FEATURES) -> DataFrame:
    """season, feature, rows and coef of ridge fits on each season and the years before it.

    ``sums`` comes from ``season_sums``: one row per season, so the driver solves
    small systems only.
    """
    stats = {r["season"]: _unpack(r, len(feature_cols)) for r in sums.collect()}
    found = []
    for season in sorted(stats):
        window = combine_stats([s for year, s in stats.items() if season - years < year <= season])
        weights, intercept = solve_ridge(window, alpha)
        coefs = zip([*feature_cols, "intercept"], [*weights, intercept])
        found += [(int(season), name, int(window["n"]), float(c)) for name, c in coefs]
    return sums.sparkSession.createDataFrame(found, "season int, feature string, rows bigint, coef double")


# Random parts of the training rows whose sums the bootstrap draws from, and the number of draws.
BOOTSTRAP_PARTS = 8192
RESAMPLES = 2000


def coefficient_intervals(training: DataFrame, alpha: float = RIDGE_ALPHA, feature_cols=FEATURES,
                          parts: int = BOOTSTRAP_PARTS, resamples: int = RESAMPLES, seed: int = FOLD_SEED) -> DataFrame:
    """feature, coef, and low and high, the 2.5 % and 97.5 % quantiles of the coefficient over resamples.

    Rows are dealt into many random parts, whose sums one aggregation builds;
    each resample adds up as many parts as there are, drawn with replacement.  A
    small table has hardly two rows in a part, which is the plain bootstrap; in a
    large one the parts vary just as much as the rows they stand for.  The driver
    holds a fixed number of sums, whatever the number of rows.  ``training`` must
    be a stored table, so that a repeated task deals its rows alike.
    """
    p = len(feature_cols)
    dealt = training.withColumn("_part", F.floor(F.rand(seed) * parts))
    sums = dealt.groupBy("_part").agg(*_gram_aggs(feature_cols)).drop("_part").toArrow()
    spark = training.sparkSession
    if not sums.num_rows:
        return spark.createDataFrame([], "feature string, coef double, low double, high double")
    table = np.column_stack([sums[c].to_numpy().astype(float) for c in sums.column_names])
    place = {c: k for k, c in enumerate(sums.column_names)}
    pairs = [[place[f"sxx{min(i, j)}_{max(i, j)}"] for j in range(p)] for i in range(p)]
    rng = np.random.default_rng(seed)

    def fit(rows: np.ndarray) -> np.ndarray:
        """Ridge coefficients and intercept for each row of sums."""
        n = rows[:, [place["n"]]]
        means = rows[:, [place[f"sx{i}"] for i in range(p)]] / n
        label = rows[:, [place["sy"]]] / n
        squares = rows[:, pairs] - n[:, :, None] * means[:, :, None] * means[:, None, :]
        products = rows[:, [place[f"sxy{i}"] for i in range(p)]] - n * means * label
        weights = np.linalg.solve(squares + alpha * np.eye(p), products[:, :, None])[:, :, 0]
        return np.column_stack([weights, label[:, 0] - (means * weights).sum(axis=1)])

    even = np.full(len(table), 1 / len(table))
    drawn = [fit(rng.multinomial(len(table), even, size=100) @ table) for _ in range(0, resamples, 100)]
    low, high = np.quantile(np.concatenate(drawn), [0.025, 0.975], axis=0)
    coefs = fit(table.sum(axis=0, keepdims=True))[0]
    rows = [(name, *map(float, x)) for name, *x in zip([*feature_cols, "intercept"], coefs, low, high)]
    return spark.createDataFrame(rows, "feature string, coef double, low double, high double")


# ---------------------------------------------------------------------------
# Least squares with p-values


def least_squares(stats, rel_tol: float = 1e-10):
    """Minimum-norm least squares with an intercept, from summed statistics.

    Works on the centred system C w = c (C = X'X - n m m'), solved with the
    pseudo-inverse from its eigendecomposition; eigenvalues below
    ``rel_tol`` times the largest count as zero, so exactly collinear
    features (twins) share their coefficient equally.  Returns the
    coefficients, the intercept, their standard errors and the residual
    degrees of freedom (rows - rank).
    """
    n = stats["n"]
    mx = stats["sx"] / n
    my = stats["sy"] / n
    c_mat = stats["sxx"] - n * np.outer(mx, mx)
    c_vec = stats["sxy"] - n * mx * my
    vals, vecs = np.linalg.eigh(c_mat)
    keep = vals > rel_tol * max(float(vals.max()), 0.0) if len(vals) else vals > 0
    inv = (vecs[:, keep] / vals[keep]) @ vecs[:, keep].T
    w = inv @ c_vec
    b = float(my - mx @ w)
    syy_c = stats["syy"] - n * my * my
    rss = max(float(syy_c - 2.0 * w @ c_vec + w @ c_mat @ w), 0.0)
    rank = int(keep.sum()) + 1
    dof = n - rank
    sigma2 = rss / dof if dof > 0 else float("nan")
    se_w = np.sqrt(np.maximum(np.diag(inv), 0.0) * sigma2)
    se_b = math.sqrt(max(sigma2 * (1.0 / n + float(mx @ inv @ mx)), 0.0)) if dof > 0 else float("nan")
    return w, b, se_w, se_b, dof


def ols_inference(spark, training: DataFrame, feature_cols=FEATURES) -> DataFrame:
    """Unpenalised least squares with intercept: coefficients and two-sided p-values.

    One aggregation pass builds the Gram matrix; the driver solves the small
    system.  The feature design is singular by construction (a side's
    defensive yards per play is the other side's yards per play, and the two
    turnover differentials are negatives of each other), so the minimum-norm
    solution is reported: twins get equal coefficients (negated for a negated
    twin) and share their p-value.  Degrees of freedom are rows - rank.
    """
    feature_cols = list(feature_cols)
    row = training.agg(*_gram_aggs(feature_cols)).first()
    if not row["n"]:
        raise ValueError("no training rows")
    w, b, se_w, se_b, dof = least_squares(_unpack(row, len(feature_cols)))

    def p_value(coef, se):
        if not se or math.isnan(se):
            return None
        p = t_two_sided_p(float(coef) / float(se), dof)
        return None if p is None else float(p)

    rows = [(f, float(c), p_value(c, s)) for f, c, s in zip(feature_cols, w, se_w)]
    rows.append(("intercept", b, p_value(b, se_b)))
    return spark.createDataFrame(rows, "feature string, coef double, p_value double")


def feature_importance(ols: DataFrame, feature_cols=FEATURES) -> DataFrame:
    """Coefficients ranked by absolute size, ties in feature order, intercept last."""
    order = F.array_position(F.array(*[F.lit(c) for c in feature_cols]), F.col("feature"))
    w = Window.orderBy((F.col("feature") == "intercept").cast("int"), F.abs("coef").desc(), order)
    return ols.withColumn("rank", F.row_number().over(w).cast("int")).select("rank", "feature", "coef", "p_value")
