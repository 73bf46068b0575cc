"""Training jobs: features to a saved ridge model with cross-validation and an OLS report."""

from __future__ import annotations

import json
import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..config import FEATURES, FOLD_SEED, N_FOLDS, N_GAMES, RIDGE_ALPHA
from ..operators import model as mdl
from ..operators.pregame import pregame_features
from ..session import scratch_path, stage_table
from ..sources.game_log import write_games
from . import inputs
from .features import game_features_from


def training_rows(spark: SparkSession, data_dir: str, n: int = N_GAMES,
                  first_season: int | None = None, last_season: int | None = None,
                  extra=()) -> DataFrame:
    """Training rows of all stored seasons, or of an inclusive range, with ``extra`` game columns."""
    games = inputs.ordered_game_log(spark, data_dir)
    if first_season is not None:
        games = games.where(F.col("season") >= first_season)
    if last_season is not None:
        games = games.where(F.col("season") <= last_season)
    return mdl.training_set(game_features_from(games, n, extra), keep=("game_url", "row_key", *extra))


TRAINING_SHOWN = ["game_url", "home_ypp", "away_defense_ypp", "home_sack_differential", "label"]


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 18 features as doubles and the label, complete rows only."""
    df = training_rows(spark, data_dir).drop("row_key")
    return df.select(*TRAINING_SHOWN, *[c for c in df.columns if c not in TRAINING_SHOWN])


def store_rows(df: DataFrame) -> DataFrame:
    """Cuts the lineage of a frame that several fits read: a table written to
    the shared checkpoint folder, which survives lost executors."""
    return stage_table(df, "training_rows")


def ridge_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return mdl.ridge_coefficients(spark, training_rows(spark, data_dir))


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    return mdl.kfold_assign(training_rows(spark, data_dir)).select("game_url", "fold")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    train = store_rows(training_rows(spark, data_dir))
    model = mdl.fit_ridge(train)
    return mdl.regression_metrics(model.transform(train)).select("rows", "mse", "mae", "r2")


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    folded = store_rows(mdl.kfold_assign(training_rows(spark, data_dir)))
    return mdl.cross_validate(folded)


def ols_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    return mdl.ols_inference(spark, training_rows(spark, data_dir))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return mdl.feature_importance(mdl.ols_inference(spark, training_rows(spark, data_dir)))


# ---------------------------------------------------------------------------
# Model files


def save_model(model: PipelineModel, path: str, feature_cols=FEATURES, n: int = N_GAMES,
               alpha: float = RIDGE_ALPHA) -> None:
    """Saves the pipeline and a one-row metadata table (feature order, n, alpha)."""
    model.write().overwrite().save(os.path.join(path, "pipeline"))
    spark = SparkSession.getActiveSession()
    meta = json.dumps({"features": list(feature_cols), "n_games": n, "alpha": alpha})
    spark.createDataFrame([(meta,)], "meta string").coalesce(1).write.mode("overwrite").json(
        os.path.join(path, "metadata"))


def load_model(spark: SparkSession, path: str):
    """(pipeline, feature names, n) of a saved model."""
    pipeline = PipelineModel.load(os.path.join(path, "pipeline"))
    meta = json.loads(spark.read.json(os.path.join(path, "metadata")).first()["meta"])
    return pipeline, meta["features"], int(meta["n_games"])


def _training_with_drop_count(spark: SparkSession, data_dir: str, n: int):
    """Stored training rows of seasons 2010-2024 and the number of feature
    rows dropped for missing values, counted while the rows are written."""
    games = inputs.ordered_game_log(spark, data_dir).where(F.col("season").between(2010, 2024))
    seen = Observation("feature_rows")
    feats = game_features_from(games, n).observe(seen, F.count(F.lit(1)).alias("rows"))
    train = store_rows(mdl.training_set(feats))
    kept = train.count()
    return train, int(seen.get["rows"]) - kept


def run_fit_model(spark: SparkSession, data_dir: str, out_dir: str, n: int = N_GAMES,
                  alpha: float = RIDGE_ALPHA, train: DataFrame | None = None) -> str:
    """Fits the ridge model on all training rows and saves it with its
    feature order and n; returns the model folder."""
    if train is None:
        train, _ = _training_with_drop_count(spark, data_dir, n)
    path = os.path.join(out_dir, "model")
    save_model(mdl.fit_ridge(train, FEATURES, alpha), path, FEATURES, n, alpha)
    return path


def run_train_spread_model(spark: SparkSession, data_dir: str, out_dir: str, n: int = N_GAMES,
                           alpha: float = RIDGE_ALPHA, k: int = N_FOLDS, seed: int = FOLD_SEED) -> dict:
    """The training job.

    Features with the history cascade, complete rows only (the number dropped
    is recorded), seeded five-fold cross-validation, a ridge fit on all rows,
    the least-squares report and the saved model.
    """
    train, dropped = _training_with_drop_count(spark, data_dir, n)
    folded = store_rows(mdl.kfold_assign(train, k, seed))
    paths = {name: os.path.join(out_dir, name) for name in ("cv_metrics", "coefficients", "report")}
    mdl.cross_validate(folded, alpha, k=k).write.mode("overwrite").parquet(paths["cv_metrics"])
    paths["model"] = run_fit_model(spark, data_dir, out_dir, n, alpha, train=train)
    mdl.feature_importance(mdl.ols_inference(spark, train)).write.mode("overwrite").parquet(paths["coefficients"])
    spark.createDataFrame([(int(train.count()), int(dropped))], "rows bigint, dropped_for_missing bigint") \
        .write.mode("overwrite").parquet(paths["report"])
    return paths


def train_spread_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training job run into a fresh folder; returns its cross-validation metrics."""
    paths = run_train_spread_model(spark, data_dir, scratch_path(spark, "train_spread_model"))
    return spark.read.parquet(paths["cv_metrics"]).select("fold", "rows", "mse", "mae", "r2")


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saves the trained ridge model, loads it, and predicts the training rows with both.

    Rows: game_url, prediction (in-memory model), reloaded_prediction, n_games.
    """
    train = store_rows(training_rows(spark, data_dir))
    model = mdl.fit_ridge(train)
    path = scratch_path(spark, "model_roundtrip")
    save_model(model, path)
    loaded, names, n = load_model(spark, path)
    before = model.transform(train).select("game_url", "row_key", F.col("prediction"))
    after = loaded.transform(train.select("game_url", "row_key", *names)).select(
        "game_url", "row_key", F.col("prediction").alias("reloaded_prediction"))
    return before.join(after, ["game_url", "row_key"]).select(
        "game_url", "prediction", "reloaded_prediction", F.lit(n).alias("n_games"))


# ---------------------------------------------------------------------------
# Fits from stored sums


def write_season_sums(rows: DataFrame, path: str) -> None:
    """Stores what a fit needs of the training rows of each season; seasons without new rows keep theirs."""
    write_games(mdl.season_sums(rows), path)


def run_season_sums(spark: SparkSession, data_dir: str, out_dir: str, n: int = N_GAMES) -> str:
    """Stores the sums of all seasons of the game log; returns their folder."""
    path = os.path.join(out_dir, "season_sums")
    write_season_sums(training_rows(spark, data_dir, n, extra=("season",)), path)
    return path


def rolling_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's coefficients season by season, each fitted on five years of games.

    A season can be refreshed with ``write_season_sums`` and its new training rows
    alone: the fits read the stored sums, never the games of other seasons.
    """
    path = run_season_sums(spark, data_dir, scratch_path(spark, "rolling_model_coefficients"))
    return mdl.rolling_coefficients(spark.read.parquet(path))


def coefficient_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each coefficient of the model with its 95 % bootstrap interval."""
    return mdl.coefficient_intervals(store_rows(training_rows(spark, data_dir)))


# ---------------------------------------------------------------------------
# Backtests


def _season_ahead_predictions(spark: SparkSession, data_dir: str, n: int, alpha: float):
    """Games with the prediction of a model fitted on all earlier seasons, and each model's row count.

    Features hold only what was known before each game.  One aggregation pass
    builds a Gram matrix per season; their running sums give every training
    window, and one more pass scores all seasons.
    """
    games = inputs.game_log(spark, data_dir).where(F.col("season").isNotNull())
    keep = ("game_url", "row_key", "season", "home_team", "away_team", "spread", "favored_team")
    rows = store_rows(mdl.training_set(pregame_features(games, n), keep=keep))
    stats = mdl.gram_by(rows, "season")
    coefs, train_rows = {}, {}
    running = None
    for season in sorted(stats):
        if running is not None and running["n"] > len(FEATURES):
            coefs[season] = mdl.solve_ridge(running, alpha)
            train_rows[season] = int(running["n"])
        running = stats[season] if running is None else mdl.combine_stats([running, stats[season]])
    rows = rows.where(F.col("season").isin(list(coefs)))
    if not coefs:
        return rows.withColumn("prediction", F.lit(None).cast("double")), train_rows
    return mdl.score_with(rows, "season", coefs), train_rows


def walk_forward_backtest(spark: SparkSession, data_dir: str, n: int = N_GAMES,
                          alpha: float = RIDGE_ALPHA) -> DataFrame:
    """Season by season: fit ridge on all earlier seasons, score the next season."""
    scored, train_rows = _season_ahead_predictions(spark, data_dir, n, alpha)
    metrics = mdl.regression_metrics(scored, group_by=["season"])
    sizes = spark.createDataFrame(list(train_rows.items()), "season int, train_rows bigint")
    return metrics.join(sizes, "season").select(
        F.col("season").cast("int"), "train_rows", F.col("rows").cast("bigint"), "mse", "mae", "r2")


def betting_line_backtest(spark: SparkSession, data_dir: str, n: int = N_GAMES,
                          alpha: float = RIDGE_ALPHA) -> DataFrame:
    """Per season: how often the model picks the side that covers the betting line.

    Uses the predictions of ``walk_forward_backtest``.  Margins are the
    favourite's; games without a line, or whose favourite is neither club, are
    left out.  A game that ends on the line is a push.
    """
    scored, _ = _season_ahead_predictions(spark, data_dir, n, alpha)
    return mdl.line_metrics(scored)
