"""Inferential models of the satisfaction target on the modelling table:
the full logit coefficient table, stepwise AIC selection and the
linearity check of continuous predictors; and a stored model that scores later
days."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuecast.operators.local_trend import local_trends
from venuecast.operators.logit import INTERCEPT, fit_logits, normal_p, stepwise_aic
from venuecast.operators.selection import percentiles, random_split
from venuecast.plans.panel import ML_PREDICTORS, build_ml_panel, ml_predictors, panel_rows
from venuecast.plans.venues import DEFAULT_CITY
from venuecast.sources.tables import materialize, scratch_path, write_table

TARGET = "y_target"
# Predictors checked for a linear log-odds relation, and the number of
# quantile bins per predictor.
CONTINUOUS = ["log_review_count", "daily_review_count", "daily_checkins", "lag_reviews_1d",
              "roll_checkins_7d", "cum_reviews", "cum_checkins", "TAVG_sq", "TMAX_lag1"]
LINEARITY_BINS = 10
TRAIN_SHARE, SPLIT_SEED = 0.7, 123


def modelling_rows(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY) -> DataFrame:
    """The modelling table with Weekend as 0/1, written once to the shared
    folder: the fits below read it many times."""
    ml = build_ml_panel(spark, data_dir, city)
    ml = ml.withColumn("Weekend", F.col("Weekend").cast("int"))
    return materialize(ml.select(TARGET, *ML_PREDICTORS), scratch_path(spark, "ml-rows"))


def keyed_rows(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY) -> DataFrame:
    """The modelling table with its keys and all predictors as numbers, written
    once to the shared folder."""
    ml = build_ml_panel(spark, data_dir, city).withColumn("Weekend", F.col("Weekend").cast("int"))
    return materialize(ml.select("business_id", "date", TARGET, *[F.col(x).cast("double").alias(x) for x in ML_PREDICTORS]),
                       scratch_path(spark, "keyed-rows"))


def _r4(v):
    return None if v is None or (isinstance(v, float) and (math.isnan(v) or math.isinf(v))) \
        else round(float(v), 4)


def logistic_regression_table(spark: SparkSession, data_dir: str,
                              city: str = DEFAULT_CITY) -> DataFrame:
    """Full-model logit: estimate, std_error, z, p, odds ratio (rounded
    half-even to 4 decimals) and the model AIC per term. Key term."""
    rows = modelling_rows(spark, data_dir, city)
    fit = fit_logits(rows, TARGET, ML_PREDICTORS, [ML_PREDICTORS])[0]
    out = []
    for term, b, se in zip(fit["terms"], fit["beta"], fit["se"]):
        z = b / se if b is not None and se else None
        orat = math.exp(b) if b is not None and b < 700 else None
        out.append((term, _r4(b), _r4(se), _r4(z), _r4(normal_p(z)), _r4(orat), _r4(fit["aic"])))
    return spark.createDataFrame(
        out, "term string, estimate double, std_error double, z_value double, "
             "p_value double, odds_ratio double, aic double")


def stepwise_aic_selection(spark: SparkSession, data_dir: str,
                           city: str = DEFAULT_CITY) -> DataFrame:
    """Terms kept by bidirectional stepwise AIC with their final estimates
    and the final model's AIC. Key term."""
    rows = modelling_rows(spark, data_dir, city)
    fit = stepwise_aic(rows, TARGET, ML_PREDICTORS)
    out = [(t, b, float(fit["aic"])) for t, b in zip(fit["terms"], fit["beta"])]
    return spark.createDataFrame(out, "term string, estimate double, aic double")


def select_on_train(rows: DataFrame) -> tuple[DataFrame, list[str]]:
    """``rows`` with the probability ``p`` by the model that stepwise AIC selects
    on those with ``split`` 'train', and the terms it keeps."""
    spark = rows.sparkSession
    train = materialize(rows.where("split = 'train'").select(TARGET, *ML_PREDICTORS), scratch_path(spark, "train-rows"))
    fit = stepwise_aic(train, TARGET, ML_PREDICTORS)
    weights = {t: b or 0.0 for t, b in zip(fit["terms"], fit["beta"], strict=True)}
    logit = F.lit(weights.pop(INTERCEPT))
    for term, weight in weights.items():
        logit = logit + F.lit(weight) * F.col(term)
    return rows.withColumn("p", 1 / (1 + F.exp(-logit))), list(weights)


def holdout_rows(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY, seed: int = SPLIT_SEED) -> DataFrame:
    """Modelling rows, of which exactly floor(0.7 n) at random are for training."""
    split = random_split(keyed_rows(spark, data_dir, city), ["business_id", "date"], TRAIN_SHARE, seed)
    return materialize(split, scratch_path(spark, "holdout-rows"))


def stepwise_holdout(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY, seed: int = SPLIT_SEED) -> DataFrame:
    """Every modelling row scored by the logit that stepwise AIC selects on a
    random 70 percent of them. Key (business_id, date)."""
    scored, _ = select_on_train(holdout_rows(spark, data_dir, city, seed))
    return scored.select("business_id", "date", TARGET, "split", "p")


def logit_linearity_bins(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY,
                         bins: int = LINEARITY_BINS) -> DataFrame:
    """Per continuous predictor and quantile bin: rows, events, mean value,
    empirical log-odds (with a 0.5 continuity correction) and the log-odds
    of the univariate logit at the bin mean.

    Bin edges are exact percentiles of all predictors at once;
    every univariate fit shares the same passes; binning is a long-form
    projection and one grouped aggregate.
    """
    rows = modelling_rows(spark, data_dir, city)
    cols = [c for c in CONTINUOUS if c in rows.columns]
    probs = [i / bins for i in range(1, bins)]
    fits = fit_logits(rows, TARGET, cols, [[c] for c in cols])
    long = rows.select(TARGET, F.explode(F.array(*[
        F.struct(F.lit(c).alias("variable"), F.col(c).cast("double").alias("x")) for c in cols
    ])).alias("v")).select(TARGET, "v.variable", "v.x").filter(
        F.col("x").isNotNull() & F.col(TARGET).isNotNull())
    edges_of = {r[0]: r[1:] for r in percentiles(long, ["variable"], "x", probs, [f"p{i}" for i in range(1, bins)]).collect()}
    bin_expr = F.lit(None).cast("int")
    coef0 = F.lit(None).cast("double")
    coef1 = F.lit(None).cast("double")
    for c, fit in zip(cols, fits):
        edges = sorted(set(edges_of.get(c, ())))
        b = F.lit(1)
        for e in edges:
            b = b + (F.col("x") > F.lit(e)).cast("int")
        bin_expr = F.when(F.col("variable") == c, b).otherwise(bin_expr)
        b0, b1 = fit["beta"][0], fit["beta"][1]
        coef0 = F.when(F.col("variable") == c, F.lit(b0)).otherwise(coef0)
        coef1 = F.when(F.col("variable") == c, F.lit(b1)).otherwise(coef1)
    g = long.groupBy("variable", bin_expr.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(TARGET).cast("bigint").alias("events"),
        F.avg("x").alias("x_mean"))
    emp = F.log((F.col("events") + 0.5) / (F.col("n") - F.col("events") + 0.5))
    return g.select("variable", "bin", "n", "events", "x_mean",
                    emp.alias("empirical_logit"),
                    (coef0 + coef1 * F.col("x_mean")).alias("fitted_logit"))


def satisfaction_trends(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY, points: int = 80) -> DataFrame:
    """How satisfaction moves with each predictor of at least three values: the
    probability by a logit on it alone, and a smooth local trend, at equal steps
    over its range. Where the two part, the log-odds aren't linear.
    Key (variable, point)."""
    rows = modelling_rows(spark, data_dir, city)
    trends = local_trends(rows, TARGET, ML_PREDICTORS, points)
    names = sorted(set(trends["variable"]))
    weights = {c: fit["beta"] for c, fit in zip(names, fit_logits(rows, TARGET, names, [[c] for c in names]), strict=True)}
    out = []
    for variable, point, x, trend in trends.itertuples(index=False):
        constant, slope = weights[variable]
        logit = min(max(constant + (slope or 0.0) * x, -700.0), 700.0)
        out.append((variable, int(point), float(x), 1 / (1 + math.exp(-logit)), None if math.isnan(trend) else float(trend)))
    return spark.createDataFrame(out, "variable string, point int, x double, p_logit double, p_trend double")


def prediction_rows(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY) -> DataFrame:
    """Every panel day, rated or not: business_id, date, daily_avg_stars and the
    predictors as numbers (null where unknown)."""
    days = panel_rows(spark, data_dir, city).select("business_id", "date", "daily_avg_stars", *ml_predictors())
    return days.withColumns({x: F.col(x).cast("int").cast("double") if x == "Weekend" else F.col(x).cast("double")
                             for x in ML_PREDICTORS})


def store_satisfaction_model(days: DataFrame, cutoff: str, path: str) -> DataFrame:
    """Fit the logit on days before ``cutoff`` and store it as a new table (term,
    weight) at ``path``.

    The target is 1 where a day's rating reaches the venue's mean rating before the
    cutoff. Terms that are constant or follow from others weigh 0."""
    rated = days.where((F.col("date") < F.lit(cutoff).cast("date")) & F.col("daily_avg_stars").isNotNull())
    means = rated.groupBy("business_id").agg(F.avg("daily_avg_stars").alias("mean_stars"))
    # Means are sums of doubles: a difference this small is none.
    reached = F.col("daily_avg_stars") >= F.col("mean_stars") - 1e-9
    past = rated.join(means, "business_id").select(reached.cast("int").alias(TARGET), *ML_PREDICTORS)
    spark = days.sparkSession
    fit = fit_logits(materialize(past, scratch_path(spark, "past-days")), TARGET, ML_PREDICTORS, [ML_PREDICTORS])[0]
    weights = [(t, b or 0.0) for t, b in zip(fit["terms"], fit["beta"], strict=True)]
    return write_table(spark.createDataFrame(weights, "term string, weight double"), path)


def score_days(days: DataFrame, model: DataFrame) -> DataFrame:
    """Probability ``p`` of a satisfied day by a stored model; null where a
    predictor is null. ``model`` has one row per term."""
    weights = {r["term"]: r["weight"] for r in model.collect()}
    logit = F.lit(weights.pop(INTERCEPT))
    for term, weight in weights.items():
        logit = logit + F.lit(weight) * F.col(term)
    return days.select("business_id", "date", (1 / (1 + F.exp(-logit))).alias("p"))


def score_later_days(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY, cutoff: str = "2021-01-01",
                     model_path: str | None = None) -> DataFrame:
    """Scores of all panel days from ``cutoff`` on, by a model of the days before it
    that is stored at ``model_path`` (default: the shared folder) and read back.
    Key (business_id, date)."""
    days = materialize(prediction_rows(spark, data_dir, city), scratch_path(spark, "prediction-days"))
    model = store_satisfaction_model(days, cutoff, model_path or scratch_path(spark, "satisfaction-model"))
    return score_days(days.where(F.col("date") >= F.lit(cutoff).cast("date")), model)
