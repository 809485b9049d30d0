"""Backtest of the satisfaction model: each year is predicted from the years
before it alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuecast.operators.logit import fit_logits
from venuecast.operators.metrics import auc
from venuecast.plans.modelling import prediction_rows
from venuecast.plans.panel import ML_PREDICTORS
from venuecast.plans.venues import DEFAULT_CITY
from venuecast.sources.tables import materialize, scratch_path

BACKTEST_SCHEMA = "year int, n_train long, n_test long, share_actual double, mean_p double, auc double"


def yearly_rows(days: DataFrame) -> DataFrame:
    """(year, tested, actual, predictors): every rated, complete day of ``days``, for
    its own year as a day to test and for each later year as one to learn from.

    ``actual`` is 1 where the day's rating reaches the venue's mean rating before
    ``year``. Days of venues without such a mean aren't tested."""
    rated = days.where("daily_avg_stars is not null and date is not null").withColumn("own_year", F.year("date"))
    years = [r[0] for r in rated.select("own_year").distinct().orderBy("own_year").collect()]
    from_year = lambda first: F.explode(F.filter(F.array(*map(F.lit, years)).cast("array<int>"), lambda y: y >= first)).alias("year")
    sums = rated.groupBy("business_id", "own_year").agg(F.sum("daily_avg_stars").alias("stars"), F.count("*").alias("n"))
    means = (sums.select("business_id", "stars", "n", from_year(F.col("own_year") + 1)).groupBy("business_id", "year")
             .agg((F.sum("stars") / F.sum("n")).alias("mean_stars")))
    whole = rated.dropna("any", subset=ML_PREDICTORS).select("*", from_year(F.col("own_year")))
    # Means are sums of doubles: a difference this small is none.
    reached = F.col("daily_avg_stars") >= F.col("mean_stars") - 1e-9
    return whole.join(means, ["business_id", "year"]).select(
        "year", (F.col("own_year") == F.col("year")).alias("tested"), reached.cast("int").alias("actual"), *ML_PREDICTORS)


def backtest(days: DataFrame) -> DataFrame:
    """One row per year that has days to learn from and days to test. The models of
    all years are fitted in the same passes."""
    spark = days.sparkSession
    rows = materialize(yearly_rows(days), scratch_path(spark, "backtest-rows"))
    counts = rows.groupBy("year").agg(F.count_if("tested").alias("n_test"), F.count_if(~F.col("tested")).alias("n_train"))
    years = {r["year"]: r["n_train"] for r in counts.where("n_test > 0 and n_train > 0").orderBy("year").collect()}
    if not years:
        return spark.createDataFrame([], BACKTEST_SCHEMA)
    number = F.array_position(F.array(*map(F.lit, years)), F.col("year")).cast("int") - 1
    past = rows.where(~F.col("tested")).withColumn("model", number)
    fits = fit_logits(past, "actual", ML_PREDICTORS, [ML_PREDICTORS] * len(years), part="model")
    models = spark.createDataFrame(
        [(year, n, [b or 0.0 for b in fit["beta"]]) for (year, n), fit in zip(years.items(), fits, strict=True)],
        "year int, n_train long, beta array<double>")
    # One model per calendar year.
    tested = rows.where("tested").join(F.broadcast(models), "year")
    logit = F.col("beta")[0]
    for k, term in enumerate(ML_PREDICTORS, 1):
        logit = logit + F.col("beta")[k] * F.col(term)
    scored = materialize(tested.select("year", "n_train", "actual", (1 / (1 + F.exp(-logit))).alias("p")), scratch_path(spark, "backtest-scores"))
    summary = scored.groupBy("year", "n_train").agg(
        F.count("*").alias("n_test"), F.avg("actual").alias("share_actual"), F.avg("p").alias("mean_p"))
    return summary.join(auc(scored, ["year"], "p", "actual"), "year", "left").select(
        "year", "n_train", "n_test", "share_actual", "mean_p", "auc")


def yearly_backtest(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY) -> DataFrame:
    """How well the satisfaction logit predicts each year from the years before it.
    Key year."""
    return backtest(materialize(prediction_rows(spark, data_dir, city), scratch_path(spark, "prediction-days")))
