"""The review feed read as a stream.

Rows are read with Structured Streaming from the feed's Parquet files and
landed micro-batch by micro-batch with ``foreachBatch``: each batch is
written to its own ``batch_id=`` partition of a landing table (dynamic
partition overwrite), so a batch that is replayed after a failure replaces
its own earlier attempt and nothing is counted twice. The stream's
checkpoint records progress; calling a job again with the same work folder
resumes after the last committed batch.

Final results are aggregates over the landed rows. The per-review "latest
delivery wins" rule and re-delivered reviews with changed ratings make the
venue-day counts non-monotone, so they are computed from the landed table
(one shuffle on review_id, one partial aggregate on venue-day) rather than
kept as streaming state.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from venuecast.functions.dates import parse_day, parse_timestamp
from venuecast.plans.reviews import REVIEW_COLUMNS, REVIEW_TIEBREAK, latest_per_key
from venuecast.sources.tables import is_folder, scratch_path, table_path

REVIEW_SCHEMA = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("date", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("useful", T.IntegerType()),
    T.StructField("funny", T.IntegerType()),
    T.StructField("cool", T.IntegerType()),
    T.StructField("landed_at", T.TimestampType()),
])
LANDED_COLUMNS = ["review_id", "business_id", "stars", "date", "landed_at"]
LATE_AFTER_DAYS = 30


def review_stream(spark: SparkSession, data_dir: str, files_per_batch: int | None = None,
                  columns: list[str] = LANDED_COLUMNS) -> DataFrame:
    """The review feed as a streaming DataFrame (by default without text).

    A micro-batch takes all files that are new, or at most
    ``files_per_batch``. A feed that is a single file is picked out of its
    folder by name.
    """
    path = table_path(data_dir, "reviews")
    reader = spark.readStream.schema(REVIEW_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if not is_folder(spark, path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path).select(*columns)


def land_feed(stream: DataFrame, work_dir: str) -> str:
    """Run ``stream`` until the available input is consumed, landing every
    micro-batch under ``work_dir/landed``; returns that path."""
    landed = os.path.join(work_dir, "landed")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(landed))

    query = (stream.writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return landed


def merge_review_feed(spark: SparkSession, data_dir: str, store_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Merge new deliveries into the review table stored under ``store_dir`` and
    return that table: the latest delivery of each review. Key review_id.

    A call takes up the feed after the last committed batch. Deliveries are
    appended and resolved when read, so a batch costs as much as it holds,
    whatever the size of the table."""
    landed = land_feed(review_stream(spark, data_dir, files_per_batch, REVIEW_COLUMNS), store_dir)
    return latest_per_key(spark.read.schema(REVIEW_SCHEMA).parquet(landed).select(*REVIEW_COLUMNS), tiebreak=REVIEW_TIEBREAK)


def daily_review_counts(landed: DataFrame) -> DataFrame:
    """Per (business_id, day): distinct reviews (latest delivery each) and
    their mean rating; rows without a valid day are left out."""
    latest = latest_per_key(landed.select(*LANDED_COLUMNS))
    d = latest.select("business_id", parse_day("date").alias("day"), "stars")
    return (d.filter(F.col("day").isNotNull())
            .groupBy("business_id", "day")
            .agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("stars").alias("mean_stars")))


def late_review_audit(landed: DataFrame, late_after: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per landing date: rows with a parsable review time and those that
    landed more than ``late_after`` days after it (every delivery counts)."""
    ts = parse_timestamp("date")
    d = landed.select(ts.alias("ts"), "landed_at").filter(F.col("ts").isNotNull())
    delay = (F.unix_timestamp("landed_at") - F.unix_timestamp("ts")) / 86400.0
    return (d.groupBy(F.to_date("landed_at").alias("landing_date"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(delay > late_after).alias("n_late")))


def stream_daily_review_counts(spark: SparkSession, data_dir: str,
                               work_dir: str | None = None) -> DataFrame:
    """Land the review stream (resuming from ``work_dir`` when given) and
    return the venue-day counts. Key (business_id, day)."""
    work = work_dir or scratch_path(spark, "review-stream")
    landed = land_feed(review_stream(spark, data_dir), work)
    return daily_review_counts(spark.read.parquet(landed))


def stream_late_review_audit(spark: SparkSession, data_dir: str,
                             work_dir: str | None = None) -> DataFrame:
    """Land the review stream and return late-arrival counts per landing
    date. Key landing_date."""
    work = work_dir or scratch_path(spark, "review-stream")
    landed = land_feed(review_stream(spark, data_dir), work)
    return late_review_audit(spark.read.parquet(landed))


# Reference SQL (DuckDB) for the final stream results.

STREAM_DAILY_REVIEW_COUNTS_SQL = """
WITH l AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY review_id ORDER BY landed_at DESC,
             business_id DESC NULLS LAST, stars DESC NULLS LAST, date DESC NULLS LAST) AS rn FROM reviews)
           WHERE rn = 1),
d AS (SELECT business_id, CAST(try_strptime(substr(trim(date), 1, 10), '%Y-%m-%d') AS DATE) AS day, stars FROM l)
SELECT business_id, day, COUNT(*) AS n_reviews, AVG(stars) AS mean_stars
FROM d WHERE day IS NOT NULL GROUP BY business_id, day
"""

STREAM_LATE_REVIEW_AUDIT_SQL = f"""
WITH d AS (SELECT try_strptime(trim(date), '%Y-%m-%d %H:%M:%S') AS ts, landed_at FROM reviews)
SELECT CAST(landed_at AS DATE) AS landing_date, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE (epoch(landed_at) - epoch(ts)) / 86400.0 > {LATE_AFTER_DAYS}) AS n_late
FROM d WHERE ts IS NOT NULL GROUP BY ALL
"""
