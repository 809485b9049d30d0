"""Deliveries as text files: reviews in CSV, reviewer profiles in JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuecast.sources.tables import write_table

REVIEW_SCHEMA = ("review_id string, user_id string, business_id string, stars double, date string, text string, "
                 "useful int, funny int, cool int, landed_at timestamp")
REVIEWER_SCHEMA = ("user_id string, name string, review_count int, member_since string, fans bigint, "
                   "friends string, average_stars double")


def load_review_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reviews from CSV files with a header line, columns in the order of
    ``REVIEW_SCHEMA``; ``landed_at`` is in UTC with microseconds.

    Quotes inside a quoted field are doubled, and such a field may hold line
    breaks. An empty field and ``NA`` give null, quoted or not; other text stays
    as it is. Since records may span lines, one task reads a file whole: deliver
    large feeds as many files.
    """
    rows = (spark.read.schema(REVIEW_SCHEMA)
            .option("header", True).option("multiLine", True).option("escape", '"').option("nullValue", "NA")
            .option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").option("timeZone", "UTC")
            .csv(path))
    texts = [name for name, kind in rows.dtypes if kind == "string"]
    return rows.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in texts})


def load_reviewer_lines(spark: SparkSession, path: str, quarantine_path: str) -> DataFrame:
    """Reviewer profiles from files with one JSON object a line.

    Absent fields give null, unknown fields are ignored, and text stays as it is.
    Lines that hold no complete JSON object are written unchanged to a new table
    at ``quarantine_path`` (column ``line``).
    """
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    is_object = F.json_object_keys("line").isNotNull()
    write_table(lines.where(~is_object), quarantine_path)
    return lines.where(is_object).select(F.from_json("line", REVIEWER_SCHEMA).alias("r")).select("r.*")
