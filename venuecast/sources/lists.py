"""Delimited lists stored in one text cell, turned into rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuecast.functions.dates import parse_timestamp
from venuecast.functions.text import list_items


def explode_checkin_lists(docs: DataFrame, list_col: str = "date") -> DataFrame:
    """One row per listed check-in: business_id, checkin_ts, checkin_date.

    Pieces are trimmed; empty pieces, null or empty lists and pieces that are
    not ``yyyy-MM-dd HH:mm:ss`` timestamps give no row. Repeated timestamps
    stay repeated. The split runs where the document is read; everything
    downstream aggregates by (venue, day) with partial aggregation, so a
    very long list only costs its own task one pass.
    """
    pieces = docs.select("business_id", F.explode(list_items(F.col(list_col))).alias("_p"))
    ts = pieces.select("business_id", parse_timestamp(F.col("_p")).alias("checkin_ts"))
    return ts.filter(F.col("checkin_ts").isNotNull()).withColumn(
        "checkin_date", F.to_date("checkin_ts"))
