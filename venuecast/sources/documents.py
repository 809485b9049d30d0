"""Projection of JSON documents into typed columns.

Each document string is parsed once with ``from_json`` against an explicit
schema (repeated ``get_json_object`` calls would re-parse the text per field).
Scalar fields are read as text and converted with ``try_cast``, so a value
that is absent, null or not numeric becomes null instead of nulling the
whole record or failing under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

VENUE_DOC_SCHEMA = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("latitude", T.StringType()),
    T.StructField("longitude", T.StringType()),
    T.StructField("stars", T.StringType()),
    T.StructField("review_count", T.StringType()),
    T.StructField("is_open", T.StringType()),
    T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
    T.StructField("categories", T.StringType()),
])


def parse_venue_docs(docs: DataFrame, json_col: str = "j") -> DataFrame:
    """Typed venue table from ``business_id`` plus the document text.

    Output: business_id, name, city, state, categories, stars, review_count,
    is_open, latitude, longitude, attributes (map of raw strings).
    The row key is the table's own ``business_id`` column.
    """
    d = F.from_json(F.col(json_col), VENUE_DOC_SCHEMA)
    parsed = docs.select(F.col("business_id"), d.alias("d"))
    return parsed.select(
        F.col("business_id"),
        F.col("d.name").alias("name"),
        F.col("d.city").alias("city"),
        F.col("d.state").alias("state"),
        F.col("d.categories").alias("categories"),
        F.col("d.stars").try_cast("double").alias("stars"),
        F.col("d.review_count").try_cast("int").alias("review_count"),
        F.col("d.is_open").try_cast("int").alias("is_open"),
        F.col("d.latitude").try_cast("double").alias("latitude"),
        F.col("d.longitude").try_cast("double").alias("longitude"),
        F.col("d.attributes").alias("attributes"),
    )


PLACE_PAYLOAD_SCHEMA = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("results", T.ArrayType(T.StructType([
        T.StructField("place_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("rating", T.StringType()),
        T.StructField("user_ratings_total", T.StringType()),
        T.StructField("price_level", T.StringType()),
        T.StructField("business_status", T.StringType()),
        T.StructField("types", T.ArrayType(T.StringType())),
        T.StructField("opening_hours", T.StructType([
            T.StructField("open_now", T.BooleanType()),
            T.StructField("periods", T.ArrayType(T.StructType([
                T.StructField("open", T.StructType([
                    T.StructField("day", T.IntegerType()),
                    T.StructField("time", T.StringType())])),
                T.StructField("close", T.StructType([
                    T.StructField("day", T.IntegerType()),
                    T.StructField("time", T.StringType())])),
            ]))),
        ])),
        T.StructField("photos", T.ArrayType(T.StructType([
            T.StructField("height", T.LongType()),
            T.StructField("width", T.LongType()),
            T.StructField("html_attributions", T.ArrayType(T.StringType())),
        ]))),
    ]))),
])
