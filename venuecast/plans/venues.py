"""Venue jobs: restaurant extraction, city ranking, attribute cleaning,
attribute missingness and the category vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuecast.functions.text import (
    alcohol_level,
    any_substring,
    clean_attr,
    list_items,
    noise_level,
    parse_flag,
    try_double,
    wifi_level,
)
from venuecast.operators.profile import null_profile
from venuecast.operators.rank import rank_score
from venuecast.sources.documents import parse_venue_docs
from venuecast.sources.tables import read_table

DEFAULT_CITY = "Pallavista"

# Category keywords that mark a venue as a restaurant when extracting one city.
RESTAURANT_KEYWORDS = [
    "Restaurants", "Breakfast & Brunch", "Fast Food", "Sandwiches", "Diners",
    "Pizza", "Burgers", "Seafood", "Steakhouses", "Sushi Bars", "Tacos", "Soup",
    "Soul Food", "Bars",
]
# Category keywords that exclude a venue from the restaurant extract.
EXCLUDED_KEYWORDS = ["Street Vendors"]

# Category keywords that mark a venue as restaurant-like for city ranking.
RANKING_KEYWORDS = [
    "Restaurants", "Breakfast & Brunch", "Cafes", "Cafe", "Coffee & Tea",
    "Fast Food", "Sandwiches", "Diners", "Pizza", "Burgers", "Seafood",
    "Steakhouses", "Sushi Bars", "Tapas Bars", "Tapas/Small Plates", "Tex-Mex",
    "Soup", "Soul Food",
]
# Attributes whose missingness ranks the cities.
RANKING_ATTRIBUTES = [
    "WiFi", "Alcohol", "NoiseLevel", "Smoking", "Caters", "HasTV", "DogsAllowed",
    "OutdoorSeating", "RestaurantsAttire", "RestaurantsTakeOut",
    "RestaurantsDelivery", "RestaurantsReservations", "RestaurantsTableService",
    "RestaurantsGoodForGroups", "RestaurantsPriceRange2", "WheelchairAccessible",
    "BusinessAcceptsCreditCards",
]
MIN_CITY_RESTAURANTS = 200

# 0/1 service flags: output column -> attribute key.
FLAG_ATTRIBUTES = {
    "outdoor_seating": "OutdoorSeating",
    "delivery": "RestaurantsDelivery",
    "takeout": "RestaurantsTakeOut",
    "reservations": "RestaurantsReservations",
    "good_for_groups": "RestaurantsGoodForGroups",
    "table_service": "RestaurantsTableService",
    "credit_cards": "BusinessAcceptsCreditCards",
}
PRICE_ATTRIBUTE = "RestaurantsPriceRange2"

# Columns of the cleaned table whose missingness is profiled.
PROFILED_ATTRIBUTES = ["wifi", "alcohol", "noise_level", *FLAG_ATTRIBUTES, "price_range"]


def venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """All venue documents as a typed table."""
    return parse_venue_docs(read_table(spark, data_dir, "venue_docs"))


def restaurants_of(typed: DataFrame, city: str = DEFAULT_CITY,
                   keywords: list[str] = RESTAURANT_KEYWORDS,
                   excluded: list[str] = EXCLUDED_KEYWORDS) -> DataFrame:
    cats = F.col("categories")
    keep = (cats.isNotNull() & any_substring(cats, keywords)
            & ~any_substring(cats, excluded) & (F.col("city") == city))
    return typed.filter(keep)


def extract_restaurants(spark: SparkSession, data_dir: str,
                        city: str = DEFAULT_CITY) -> DataFrame:
    """Restaurant venues of one city as a typed table, key business_id."""
    return restaurants_of(venues(spark, data_dir), city)


def rank_cities(spark: SparkSession, data_dir: str,
                min_restaurants: int = MIN_CITY_RESTAURANTS) -> DataFrame:
    """Rank cities with enough restaurant-like venues on size (desc),
    attribute missingness (asc) and mean review count (desc).

    The aggregation is one shuffle on ``city``; the ranking window then runs
    over one row per city.
    """
    typed = venues(spark, data_dir)
    cats = F.col("categories")
    like = typed.filter(cats.isNotNull() & any_substring(cats, RANKING_KEYWORDS))
    missing = sum(
        F.when(clean_attr(F.col("attributes")[k]).isNull(), 1).otherwise(0)
        for k in RANKING_ATTRIBUTES
    ) / float(len(RANKING_ATTRIBUTES))
    per_city = (like.groupBy("city")
                .agg(F.count(F.lit(1)).alias("n_restaurants"),
                     F.avg(missing).alias("missing_share"),
                     F.avg("review_count").alias("avg_reviews"))
                .filter(F.col("n_restaurants") >= min_restaurants))
    return rank_score(per_city, {
        "size_rank": ("n_restaurants", True),
        "missing_rank": ("missing_share", False),
        "review_rank": ("avg_reviews", True),
    })


def clean_attributes(restaurants: DataFrame) -> DataFrame:
    """Normalised levels, 0/1 flags, price and missing indicators."""
    a = F.col("attributes")
    flags = [parse_flag(a[key]).alias(name) for name, key in FLAG_ATTRIBUTES.items()]
    out = restaurants.select(
        "business_id", "name", "city", "categories", "stars", "review_count",
        "latitude", "longitude",
        wifi_level(a["WiFi"]).alias("wifi"),
        alcohol_level(a["Alcohol"]).alias("alcohol"),
        noise_level(a["NoiseLevel"]).alias("noise_level"),
        *flags,
        try_double(a[PRICE_ATTRIBUTE]).alias("price_range"),
    )
    return out.withColumns({
        "miss_wifi": F.col("wifi").isNull().cast("int"),
        "miss_alcohol": F.col("alcohol").isNull().cast("int"),
        "miss_noise": F.col("noise_level").isNull().cast("int"),
    })


def clean_venue_attributes(spark: SparkSession, data_dir: str,
                           city: str = DEFAULT_CITY) -> DataFrame:
    """Cleaned restaurant table of one city, key business_id."""
    return clean_attributes(extract_restaurants(spark, data_dir, city))


def attribute_null_profile(spark: SparkSession, data_dir: str,
                           city: str = DEFAULT_CITY) -> DataFrame:
    """Count and share of nulls per cleaned attribute column, long form."""
    return null_profile(clean_venue_attributes(spark, data_dir, city), PROFILED_ATTRIBUTES)


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct category labels with the number of venues carrying each."""
    typed = venues(spark, data_dir)
    labels = typed.select("business_id",
                          F.explode(list_items(F.col("categories"))).alias("category"))
    return labels.groupBy("category").agg(
        F.countDistinct("business_id").alias("n_venues"))


def _sql_keywords(words: list[str]) -> str:
    return " OR ".join(f"contains(lower(categories), '{w.lower()}')" for w in words)


VENUES_SQL = """
  SELECT business_id,
         doc->>'name' AS name, doc->>'city' AS city, doc->>'state' AS state,
         doc->>'categories' AS categories,
         TRY_CAST(doc->>'stars' AS DOUBLE) AS stars,
         TRY_CAST(doc->>'review_count' AS INTEGER) AS review_count,
         TRY_CAST(doc->>'is_open' AS INTEGER) AS is_open,
         TRY_CAST(doc->>'latitude' AS DOUBLE) AS latitude,
         TRY_CAST(doc->>'longitude' AS DOUBLE) AS longitude,
         CASE WHEN json_type(doc->'attributes') = 'OBJECT'
              THEN CAST(doc->'attributes' AS MAP(VARCHAR, VARCHAR)) END AS attributes
  FROM (SELECT business_id, CAST(j AS JSON) AS doc FROM venue_docs)
"""

EXTRACT_RESTAURANTS_SQL = f"""
SELECT * FROM ({VENUES_SQL})
WHERE city = '{DEFAULT_CITY}' AND categories IS NOT NULL
  AND ({_sql_keywords(RESTAURANT_KEYWORDS)})
  AND NOT ({_sql_keywords(EXCLUDED_KEYWORDS)})
"""

CATEGORY_VOCABULARY_SQL = f"""
SELECT category, COUNT(DISTINCT business_id) AS n_venues
FROM (SELECT business_id, trim(unnest(string_split(categories, ','))) AS category
      FROM ({VENUES_SQL}) WHERE categories IS NOT NULL)
WHERE category <> ''
GROUP BY category
"""

_CLEAN = "NULLIF(NULLIF(NULLIF(NULLIF(trim(replace(replace(lower({x}), 'u''', ''), '''', '')), ''), 'na'), 'null'), 'none_selected')"


def _c(key: str) -> str:
    return _CLEAN.format(x=f"attributes['{key}']")


def _flag_sql(key: str) -> str:
    c = _c(key)
    return (f"CASE WHEN {c} IN ('true','yes','1','t') THEN 1 "
            f"WHEN {c} IN ('false','no','0','f') THEN 0 END")


CLEAN_VENUE_ATTRIBUTES_SQL = f"""
WITH r AS ({EXTRACT_RESTAURANTS_SQL}),
c AS (
  SELECT business_id, name, city, categories, stars, review_count, latitude, longitude,
    CASE WHEN contains({_c('WiFi')}, 'free') THEN 'free'
         WHEN contains({_c('WiFi')}, 'paid') THEN 'paid'
         WHEN {_c('WiFi')} = 'no' THEN 'no' END AS wifi,
    CASE WHEN {_c('Alcohol')} = 'none' THEN 'none'
         WHEN contains({_c('Alcohol')}, 'wine') THEN 'beer_and_wine'
         WHEN contains({_c('Alcohol')}, 'full') THEN 'full_bar' END AS alcohol,
    CASE WHEN contains({_c('NoiseLevel')}, 'quiet') THEN 'quiet'
         WHEN contains({_c('NoiseLevel')}, 'average') THEN 'average'
         WHEN {_c('NoiseLevel')} = 'loud' THEN 'loud'
         WHEN contains({_c('NoiseLevel')}, 'very') THEN 'very_loud' END AS noise_level,
    {', '.join(f"{_flag_sql(k)} AS {n}" for n, k in FLAG_ATTRIBUTES.items())},
    TRY_CAST(trim(attributes['{PRICE_ATTRIBUTE}']) AS DOUBLE) AS price_range
  FROM r)
SELECT *, CAST(wifi IS NULL AS INTEGER) AS miss_wifi,
       CAST(alcohol IS NULL AS INTEGER) AS miss_alcohol,
       CAST(noise_level IS NULL AS INTEGER) AS miss_noise
FROM c
"""

ATTRIBUTE_NULL_PROFILE_SQL = f"""
WITH c AS ({CLEAN_VENUE_ATTRIBUTES_SQL})
{' UNION ALL '.join(
    f"SELECT '{v}' AS variable, CAST(COUNT(*) - COUNT({v}) AS BIGINT) AS n_missing, "
    f"(COUNT(*) - COUNT({v}))::DOUBLE / COUNT(*) AS share_missing FROM c"
    for v in PROFILED_ATTRIBUTES)}
"""

_RANK_CLEAN = "NULLIF(NULLIF(NULLIF(NULLIF(trim(replace(replace(lower(attributes['{k}']), 'u''', ''), '''', '')), ''), 'na'), 'null'), 'none_selected')"

RANK_CITIES_SQL = f"""
WITH v AS ({VENUES_SQL}),
like_r AS (SELECT * FROM v WHERE categories IS NOT NULL AND ({_sql_keywords(RANKING_KEYWORDS)})),
per_city AS (
  SELECT city, COUNT(*) AS n_restaurants,
         AVG(({' + '.join(f"CASE WHEN {_RANK_CLEAN.format(k=k)} IS NULL THEN 1 ELSE 0 END" for k in RANKING_ATTRIBUTES)}) / {float(len(RANKING_ATTRIBUTES))}) AS missing_share,
         AVG(review_count) AS avg_reviews
  FROM like_r GROUP BY city HAVING COUNT(*) >= {MIN_CITY_RESTAURANTS}),
ranked AS (
  SELECT *,
    (RANK() OVER (ORDER BY n_restaurants DESC NULLS LAST)
       + (COUNT(*) OVER (PARTITION BY n_restaurants) - 1) / 2.0)::DOUBLE AS size_rank,
    (RANK() OVER (ORDER BY missing_share ASC NULLS LAST)
       + (COUNT(*) OVER (PARTITION BY missing_share) - 1) / 2.0)::DOUBLE AS missing_rank,
    (RANK() OVER (ORDER BY avg_reviews DESC NULLS LAST)
       + (COUNT(*) OVER (PARTITION BY avg_reviews) - 1) / 2.0)::DOUBLE AS review_rank
  FROM per_city)
SELECT *, size_rank + missing_rank + review_rank AS final_score FROM ranked
"""
