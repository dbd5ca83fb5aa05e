"""Declared schemas of both feeds and of the standardized output.

Feeds are read with these schemas instead of inferring one: inference drops
fields that no record carries, guesses ``array<string>`` for arrays that are
always empty and turns a key column into a double as soon as one record holds
``12.0``.  A declared schema also lets Spark prune nested columns at the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Locales of the listing name, in the order the name is chosen from.
NAME_LOCALES = ("en-us", "de", "fr", "es")

JOIN_KEY = "source_id"

PROPERTY_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField(
            "name", T.StructType([T.StructField(loc, T.StringType()) for loc in NAME_LOCALES])
        ),
        T.StructField(
            "description",
            T.StructType(
                [
                    T.StructField(
                        "trader",
                        T.StructType(
                            [
                                T.StructField(
                                    "address",
                                    T.StructType(
                                        [
                                            T.StructField("city", T.StringType()),
                                            T.StructField("country", T.StringType()),
                                        ]
                                    ),
                                )
                            ]
                        ),
                    )
                ]
            ),
        ),
        T.StructField("location", T.StructType([T.StructField("country", T.StringType())])),
        T.StructField("currency", T.StringType()),
        T.StructField("rating", T.StructType([T.StructField("stars", T.DoubleType())])),
        T.StructField("price", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

REVIEW_ELEMENT = T.StructType(
    [
        T.StructField("score", T.DoubleType()),
        T.StructField("posted_at", T.TimestampType()),
    ]
)

REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("reviews", T.ArrayType(REVIEW_ELEMENT)),
        T.StructField("received_at", T.TimestampType()),
    ]
)

CONTRACT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("feed_provider_id", T.StringType()),
        T.StructField("property_name", T.StringType()),
        T.StructField("property_slug", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("usd_price", T.DoubleType()),
        T.StructField("star_rating", T.DoubleType()),
        T.StructField("review_score", T.DoubleType()),
        T.StructField("published", T.BooleanType()),
    ]
)

CONTRACT_COLUMNS = tuple(f.name for f in CONTRACT_SCHEMA.fields)

# Flat view of the listing feed: output column -> dotted source path.
PROPERTY_FLAT_PATHS = (
    ("name_en_us", ("name", "en-us")),
    ("name_de", ("name", "de")),
    ("name_fr", ("name", "fr")),
    ("name_es", ("name", "es")),
    ("city", ("description", "trader", "address", "city")),
    ("trader_country", ("description", "trader", "address", "country")),
    ("location_country", ("location", "country")),
    ("currency", ("currency",)),
    ("stars", ("rating", "stars")),
    ("price", ("price",)),
)


def nested(path: tuple[str, ...] | list[str], df: DataFrame | None = None) -> Column:
    """Column at a nested path; a null at any level gives null.

    Uses ``getField`` so that names with a hyphen (``en-us``) need no quoting.
    """
    head, *rest = path
    col = df[head] if df is not None else F.col(f"`{head}`")
    for part in rest:
        col = col.getField(part)
    return col
