"""Jobs over raw JSON Lines of both feeds, one row per landed line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.functions.json import duplicate_keys_allowed, json_path_types, schema_drift
from feedsmith.operators.payloads import number_value, string_value
from feedsmith.operators.standardize import standardize
from feedsmith.sources import feeds, tables

# Declared JSON type of every path of the raw lines, per feed.
DECLARED_PATH_TYPES = {
    "property": {
        "id": "string|number",
        "name": "object",
        "name.en-us": "string",
        "name.de": "string",
        "name.fr": "string",
        "name.es": "string",
        "description": "object",
        "description.trader": "object",
        "description.trader.address": "object",
        "description.trader.address.city": "string",
        "description.trader.address.country": "string",
        "location": "object",
        "location.country": "string",
        "currency": "string",
        "rating": "object",
        "rating.stars": "number",
        "price": "number",
    },
    "review": {
        "id": "string|number",
        "reviews": "array",
        "reviews[]": "object",
        "reviews[].score": "number",
        "reviews[].posted_at": "string",
    },
}


def standardize_lines(lines: DataFrame, fail_fast: bool = False, **options) -> DataFrame:
    """Raw lines of both feeds -> the ten-column table, sorted by id."""
    # Each feed is filtered before the check, so that no line is checked twice.
    listings, reviews = (
        feeds.check_lines(lines.where(F.col("feed") == feed), fail_fast) for feed in ("property", "review")
    )
    return standardize(feeds.property_records(listings), feeds.review_records(reviews), **options)


def standardize_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize_lines(tables.feed_lines(spark, data_dir))


def quarantine_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.quarantine(feeds.check_lines(tables.feed_lines(spark, data_dir)))


def drift(lines: DataFrame) -> DataFrame:
    """Per (feed, path, issue): lines with an unknown key or a mistyped value."""
    readable = feeds.check_lines(lines).where(F.col("reason").isNull())
    issues = readable.select("feed", F.explode(schema_drift("body", "feed")).alias("i"))
    return issues.groupBy("feed", F.col("i.path").alias("path"), F.col("i.value").alias("issue")).agg(
        F.count(F.lit(1)).alias("lines")
    )


def schema_drift_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift(tables.feed_lines(spark, data_dir))


def _declared_map():
    entries = []
    for feed, paths in DECLARED_PATH_TYPES.items():
        for path, kind in paths.items():
            entries += [F.lit(f"{feed}\u0000{path}"), F.lit(kind)]
    return F.create_map(*entries)


def inferred_path_types(lines: DataFrame) -> DataFrame:
    """Schema inferred from the readable lines, per path, next to the declared one.

    Per (feed, path): ``lines`` holding the path, the JSON types seen (null
    values included as ``null``), the declared type, and a status:
    ``as_declared``, ``type_differs`` or ``undeclared``.
    """
    readable = feeds.check_lines(lines).where(F.col("reason").isNull())
    pairs = readable.select("feed", F.explode(json_path_types("body")).alias("p"))
    grouped = pairs.groupBy("feed", F.col("p.path").alias("path")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.array_sort(F.collect_set(F.col("p.value"))).alias("inferred_types"),
    )
    declared = _declared_map()[F.concat(F.col("feed"), F.lit("\u0000"), F.col("path"))]
    allowed = F.split(declared, r"\|")
    seen = F.array_remove(F.col("inferred_types"), "null")
    status = (
        F.when(declared.isNull(), F.lit("undeclared"))
        .when(F.size(F.array_except(seen, allowed)) == 0, F.lit("as_declared"))
        .otherwise(F.lit("type_differs"))
    )
    return grouped.select(
        "feed", "path", F.col("lines").cast("long"), "inferred_types", declared.alias("declared_type"), status.alias("status")
    )


def infer_feed_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return inferred_path_types(tables.feed_lines(spark, data_dir))


def conform_property_lines(lines: DataFrame) -> DataFrame:
    """Readable property lines conformed to the declared flat property paths.

    Each line is parsed into a Variant, whose schema is inferred per line;
    every declared path is then taken with its declared type: strings only
    when the JSON value is a string, numbers when it is a number or a quoted
    decimal.  Paths missing from a line, or from all lines, are typed nulls.
    """
    readable = feeds.check_lines(lines.where(F.col("feed") == "property")).where(F.col("reason").isNull())
    with duplicate_keys_allowed(lines.sparkSession):
        parsed = readable.select("line_id", F.col("id_text").alias("source_id"), F.try_parse_json("body").alias("v"))

    def at(path: str):
        return F.try_variant_get(F.col("v"), path, "variant")

    return parsed.select(
        "line_id",
        "source_id",
        string_value(at('$.name["en-us"]')).alias("name_en_us"),
        string_value(at("$.name.de")).alias("name_de"),
        string_value(at("$.name.fr")).alias("name_fr"),
        string_value(at("$.name.es")).alias("name_es"),
        string_value(at("$.description.trader.address.city")).alias("city"),
        string_value(at("$.description.trader.address.country")).alias("trader_country"),
        string_value(at("$.location.country")).alias("location_country"),
        string_value(at("$.currency")).alias("currency"),
        number_value(at("$.rating.stars")).alias("stars"),
        number_value(at("$.price")).alias("price"),
    )


def conform_inferred_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_property_lines(tables.feed_lines(spark, data_dir))
