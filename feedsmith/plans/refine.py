"""Rules on top of the standardized table: prices in US dollars, one code per country, and a gate before publishing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedsmith import session
from feedsmith.functions import columns as C
from feedsmith.operators.standardize import standardize
from feedsmith.schemas import CONTRACT_COLUMNS
from feedsmith.sinks import writers as W
from feedsmith.sources import tables

SPACE = r"\p{IsWhite_Space}"

#: US dollars per unit of a currency, each from a UTC date until the currency's next rate.
USD_RATES = (
    ("USD", dt.date(2026, 1, 1), 1.0),
    ("EUR", dt.date(2026, 1, 1), 1.1),
    ("EUR", dt.date(2026, 2, 1), 1.08),
    ("EUR", dt.date(2026, 3, 1), 1.12),
    ("GBP", dt.date(2026, 1, 1), 1.3),
    ("GBP", dt.date(2026, 2, 1), 1.25),
    ("CHF", dt.date(2026, 1, 1), 1.2),
    ("JPY", dt.date(2026, 1, 1), 0.007),
    ("MXN", dt.date(2026, 1, 1), 0.05),
)


def trim_white_space(text: Column) -> Column:
    """Remove outer characters that Unicode counts as white space, no-break spaces and tabs included."""
    return F.regexp_replace(text, rf"\A{SPACE}+|{SPACE}+\z", "")


def _standardized(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return standardize(tables.listings(spark, data_dir), tables.reviews(spark, data_dir), sort=False, **options)


def _new_table(root: str) -> str:
    return "feedsmith_" + root.rsplit("-", 1)[-1] + ".property_table"


# Prices in US dollars ----------------------------------------------------------------------------


def with_usd_rate(rows: DataFrame, rates: DataFrame) -> DataFrame:
    """``rows`` with ``rate``: that of their currency on the UTC date of ``received_at``, or null.

    ``rates`` holds ``(currency, valid_from, rate)`` with one row per currency and date.  Case and outer white space of
    the currency don't matter.
    """
    until = F.lead("valid_from").over(Window.partitionBy("currency").orderBy("valid_from"))
    periods = rates.select(F.col("currency").alias("_of"), "valid_from", until.alias("_until"), "rate")
    day = C.utc_day("received_at")
    valid = (day >= F.col("valid_from")) & (F.col("_until").isNull() | (day < F.col("_until")))
    same = F.upper(trim_white_space(F.col("currency"))) == F.col("_of")
    return rows.join(periods, same & valid, "left").drop("_of", "valid_from", "_until")


def unrated_prices(rated: DataFrame) -> DataFrame:
    """Per currency, how many prices have no rate."""
    missing = rated.where("price IS NOT NULL AND rate IS NULL")
    return missing.groupBy(F.upper(trim_white_space(F.col("currency"))).alias("currency")).agg(
        F.count(F.lit(1)).alias("prices")
    )


def convert_prices_to_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standardized table with feed prices in US dollars at the rate of the delivery day; 0.0 without price or rate.

    Prices without a rate are counted per currency beside the table.
    """
    root = session.work_path(spark, "convert_prices_to_usd")
    rates = spark.createDataFrame(USD_RATES, "currency string, valid_from date, rate double")
    rows = with_usd_rate(_standardized(spark, data_dir, keep=("price", "received_at")), rates)
    rated = session.stored(rows, "rated-listings")
    unrated_prices(rated).write.parquet(f"{root}/unrated_prices")
    usd = F.coalesce(F.col("price") * F.col("rate"), F.lit(0.0))
    return rated.withColumn("usd_price", usd).select(*CONTRACT_COLUMNS)


# One code per country ------------------------------------------------------------------------------


def country_codes(spark: SparkSession) -> DataFrame:
    """``(alpha3, alpha2)`` of all officially assigned ISO 3166-1 codes, as the Java runtime lists them."""
    locale = spark.sparkContext._jvm.java.util.Locale
    pairs = [(locale("", code).getISO3Country(), code) for code in locale.getISOCountries()]
    return spark.createDataFrame(pairs, "alpha3 string, alpha2 string")


def normalize_countries(rows: DataFrame, codes: DataFrame) -> DataFrame:
    """``rows`` with ``country_code`` trimmed, in upper case, and in two letters where it is a three-letter code.

    Null, empty and unknown codes stay what they are.
    """
    trimmed = rows.withColumn("country_code", F.upper(trim_white_space(F.col("country_code"))))
    found = trimmed.join(codes, F.col("country_code") == F.col("alpha3"), "left")
    return found.withColumn("country_code", F.coalesce("alpha2", "country_code")).select(*rows.columns)


def country_code_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the standardized table with one partition per country; returns the rows written.

    They are not read back from the table, since an empty partition value reads back as null.
    """
    root = session.work_path(spark, "country_code_normalization")
    rows = session.stored(
        normalize_countries(_standardized(spark, data_dir), country_codes(spark)), "normalized-listings"
    )
    W.write_partitioned_table(rows, _new_table(root), f"{root}/table")
    return rows


# Prices that can't be right ---------------------------------------------------------------------------


def group_medians(rows: DataFrame, group: str, value: str) -> DataFrame:
    """``(group, median)``: the exact median of positive values per group, that of an even number being the middle two's mean.

    Values are counted in narrow bins first.  Only the bins that hold the middle are then put in order, so a group
    with most of the rows is neither sorted nor held by one task.
    """
    counts = rows.groupBy(group, F.col(value).alias("v")).agg(F.count(F.lit(1)).alias("n"))
    counts = session.stored(counts.withColumn("bin", F.floor(F.ln("v") * 1000)), "value-counts")
    upto = Window.partitionBy(group).orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bins = counts.groupBy(group, "bin").agg(F.sum("n").alias("held")).withColumn("upto", F.sum("held").over(upto))
    total = F.max("upto").over(Window.partitionBy(group))
    bins = bins.withColumn("before", F.col("upto") - F.col("held")).withColumn("low", F.floor((total + 1) / 2))
    bins = bins.withColumn("high", F.floor(total / 2) + 1)
    middle = bins.where("(before < low AND low <= upto) OR (before < high AND high <= upto)")
    middle = middle.select(F.col(group).alias("g"), F.col("bin").alias("b"), "before", "low", "high")
    near = counts.join(middle, F.col(group).eqNullSafe(F.col("g")) & (F.col("bin") == F.col("b"))).drop("g", "b")
    inner = Window.partitionBy(group, "bin").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = near.withColumn("end", F.col("before") + F.sum("n").over(inner)).withColumn("start", F.col("end") - F.col("n"))
    at = lambda k: F.max(F.when((F.col("start") < F.col(k)) & (F.col(k) <= F.col("end")), F.col("v")))
    return placed.groupBy(group).agg(((at("low") + at("high")) / 2).alias("median"))


def price_outliers(rows: DataFrame, factor: float = 10.0) -> DataFrame:
    """Rows whose ``usd_price`` is over ``factor`` times the median of their country, or below that part of it."""
    priced = rows.where("usd_price > 0").select("id", "property_name", "country_code", "currency", "usd_price")
    medians = group_medians(priced, "country_code", "usd_price").select(F.col("country_code").alias("_of"), F.col("median").alias("peer_median"))
    beside = priced.join(medians, F.col("country_code").eqNullSafe(F.col("_of"))).drop("_of")
    price, median = F.col("usd_price"), F.col("peer_median")
    return beside.where((price > median * factor) | (price < median / factor))


def listing_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices ten times above or below those of the same country: a wrong currency, or a shifted decimal point."""
    rows = normalize_countries(convert_prices_to_usd(spark, data_dir), country_codes(spark))
    return price_outliers(session.stored(rows, "priced-listings"))


# Gate before publishing ----------------------------------------------------------------------------

BLANK = rf"\A{SPACE}*\z"


def problems() -> Column:
    """Names of the rules that a standardized row breaks, in a fixed order."""
    blank = lambda c: F.coalesce(F.col(c).rlike(BLANK), F.lit(True))
    unlike = lambda c, pattern: ~F.coalesce(F.col(c).rlike(pattern), F.lit(False))
    rules = {
        "id": blank("feed_provider_id"),
        "name": blank("property_name"),
        "country": unlike("country_code", r"\A[A-Z]{2}\z"),
        "currency": unlike("currency", r"\A[A-Za-z]{3}\z"),
        "stars": ~F.col("star_rating").between(0, 5),
        "score": ~F.col("review_score").between(0, 10),
    }
    return F.array_compact(F.array(*(F.when(broken, F.lit(name)) for name, broken in rules.items())))


def problem_counts(judged: DataFrame) -> DataFrame:
    return judged.select(F.explode("problems").alias("problem")).groupBy("problem").agg(F.count(F.lit(1)).alias("rows"))


def publish_sound_rows(rows: DataFrame, table: str, root: str) -> DataFrame:
    """Publish standardized rows without problems to ``table``; returns all rows read back, with ``problems``.

    The other rows go to ``quarantine`` below ``root``, and the rows per problem to ``problem_counts``.  Every row is judged
    before the first one is written.
    """
    spark = rows.sparkSession
    judged = session.stored(rows.withColumn("problems", problems()), "judged-listings")
    sound = F.size("problems") == 0
    judged.where(~sound).write.parquet(f"{root}/quarantine")
    problem_counts(judged).write.parquet(f"{root}/problem_counts")
    W.write_partitioned_table(judged.where(sound).drop("problems"), table, f"{root}/table")
    published = W.read_table_contract(spark, table).withColumn("problems", F.array().cast("array<string>"))
    return published.unionByName(spark.read.schema(judged.schema).parquet(f"{root}/quarantine"))


def gate_listings_before_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published rows and rows set aside, each with its problems."""
    root = session.work_path(spark, "gate_listings_before_publish")
    return publish_sound_rows(_standardized(spark, data_dir), _new_table(root), root)
