"""Operators over landed API responses: envelopes, records and profiles.

A response body is checked to be exactly one JSON object, then parsed once
into a Variant.  Typed fields come from Variant lookups guarded by the JSON
type of the value, so a quoted ``"5"`` is not an integer id and a numeric
title is not a title.  The list field differs per endpoint and is looked up
with a per-row path built from the endpoint's ``list_field``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedsmith.functions.columns import utc_day
from feedsmith.functions.json import duplicate_keys_allowed, json_object_check
from feedsmith.session import stored

_INTEGER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,0\))$"
_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _vtype(v: Column) -> Column:
    return F.schema_of_variant(v)


def integer_value(v: Column) -> Column:
    """Value as bigint when it is a JSON integer, else null."""
    return F.when(_vtype(v).rlike(_INTEGER_TYPES), F.try_variant_get(v, "$", "bigint"))


def string_value(v: Column) -> Column:
    """Value when it is a JSON string, else null."""
    return F.when(_vtype(v) == F.lit("STRING"), F.try_variant_get(v, "$", "string"))


def number_value(v: Column) -> Column:
    """A JSON number, or a string holding a decimal number, as double."""
    as_text = F.try_variant_get(v, "$", "string")
    return (
        F.when(_vtype(v).rlike(_NUMBER_TYPES), F.try_variant_get(v, "$", "double"))
        .when((_vtype(v) == F.lit("STRING")) & as_text.rlike(_DECIMAL_TEXT), as_text.try_cast("double"))
    )


def with_list_field(responses: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Attach each response's ``list_field`` from the endpoint table.

    No broadcast hint: the endpoint table is small and the planner picks a
    broadcast join from its measured size, and a shuffle join otherwise.
    """
    return responses.join(endpoints.select("endpoint_id", "list_field"), "endpoint_id", "left")


def parse_bodies(responses: DataFrame) -> DataFrame:
    """Add ``body_reason`` (null for one JSON object), ``doc`` and ``records``.

    ``doc`` is the parsed Variant of a valid body.  ``records`` is the array of
    Variant elements of the list field when that field is an array, else null.
    """
    checked = responses.withColumn("body_reason", json_object_check("body")["reason"])
    records = F.expr("try_variant_get(doc, concat('$.', list_field), 'array<variant>')")
    with duplicate_keys_allowed(responses.sparkSession):
        parsed = checked.withColumn("doc", F.when(F.col("body_reason").isNull(), F.try_parse_json("body")))
    return parsed.withColumn("records", records)


def first_record_keys(body: str = "body", list_field: str = "list_field") -> Column:
    """Keys of the first list element, if it is an object, in document order; duplicates keep their first place."""
    first = F.expr(f"get_json_object({body}, concat('$.', {list_field}, '[0]'))")
    keys = F.json_object_keys(first)
    is_object = F.schema_of_variant(F.get("records", 0)).startswith("OBJECT")
    return F.coalesce(F.when(is_object, F.array_distinct(keys)), F.array().cast("array<string>"))


def declared_total(doc: str = "doc") -> Column:
    return integer_value(F.try_variant_get(F.col(doc), "$.total", "variant"))


def profile(parsed: DataFrame) -> DataFrame:
    """Per valid response: records held, declared total, first record's keys."""
    return parsed.where(F.col("body_reason").isNull()).select(
        "response_id",
        F.coalesce(F.size("records"), F.lit(0)).cast("int").alias("products_rows"),
        declared_total().alias("total"),
        first_record_keys().alias("products_keys"),
    )


def record_fields(e: Column) -> dict[str, Column]:
    """Typed fields of one list element (a Variant)."""

    def get(name: str) -> Column:
        return F.try_variant_get(e, f"$.{name}", "variant")

    return {
        "id": integer_value(get("id")),
        "title": string_value(get("title")),
        "brand": string_value(get("brand")),
        "category": string_value(get("category")),
        "price": number_value(get("price")),
    }


def usable(parsed: DataFrame) -> DataFrame:
    """Responses with status 200 whose body is one JSON object."""
    return parsed.where((F.col("status") == 200) & F.col("body_reason").isNull())


def unnest(parsed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per list element of usable responses, ``pos`` from 0."""
    exploded = usable(parsed).select("response_id", *extra, F.posexplode("records").alias("pos", "e"))
    fields = record_fields(F.col("e"))
    return exploded.select(
        "response_id",
        *extra,
        F.col("pos").cast("int").alias("pos"),
        *[c.alias(n) for n, c in fields.items()],
    )


def preview(parsed: DataFrame, n: int = 3) -> DataFrame:
    """Ids of the first ``n`` list elements of each usable response."""
    ids = F.transform(
        F.coalesce(F.slice("records", 1, n), F.array().cast("array<variant>")),
        lambda e: integer_value(F.try_variant_get(e, "$.id", "variant")),
    )
    return usable(parsed).select(
        "response_id",
        F.size(ids).cast("int").alias("preview_count"),
        ids.alias("preview_ids"),
    )


def latest_catalogue(records: DataFrame) -> DataFrame:
    """Latest version of each product id over all responses.

    Ordering key: greater ``fetched_at``, then greater ``response_id``, then
    the first position within a response.  ``max_by`` keeps the aggregation
    partial on the map side, so a product seen in many responses costs one
    row per task in the shuffle.
    """
    keyed = records.where(F.col("id").isNotNull())
    order = F.struct(F.col("fetched_at"), F.col("response_id"), (-F.col("pos")).alias("neg_pos"))
    payload = F.struct("title", "brand", "category", "price", "fetched_at", "response_id")
    agg = keyed.groupBy("id").agg(F.max_by(payload, order).alias("v"), F.count(F.lit(1)).alias("seen"))
    return agg.select(
        "id",
        "v.title",
        "v.brand",
        "v.category",
        "v.price",
        "v.fetched_at",
        "v.response_id",
        "seen",
    )


def price_changes(records: DataFrame) -> DataFrame:
    """Records whose price differs from the product's record before; records without a price are passed over.

    The records of a product are put in order per UTC day.  Of each day only the first record and the last price are
    compared with other days, so a product with very many records is dealt over many tasks.
    """
    priced = records.where(F.col("id").isNotNull() & F.col("price").isNotNull())
    priced = priced.select("id", "response_id", "pos", "fetched_at", "price", utc_day("fetched_at").alias("day"))
    priced = stored(priced, "priced-records")
    order = ("fetched_at", "response_id", "pos")
    in_day = F.lag("price").over(Window.partitionBy("id", "day").orderBy(*order))
    record, place = F.struct("response_id", "pos", "fetched_at", "price"), F.struct(*order)
    days = priced.groupBy("id", "day").agg(F.min_by(record, place).alias("r"), F.max_by("price", place).alias("last"))
    day_before = F.lag("last").over(Window.partitionBy("id").orderBy("day"))
    first = days.withColumn("old_price", day_before).select("id", "r.*", "old_price")
    seen = priced.withColumn("old_price", in_day).drop("day").unionByName(first)
    changed = seen.where(F.col("old_price") != F.col("price"))
    return changed.select("id", "response_id", "pos", "fetched_at", "old_price", F.col("price").alias("new_price"))


SKIPPED_URL = r"^(.*?[?&]skip=)([0-9]+)(.*)$"


def fetched_pages(parsed: DataFrame) -> DataFrame:
    """Per requested page: its series (``head`` and ``tail`` of the address around the skip), requests and outcome.

    ``covered`` tells whether a response was usable and held the list field as an array, ``total`` is the greatest
    one that such a response declared, and ``last_status`` the status of the latest request.
    """
    whole = (F.col("status") == 200) & F.col("body_reason").isNull() & F.col("records").isNotNull()
    part = lambda group: F.regexp_extract("url", SKIPPED_URL, group)
    seen = parsed.select(
        *("endpoint_id", "url", "status", "fetched_at", "response_id"),
        F.coalesce(whole, F.lit(False)).alias("covered"),
        F.when(whole, declared_total()).alias("total"),
    )
    pages = seen.groupBy("endpoint_id", "url").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.bool_or("covered").alias("covered"),
        F.max("total").alias("total"),
        F.max_by("status", F.struct("fetched_at", "response_id")).alias("last_status"),
    )
    return pages.select("*", part(1).alias("head"), part(3).alias("tail"))


#: Pages that one task lists at a time, and pages beyond which a declared total is taken for a mistake.
PAGES_AT_ONCE, LARGEST_SERIES = 10_000, 1_000_000_000


def page_series(pages: DataFrame) -> DataFrame:
    """``(endpoint_id, head, tail, size, total, plausible)``: every series of pages with a declared total."""
    series = pages.where("head <> ''").groupBy("endpoint_id", "head", "tail").agg(F.max("total").alias("total"))
    limit = F.regexp_extract(F.concat("head", "tail"), r"[?&]limit=([0-9]+)", 1).try_cast("long")
    sized = series.withColumn("size", limit).where("total > 0 AND size > 0")
    return sized.withColumn("plausible", F.col("total") / F.col("size") <= LARGEST_SERIES)


def with_page_starts(series: DataFrame) -> DataFrame:
    """A row for every page of a series of ``total`` records, ``size`` a page, with the records to ``skip``."""
    zero, stride = F.lit(0).cast("long"), F.col("size") * PAGES_AT_ONCE
    ranges = series.withColumn("first", F.explode(F.sequence(zero, F.col("total") - 1, stride)))
    last = F.least(F.col("total") - 1, F.col("first") + stride - 1)
    return ranges.repartition(*series.columns, "first").withColumn("skip", F.explode(F.sequence("first", last, "size"))).drop("first")


def missing_pages(pages: DataFrame) -> DataFrame:
    """Pages of every series, up to its total, that no usable response covers; ``pages`` is read twice.

    A long series is dealt over many tasks.  Series whose total is not plausible are left out; ``page_series`` lists them.
    """
    expected = with_page_starts(page_series(pages).where("plausible")).select(
        "endpoint_id", F.concat("head", F.col("skip").cast("string"), "tail").alias("url"), "skip"
    )
    found = pages.select("endpoint_id", "url", "attempts", "covered", "last_status")
    return expected.join(found, ["endpoint_id", "url"], "left").where("covered IS NOT TRUE").select(
        "endpoint_id", "url", "skip", F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"), "last_status"
    )
