"""JSON helpers for raw feed lines and API bodies.

Spark's JSON readers accept trailing content (``{"a": 1} xyz`` parses as an
object) and single-quoted strings, so they cannot decide whether a text is
exactly one RFC 8259 object.  The strict check is a small Python UDF around
the C-accelerated ``json`` module; every other extraction uses Spark's own
``from_json`` and Variant functions.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDFs, so executors need not install the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# White space that RFC 8259 allows around a JSON text.
JSON_WS = " \t\n\r"

CHECK_TYPE = T.StructType(
    [
        T.StructField("reason", T.StringType()),
        T.StructField("id_text", T.StringType()),
    ]
)


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


def _keep_text(text: str) -> str:
    return text


def _check_one(body):
    """(reason, id_text) of one body; reason is None for exactly one object."""
    if body is None:
        return ("null", None)
    text = body.strip(JSON_WS)
    if not text:
        return ("empty", None)
    try:
        obj = json.loads(
            text,
            parse_constant=_reject_constant,
            parse_float=_keep_text,
            parse_int=_keep_text,
        )
    except (ValueError, RecursionError):
        return ("malformed", None)
    if not isinstance(obj, dict):
        return ("malformed", None)
    key = obj.get("id")
    if isinstance(key, str):
        id_text = key
    else:
        id_text = None
    return (None, id_text)


# Marked non-deterministic only to keep the optimizer from copying the call
# into every filter pushed below it; its result depends on the body alone.
# Not Arrow: its batches count rows, not bytes, and API bodies can be large.
_json_object_check_once = F.udf(_check_one, CHECK_TYPE, useArrow=False).asNondeterministic()


def json_object_check(body: Column | str) -> Column:
    """Struct ``(reason, id_text)`` for a text that should be one JSON object.

    ``reason`` is null when the text, without outer JSON white space, is
    exactly one complete object; else ``'null'``, ``'empty'`` or
    ``'malformed'``.  ``id_text`` is the top-level ``id`` as text: a string as
    is, a number exactly as written (``12.0`` stays ``'12.0'``), null when
    absent, null or of another type.
    """
    return _json_object_check_once(F.col(body) if isinstance(body, str) else body)


# Declared shapes of the raw feed lines.  Leaves name the accepted JSON types;
# dicts are objects; a one-element list is an array of that element shape.
_STRING = "string"
_NUMBER = "number"
_KEY = "string_or_number"

PROPERTY_LINE_SPEC = {
    "id": _KEY,
    "name": {"en-us": _STRING, "de": _STRING, "fr": _STRING, "es": _STRING},
    "description": {"trader": {"address": {"city": _STRING, "country": _STRING}}},
    "location": {"country": _STRING},
    "currency": _STRING,
    "rating": {"stars": _NUMBER},
    "price": _NUMBER,
}

REVIEW_LINE_SPEC = {
    "id": _KEY,
    "reviews": [{"score": _NUMBER, "posted_at": _STRING}],
}

LINE_SPECS = {"property": PROPERTY_LINE_SPEC, "review": REVIEW_LINE_SPEC}


def json_type(value) -> str:
    """JSON type name of a parsed value."""
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, (int, float)):
        return "number"
    if isinstance(value, str):
        return "string"
    if isinstance(value, list):
        return "array"
    return "object"


def _leaf_ok(kind: str, value) -> bool:
    t = json_type(value)
    if kind == _KEY:
        return t in ("string", "number")
    return t == kind


def drift_issues(obj, spec, prefix: str = "") -> set[tuple[str, str]]:
    """(path, issue) pairs of one parsed record against a declared shape."""
    issues: set[tuple[str, str]] = set()
    if isinstance(spec, dict):
        if obj is None:
            return issues
        if not isinstance(obj, dict):
            issues.add((prefix, "wrong_type"))
            return issues
        for key, value in obj.items():
            path = f"{prefix}.{key}" if prefix else key
            if key not in spec:
                issues.add((path, "unknown"))
            else:
                issues |= drift_issues(value, spec[key], path)
        return issues
    if isinstance(spec, list):
        if obj is None:
            return issues
        if not isinstance(obj, list):
            issues.add((prefix, "wrong_type"))
            return issues
        for element in obj:
            issues |= drift_issues(element, spec[0], f"{prefix}[]")
        return issues
    if obj is not None and not _leaf_ok(spec, obj):
        issues.add((prefix, "wrong_type"))
    return issues


def path_types(obj, prefix: str = "") -> set[tuple[str, str]]:
    """(path, JSON type) of every value in a parsed record; arrays as ``[]``."""
    out: set[tuple[str, str]] = set()
    if isinstance(obj, dict):
        for key, value in obj.items():
            path = f"{prefix}.{key}" if prefix else key
            out.add((path, json_type(value)))
            out |= path_types(value, path)
    elif isinstance(obj, list):
        for element in obj:
            out.add((f"{prefix}[]", json_type(element)))
            out |= path_types(element, f"{prefix}[]")
    return out


PAIRS_TYPE = T.ArrayType(
    T.StructType([T.StructField("path", T.StringType()), T.StructField("value", T.StringType())])
)


def _parse_object(body):
    if body is None:
        return None
    try:
        obj = json.loads(body.strip(JSON_WS), parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None
    return obj if isinstance(obj, dict) else None


@F.pandas_udf(PAIRS_TYPE)
def _drift(bodies: pd.Series, feeds: pd.Series) -> pd.Series:
    out = []
    for body, feed in zip(bodies, feeds):
        obj = _parse_object(body)
        spec = LINE_SPECS.get(feed)
        if obj is None or spec is None:
            out.append([])
        else:
            out.append([{"path": p, "value": i} for p, i in sorted(drift_issues(obj, spec))])
    return pd.Series(out)


@F.pandas_udf(PAIRS_TYPE)
def _path_types(bodies: pd.Series) -> pd.Series:
    out = []
    for body in bodies:
        obj = _parse_object(body)
        out.append([] if obj is None else [{"path": p, "value": t} for p, t in sorted(path_types(obj))])
    return pd.Series(out)


def schema_drift(body: Column | str, feed: Column | str) -> Column:
    """Array of ``(path, value=issue)`` for a raw feed line against its declared shape."""
    return _drift(F.col(body) if isinstance(body, str) else body, F.col(feed) if isinstance(feed, str) else feed)


def json_path_types(body: Column | str) -> Column:
    """Array of ``(path, value=json type)`` of every value in a JSON object text."""
    return _path_types(F.col(body) if isinstance(body, str) else body)


@contextmanager
def duplicate_keys_allowed(spark: SparkSession) -> Iterator[None]:
    """Variants parsed by DataFrames that are built inside accept objects with a repeated key; the last value holds.

    Without it, such an object parses to null.  The session's own setting is restored afterwards.
    """
    name = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)
