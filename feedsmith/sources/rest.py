"""Fetching JSON pages of REST endpoints on executors.

The requests are a DataFrame (one row per page address), so the list of
pages is partitioned like any other data and never passes through the
driver.  Each task fetches its pages with a small thread pool, with a GET
request and a JSON ``Accept`` header, a timeout per request, and fails the
job naming the URL on an HTTP error, a timeout or a body that is not JSON.
GET requests are safe to repeat, so a retried task gives the same rows.
"""

from __future__ import annotations

import http.client
import json
import socket
import sys
import urllib.error
import urllib.request
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_TIMEOUT_S = 30.0


class FetchError(RuntimeError):
    """A page could not be fetched as JSON."""


FETCHED_ROWS = 64


def fetch_json_text(url: str, timeout: float = DEFAULT_TIMEOUT_S) -> tuple[str, str | None]:
    """GET ``url`` and return ``(body, content_type)``; the body must be JSON."""
    request = urllib.request.Request(url, method="GET", headers={"Accept": "application/json"})
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            raw = response.read()
            content_type = response.headers.get("Content-Type")
            status = getattr(response, "status", None)
    except urllib.error.HTTPError as e:
        raise FetchError(f"HTTP {e.code} from {url}") from e
    except (socket.timeout, TimeoutError) as e:
        raise FetchError(f"timeout after {timeout}s fetching {url}") from e
    except urllib.error.URLError as e:
        raise FetchError(f"cannot fetch {url}: {e.reason}") from e
    if status is not None and not 200 <= status < 300:
        raise FetchError(f"HTTP {status} from {url}")
    try:
        body = raw.decode("utf-8")
        json.loads(body)
    except (UnicodeDecodeError, ValueError) as e:
        raise FetchError(f"body of {url} is not JSON") from e
    return body, content_type


def ask(url: str, timeout: float) -> tuple[int | None, str | None]:
    """GET ``url`` once and return its status and body as they are; both are null after a timeout or a lost connection."""
    request = urllib.request.Request(url, method="GET", headers={"Accept": "application/json"})
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return getattr(response, "status", None) or 200, response.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as e:
        return e.code, e.read().decode("utf-8", "replace")
    except (OSError, http.client.HTTPException):
        return None, None


def ask_pages(requests: DataFrame, threads_per_task: int = 8) -> DataFrame:
    """Add ``response_id``, ``status`` and ``body`` to request rows with ``url``, ``attempt`` and ``timeout_s``; nothing fails the job."""

    def answer(batches):
        with ThreadPoolExecutor(max_workers=threads_per_task) as pool:
            for pdf in (b.iloc[i : i + FETCHED_ROWS].copy() for b in batches for i in range(0, len(b), FETCHED_ROWS)):
                found = list(pool.map(ask, pdf["url"].tolist(), pdf["timeout_s"].fillna(DEFAULT_TIMEOUT_S).tolist()))
                pdf["status"] = pd.array([status for status, _ in found], "Int32")
                pdf["body"] = [body for _, body in found]
                yield pdf

    numbered = requests.withColumn("response_id", F.xxhash64("url", "attempt"))
    schema = T.StructType([*numbered.schema.fields, T.StructField("status", T.IntegerType()), T.StructField("body", T.StringType())])
    return numbered.mapInPandas(answer, schema)


def fetch_pages(
    requests: DataFrame,
    address_col: str = "address",
    timeout: float = DEFAULT_TIMEOUT_S,
    threads_per_task: int = 8,
    tasks: int = 32,
) -> DataFrame:
    """Add ``body`` and ``content_type`` to each request row by fetching its address.

    The addresses are dealt over ``tasks`` tasks, and a task holds ``FETCHED_ROWS`` bodies at a time.
    """
    out_schema = T.StructType(
        list(requests.schema.fields)
        + [T.StructField("body", T.StringType()), T.StructField("content_type", T.StringType())]
    )

    def fetch_batches(batches):
        with ThreadPoolExecutor(max_workers=threads_per_task) as pool:
            for pdf in (b.iloc[i : i + FETCHED_ROWS].copy() for b in batches for i in range(0, len(b), FETCHED_ROWS)):
                results = list(pool.map(lambda u: fetch_json_text(u, timeout), pdf[address_col].tolist()))
                pdf["body"] = [r[0] for r in results]
                pdf["content_type"] = [r[1] for r in results]
                yield pdf

    return requests.repartition(tasks, address_col).mapInPandas(fetch_batches, out_schema)

