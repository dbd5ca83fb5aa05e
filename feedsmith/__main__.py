"""Run a named query over a data folder: ``python -m feedsmith QUERY DATA_DIR``.

The result is written to ``--out`` (Parquet by default, or JSON Lines), or a
few rows are shown with ``--show``.  ``--list`` prints the query names.
"""

from __future__ import annotations

import argparse
import inspect

from feedsmith import session
from feedsmith.plans import approximate, catalog, feed_lines, history, incremental, loads, matching, publish, refine
from feedsmith.streaming import bursts
from feedsmith.streaming import jobs as streaming

MODULES = (catalog, feed_lines, approximate, refine, publish, incremental, loads, matching, history, streaming, bursts)


def named_queries() -> dict:
    """Every public ``(spark, data_dir)`` function of the job modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name.removesuffix("_query")] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="feedsmith", description=__doc__)
    parser.add_argument("query", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", choices=("parquet", "json"), default="parquet")
    parser.add_argument("--show", type=int, default=0)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    queries = named_queries()
    if args.list or not args.query:
        print("\n".join(sorted(queries)))
        return
    spark = session.builder().getOrCreate()
    df = queries[args.query](spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").format(args.format).save(args.out)
    if args.show or not args.out:
        df.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
