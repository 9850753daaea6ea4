"""Command line: run one query over a folder of Parquet tables.

    python -m pulseboard QUERY TABLES_DIR [--as-of "2026-10-19 19:20:00"] [--out PATH] [--show N]

QUERY is any function of ``pulseboard.plans.on_tables`` (for example
``feed_daily_metrics``, ``sigma_check`` or ``alert_job``). With ``--out`` the
result is written as Parquet; otherwise the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pulseboard.plans import on_tables
from pulseboard.session import local_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pulseboard")
    parser.add_argument("query")
    parser.add_argument("tables")
    parser.add_argument("--as-of", dest="as_of")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--cores", default="*")
    args = parser.parse_args(argv)
    fn = getattr(on_tables, args.query, None)
    if fn is None or args.query.startswith("_") or not inspect.isfunction(fn):
        parser.error(f"unknown query {args.query!r}")
    spark = local_session(args.cores)
    kwargs = {"as_of": args.as_of} if args.as_of and "as_of" in inspect.signature(fn).parameters else {}
    df = fn(spark, args.tables, **kwargs)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
