"""Command line: ``python -m ordermill nightly TABLES_DIR WAREHOUSE [--as-of DATE] [--full-refresh] [--late-days N]``.

Runs the nightly run over the stored tables in TABLES_DIR (read only) into
the warehouse folder WAREHOUSE, prints the ten most recent days of sales and
exits with status 1 when a quality check failed.
"""

from __future__ import annotations

import argparse
import datetime as dt
import logging
import sys

from pyspark.sql import SparkSession

from ordermill.operators.quality import QualityCheckFailed
from ordermill.plans.marts import nightly_run
from ordermill.plans.tables import WAREHOUSE_SEEDS, read_table, run_date, table_path
from ordermill.sources.warehouse import Warehouse


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ordermill")
    sub = parser.add_subparsers(dest="command", required=True)
    nightly = sub.add_parser("nightly", help="ingest landed files, build the marts, check them")
    nightly.add_argument("tables_dir")
    nightly.add_argument("warehouse")
    nightly.add_argument("--as-of", type=dt.date.fromisoformat, default=None)
    nightly.add_argument("--full-refresh", action="store_true", help="rebuild the daily fact from every stored line")
    nightly.add_argument("--late-days", type=int, default=2, help="days before the fact's latest day that are recomputed")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(message)s")
    spark = SparkSession.builder.appName("ordermill-nightly").getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    seeds = {name: table_path(args.tables_dir, name) for name in WAREHOUSE_SEEDS}
    warehouse = Warehouse(spark, args.warehouse, seeds)
    as_of = args.as_of or run_date(spark, args.tables_dir)
    feed = read_table(spark, args.tables_dir, "order_feed")
    batches = read_table(spark, args.tables_dir, "feed_batches")
    try:
        nightly_run(spark, feed, batches, warehouse, as_of, late_arriving_days=args.late_days, full_refresh=args.full_refresh).show()
    except QualityCheckFailed as e:
        warehouse.read("quality_report").show()
        logging.error("%s", e)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
