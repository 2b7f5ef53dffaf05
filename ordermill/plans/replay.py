"""File-by-file replay of the nightly cycle, in one pass over the lines.

Replaying file after file (append the file, then update the fact from its
high-water mark) would rescan the lines once per file. It has a closed form
instead. Let C_k be the latest completed order day among the lines held after
file k (the stored lines count as file 0) and H the stored fact's high-water
mark. The mark after file k is max(H, C_k), so file k's update uses the
cutoff c_k = max(H, C_{k-1}) - look-back (c_1 = H - look-back), and cutoffs
never decrease. A day d is last recomputed by the last file whose cutoff is
<= d, and that recomputation counts every line of file s with c_s <= d (the
stored lines count when c_1 <= d). So each line is judged once against its
own file's cutoff, the kept lines are aggregated by day, and recomputed days
replace the stored ones. Only per-file figures (one row per file) reach the
driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.incremental import align_to_schema, delete_insert
from ordermill.operators.models import daily_sales, is_completed, sales_day
from ordermill.schema import FACT_SCHEMA, ORDER_COLUMNS
from ordermill.sources.feed import join_per_file

STORED = -1  # batch id standing for the lines held before the first file


def file_cutoffs(
    high_water_mark: dt.date | None,
    stored_latest: dt.date | None,
    files: Sequence[tuple[int, dt.date | None]],
    late_arriving_days: int = 2,
) -> dict[int, dt.date]:
    """Cutoff in effect when each file's update runs. ``files`` holds, in
    arrival order, each accepted file's id and its latest completed order day.
    While the fact has no day, its cutoff is the first of all days."""
    lag = dt.timedelta(days=late_arriving_days)
    cutoffs: dict[int, dt.date] = {}
    mark = high_water_mark
    latest = stored_latest
    for batch_id, file_latest in files:
        cutoffs[batch_id] = mark - lag if mark else dt.date.min
        # The update after this file sees the stored lines and every file so far.
        if file_latest is not None:
            latest = file_latest if latest is None else max(latest, file_latest)
        if latest is not None:
            mark = max(mark, latest) if mark else latest
    return cutoffs


def replay_incremental_runs(
    stored_lines: DataFrame,
    stored_fact: DataFrame,
    appended: DataFrame,
    file_order: Sequence[int],
    late_arriving_days: int = 2,
) -> DataFrame:
    """The fact after appending each accepted file in ``file_order`` and updating
    the fact incrementally after each one.

    ``appended`` holds batch_id and the eleven columns of the accepted files'
    rows; ``file_order`` lists their batch ids in arrival order."""
    fact = align_to_schema(stored_fact, FACT_SCHEMA)
    if not file_order:
        return fact
    completed_day = F.when(is_completed(), sales_day())
    latest_by_file = {
        r["batch_id"]: r["latest"]
        for r in appended.groupBy("batch_id").agg(F.max(completed_day).alias("latest")).collect()
    }
    stored_latest = stored_lines.agg(F.max(completed_day).alias("latest")).first()["latest"]
    hwm = fact.agg(F.max("sales_date")).first()[0]
    cutoffs = file_cutoffs(hwm, stored_latest, [(b, latest_by_file.get(b)) for b in file_order], late_arriving_days)
    cutoffs[STORED] = cutoffs[file_order[0]]
    lines = stored_lines.select(F.lit(STORED).cast("bigint").alias("batch_id"), *ORDER_COLUMNS).unionByName(
        appended.select("batch_id", *ORDER_COLUMNS)
    )
    table = stored_lines.sparkSession.createDataFrame(list(cutoffs.items()), "batch_id bigint, cutoff date")
    kept = join_per_file(lines.where(is_completed()), table, files=len(cutoffs)).where(sales_day() >= F.col("cutoff"))
    return delete_insert(fact, daily_sales(kept))
