"""Cleaning agrees with a plain-Python statement of its rules on generated
dirty files (made up for the test)."""

import datetime as dt
import math
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from batches import FEED_DDL
from ordermill.operators.cleaning import clean_orders
from ordermill.operators.models import approx_daily_orders, daily_sales, filter_completed
from ordermill.plans.tables import read_table
from ordermill.sources.feed import parse_feed

STATUSES = ["completed", "cancelled", "pending", "Completed", "completed ", None, "returned"]
AMOUNTS = ["1", "2", "0", "-1", "2.5", "0.004", "NaN", None, "abc", "3.0"]
TIMES = ["2024-03-01 10:00:00", "2024-03-01T10:00:00", "2024-03-01 10:00:00.5", "2024-03-02 09:00:00",
         "2024-02-30 10:00:00", "not-a-date", None, " 2024-03-01 11:00:00 "]
IDS = ["1", "2", " 3", "x", None]

row = st.tuples(
    st.sampled_from([1, 2]), st.sampled_from(IDS), st.sampled_from(["1", "2"]), st.sampled_from(TIMES[:3] + [None]),
    st.sampled_from(["10", None]), st.sampled_from(["100", "101"]), st.sampled_from(AMOUNTS), st.sampled_from(AMOUNTS),
    st.sampled_from(["USD", None]), st.sampled_from(["US", "DE"]), st.sampled_from(STATUSES), st.sampled_from(TIMES),
)


def _num(t):
    if t is None:
        return None
    s = t.strip(" ")
    try:
        return float(s) if s.lower() == "nan" or s.replace(".", "", 1).lstrip("+-").isdigit() else None
    except ValueError:
        return None


def _whole(t):
    if t is None:
        return None
    s = t.strip(" ")
    return int(s) if s.lstrip("+-").isdigit() else None


def _time(t):
    if t is None:
        return None
    s = t.strip(" ").replace("T", " ")
    try:
        return dt.datetime.fromisoformat(s) if len(s) >= 19 and s[10] == " " else None
    except ValueError:
        return None


def _python_clean(rows):
    parsed = []
    for line_no, r in enumerate(rows, start=2):
        b, oid, olid, ots, cid, pid, q, p, cur, cty, stt, upd = r
        parsed.append((b, line_no, _whole(oid), _whole(olid), _time(ots), _whole(cid), _whole(pid), _num(q), _num(p), cur, cty, stt, _time(upd)))
    ok = [x for x in parsed if x[11] in ("completed", "cancelled", "pending")
          and x[7] is not None and not math.isnan(x[7]) and x[7] > 0 and x[8] is not None and not math.isnan(x[8]) and x[8] > 0]
    first = {}
    for x in sorted(ok, key=lambda x: x[1]):
        first.setdefault((x[0],) + x[2:], x)
    timed = [x for x in first.values() if x[4] is not None and x[12] is not None]

    def rank(x):
        return (x[12],) + tuple((v is not None, v if v is not None else 0) for v in (x[5], x[6], x[7], x[8])) + tuple(
            (v is not None, v or "") for v in (x[9], x[10], x[11])
        )

    best = {}
    for x in timed:
        k = (x[0], x[2], x[3], x[4])
        if k not in best or rank(x) > rank(best[k]):
            best[k] = x
    return sorted((x[0], x[1]) for x in best.values())


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=1, max_size=25))
def test_cleaning_matches_python_rules(spark, rows):
    feed = spark.createDataFrame([(r[0], i + 2, *r[1:]) for i, r in enumerate(rows)], FEED_DDL)
    got = sorted((r.batch_id, r.line_no) for r in clean_orders(parse_feed(feed)).collect())
    assert got == _python_clean(rows)


def test_approx_orders_within_five_percent(spark, data_root):
    for folder in ("sf0.001", "sf0.01"):
        raw = read_table(spark, os.path.join(data_root, folder), "raw_orders")
        exact = {r.sales_date: r.orders for r in daily_sales(filter_completed(raw)).collect()}
        approx = {r.sales_date: r.orders_estimate for r in approx_daily_orders(raw).collect()}
        assert set(exact) == set(approx)
        assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
