"""Versions and rates that held at a time, against plain Python, on rows made up for the tests."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from ordermill.operators.sales import currency_revenue_reconcile
from ordermill.operators.validity import rates_on, with_valid_version
from ordermill.schema import FACT_SCHEMA, HISTORY_SCHEMA

START = dt.datetime(2024, 3, 1)


@pytest.mark.parametrize("seed", range(3))
def test_lines_get_the_version_valid_at_order_time(spark, seed):
    draw = random.Random(seed)
    hour = lambda: START + dt.timedelta(hours=draw.randint(0, 120))
    versions = [(draw.randint(1, 4), draw.choice(["DE", "FR", None]), "x", START, f"v{draw.randint(0, 9)}", hour(), draw.choice([None, hour(), hour()])) for _ in range(40)]
    lines = [(draw.choice([1, 1, 1, 2, 3, 4, 5, None]), hour(), i) for i in range(400)]
    found = with_valid_version(spark.createDataFrame(lines, "customer_id long, order_ts timestamp_ntz, line int"), spark.createDataFrame(versions, HISTORY_SCHEMA)).collect()
    assert len(found) == len(lines)
    by_line = {r["line"]: r["version"] for r in found}
    low = lambda value: (value is not None, value or "")
    for customer, at, line in lines:
        valid = [v for v in versions if v[0] == customer and v[5] <= at and (v[6] is None or v[6] > at)]
        best = max(valid, key=lambda v: (v[5], v[4], low(v[1])), default=None)
        assert (by_line[line] is None) == (best is None)
        assert best is None or by_line[line]["country"] == best[1]


def test_no_plan_forms_all_pairs(spark):
    lines = spark.createDataFrame([(1, START)], "customer_id long, order_ts timestamp_ntz")
    placed = with_valid_version(lines, spark.createDataFrame([], HISTORY_SCHEMA))
    plan = placed._sc._jvm.PythonSQLUtils.explainString(placed._jdf.queryExecution(), "simple")
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_rates_and_revenue(spark):
    day = lambda d: dt.date(2024, 3, d)
    rates = spark.createDataFrame([("EUR", day(1), Decimal("1.1")), ("EUR", day(4), Decimal("1.25")), ("AUD", day(5), Decimal("0.5"))], "currency string, rate_date date, usd_rate decimal(12,6)")
    asked = spark.createDataFrame([("EUR", day(d)) for d in (1, 3, 4, 9)] + [("AUD", day(4)), (None, day(4))], "currency string, day date")
    assert {(r["currency"], r["day"].day): float(r["usd_rate"] or 0) for r in rates_on(asked, rates).collect()} == {("EUR", 1): 1.1, ("EUR", 3): 1.1, ("EUR", 4): 1.25, ("EUR", 9): 1.25, ("AUD", 4): 0}
    lines = spark.createDataFrame([(dt.datetime(2024, 3, 4, 5), "EUR", Decimal("0.02")), (dt.datetime(2024, 3, 4), None, Decimal("1"))], "order_ts timestamp_ntz, currency string, line_amount decimal(14,2)")
    fact = spark.createDataFrame([(day(4), 1, 1, Decimal("1.00")), (day(4), 1, 1, None), (day(7), 1, 1, Decimal("5")), (None, 1, 1, Decimal("5"))], FACT_SCHEMA)
    rows = {(r[0].day, r[1]): tuple(map(lambda v: v and float(v), r[2:])) for r in currency_revenue_reconcile(lines, fact, rates).collect()}
    # 0.02 x 1.25 = 0.025 is rounded away from zero.
    assert rows == {(4, "EUR"): (0.02, 0.03, 1.0, -0.02), (4, None): (1.0, None, 1.0, -0.02), (7, None): (None, None, 5.0, None)}
