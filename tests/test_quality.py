import datetime as dt
import decimal

import pytest

from ordermill.operators.models import line_amount
from ordermill.operators.quality import (
    QualityCheckFailed,
    check_accepted_values,
    check_distinct_count,
    check_freshness,
    check_non_empty,
    check_non_negative,
    check_null_counts,
    check_unique,
    enforce,
    quality_report,
)
from ordermill.schema import FACT_SCHEMA

D = dt.date
AS_OF = D(2024, 3, 8)
GOOD = [
    (D(2024, 3, 1), 1, 3, decimal.Decimal("25.50")),
    (D(2024, 3, 3), 2, 5, decimal.Decimal("38.00")),
    (D(2024, 3, 5), 1, 8, decimal.Decimal("18.00")),
    (D(2024, 3, 6), 1, 5, decimal.Decimal("5.50")),
]


def _fact(spark, rows):
    return spark.createDataFrame(rows, FACT_SCHEMA)


def _report(spark, rows, as_of=AS_OF, exists=True):
    report = quality_report(_fact(spark, rows) if exists else None, as_of, spark)
    return [(r.check, r.passed, r.failures) for r in report.collect()]


def test_good_fact_passes_all_six(spark):
    got = _report(spark, GOOD)
    assert [c for c, _, _ in got] == ["exists", "non_empty", "distinct_count", "freshness", "non_negative", "null_count"]
    assert all(p for _, p, _ in got)
    enforce(quality_report(_fact(spark, GOOD), AS_OF, spark))


@pytest.mark.parametrize(
    "rows,as_of,exists,failed",
    [
        (GOOD, AS_OF, False, "exists"),
        ([], AS_OF, True, "non_empty"),
        (GOOD + GOOD[:1], AS_OF, True, "distinct_count"),
        (GOOD + [(None, 1, 1, decimal.Decimal("1.00"))], AS_OF, True, "distinct_count"),
        (GOOD, D(2024, 3, 9), True, "freshness"),
        (GOOD + [(D(2024, 3, 7), 1, 1, decimal.Decimal("-0.01"))], AS_OF, True, "non_negative"),
        (GOOD + [(D(2024, 3, 7), 1, None, decimal.Decimal("1.00"))], AS_OF, True, "null_count"),
    ],
)
def test_report_stops_at_first_failure(spark, rows, as_of, exists, failed):
    got = _report(spark, rows, as_of, exists)
    assert got[-1][0] == failed and not got[-1][1]
    assert all(p for _, p, _ in got[:-1])
    with pytest.raises(QualityCheckFailed):
        enforce(quality_report(_fact(spark, rows) if exists else None, as_of, spark))


def test_unique_ignores_null_but_distinct_count_does_not(spark):
    rows = GOOD + [(None, 1, 1, decimal.Decimal("1.00"))]
    assert check_unique(_fact(spark, rows)).first().passed
    assert not check_distinct_count(_fact(spark, rows)).first().passed
    repeated = GOOD + GOOD[:1]
    assert check_unique(_fact(spark, repeated)).first().failures == 1
    assert check_distinct_count(_fact(spark, repeated)).first().failures == 1


def test_single_checks(spark):
    assert check_non_empty(_fact(spark, [])).first().row_count == 0
    fresh = check_freshness(_fact(spark, GOOD), AS_OF).first()
    assert fresh.passed and fresh.max_date == D(2024, 3, 6) and fresh.threshold == D(2024, 3, 6)
    assert not check_freshness(_fact(spark, []), AS_OF).first().passed
    neg = {r.column_name: r.failures for r in check_non_negative(_fact(spark, GOOD + [(D(2024, 3, 7), 0, -1, None)])).collect()}
    assert neg == {"orders": 0, "units_sold": 1, "gross_revenue": 0}
    nulls = {r.column_name: r.failures for r in check_null_counts(_fact(spark, GOOD + [(None, None, 1, None)])).collect()}
    assert nulls == {"sales_date": 1, "orders": 1, "units_sold": 0, "gross_revenue": 1}


def test_accepted_values(spark):
    df = spark.createDataFrame([("completed",), ("Completed",), (None,), ("returned",)], "status string")
    assert check_accepted_values(df).first().failures == 2


def test_line_amount_overflow_fails(spark):
    df = spark.createDataFrame([(1000, decimal.Decimal("9999999999.99"))], "quantity int, unit_price decimal(12,2)")
    with pytest.raises(Exception):
        df.select(line_amount()).collect()
