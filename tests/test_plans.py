"""Physical plans: filters reach the scan, shuffles are few, no Python runs per row."""

import contextlib
import io
import os

import pytest

from ordermill.plans import checks, customers, facts, landing, runs


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_lookback_filter_reaches_parquet_scan(spark, data_root):
    text = plan_text(facts.lines_in_lookback(spark, os.path.join(data_root, "sf0.001")))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert any("GreaterThanOrEqual(order_ts," in line for line in pushed)


def test_cleaning_is_one_shuffle_combined_map_side(spark, data_root):
    text = plan_text(landing.cleaned_feed(spark, os.path.join(data_root, "sf0.001")))
    assert text.count("Exchange hashpartitioning") <= 1 or text.count("Exchange (") == 1
    assert "partial_max" in text


def test_keep_latest_reads_only_needed_columns(spark, data_root):
    text = plan_text(customers.latest_customer_attributes(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<customer_id:bigint,country:string,status:string,updated_at:timestamp_ntz>" in text
    assert "partial_max" in text


@pytest.mark.parametrize(
    "fn",
    [landing.cleaned_feed, landing.file_report, facts.daily_sales_of_latest_versions, facts.fact_with_rebuilt_days,
     customers.history_violations, customers.current_customer_versions, checks.not_null_tests, runs.replayed_fact],
    ids=lambda f: f.__name__,
)
def test_no_python_in_plans(spark, data_root, fn):
    text = plan_text(fn(spark, os.path.join(data_root, "sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in text


def test_results_do_not_depend_on_time_zones(spark, data_root):
    import time

    import oracle
    from ordermill.plans import facts_sql, runs_sql

    folder = os.path.join(data_root, "sf0.001")
    con = oracle.duckdb_over(folder)
    old_env, old_session = os.environ.get("TZ"), spark.conf.get("spark.sql.session.timeZone")
    os.environ["TZ"] = "Asia/Tokyo"
    time.tzset()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        for fn, sql in [(facts.lines_in_lookback, facts_sql.LINES_IN_LOOKBACK), (runs.late_landed_lines, runs_sql.LATE_LANDED_LINES)]:
            assert not oracle.diff(oracle.spark_rows(fn(spark, folder)), oracle.sql_rows(con, sql))
    finally:
        if old_env is None:
            os.environ.pop("TZ", None)
        else:
            os.environ["TZ"] = old_env
        time.tzset()
        spark.conf.set("spark.sql.session.timeZone", old_session)
