"""Each report over the stored tables equals its reference SQL run by DuckDB."""

import os

import pytest

import oracle
from ordermill.plans import (
    checks,
    checks_sql,
    customers,
    customers_sql,
    facts,
    facts_sql,
    landing,
    landing_sql,
    runs,
    runs_sql,
    sales,
    sales_sql,
)

PAIRS = [
    (landing.cleaned_feed, landing_sql.CLEANED_FEED),
    (landing.files_missing_columns, landing_sql.FILES_MISSING_COLUMNS),
    (landing.feed_allowed_status, landing_sql.FEED_ALLOWED_STATUS),
    (landing.feed_parsed_times, landing_sql.FEED_PARSED_TIMES),
    (landing.feed_positive_amounts, landing_sql.FEED_POSITIVE_AMOUNTS),
    (landing.feed_parsed_time_rows, landing_sql.FEED_PARSED_TIME_ROWS),
    (landing.sampled_rows, landing_sql.SAMPLED_ROWS),
    (landing.sampled_contract_violations, landing_sql.SAMPLED_CONTRACT_VIOLATIONS),
    (landing.cleaned_text_too_long, landing_sql.CLEANED_TEXT_TOO_LONG),
    (landing.file_report, landing_sql.FILE_REPORT),
    (runs.quarantined_rows, landing_sql.HELD_BACK_ROWS),
    (runs.ingest_feed, landing_sql.INGESTED_ROWS),
    (runs.ingest_restart, landing_sql.RESTART_INGESTED_ROWS),
    (runs.recovered_rows, landing_sql.RECOVERED_ROWS),
    (runs.marts_report, runs_sql.MARTS_REPORT),
    (runs.nightly_latest_days, runs_sql.NIGHTLY_LATEST_DAYS),
    (runs.late_landed_lines, runs_sql.LATE_LANDED_LINES),
    (facts.distinct_lines, facts_sql.DISTINCT_LINES),
    (facts.latest_line_versions, facts_sql.LATEST_LINE_VERSIONS),
    (facts.staged_lines, facts_sql.STAGED_LINES),
    (facts.completed_lines, facts_sql.COMPLETED_LINES),
    (facts.enriched_lines, facts_sql.ENRICHED_LINES),
    (facts.daily_sales_of_latest_versions, facts_sql.DAILY_SALES_OF_LATEST_VERSIONS),
    (facts.fact_high_water_mark, facts_sql.FACT_HIGH_WATER_MARK),
    (facts.lines_in_lookback, facts_sql.LINES_IN_LOOKBACK),
    (facts.fact_with_rebuilt_days, facts_sql.FACT_WITH_REBUILT_DAYS),
    (facts.next_incremental_fact, facts_sql.NEXT_INCREMENTAL_FACT),
    (facts.fully_refreshed_fact, facts_sql.FULLY_REFRESHED_FACT),
    (facts.backfilled_fact, facts_sql.BACKFILLED_FACT),
    (facts.revenue_mismatches, facts_sql.REVENUE_MISMATCHES),
    (facts.future_dated_lines, facts_sql.FUTURE_DATED_LINES),
    (facts.latest_fact_days, facts_sql.LATEST_FACT_DAYS),
    (customers.latest_customer_attributes, customers_sql.LATEST_CUSTOMER_ATTRIBUTES),
    (customers.initial_history, customers_sql.INITIAL_HISTORY),
    (customers.merged_history, customers_sql.MERGED_HISTORY),
    (customers.customer_dimension, customers_sql.CUSTOMER_DIMENSION),
    (customers.customer_dimension_ordered, customers_sql.CUSTOMER_DIMENSION),
    (customers.current_customer_versions, customers_sql.CURRENT_CUSTOMER_VERSIONS),
    (customers.history_violations, customers_sql.HISTORY_VIOLATIONS),
    (checks.not_null_tests, checks_sql.NOT_NULL_TESTS),
    (checks.unique_days, checks_sql.UNIQUE_DAYS),
    (checks.fact_exists, checks_sql.FACT_EXISTS),
    (checks.fact_non_empty, checks_sql.FACT_NON_EMPTY),
    (checks.distinct_days, checks_sql.DISTINCT_DAYS),
    (checks.fact_freshness, checks_sql.FACT_FRESHNESS),
    (checks.fact_non_negative, checks_sql.FACT_NON_NEGATIVE),
    (checks.fact_null_counts, checks_sql.FACT_NULL_COUNTS),
    (checks.fact_quality_report, checks_sql.FACT_QUALITY_REPORT),
    (checks.accepted_statuses, checks_sql.ACCEPTED_STATUSES),
    (facts.sales_by_currency, facts_sql.SALES_BY_CURRENCY),
    (runs.lateness_of_landed_lines, runs_sql.LATENESS_OF_LANDED_LINES),
    (runs.replayed_fact, runs_sql.REPLAYED_FACT),
    (runs.replay_drift, runs_sql.REPLAY_DRIFT),
    (runs.nightly_refreshed_fact, runs_sql.NIGHTLY_REFRESHED_FACT),
    (runs.enriched_after_ingest, runs_sql.ENRICHED_AFTER_INGEST),
    (runs.staging_view_after_ingest, runs_sql.STAGED_AFTER_INGEST),
    (runs.attributes_of_new_lines, runs_sql.ATTRIBUTES_OF_NEW_LINES),
    (runs.refreshed_touched_days, runs_sql.REFRESHED_TOUCHED_DAYS),
    (runs.released_marts, runs_sql.RELEASED_MARTS),
    (customers.rebuilt_history, customers_sql.REBUILT_HISTORY),
    (sales.sales_by_buyer_country, sales_sql.SALES_BY_BUYER_COUNTRY),
    (sales.revenue_by_currency, sales_sql.REVENUE_BY_CURRENCY),
    (sales.product_months, sales_sql.PRODUCT_MONTHS),
    (sales.returning_customers, sales_sql.RETURNING_CUSTOMERS),
    (sales.scored_customers, sales_sql.SCORED_CUSTOMERS),
    (sales.product_pairs, sales_sql.PRODUCT_PAIRS),
    (sales.forecast_orders, sales_sql.ORDER_FORECAST),
]


def _folders(root):
    out = [os.path.join(root, "sf0.001")]
    odd = os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    for candidate in (os.path.join(root, "odd"), odd):
        if os.path.isdir(candidate):
            out.append(candidate)
            break
    return out


@pytest.mark.parametrize("fn,sql", PAIRS, ids=[f.__name__ for f, _ in PAIRS])
def test_matches_reference_sql(spark, data_root, fn, sql):
    for folder in _folders(data_root):
        con = oracle.duckdb_over(folder)
        problem = oracle.diff(oracle.spark_rows(fn(spark, folder)), oracle.sql_rows(con, sql))
        assert not problem, f"{folder}: {problem}"
