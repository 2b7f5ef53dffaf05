import datetime as dt

import pytest
from pyspark.sql import functions as F

from batches import DIRTY, HEADER, feed_frame
from ordermill.operators.cleaning import clean_orders, removal_reasons
from ordermill.operators.contract import file_outcomes, oldest_rows, row_contract
from ordermill.functions.parsing import parse_number, parse_timestamp, parse_whole_number
from ordermill.plans.ingest import rejected_rows
from ordermill.sources.feed import missing_columns, parse_feed

LANDED = dt.datetime(2024, 3, 6, 1, 0)


def test_dirty_batch_keeps_five_rows(spark):
    feed, _ = feed_frame(spark, [(1, DIRTY, LANDED)])
    clean = clean_orders(parse_feed(feed))
    got = sorted((r.line_no, r.order_id, r.order_line_id) for r in clean.collect())
    # Data rows 1, 3, 5, 6 and 8 are lines 2, 4, 6, 7 and 9 of the file.
    assert got == [(2, 1, 1), (4, 1, 2), (6, 2, 1), (7, 3, 1), (9, 4, 1)]


def test_removal_reasons_cover_every_removed_row(spark):
    feed, _ = feed_frame(spark, [(1, DIRTY, LANDED)])
    reasons = {r.line_no: r.reason for r in removal_reasons(parse_feed(feed)).collect()}
    assert reasons == {
        3: "duplicate",
        5: "superseded",
        8: "amount",
        10: "status",
        11: "missing_time",
        12: "amount",
        13: "missing_time",
        14: "amount",
    }


def test_invalid_newer_row_does_not_displace_valid_one(spark):
    feed, _ = feed_frame(spark, [(1, DIRTY, LANDED)])
    row = clean_orders(parse_feed(feed)).where("order_id = 3").collect()
    assert len(row) == 1 and row[0].quantity == 4.0


def test_exact_copies_keep_lowest_line(spark):
    text = "1,1,2024-03-01 09:00:00,10,100,2,10.00,USD,US,completed,2024-03-01 10:00:00\n" * 4
    feed, _ = feed_frame(spark, [(1, text, LANDED)])
    assert [r.line_no for r in clean_orders(parse_feed(feed)).collect()] == [2]


def test_files_are_cleaned_on_their_own(spark):
    feed, _ = feed_frame(spark, [(1, DIRTY, LANDED), (2, DIRTY, LANDED)])
    clean = clean_orders(parse_feed(feed))
    assert clean.where("batch_id = 1").count() == 5 and clean.where("batch_id = 2").count() == 5


def test_cleaning_is_independent_of_partitioning(spark):
    feed, _ = feed_frame(spark, [(1, DIRTY, LANDED), (2, DIRTY, LANDED)])
    a = sorted(clean_orders(parse_feed(feed)).collect())
    b = sorted(clean_orders(parse_feed(feed.repartition(7))).collect())
    assert a == b


def test_cleaning_is_idempotent(spark):
    feed, _ = feed_frame(spark, [(1, DIRTY, LANDED)])
    once = clean_orders(parse_feed(feed))
    twice = clean_orders(once)
    assert sorted(once.collect()) == sorted(twice.collect())


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2026-04-01 10:00:00", dt.datetime(2026, 4, 1, 10)),
        ("2026-04-01T10:00:00", dt.datetime(2026, 4, 1, 10)),
        (" 2026-04-01 10:00:00.123456 ", dt.datetime(2026, 4, 1, 10, 0, 0, 123456)),
        ("2026-04-01 10:00:00.5", dt.datetime(2026, 4, 1, 10, 0, 0, 500000)),
        ("2026-02-30 10:00:00", None),
        ("2026-04-01 24:00:00", None),
        ("2026-04-01 10:00:00.1234567", None),
        ("2026-04-01", None),
        ("01/04/2026 10:00:00", None),
        ("not-a-date", None),
        (None, None),
    ],
)
def test_parse_timestamp(spark, text, expected):
    got = spark.createDataFrame([(text,)], "s string").select(parse_timestamp("s").alias("t")).first().t
    assert got == expected


@pytest.mark.parametrize(
    "text,number,whole",
    [("3", 3.0, 3), (" 2.5 ", 2.5, None), ("NaN", "nan", None), ("12,50", None, None), ("1d", None, None),
     ("inf", None, None), ("-0.01", -0.01, None), ("+7", 7.0, 7), ("", None, None), (None, None, None)],
)
def test_parse_numbers(spark, text, number, whole):
    row = spark.createDataFrame([(text,)], "s string").select(
        parse_number("s").alias("n"), parse_whole_number("s").alias("w")
    ).first()
    if number == "nan":
        assert row.n != row.n
    else:
        assert row.n == number
    assert row.w == whole


def test_missing_columns_named(spark):
    header = HEADER.replace(",currency", "")
    _, batches = feed_frame(spark, [(1, DIRTY, LANDED, header), (2, DIRTY, LANDED)])
    assert [(r.batch_id, r.missing_column) for r in missing_columns(batches).collect()] == [(1, "currency")]


def test_reordered_header_is_fine(spark):
    names = HEADER.split(",")
    names[5], names[6] = names[6], names[5]
    _, batches = feed_frame(spark, [(1, DIRTY, LANDED, ",".join(names))])
    assert missing_columns(batches).count() == 0


def _outcome(spark, text, header=HEADER):
    feed, batches = feed_frame(spark, [(1, text, LANDED, header)])
    return file_outcomes(feed, batches, clean_orders(parse_feed(feed))).first()


def test_outcomes_in_order(spark):
    good = "1,1,2024-03-01 09:00:00,10,100,2,10.00,USD,US,completed,2024-03-01 10:00:00\n"
    assert _outcome(spark, good).outcome == "loaded"
    assert _outcome(spark, good, HEADER.replace(",currency", "")).outcome == "missing_columns"
    assert _outcome(spark, good + good.replace("10.00", "ten")).outcome == "bad_number"
    assert _outcome(spark, good.replace(",10,100,", ",,100,")).outcome == "contract"
    assert _outcome(spark, good.replace(",2,10.00,", ",2.5,10.00,")).outcome == "contract"
    assert _outcome(spark, good.replace(",USD,", ",EURO,")).outcome == "not_storable"
    r = _outcome(spark, good + good.replace("10.00", "ten"))
    assert r.validated_rows is None and r.loaded_rows == 0 and r.source_rows == 2


def test_contract_checks_only_the_sample(spark):
    lines = [f"{i},1,2024-03-01 09:00:00,10,100,2,10.00,USD,US,completed,2024-03-01 10:{i % 60:02d}:{i // 60:02d}" for i in range(1, 202)]
    # The line with the latest version time lies outside the 200-row sample.
    lines[-1] = "999,1,2024-03-01 09:00:00,,100,2,10.00,USD,US,completed,2024-03-02 00:00:00"
    feed, batches = feed_frame(spark, [(1, "\n".join(lines), LANDED)])
    clean = clean_orders(parse_feed(feed))
    assert oldest_rows(clean).count() == 200
    assert row_contract(oldest_rows(clean)).count() == 0
    assert file_outcomes(feed, batches, clean).first().outcome == "loaded"


def test_rejected_file_rows_carry_file_reason(spark):
    feed, batches = feed_frame(spark, [(1, DIRTY, LANDED, HEADER.replace(",currency", "")), (2, DIRTY, LANDED)])
    held = rejected_rows(feed, batches)
    assert {r.reason for r in held.where("batch_id = 1").collect()} == {"file_missing_columns"}
    assert held.where("batch_id = 1").count() == 13
    assert held.where("batch_id = 2").count() == 8
    assert held.groupBy("batch_id", "line_no").count().where(F.col("count") > 1).count() == 0


def test_each_amount_and_time_is_parsed_once(spark):
    feed, _ = feed_frame(spark, [(1, DIRTY, LANDED)])
    plan = clean_orders(parse_feed(feed))._jdf.queryExecution().optimizedPlan().toString()
    assert [plan.count(f" as {kind})") for kind in ("double", "timestamp_ntz")] == [2, 2]


def test_whole_numbers_in_any_accepted_form(spark):
    forms = {"7": 7, "-7": -7, "+7": 7, "007": 7, "-0": 0, " 7 ": 7, "\t7": None, "7.0": None, "7L": None, "": None, "-": None, "9223372036854775808": None}
    rows = spark.createDataFrame([(t,) for t in [*forms, None]], "text string")
    assert {r.text: r.n for r in rows.select("text", parse_whole_number("text").alias("n")).collect()} == {**forms, None: None}
