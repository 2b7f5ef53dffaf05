import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from batches import DIRTY, LATE, feed_frame
from ordermill.functions.versions import version_id
from ordermill.operators.cleaning import clean_orders
from ordermill.operators.contract import to_stored_types
from ordermill.operators.history import (
    current_customers,
    customer_attributes,
    dim_customer,
    history_integrity,
    scd2_initial,
    scd2_merge,
)
from ordermill.operators.models import src_orders
from ordermill.schema import HISTORY_SCHEMA
from ordermill.sources.feed import parse_feed

T = dt.datetime


def _attrs(spark, text):
    feed, _ = feed_frame(spark, [(1, text, T(2024, 3, 6))])
    return customer_attributes(src_orders(to_stored_types(clean_orders(parse_feed(feed)))))


def test_two_snapshots_give_seven_versions(spark):
    first = scd2_initial(_attrs(spark, DIRTY))
    merged = scd2_merge(first, _attrs(spark, LATE))
    got = {(r.customer_id, r.country, r.status, r.valid_from, r.valid_to) for r in dim_customer(merged).collect()}
    assert dim_customer(merged).count() == 7
    assert got == {
        (10, "US", "completed", T(2024, 3, 1, 10), T(2024, 3, 7)),
        (10, "CA", "completed", T(2024, 3, 7), None),
        (11, "DE", "completed", T(2024, 3, 4, 8), T(2024, 3, 7)),
        (11, "DE", "completed", T(2024, 3, 7), None),
        (12, "GB", "completed", T(2024, 3, 6), None),
        (13, "IN", "cancelled", T(2024, 3, 5, 9), None),
        (15, "AU", "completed", T(2024, 3, 7), None),
    }
    assert history_integrity(merged).count() == 0


def test_replaying_a_merge_changes_nothing(spark):
    first = scd2_initial(_attrs(spark, DIRTY))
    source = _attrs(spark, LATE)
    once = scd2_merge(first, source)
    twice = scd2_merge(spark.createDataFrame(once.collect(), HISTORY_SCHEMA), source)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_version_id_text(spark):
    df = spark.createDataFrame(
        [(7, T(2026, 4, 27, 5, 26, 59, 123060)), (7, T(2026, 4, 27, 5, 26, 59))], "k bigint, t timestamp_ntz"
    )
    import hashlib

    got = [r.v for r in df.select(version_id("k", "t").alias("v")).collect()]
    assert got == [
        hashlib.md5(b"7|2026-04-27 05:26:59.12306").hexdigest(),
        hashlib.md5(b"7|2026-04-27 05:26:59").hexdigest(),
    ]


def _history(spark, rows):
    full = [(c, "US", "completed", f, f"v{i}", f, t) for i, (c, f, t) in enumerate(rows)]
    return spark.createDataFrame(full, HISTORY_SCHEMA)


def _brute_force_pairs(rows):
    out = {}
    for i in range(len(rows)):
        for j in range(i + 1, len(rows)):
            a, b = rows[i], rows[j]
            if a[0] != b[0]:
                continue
            end_a, end_b = a[2] or T(9999, 1, 1), b[2] or T(9999, 1, 1)
            if a[1] < end_a and b[1] < end_b and a[1] < end_b and b[1] < end_a:
                out[a[0]] = out.get(a[0], 0) + 1
    return out


def test_overlap_counts_match_brute_force(spark):
    def d(n):
        return T(2024, 1, n)

    rows = [
        (1, d(1), d(5)), (1, d(3), None), (1, d(3), None), (1, d(5), d(6)),
        (2, d(1), d(2)), (2, d(2), d(3)), (2, d(3), None),
        (3, d(1), d(1)), (3, d(1), None),
        (4, d(1), d(10)), (4, d(2), d(3)), (4, d(4), d(5)), (4, d(9), None), (4, d(1), d(10)),
    ]
    got = {r.customer_id: (r.open_versions, r.overlapping_pairs) for r in history_integrity(_history(spark, rows)).collect()}
    pairs = _brute_force_pairs(rows)
    opens = {}
    for c, _, t in rows:
        opens[c] = opens.get(c, 0) + (t is None)
    want = {c: (opens[c], pairs.get(c, 0)) for c in opens if opens[c] > 1 or pairs.get(c, 0) > 0}
    assert got == want


def test_current_customers_takes_newest_open_version(spark):
    rows = [(1, T(2024, 1, 1), None), (1, T(2024, 1, 2), None), (2, T(2024, 1, 1), T(2024, 1, 2))]
    got = [(r.customer_id, r.valid_from) for r in current_customers(_history(spark, rows)).collect()]
    assert got == [(1, T(2024, 1, 2))]


version = st.tuples(
    st.sampled_from([1, 2, 3]),
    st.integers(min_value=1, max_value=6),
    st.one_of(st.none(), st.integers(min_value=1, max_value=7)),
)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(version, min_size=1, max_size=12))
def test_overlap_sweep_matches_brute_force_on_random_histories(spark, drawn):
    rows = [(c, T(2024, 1, f), None if t is None else T(2024, 1, t)) for c, f, t in drawn]
    got = {r.customer_id: (r.open_versions, r.overlapping_pairs) for r in history_integrity(_history(spark, rows)).collect()}
    pairs = _brute_force_pairs(rows)
    opens = {}
    for c, _, t in rows:
        opens[c] = opens.get(c, 0) + (t is None)
    assert got == {c: (opens[c], pairs.get(c, 0)) for c in opens if opens[c] > 1 or pairs.get(c, 0) > 0}


stored_version = st.tuples(st.sampled_from([1, 2, 3]), st.integers(1, 5), st.one_of(st.none(), st.integers(6, 8)))
source_row = st.tuples(st.sampled_from([1, 2, 3, 4]), st.integers(1, 9), st.sampled_from(["US", "DE"]))


def _python_merge(history, source):
    out = [h for h in history if h[2] is not None]
    opens = [h for h in history if h[2] is None]
    latest_open = {}
    for c, f, _ in opens:
        latest_open[c] = max(latest_open.get(c, f), f)
    added, close_at = [], {}
    for c, t, _ in source:
        if c not in latest_open or t > latest_open[c]:
            added.append((c, t, None))
            if c in latest_open:
                close_at[c] = t
    out += [(c, f, close_at.get(c)) for c, f, _ in opens]
    return sorted(out + added, key=str)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(stored_version, max_size=8), st.lists(source_row, max_size=4, unique_by=lambda r: r[0]))
def test_merge_matches_python_rules(spark, stored, source):
    history = _history(spark, [(c, T(2024, 1, f), None if t is None else T(2024, 1, t)) for c, f, t in stored])
    src = spark.createDataFrame(
        [(c, cty, "completed", T(2024, 1, t)) for c, t, cty in source], "customer_id bigint, country string, status string, updated_at timestamp_ntz"
    )
    got = sorted(((r.customer_id, r.valid_from.day, None if r.valid_to is None else r.valid_to.day) for r in scd2_merge(history, src).collect()), key=str)
    want = _python_merge([(c, f, t) for c, f, t in stored], source)
    assert got == want
