"""Randomised checks of the operators against brute-force Python versions."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clickflow.functions.measures import rate_of_counts
from clickflow.operators import cleaning, sessions
from clickflow.plans import load

BASE = dt.datetime(2026, 6, 1)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def brute_sessions(events, gap=1800):
    """Labels by the rule: sort a user's whole seconds; a gap over ``gap`` starts a session."""
    out = {}
    by_user = {}
    for eid, user, t in events:
        by_user.setdefault(user, []).append((int(t.timestamp()) - int(BASE.timestamp()), eid))
    for user, items in by_user.items():
        items.sort()
        n, prev = 0, None
        for sec, eid in items:
            if prev is None or sec - prev > gap:
                n += 1
            out[eid] = f"{user}_{n}"
            prev = sec
    return out


event_lists = st.lists(
    st.tuples(st.sampled_from(["u1", "u2", "U000000"]), st.integers(0, 3 * 86400), st.integers(0, 999_999)),
    min_size=1,
    max_size=60,
)


@SETTINGS
@given(event_lists, st.sampled_from([60, 900, 1800, 1801, 3600, 86400]))
def test_sessionize_matches_rule(spark, evs, slice_seconds):
    rows = [(f"e{i}", u, BASE + dt.timedelta(seconds=s, microseconds=us)) for i, (u, s, us) in enumerate(evs)]
    df = spark.createDataFrame(rows, "event_id string, user_id string, event_timestamp timestamp")
    got = {r.event_id: r.reconstructed_session_id for r in sessions.sessionize(df, slice_seconds=slice_seconds).collect()}
    assert got == brute_sessions(rows)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 10**6), st.integers(1, 10**6)), min_size=1, max_size=40))
def test_rate_rounds_like_decimal_half_up(spark, pairs):
    pairs = [(min(n, d), d) for n, d in pairs]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r.r for r in df.select(rate_of_counts("n", "d").alias("r")).collect()]
    want = [float((Decimal(n) / Decimal(d)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)) for n, d in pairs]
    assert got == want


keyed = st.lists(st.tuples(st.sampled_from(["a", "b", "c", "d", None]), st.integers(0, 9)), max_size=12)


@SETTINGS
@given(keyed, keyed)
def test_upsert_laws(spark, target_rows, batch_rows):
    schema = "event_id string, v int"
    target = spark.createDataFrame(target_rows, schema)
    batch = spark.createDataFrame(batch_rows, schema)
    once = load.upsert(target, batch)
    twice = load.upsert(once, batch)
    batch_keys = {k for k, _ in batch_rows}
    want = sorted([r for r in target_rows if r[0] not in batch_keys] + batch_rows, key=repr)
    assert sorted((tuple(r) for r in once.collect()), key=repr) == want
    assert sorted((tuple(r) for r in twice.collect()), key=repr) == want


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 5), st.integers(0, 3)), min_size=1, max_size=20))
def test_dedup_keeps_one_latest_row_per_key(spark, rows):
    data = [(k, float(p), BASE + dt.timedelta(days=d)) for k, p, d in rows]
    df = spark.createDataFrame(data, "event_id string, price double, landed_at timestamp")
    out = cleaning.dedupe_events(df).collect()
    assert sorted((r.event_id or "") for r in out) == sorted({(k or "") for k, _, _ in data})
    for r in out:
        latest = max(t for k, _, t in data if k == r.event_id)
        assert r.landed_at == latest
        assert (r.event_id, r.price, r.landed_at) in data


raw_rows = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c", None]),
        st.sampled_from(["u1", "u2", None]),
        st.sampled_from(["view", "purchase", "View", None]),
        st.sampled_from([1.0, 2.0, None]),
        st.sampled_from(["2026-06-01T10:00:00", "2026-06-01 10:00:00Z", "bad", None]),
        st.integers(0, 2),
    ),
    max_size=25,
)


@SETTINGS
@given(raw_rows)
def test_clean_plus_rejected_is_raw(spark, rows):
    # Made-up raw rows for the test: copies, null keys and bad values mixed.
    data = [(k, u, t, p, ts, BASE + dt.timedelta(days=d)) for k, u, t, p, ts, d in rows]
    raw = spark.createDataFrame(
        data, "event_id string, user_id string, event_type string, price double, event_timestamp string, landed_at timestamp"
    )
    clean = cleaning.clean_events(raw)
    rejected = cleaning.rejected_rows(raw)
    kept_keys = sorted((r.event_id or "") for r in clean.collect())
    assert len(kept_keys) == len(set(kept_keys))
    both = sorted([(r.event_id or "", r.landed_at) for r in clean.collect()]
                  + [(r.event_id or "", r.landed_at) for r in rejected.collect()])
    assert both == sorted((k or "", t) for k, _, _, _, _, t in data)
