"""Audits, the mart build and the check suite."""

import collections
import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

import brute
from pricefeed import jobs
from pricefeed.plans import incremental
from pricefeed.sources import tables as tb
from test_records import _field_map, _records, _registry


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def test_vendor_drift_timeline_and_batch_audit(spark, folder):
    recs = _records(folder)
    events = brute.drift(recs, _registry(folder))
    day = {(r["batch_id"], r["seq"]): None for r in recs}
    con = duckdb.connect()
    for b, s, d in con.execute(f"select batch_id, seq, dt from '{folder}/feed_records.parquet'").fetchall():
        day[(b, s)] = d
    timeline = collections.defaultdict(lambda: [0, 0, set()])
    for b, s, v, f, kind, old, new, pos in events:
        t = timeline[(v, day[(b, s)])]
        t[0 if kind == "new_field" else 1] += 1
        t[2].add((b, s))
    got = {(r.vendor, r.dt): (r.new_fields, r.type_changes, r.records_flagged)
           for r in jobs.vendor_drift_timeline(spark, folder).collect()}
    assert got == {k: (a, b, len(c)) for k, (a, b, c) in timeline.items()}

    audit = {r.batch_id: r for r in jobs.batch_audit(spark, folder).collect()}
    per_batch = collections.Counter(e[0] for e in events)
    for b, r in audit.items():
        assert r.drift_events == per_batch.get(b, 0)
        assert r.accepted == r.records - r.blank - r.malformed - r.not_object - r.conform_rejected
    accepted_rows = jobs.harmonize_feeds(spark, folder).count() - jobs.conform_rejects(spark, folder).count()
    assert sum(r.accepted for r in audit.values()) == accepted_rows


def test_price_parse_failures(spark, folder):
    fm = _field_map(folder)
    counts = collections.defaultdict(lambda: [0, 0, 0])
    for r in _records(folder):
        status, fields = brute.parse(r["raw_payload"])
        if status != "ok":
            continue
        for k, v in dict(fields).items():
            if fm.get(r["vendor"], {}).get(k) in brute.PRICE_TARGETS:
                c = counts[(r["vendor"], k)]
                c[0] += 1
                c[1] += v is None
                c[2] += v is not None and brute.normalize_price(v) is None
    got = {(r.vendor, r.raw_field): (r.present, r.explicit_null, r.failed, r.failed_share)
           for r in jobs.price_parse_failures(spark, folder).collect()}
    assert got == {k: (a, b, c, c / a) for k, (a, b, c) in counts.items()}


def test_bronze_union_scan_prunes_to_the_day_range(spark, folder):
    got = jobs.bronze_union_scan(spark, folder, start="2026-05-01", end="2026-05-07")
    con = duckdb.connect()
    want = con.execute(
        f"select count(*) from (select distinct batch_id, seq from '{folder}/feed_records.parquet' "
        "where dt between '2026-05-01' and '2026-05-07' and trim(raw_payload, ' \t\n\r') <> '')"
    ).fetchone()[0]
    assert got.count() == want
    assert got.where(~F.col("dt").between("2026-05-01", "2026-05-07")).count() == 0


def test_touched_groups_and_mark(spark, folder):
    from pricefeed.operators import marts

    staging = marts.staging_prices(tb.product_price(spark, folder))
    cutoff = dt.datetime(2026, 3, 1)
    prior = marts.price_trend(staging.where(F.col("ingested_at") <= F.lit(cutoff)))
    mark = incremental.read_mark(prior)
    assert mark == max(r.ingested_at for r in staging.where(F.col("ingested_at") <= F.lit(cutoff)).collect())
    touched = {(r.vendor, r.price_date) for r in incremental.touched_groups(staging, mark).collect()}
    want = {(r.vendor, r.observed_at.date()) for r in staging.collect() if r.ingested_at > mark}
    assert touched == want
    empty = marts.price_trend(staging.where(F.col("ingested_at") <= F.lit(dt.datetime(2025, 1, 1))))
    assert incremental.read_mark(empty) == dt.datetime(1900, 1, 1)


def test_quarantine_summary(spark, folder):
    days = {}
    con = duckdb.connect()
    for b, s, d in con.execute(f"select batch_id, seq, dt from '{folder}/feed_records.parquet'").fetchall():
        days[(b, s)] = d
    fm = _field_map(folder)
    want = collections.Counter()
    for r in _records(folder):
        status, _ = brute.parse(r["raw_payload"])
        day = days[(r["batch_id"], r["seq"])]
        if status in ("malformed", "not_object"):
            want[(r["vendor"], day, status)] += 1
        elif status == "ok":
            h = brute.harmonize(r, fm)
            reason = brute.reject_reason(
                r["vendor"], h["product_name"],
                [h[t] for t in ("price_rand", "discounted_price_rand", "original_price_rand")],
            )
            if reason:
                want[(r["vendor"], day, reason)] += 1
    got = {(r.vendor, r.dt, r.reason): r.records for r in jobs.quarantine_summary(spark, folder).collect()}
    assert got == dict(want)
