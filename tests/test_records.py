"""Landed records: triage, unwrapping, drift and harmonization against a plain walk."""

import collections
import json

import duckdb
import pytest

import brute
from pricefeed import jobs


def _records(folder):
    con = duckdb.connect()
    rows = con.execute(
        f"select batch_id, seq, vendor, raw_payload from '{folder}/feed_records.parquet'"
    ).fetchall()
    return brute.dedupe([dict(zip(["batch_id", "seq", "vendor", "raw_payload"], r)) for r in rows])


def _registry(folder):
    con = duckdb.connect()
    rows = con.execute(
        f"select vendor, field, new_type from (select *, row_number() over (partition by vendor, field "
        f"order by batch_id desc, seq desc, id desc) rn from '{folder}/schema_drift_log.parquet') where rn = 1"
    ).fetchall()
    reg = collections.defaultdict(dict)
    for v, f, t in rows:
        reg[v][f] = t
    return reg


def _field_map(folder):
    con = duckdb.connect()
    fm = collections.defaultdict(dict)
    for v, rf, cf in con.execute(
        f"select distinct vendor, raw_field, canonical_field from '{folder}/vendor_field_map.parquet'"
    ).fetchall():
        fm[v][rf] = cf
    return fm


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_payload_rejects(spark, folder):
    expected = {}
    for r in _records(folder):
        status, _ = brute.parse(r["raw_payload"])
        if status in ("malformed", "not_object"):
            expected[(r["batch_id"], r["seq"])] = status
    got = {(r.batch_id, r.seq): r.reason for r in jobs.payload_rejects(spark, folder).collect()}
    assert got == expected


def test_unwrap_payload_keeps_order_value_and_type(spark, folder):
    expected = {}
    for r in _records(folder):
        status, fields = brute.parse(r["raw_payload"])
        if status != "ok":
            continue
        for pos, (k, v) in enumerate(fields):
            expected[(r["batch_id"], r["seq"], k)] = (pos, brute.type_label(v), v)
    got = {}
    for r in jobs.unwrap_payload(spark, folder).collect():
        value = json.loads(r.value_json)
        got[(r.batch_id, r.seq, r.field)] = (r.field_pos, r.type_label, value)
        if (r.batch_id, r.seq, r.field) in expected:
            assert type(value) is type(expected[(r.batch_id, r.seq, r.field)][2])
    assert got == expected


def test_drift_events_from_empty_registry(spark, folder):
    expected = set(brute.drift(_records(folder)))
    got = {tuple(r) for r in jobs.drift_events(spark, folder).collect()}
    assert got == expected


def test_drift_resume_from_logged_registry(spark, folder):
    expected = set(brute.drift(_records(folder), _registry(folder)))
    got = {tuple(r) for r in jobs.drift_resume(spark, folder).collect()}
    assert got == expected


def test_harmonize_feeds(spark, folder):
    recs = _records(folder)
    events = brute.drift(recs, _registry(folder))
    flags = collections.defaultdict(list)
    for e in sorted(events, key=lambda e: e[7]):
        flags[(e[0], e[1])].append(e[3])
    fm = _field_map(folder)
    got = {(r.batch_id, r.seq): r for r in jobs.harmonize_feeds(spark, folder).collect()}

    def money(x):
        return x if x is not None and abs(x) < 10 ** 8 else None

    usable = 0
    for r in recs:
        if brute.parse(r["raw_payload"])[0] != "ok":
            continue
        usable += 1
        h = brute.harmonize(r, fm)
        g = got[(r["batch_id"], r["seq"])]
        assert g.product_name == h["product_name"]
        assert g.price_rand == money(h["price_rand"])
        assert g.discounted_price_rand == money(h["discounted_price_rand"])
        assert g.original_price_rand == money(h["original_price_rand"])
        assert json.loads(g.extras) == h["extras"]
        assert list(g.schema_drift_fields) == flags.get((r["batch_id"], r["seq"]), [])
    assert usable == len(got)


def test_extras_capture_counts_unmapped_keys(spark, folder):
    fm = _field_map(folder)
    got = {(r.batch_id, r.seq): r for r in jobs.extras_capture(spark, folder).collect()}
    for r in _records(folder):
        if brute.parse(r["raw_payload"])[0] != "ok":
            continue
        h = brute.harmonize(r, fm)
        g = got[(r["batch_id"], r["seq"])]
        assert json.loads(g.extras) == h["captured"]
        assert g.unmapped_count == len(h["captured"])
