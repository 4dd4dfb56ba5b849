"""Per-record jobs checked field by field against a plain walk of the records."""

import collections
import json
import unicodedata
from decimal import Decimal

import duckdb
import pytest

import brute
from pricefeed import jobs
from test_records import _field_map, _records

CANONICAL = ("product_name", "price_rand", "discounted_price_rand", "original_price_rand", "loyalty_discount_pct")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def usable(folder):
    out = []
    for r in _records(folder):
        fields = brute.unique_fields(r["raw_payload"])
        if fields is not None:
            out.append((r, fields))
    return out


def test_map_vendor_fields(spark, folder, usable):
    fm = _field_map(folder)
    got = {(r.batch_id, r.seq, r.canonical_field): r for r in jobs.map_vendor_fields(spark, folder).collect()}
    assert len(got) == len(usable) * len(CANONICAL)
    for r, fields in usable:
        for target in CANONICAL:
            g = got[(r["batch_id"], r["seq"], target)]
            c = brute.choose(fields, fm.get(r["vendor"], {}), target)
            if c is None:
                assert (g.source_field, g.value_json, g.type_label) == (None, None, None)
            else:
                assert g.source_field == c[0]
                assert json.loads(g.value_json) == c[1]
                assert g.type_label == brute.type_label(c[1])


def test_normalize_price(spark, folder, usable):
    fm = _field_map(folder)
    want = {}
    for r, fields in usable:
        for _, (k, v) in fields:
            if fm.get(r["vendor"], {}).get(k) in brute.PRICE_TARGETS:
                want[(r["batch_id"], r["seq"], k)] = (brute.type_label(v), brute.normalize_price(v))
    got = {(r.batch_id, r.seq, r.raw_field): (r.type_label, r.price) for r in jobs.normalize_price(spark, folder).collect()}
    assert got == want


def test_price_parsing_rules(spark):
    from pyspark.sql import functions as F

    from pricefeed.functions.json_fields import parse_payload_map, parse_payload_texts, type_label_of
    from pricefeed.functions.prices import normalize_price

    # Price values as vendors send them, made up for the test.
    cases = {
        '"R7.45"': Decimal("7.45"), "310.2": Decimal("310.20"), "null": None, '"Rten"': None,
        '"on request"': None, "[1,2]": None, '"R1,021.00"': Decimal("1021.00"), '"R18,99"': Decimal("1899.00"),
        '" R5 "': Decimal("5.00"), '"-5"': Decimal("-5.00"), "true": Decimal("1.00"), "false": Decimal("0.00"),
        '"r18.99"': None, '"R1 299.00"': None, '""': None, '"1d"': None, "{}": None, '"nan"': None,
        '"inf"': None, '"1_000"': None, '"\\u00a0R7.50\\u00a0"': Decimal("7.50"), "1.005": Decimal("1.01"),
        "-2.345": Decimal("-2.35"), "1e2": Decimal("100.00"), '"1.5e3"': Decimal("1500.00"),
        "123456789.999": Decimal("123456790.00"),
    }
    rows = [(i, '{"p":' + k + "}") for i, k in enumerate(cases)]
    df = spark.createDataFrame(rows, "i int, s string")
    v, text = (F.try_element_at(parse(F.col("s")), F.lit("p")) for parse in (parse_payload_map, parse_payload_texts))
    got = {r.i: r.price for r in df.select("i", normalize_price(v, type_label_of(v, text)).alias("price")).collect()}
    assert got == {i: want for i, want in enumerate(cases.values())}


def test_extras_fold_and_conform(spark, folder, usable):
    fm = _field_map(folder)
    folded = {(r.batch_id, r.seq): json.loads(r.extras) for r in jobs.extras_fold(spark, folder).collect()}
    rejects = {(r.batch_id, r.seq): r.reason for r in jobs.conform_rejects(spark, folder).collect()}
    want_rejects = {}
    for r, _ in usable:
        h = brute.harmonize(r, fm)
        assert folded[(r["batch_id"], r["seq"])] == h["extras"]
        reason = brute.reject_reason(
            r["vendor"], h["product_name"], [h[t] for t in ("price_rand", "discounted_price_rand", "original_price_rand")]
        )
        if reason:
            want_rejects[(r["batch_id"], r["seq"])] = reason
    assert rejects == want_rejects


def test_field_types_and_unmapped_profile(spark, folder, usable):
    fm = _field_map(folder)
    types = collections.defaultdict(list)
    per_vendor = collections.Counter()
    unmapped = collections.defaultdict(lambda: [0, set()])
    for r, fields in usable:
        per_vendor[r["vendor"]] += 1
        vmap = fm.get(r["vendor"], {})
        for _, (k, v) in fields:
            types[(r["vendor"], k, brute.type_label(v))].append(r["batch_id"])
            if k not in vmap:
                unmapped[(r["vendor"], k)][0] += 1
                unmapped[(r["vendor"], k)][1].add(brute.type_label(v))
    got = {(r.vendor, r.field, r.type_label): (r.records, r.first_batch_id, r.last_batch_id)
           for r in jobs.field_types(spark, folder).collect()}
    assert got == {k: (len(b), min(b), max(b)) for k, b in types.items()}
    profile = {(r.vendor, r.field): r for r in jobs.unmapped_field_profile(spark, folder).collect()}
    assert profile.keys() == unmapped.keys()
    for key, (n, labels) in unmapped.items():
        p = profile[key]
        assert p.records == n
        assert p.type_labels == sorted(labels)
        assert abs(p.share - n / per_vendor[key[0]]) < 1e-12
        assert p.near_mapped == any(key[1].lower() == m.lower() for m in fm.get(key[0], {}))


def test_landing_counts_and_unknown_vendors(spark, folder):
    con = duckdb.connect()
    feed = con.execute(f"select batch_id, seq, vendor, dt, raw_payload from '{folder}/feed_records.parquet'").fetchall()
    landed = collections.Counter((b, v, d) for b, s, v, d, p in feed)
    recs = {}
    for b, s, v, d, p in feed:
        recs[(b, s)] = (v, d, p)
    counts = collections.defaultdict(lambda: [0, 0, 0, 0])
    for (b, s), (v, d, p) in recs.items():
        status, _ = brute.parse(p)
        c = counts[(b, v, d)]
        c[0] += 1
        c[1] += status == "blank"
        c[2] += status in ("malformed", "not_object")
        c[3] += status == "ok"
    got = {(r.batch_id, r.vendor, r.dt): (r.landed, r.records, r.blank, r.rejected, r.usable)
           for r in jobs.landing_counts(spark, folder).collect()}
    assert got == {k: (landed[k], *v) for k, v in counts.items()}
    mapped = set(_field_map(folder))
    unknown = {r.vendor: r for r in jobs.unknown_vendor_records(spark, folder).collect()}
    assert set(unknown) == {v for v, _, _ in recs.values()} - mapped


def _fold(name):
    return " ".join(unicodedata.normalize("NFKC", name).casefold().split())


def test_product_name_variants(spark, folder):
    con = duckdb.connect()
    rows = con.execute(
        f"select product_name, vendor from '{folder}/product_price.parquet' "
        "where product_name is not null and price_rand is not null"
    ).fetchall()
    groups = collections.defaultdict(lambda: [set(), 0, set()])
    for name, vendor in rows:
        g = groups[_fold(name)]
        g[0].add(name)
        g[1] += 1
        g[2].add(vendor)
    want = {k: (len(a), n, len(v)) for k, (a, n, v) in groups.items() if len(a) >= 2}
    got = {r.normalized_name: (r.variants, r.observations, r.vendors)
           for r in jobs.product_name_variants(spark, folder).collect()}
    assert got == want


def test_quantiles_and_coverage_within_bounds(spark, folder):
    con = duckdb.connect()
    rows = con.execute(
        f"select vendor, cast(observed_at as date), coalesce(discounted_price_rand, price_rand), product_name "
        f"from '{folder}/product_price.parquet' where product_name is not null and price_rand is not null"
    ).fetchall()
    prices = collections.defaultdict(list)
    names = collections.defaultdict(set)
    for v, d, p, n in rows:
        prices[(v, d)].append(p)
        names[v].add(n)
    for r in jobs.trend_price_quantiles(spark, folder).collect():
        values = sorted(prices[(r.vendor, r.price_date)])
        n = len(values)
        assert r.observation_count == n
        for q, got in ((0.5, r.p50_effective_price_rand), (0.9, r.p90_effective_price_rand)):
            target = -(-int(q * 1000) * n // 1000)
            slack = -(-n // 100)
            ranks = [i + 1 for i, x in enumerate(values) if x == got]
            assert ranks and any(abs(k - target) <= slack for k in ranks)
    for r in jobs.approx_product_coverage(spark, folder).collect():
        exact = len(names[r.vendor])
        if exact <= 1000:
            assert r.approx_products == exact
        else:
            assert abs(r.approx_products - exact) <= 0.05 * exact
