"""Price history and field mapping on small made-up feeds, with answers worked out by hand."""

import datetime
from decimal import Decimal as D

import pytest

from pricefeed.operators import field_mapping, price_history
from pricefeed.operators.marts import staging_prices
from pricefeed.plans.ingest import prepare_records

SILVER = (
    "batch_id long, seq long, vendor string, product_name string, price_rand decimal(10,2), discounted_price_rand decimal(10,2), "
    "original_price_rand decimal(10,2), observed_at timestamp, schema_drift_fields array<string>, ingested_at timestamp"
)


def day(n):
    return datetime.datetime(2026, 3, n)


@pytest.fixture
def offers(spark):
    """Staging rows from ``(vendor, product, day, price, discounted, original)``."""

    def make(*rows):
        full = [(1, n, v, p, *(None if x is None else D(str(x)) for x in money), day(d), [], day(d)) for n, (v, p, d, *money) in enumerate(rows)]
        return staging_prices(spark.createDataFrame(full, SILVER))

    return make


def test_was_prices_need_an_earlier_day(offers):
    rows = offers(
        ("a", "tea", 2, 50, None, 60),  # nothing earlier: not checkable
        ("a", "tea", 2, 60, None, None),
        ("a", "tea", 3, 50, None, 60),  # 60 was charged the day before: backed
        ("a", "tea", 4, 50, 40, 60.01),  # never charged: unbacked
        ("a", "tea", 5, 50, None, 50),  # not above its price: no claim
        ("a", "Tea", 6, 50, None, 51),  # another product
        ("b", "tea", 9, 10, None, 60),  # another vendor
        ("c", "tea", 1, 10, None, None),
    )
    found = {r.vendor: (r.claims, r.checkable, r.backed, r.unbacked_share) for r in price_history.was_price_audit(rows).collect()}
    assert found == {"a": (4, 2, 1, 0.5), "b": (1, 0, 0, None)}


def test_typical_price_is_the_lower_median(offers):
    rows = offers(*(("a", "even", 1, p, None, None) for p in (1, 2, 3, 4)), *(("b", "odd", 1, p, None, None) for p in (7, 7, 5, 9, 1)))
    assert {r.product_name: r.typical_price_rand for r in price_history.typical_prices(rows).collect()} == {"even": D(2), "odd": D(7)}


def test_misread_prices(spark, offers):
    rows = offers(*(("a", "tea", 1, 24.6, None, None) for _ in range(5)), ("a", "tea", 2, 99, 2451, None), ("b", "tea", 2, 2.46, None, None),
                  ("b", "tea", 3, 2.47, None, None), ("b", "tea", 3, 246, None, None), ("b", "tea", 3, -5, None, None), ("b", "free", 3, 0, None, None), ("b", "free", 3, 9, None, None))
    sources = [(1, n, field, raw) for n in range(12) for field, raw in (("price_rand", "cost"), ("discounted_price_rand", "sale"))]
    sources = spark.createDataFrame(sources, "batch_id long, seq long, canonical_field string, source_field string")
    found = price_history.misread_prices(rows, sources).collect()
    assert {(r.seq, r.source_field, r.typical_price_rand) for r in found} == {(5, "sale", D("24.60")), (6, "cost", D("24.60")), (8, "cost", D("24.60")), (9, "cost", D("24.60"))}


def test_basket_prices_stand_until_the_next(offers):
    rows = offers(
        ("a", "tea", 1, 10, None, None), ("a", "tea", 4, 20, None, None), ("b", "tea", 2, 30, None, None), ("b", "jam", 4, 5, None, None),
        ("a", "jam", 4, 15, None, None), ("c", "rye", 6, 1, None, None), ("c", "oil", 4, 1, None, None),
    )
    found = {(r.vendor, r.price_date.day): (r.products_priced, r.basket_cost_rand, round(r.index_vs_all, 6)) for r in price_history.vendor_basket_index(rows).collect()}
    # Tea and jam are sold by two of three vendors; day 3 and day 5 have no rows at all.
    assert found == {
        ("a", 1): (1, D(10), 1.0), ("a", 2): (1, D(10), 0.5), ("b", 2): (1, D(30), 1.5),
        ("a", 4): (2, D(35), 1.0), ("b", 4): (2, D(35), 1.0), ("a", 6): (2, D(35), 1.0), ("b", 6): (2, D(35), 1.0),
    }


def _parsed(spark, rows):
    feed = [(b, n, v, day(d).date(), day(d), p) for n, (b, v, d, p) in enumerate(rows)]
    return prepare_records(spark.createDataFrame(feed, "batch_id long, seq long, vendor string, dt date, scraped_at timestamp, raw_payload string"))


def test_rename_candidates(spark):
    parsed = _parsed(spark, [
        (1, "a", 1, '{"name": "tea", "Price": 1, "note": null, "sku": "x"}'), (1, "a", 3, '{"name": "tea", "Price": 2.5, "note": null, "sku": "y"}'),
        (3, "a", 5, '{"name": "tea", "price": 2, "cost": 3.5, "code": "y", "remark": null}'), (3, "a", 6, '{"name": "tea", "price": "2", "code": 7}'),
        (4, "a", 2, '{"name": "tea", "Price": 9}'),  # a late batch of an old day
        (4, "a", 4, '{"broken'), (4, "b", 5, '{"price": 1}'),
    ])
    found = {(r.old_field, r.new_field, r.change_date.day, tuple(r.type_labels), r.old_records, r.new_records) for r in field_mapping.rename_candidates(parsed).collect()}
    assert found == {("Price", "cost", 5, ("float",), 3, 1), ("sku", "code", 5, ("str",), 2, 2)}


def test_proposed_maps(spark):
    field_map = [("a", "Cost", "price_rand"), ("b", "cost", "price_rand"), ("c", "cost", "original_price_rand"), ("a", "item", "product_name"), ("b", "was", "price_rand"), ("c", "WAS", "original_price_rand")]
    field_map = spark.createDataFrame(field_map, "vendor string, raw_field string, canonical_field string")
    parsed = _parsed(spark, [(1, "new", 1, '{"cost": "R5", "ITEM": "tea", "was": 1, "other": 1}'), (1, "new", 1, '{"COST": 5, "cost": "much", "ITEM": 7}'), (1, "a", 1, '{"cost": 1}')])
    found = {tuple(r) for r in field_mapping.proposed_field_map(parsed, field_map).collect()}
    assert found == {("new", "cost", "price_rand", 2, 2, 1), ("new", "COST", "price_rand", 2, 1, 1), ("new", "ITEM", "product_name", 1, 2, 1), ("new", "was", "original_price_rand", 1, 1, 1)}
