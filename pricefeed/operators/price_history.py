"""Questions that need a price's past: real markdowns, misread prices, and the cost of a fixed basket.

Rows are first reduced to one for each product, vendor and time, or to counts for each
distinct price. The windows run over these, so however many rows one product has, none
of its groups grows with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricefeed.functions.prices import MONEY_TYPE, cents
from pricefeed.operators.marts import latest_per_key

# How far off its product's typical price a misread price is at least.
MISREAD_FACTOR = 10


def was_price_audit(staging: DataFrame) -> DataFrame:
    """Per vendor: claims of a higher original price, and how many of these were ever charged before.

    A claim is a row whose original price is above its effective price. It is checkable
    if the vendor offered the product at an earlier event time, and backed if one of those
    offers cost as much as the claimed price. Offers of the same time do not count.
    """
    offer = ["vendor", "product_name", "observed_at"]
    highest = staging.groupBy(*offer).agg(F.max("effective_price_rand").alias("highest"))
    earlier = Window.partitionBy("vendor", "product_name").orderBy("observed_at").rowsBetween(Window.unboundedPreceding, -1)
    history = highest.select(*offer, F.max("highest").over(earlier).alias("charged"))
    claims = staging.where("original_price_rand > effective_price_rand").groupBy(*offer, "original_price_rand").agg(F.count("*").alias("n"))
    checked = claims.join(history, offer)
    count = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    counts = checked.groupBy("vendor").agg(
        F.sum("n").alias("claims"), count(F.col("charged").isNotNull()).alias("checkable"),
        count(F.col("charged") >= F.col("original_price_rand")).alias("backed"),
    )
    share = (F.col("checkable") - F.col("backed")) / F.nullif("checkable", F.lit(0))
    return counts.withColumn("unbacked_share", share.cast("double"))


def typical_prices(staging: DataFrame) -> DataFrame:
    """``product_name, typical_price_rand``: the exact lower median of all effective prices, from a count for each distinct price."""
    counts = staging.groupBy("product_name", "effective_price_rand").agg(F.count("*").alias("n"))
    prices = Window.partitionBy("product_name")
    upto = prices.orderBy("effective_price_rand").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.select("*", F.sum("n").over(upto).alias("rank"), F.sum("n").over(prices).alias("all"))
    return ranked.where("2 * rank >= all").groupBy("product_name").agg(F.min("effective_price_rand").alias("typical_price_rand"))


def misread_prices(staging: DataFrame, sources: DataFrame) -> DataFrame:
    """Rows whose effective price is at least ten times, or at most a tenth of, what the product usually costs.

    ``sources`` tells for each record and canonical field the payload field that fed it
    (see :func:`pricefeed.operators.harmonize.map_vendor_fields`). Products with a typical
    price of zero or less are left out.
    """
    price, typical = cents(F.col("effective_price_rand")), cents(F.col("typical_price_rand"))
    off = (price >= typical * MISREAD_FACTOR) | (price * MISREAD_FACTOR <= typical)
    rows = staging.join(typical_prices(staging).where("typical_price_rand > 0"), "product_name").where(off)
    used = F.when(F.col("discounted_price_rand").isNotNull(), F.lit("discounted_price_rand")).otherwise(F.lit("price_rand"))
    named = rows.withColumn("canonical_field", used).join(sources.select("batch_id", "seq", "canonical_field", "source_field"), ["batch_id", "seq", "canonical_field"], "left")
    return named.select("batch_id", "seq", "vendor", "product_name", "source_field", "effective_price_rand", "typical_price_rand")


def vendor_basket_index(staging: DataFrame) -> DataFrame:
    """Daily cost of one basket per vendor, and that cost relative to the mean of all vendors for the same products.

    The basket holds the products that at least half of the vendors ever offered. A price
    stands until the vendor's next one, also over days on which it sends nothing. The filled-up
    table has at most one row for each basket product, vendor and day of the input.
    """
    dated = staging.withColumn("price_date", F.to_date("observed_at"))
    offered = dated.select("product_name", "vendor").distinct()
    needed = offered.agg(F.count_distinct("vendor").alias("vendors"))
    basket = offered.groupBy("product_name").agg(F.count("*").alias("sellers")).join(F.broadcast(needed), F.expr("2 * sellers >= vendors")).select("product_name")
    days = dated.select("price_date").distinct()

    prices = latest_per_key(dated.join(basket, "product_name", "left_semi"), ("product_name", "vendor", "price_date"))
    changes = Window.partitionBy("product_name", "vendor").orderBy("price_date")
    last = days.agg(F.max("price_date").alias("last_date"))
    until = F.coalesce(F.date_sub(F.lead("price_date").over(changes), 1), "last_date")
    spans = prices.join(F.broadcast(last)).select("product_name", "vendor", "price_date", until.alias("until"), cents(F.col("effective_price_rand")).cast("bigint").alias("cents"))
    spans = spans.withColumn("price_date", F.explode(F.sequence("price_date", "until")))
    held = spans.join(days, "price_date")
    everyone = Window.partitionBy("product_name", "price_date")
    priced = held.withColumn("mean_cents", F.avg("cents").over(everyone))
    return priced.groupBy("vendor", "price_date").agg(
        F.count("*").alias("products_priced"),
        (F.sum("cents").cast("decimal(20,0)") / 100).cast("decimal(20,2)").alias("basket_cost_rand"),
        (F.sum("cents") / F.nullif(F.sum("mean_cents"), F.lit(0.0))).alias("index_vs_all"),
    )
