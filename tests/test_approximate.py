"""Approximate jobs stay within their stated error bounds of the exact answers."""

import math
import os

from pyspark.sql import functions as F

from clickflow import jobs
from clickflow.operators import cleaning


def test_daily_users_approx_within_five_percent(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    exact = {r.event_date: r for r in jobs.daily_active_users(spark, base).collect()}
    approx = {r.event_date: r for r in jobs.daily_active_users_approx(spark, base).collect()}
    assert exact.keys() == approx.keys()
    for d, r in approx.items():
        assert abs(r.dau - exact[d].dau) <= 0.05 * exact[d].dau
        assert (r.event_count, r.revenue) == (exact[d].event_count, exact[d].revenue)


def _within_rank(value, prices, tolerance=0.01):
    """True when value is an observed price whose rank is within tolerance*n of ceil(n/2)."""
    prices = sorted(prices)
    n = len(prices)
    target = math.ceil(n / 2)
    ranks = [i + 1 for i, p in enumerate(prices) if p == value]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= tolerance * n


def test_product_medians_rank_error(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    clean = jobs.clean_events(spark, base).filter(F.col("product_id").isNotNull() & F.col("price").isNotNull())
    prices = {}
    for r in clean.select("product_id", "price").collect():
        prices.setdefault(r.product_id, []).append(r.price)
    medians = jobs.product_median_prices(spark, base).collect()
    assert len(medians) == len(prices)
    for r in medians:
        assert r.prices == len(prices[r.product_id])
        assert _within_rank(r.median_price, prices[r.product_id])


def test_approx_fill_uses_an_allowed_value(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    before = cleaning.valid_deduped(jobs.batch.conform(spark.read.parquet(f"{base}/raw_events.parquet")))
    priced = {}
    for r in before.filter("price is not null").select("product_id", "price").collect():
        priced.setdefault(r.product_id, []).append(r.price)
    everything = [p for ps in priced.values() for p in ps]
    filled = jobs.impute_price(spark, base)
    nulls = {r.event_id for r in before.filter("price is null").select("event_id").collect() if r.event_id is not None}
    assert filled.count() == before.count()
    for r in filled.filter(F.col("event_id").isin(list(nulls))).collect():
        group = priced.get(r.product_id) if r.product_id is not None else None
        assert _within_rank(r.price, group if group else everything)
