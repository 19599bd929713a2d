"""Approximate reports with stated error bounds.

* distinct customers per city: an exact two-stage distinct count. A
  HyperLogLog++ sketch precise enough for the 5% bound (about 12 KB per group
  and task) would shuffle more than the distinct (city, customer) pairs do
  when there are thousands of cities, so the pairs are deduplicated map-side
  and counted instead;
* discount quantiles: Greenwald-Khanna summaries (``percentile_approx``)
  with rank error at most n / 10000;
* most-bought products: counts are combined map-side, so each task ships one
  row per product it saw, and products under 1% of purchases are dropped.
  The counts are exact, well inside the allowed error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = (0.5, 0.9, 0.99)


def approx_customers_per_city(summary: DataFrame) -> DataFrame:
    """Distinct customers per city of the documents (NULL city is a group)."""
    pairs = summary.select("customer_city", "customer_id").distinct()
    return pairs.groupBy("customer_city").agg(F.count("customer_id").alias("customers"))


def approx_discount_quantiles(summary: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quantiles of list price minus amount over the orders that have both; NULL if there are none."""
    discount = (F.col("product_price") - F.col("amount")).alias("discount")
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    found = summary.select(discount).agg(F.percentile_approx("discount", qs, accuracy).alias("_v"))
    rows = F.array(*[F.struct(F.lit(q).alias("q"), F.col("_v")[i].cast("decimal(19,2)").alias("discount"))
                     for i, q in enumerate(QUANTILES)])
    return found.select(F.inline(rows))


def approx_top_products(facts: DataFrame, share: float = 0.01) -> DataFrame:
    """Products bought in at least ``share`` of all kept purchases, with their counts."""
    counts = facts.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders")).checkpoint()
    total = counts.agg(F.sum("orders")).first()[0] or 0
    return counts.filter(F.col("orders") >= F.lit(share * total)).select("product_id", "orders")
