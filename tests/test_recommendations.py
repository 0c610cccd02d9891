"""Product recommendations against plain counting."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from orderlake.functions.text import normalize_name_text
from orderlake.operators import customers
from orderlake.plans import jobs
from orderlake.sources.batch_orders import read_batch_orders


def plain_recommendations(rows) -> set[tuple]:
    bought = defaultdict(set)
    for customer, product, quantity in rows:
        if customer is not None and product is not None and (quantity or 0) > 0:
            bought[customer].add(normalize_name_text(product))
    buyers = Counter(p for products in bought.values() for p in products)
    both = Counter((p, q) for products in bought.values() for p in products for q in products if p != q)
    follows = defaultdict(list)
    for (p, q), n in both.items():
        follows[q].append((p, 1000 * n // buyers[q]))
    found = set()
    for customer, products in bought.items():
        scores = Counter()
        for q in products:
            for p, share in follows[q]:
                if p not in products:
                    scores[p] += share
        best = sorted(((-s, p.encode()) for p, s in scores.items() if s > 0))[: customers.RECOMMENDED]
        found |= {(customer, rank, p.decode(), -s) for rank, (s, p) in enumerate(best, 1)}
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_recommendations_equal_plain_counting(spark, data_root, scale):
    orders = read_batch_orders(spark, f"{data_root}/{scale}/order_batch.parquet")
    expected = plain_recommendations(orders.select("customer_id", "product_name", "quantity").collect())
    rows = [tuple(r) for r in jobs.product_recommendations(spark, f"{data_root}/{scale}").collect()]
    assert len(rows) == len(set(rows)) > 0
    assert set(rows) == expected


def test_products_are_ranked_without_their_names(spark):
    """A very long name would otherwise be copied into the scores of every basket."""
    bought = spark.createDataFrame([("K1", ["a"], "x"), ("K2", ["a", "b"], "y")], "customer_id string, products array<string>, basket string")
    baskets = bought.select("basket", "products", F.lit(1).alias("customers"))
    numbers = customers.product_numbers(baskets)
    links = customers.product_links(customers.products_bought_together(baskets), numbers)
    found = customers.product_recommendations(bought, baskets, links, numbers)
    plan = found._jdf.queryExecution().executedPlan().toString()
    ranking = next(line for line in plan.splitlines() if "Window [row_number" in line)
    assert "number#" in ranking and "product#" not in ranking
