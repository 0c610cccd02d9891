"""Customer reports for sales and marketing: RFM scores, products bought together and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.duplicates import BATCH_VERSION_ORDER, latest_by_key
from orderlake.functions.text import normalized_name
from orderlake.operators.enrich import enrich_orders

# Scores run from 1 to this number.
TOP_SCORE = 5
# Ranges that each measure's values are dealt into, so that ranking them is spread over many tasks.
RANK_RANGES = 64
# Products recommended to each customer.
RECOMMENDED = 3
# Distinct baskets that one task advises on. Each gives a row for every product that might be recommended.
BASKETS_PER_TASK = 20_000


def customer_measures(landed: DataFrame) -> DataFrame:
    """Orders, spend in whole cents and latest order date per customer, each order counted once.

    Orders without a customer, date or amount are left out.
    """
    current = enrich_orders(latest_by_key(landed, "order_id", BATCH_VERSION_ORDER))
    usable = current.where(
        F.col("customer_id").isNotNull()
        & F.col("order_date").isNotNull()
        & F.col("total_amount").isNotNull()
        & ~F.isnan("total_amount")
    )
    return usable.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("orders"),
        F.round(F.sum("total_amount"), 2).alias("spend"),
    )


def _lowest_per_score(customers: DataFrame, measures: dict) -> dict[str, list[tuple[int, float]]]:
    """For each measure the lowest value that earns each score.

    A value's score is 1 plus the whole fifths of all customers below it. The
    values are ranked within ranges, and each range starts from the customers
    in the ranges below. At most five rows per measure reach the driver.
    """
    stacked = F.array(*[F.struct(F.lit(m).alias("measure"), c.cast("double").alias("value")) for m, c in measures.items()])
    counted = (
        customers.select(F.explode(stacked).alias("m"))
        .groupBy("m.measure", "m.value")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    edges = [i / RANK_RANGES for i in range(1, RANK_RANGES)]
    splits = counted.groupBy("measure").agg(F.percentile_approx("value", edges).alias("splits"))
    dealt = counted.join(splits, "measure").select(
        "measure", "value", "customers", F.size(F.filter("splits", lambda s: s < F.col("value"))).alias("range")
    )
    lower_ranges = Window.partitionBy("measure").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        dealt.groupBy("measure", "range")
        .agg(F.sum("customers").alias("held"))
        .select(
            "measure",
            "range",
            F.coalesce(F.sum("held").over(lower_ranges), F.lit(0)).alias("below_range"),
            F.sum("held").over(Window.partitionBy("measure")).alias("everyone"),
        )
    )
    lower_values = Window.partitionBy("measure", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    below = F.col("below_range") + F.coalesce(F.sum("customers").over(lower_values), F.lit(0))
    scored = dealt.join(ranges, ["measure", "range"]).withColumn("below", below)
    lowest = (
        scored.withColumn("score", F.expr(f"CAST(1 + {TOP_SCORE} * below DIV everyone AS INT)"))
        .groupBy("measure", "score")
        .agg(F.min("value").alias("lowest"))
    )
    out: dict[str, list[tuple[int, float]]] = {m: [] for m in measures}
    for row in lowest.collect():
        out[row["measure"]].append((row["score"], row["lowest"]))
    return out


def rfm_scores(customers: DataFrame) -> DataFrame:
    """Recency, order count and spend of each customer, scored from 1 (worst) to 5 (best).

    ``customers`` holds :func:`customer_measures`; it is read several times, so
    pass a stored table. Equal values get equal scores.
    """
    last_day = customers.agg(F.max("last_order_date")).scalar()
    measured = customers.withColumn("recency_days", F.datediff(last_day, "last_order_date"))
    measures = {"recency": -F.col("recency_days"), "orders": F.col("orders"), "spend": F.col("spend")}
    lowest = _lowest_per_score(measured, measures)
    scores = []
    for name, value in measures.items():
        reached = [F.when(value >= F.lit(least), F.lit(score)) for score, least in lowest[name]]
        scores.append(F.greatest(F.lit(1), F.lit(1), *reached).alias(f"{name}_score"))
    return measured.select("customer_id", "recency_days", "orders", "spend", *scores)


def _products_of_customers(orders: DataFrame) -> DataFrame:
    """The products that each customer bought, in order. Returns and rows without a customer or product are left out."""
    bought = orders.where(
        (F.col("quantity") > 0) & F.col("customer_id").isNotNull() & F.col("product_name").isNotNull()
    )
    return bought.groupBy("customer_id").agg(F.array_sort(F.collect_set("product_name")).alias("products"))


def customer_baskets(orders: DataFrame) -> DataFrame:
    """Each distinct set of products that customers bought, with how many customers bought just that set."""
    return _products_of_customers(orders).groupBy("products").agg(F.count(F.lit(1)).alias("customers"))


def customer_products(orders: DataFrame) -> DataFrame:
    """(customer_id, products, basket): what each customer bought, and a digest that equal sets of products share.

    Spelling variants of a product name count as one product.
    """
    spelled = orders.where("quantity > 0").dropDuplicates(["customer_id", "product_name"])
    found = _products_of_customers(spelled.withColumn("product_name", normalized_name("product_name")))
    return found.withColumn("basket", F.sha2(F.to_json("products"), 256))


def product_numbers(baskets: DataFrame) -> DataFrame:
    """A number for each product, rising in the order of their names. Store it before use: another run may number otherwise."""
    products = baskets.select(F.explode("products").alias("product")).distinct().orderBy("product")
    return products.select("product", F.monotonically_increasing_id().alias("number"))


def product_links(together: DataFrame, numbers: DataFrame) -> DataFrame:
    """For each product known to be bought, the share of its buyers, in whole thousandths, who bought another one.

    ``together`` holds the pairs that :func:`products_bought_together` finds and
    ``numbers`` the :func:`product_numbers`. A product's link to itself is ``owned``.
    """

    def links(source: str, other: str) -> DataFrame:
        share = F.expr(f"1000 * customers_both DIV customers_{source}")
        numbered = together.join(numbers.withColumnRenamed("product", f"product_{other}"), f"product_{other}")
        return numbered.select(F.col(f"product_{source}").alias("known"), "number", share.alias("share"), F.lit(False).alias("owned"))

    itself = numbers.select(F.col("product").alias("known"), "number", F.lit(0).cast("long").alias("share"), F.lit(True).alias("owned"))
    return links("a", "b").union(links("b", "a")).where("share > 0").union(itself)


def product_recommendations(bought: DataFrame, baskets: DataFrame, links: DataFrame, numbers: DataFrame) -> DataFrame:
    """Up to three products for each customer that buyers of the same products buy, best first.

    A product's score is the sum of its links from the products that a customer
    bought. Customers with the same products get the same advice, so it is
    worked out once for each distinct basket. While ``links`` is small enough to
    be broadcast, each basket stays in one task, so that only baskets are
    shuffled and not their scores. Scores are kept by product number, as names
    can be very long.

    ``bought`` holds :func:`customer_products`, ``baskets`` its distinct baskets
    with their products, ``links`` the :func:`product_links` and ``numbers`` the
    :func:`product_numbers`. Pass stored tables, whose sizes Spark knows.
    """
    tasks = baskets.count() // BASKETS_PER_TASK + 1
    scored = (
        baskets.repartition(tasks, "basket")
        .select("basket", F.explode("products").alias("known"))
        .join(links, "known")
        .groupBy("basket", "number")
        .agg(F.sum("share").alias("score"), F.bool_or("owned").alias("owned"))
        .where("NOT owned")
    )
    best = Window.partitionBy("basket").orderBy(F.desc("score"), "number")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= RECOMMENDED)
    return bought.select("customer_id", "basket").join(ranked, "basket").join(numbers, "number").select(
        "customer_id", "rank", "product", "score"
    )


def products_bought_together(baskets: DataFrame) -> DataFrame:
    """Pairs of products with common customers, and their lift: how much more often than chance.

    Pairs are formed once per distinct basket, not per customer, so a basket
    adds no pair that the result does not hold. ``baskets`` holds
    :func:`customer_baskets`; it is read several times, so pass a stored table.
    """
    firsts = baskets.select("customers", "products", F.posexplode("products").alias("place", "product_a"))
    later = F.slice("products", F.col("place") + 2, F.size("products"))
    pairs = (
        firsts.select("customers", "product_a", F.explode(later).alias("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.sum("customers").alias("customers_both"))
    )
    buyers = baskets.select("customers", F.explode("products").alias("product")).groupBy("product").agg(
        F.sum("customers").alias("buyers")
    )
    everyone = baskets.agg(F.sum("customers")).scalar()
    by_chance = F.col("customers_a").cast("double") * F.col("customers_b")
    return (
        pairs.join(buyers.select(F.col("product").alias("product_a"), F.col("buyers").alias("customers_a")), "product_a")
        .join(buyers.select(F.col("product").alias("product_b"), F.col("buyers").alias("customers_b")), "product_b")
        .select(
            "product_a",
            "product_b",
            "customers_both",
            "customers_a",
            "customers_b",
            (F.col("customers_both").cast("double") * everyone / by_chance).alias("lift"),
        )
    )


CUSTOMER_RFM_SCORES_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY order_id
    ORDER BY source_file DESC NULLS LAST, order_timestamp DESC NULLS LAST, quantity DESC NULLS LAST,
             unit_price DESC NULLS LAST, customer_id DESC NULLS LAST, product_name DESC NULLS LAST) AS version
  FROM order_batch WHERE order_id IS NOT NULL
), usable AS (
  SELECT customer_id, CAST(timezone('UTC', order_timestamp) AS DATE) AS order_date, quantity * unit_price AS amount
  FROM ranked
  WHERE version = 1 AND customer_id IS NOT NULL AND order_timestamp IS NOT NULL
    AND quantity * unit_price IS NOT NULL AND NOT isnan(quantity * unit_price)
), c AS (
  SELECT customer_id,
         CAST((SELECT max(order_date) FROM usable) - max(order_date) AS INTEGER) AS recency_days,
         count(*) AS orders, round(sum(amount), 2) AS spend
  FROM usable GROUP BY customer_id
)
SELECT customer_id, recency_days, orders, spend,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS orders_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS INTEGER) AS spend_score
FROM c
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (
  SELECT DISTINCT customer_id, product_name FROM order_batch
  WHERE quantity > 0 AND customer_id IS NOT NULL AND product_name IS NOT NULL
), n AS (SELECT product_name, count(*) AS buyers FROM b GROUP BY product_name),
p AS (
  SELECT x.product_name AS product_a, y.product_name AS product_b, count(*) AS customers_both
  FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.product_name < y.product_name
  GROUP BY ALL
)
SELECT product_a, product_b, customers_both, m.buyers AS customers_a, n.buyers AS customers_b,
       customers_both * (SELECT count(DISTINCT customer_id) FROM b) / (m.buyers * n.buyers) AS lift
FROM p JOIN n m ON m.product_name = product_a JOIN n ON n.product_name = product_b
"""
