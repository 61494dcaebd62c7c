"""What buyers do between and after purchases: how long they stay silent, what
they buy second, and which sales were undone by returns."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions import customer_id_text, line_total, names_customer
from basketlens.operators.anchors import latest
from basketlens.operators.cleaning import clean_transactions

OFFERS = 5
#: One-time buyers and offered products are matched in parts: buyers of about so
#: many customers with so many parts of the products.
CUSTOMERS_AT_ONCE = 250_000
PRODUCT_PARTS = 16


def repurchase_curve(clean: DataFrame) -> DataFrame:
    """Share of buyers still silent on each day after a purchase.

    A product-limit estimate: a silence runs from one purchase day of a buyer to
    the next, or stays open until the latest purchase day of all.  Those after
    first purchases have a curve of their own.  Returns ``after_first, day,
    at_risk, returned, still_silent`` for every day up to the longest silence.

    Lines are reduced to purchase days first, and silences to counts by length,
    so all that is sorted after that is bounded by the days covered."""
    visits = clean.select("customer_id", F.col("invoice_ts").cast("date").alias("visit")).distinct()
    buyer = Window.partitionBy("customer_id").orderBy("visit")
    silences = visits.select(
        F.lag("visit").over(buyer).isNull().alias("after_first"), "visit", F.lead("visit").over(buyer).alias("next")
    )
    lengths = (
        silences.withColumn("length", F.datediff(F.coalesce("next", latest(visits, "visit")), "visit"))
        .where(F.col("length") > 0)
        .groupBy("after_first", "length")
        .agg(F.count(F.lit(1)).alias("silences"), F.count("next").alias("ended"))
    )
    upwards = Window.partitionBy("after_first").orderBy("length")
    # As many are at risk on the days since the last shorter silence as on its own.
    since = F.coalesce(F.lag("length").over(upwards), F.lit(0)) + 1
    days = lengths.select(
        "after_first",
        "length",
        "ended",
        F.sum("silences").over(Window.partitionBy("after_first").orderBy(F.desc("length"))).alias("at_risk"),
        since.alias("since"),
    ).select("*", F.explode(F.sequence("since", "length")).alias("day"))
    returned = F.when(F.col("day") == F.col("length"), F.col("ended")).otherwise(0)
    so_far = Window.partitionBy("after_first").orderBy("day")
    return days.select("after_first", "day", "at_risk", returned.alias("returned")).withColumn(
        "still_silent", F.product(1 - F.col("returned") / F.col("at_risk")).over(so_far)
    )


def second_purchase_offers(clean: DataFrame, offers: int = OFFERS) -> DataFrame:
    """The products to offer each one-time buyer for a second purchase.

    A product's score is the mean, over the products a buyer has bought, of the
    share of returning buyers who began with that product and had this one in
    their second purchase.  A purchase is all lines of a buyer at one time;
    codes that don't begin with a digit are services, not products.  Returns
    ``customer_id, rank, stock_code, score``, ties by ``stock_code``."""
    product = F.when(F.substring("stock_code", 1, 1).between("0", "9"), F.col("stock_code"))
    by_time = Window.partitionBy("customer_id").orderBy("invoice_ts")
    # Two purchases tell all; others are left out before buyers are shuffled.
    buyers = (
        clean.groupBy("customer_id", "invoice_ts")
        .agg(F.collect_set(product).alias("products"))
        .withColumn("purchase", F.row_number().over(by_time))
        .where(F.col("purchase") <= 2)
        .groupBy("customer_id")
        .agg(
            F.max(F.when(F.col("purchase") == 1, F.col("products"))).alias("first"),
            F.max(F.when(F.col("purchase") == 2, F.col("products"))).alias("second"),
        )
    )
    returners = buyers.where(F.col("second").isNotNull()).select(F.explode("first").alias("bought"), "second")
    starters = returners.groupBy("bought").agg(F.count(F.lit(1)).alias("starters"))
    shares = (
        returners.select("bought", F.explode("second").alias("stock_code"))
        .groupBy("bought", "stock_code")
        .agg(F.count(F.lit(1)).alias("both"))
        .join(starters, "bought")
        .select("bought", "stock_code", (F.col("both") / F.col("starters")).alias("share"))
    )
    recipients = buyers.where(F.col("second").isNull() & (F.size("first") > 0)).select("customer_id", "first")
    # Every part of the recipients meets every part of the products on offer, so a
    # task holds the shares of one part of the products, and passes on a few offers.
    parts = clean.select(F.ceil((F.approx_count_distinct("customer_id") + 1) / CUSTOMERS_AT_ONCE).cast("int")).scalar()
    part_of = lambda key, parts: F.pmod(F.xxhash64(key), parts).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), parts - 1))
    baskets = recipients.select("*", part_of("customer_id", parts).alias("buyers"), every(F.lit(PRODUCT_PARTS)).alias("products"))
    on_offer = shares.select("*", every(parts).alias("buyers"), part_of("stock_code", F.lit(PRODUCT_PARTS)).alias("products"))
    scores = (
        baskets.groupBy("buyers", "products")
        .cogroup(on_offer.groupBy("buyers", "products"))
        .applyInPandas(lambda b, s: _best_offers(b, s, offers), "customer_id string, stock_code string, score double")
    )
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "stock_code")
    return (
        scores.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= offers)
        .select("customer_id", "rank", "stock_code", "score")
    )


def _best_offers(baskets: pd.DataFrame, shares: pd.DataFrame, offers: int) -> pd.DataFrame:
    """The ``offers`` best products of ``shares`` for each basket, by mean share."""
    shares = shares.sort_values("bought", kind="stable")
    column, codes = pd.factorize(shares["stock_code"], sort=True)
    share = shares["share"].to_numpy()
    product, bought = pd.factorize(shares["bought"])
    start = np.searchsorted(product, np.arange(len(bought)))
    of_product = dict(zip(bought, map(slice, start, [*start[1:], len(shares)])))
    found = []
    for customer, basket in zip(baskets["customer_id"], baskets["first"]):
        known = [of_product[code] for code in sorted(basket) if code in of_product]
        if not known:
            continue
        total = np.bincount(np.concatenate([column[k] for k in known]), np.concatenate([share[k] for k in known]), len(codes))
        # Whole billionths, halves upwards; the last term makes up for binary fractions.
        score = np.floor(total / len(basket) * 1e9 + (0.5 + 1e-6))
        least = np.partition(score, -offers)[-offers] if len(score) > offers else 0
        some = np.flatnonzero((score >= least) & (score > 0))
        some = some[np.argsort(-score[some], kind="stable")][:offers]
        found += [(customer, codes[i], score[i] / 1e9) for i in some]
    return pd.DataFrame(found, columns=["customer_id", "stock_code", "score"])


def net_sales(raw: DataFrame) -> DataFrame:
    """Clean lines with the units that later returns cancelled.

    A returned unit cancels the unit of the same buyer and product that was sold
    latest, at or before the return, and is not cancelled yet; ties go to the
    highest ``source_file`` and ``row_num``.  A return without such a sale
    cancels nothing.  Adds ``returned_quantity`` and ``net_total``.

    So a buyer's units of a product are a stack.  Its height after each line is
    the running sum of quantities, lifted by as much as returns would have taken
    it below zero.  What a sale put on the stack is gone as far as the lowest
    later height reaches down into it."""
    returns = raw.where(names_customer("customer_id") & (F.col("quantity") < 0)).select(
        customer_id_text("customer_id").alias("customer_id"),
        "stock_code",
        "quantity",
        F.col("invoice_date").alias("invoice_ts"),
        F.lit(True).alias("is_return"),
    )
    sales = clean_transactions(raw).drop("total_price")
    lines = sales.withColumn("is_return", F.lit(False)).unionByName(returns, allowMissingColumns=True)
    units = F.col("quantity").cast("decimal(20,0)")
    product = Window.partitionBy("customer_id", "stock_code")
    in_order = product.orderBy("invoice_ts", "is_return", "source_file", "row_num")
    place = product.orderBy("place")
    below = F.least(F.min("total").over(place), F.lit(0))
    later = F.min("height").over(product.orderBy(F.desc("place")).rowsBetween(Window.unboundedPreceding, -1))
    kept = F.greatest(F.lit(0), F.least(units, F.coalesce("later", "height") - F.col("height") + units))
    return (
        lines.withColumn("place", F.row_number().over(in_order))
        .withColumn("total", F.sum(units).over(place))
        .withColumn("height", F.col("total") - below)
        .withColumn("later", later)
        .where(~F.col("is_return"))
        .withColumn("returned_quantity", (units - kept).cast("long"))
        .select(
            *sales.columns,
            "returned_quantity",
            line_total(F.col("quantity") - F.col("returned_quantity"), "price").alias("net_total"),
        )
    )


# DuckDB statements (``clean`` is the clean-lines statement).
REPURCHASE_CURVE_SQL = """
WITH visits AS (SELECT DISTINCT customer_id, CAST(invoice_ts AS DATE) AS visit FROM ({clean}) c),
ends AS (SELECT max(visit) AS last FROM visits),
silences AS (
  SELECT lag(visit) OVER w IS NULL AS after_first, lead(visit) OVER w IS NOT NULL AS ended,
         date_diff('day', visit, coalesce(lead(visit) OVER w, last)) AS length
  FROM visits, ends WINDOW w AS (PARTITION BY customer_id ORDER BY visit)),
days AS (
  SELECT after_first, unnest(generate_series(1, max(length))) AS day FROM silences GROUP BY after_first),
counts AS (
  SELECT d.after_first, day, count(*) AS at_risk, count(*) FILTER (ended AND length = day) AS returned
  FROM days d JOIN silences s ON s.after_first = d.after_first AND s.length >= d.day GROUP BY d.after_first, day)
SELECT after_first, CAST(day AS INTEGER) AS day, at_risk, returned,
       (SELECT product(1 - e.returned / e.at_risk) FROM counts e
        WHERE e.after_first = c.after_first AND e.day <= c.day) AS still_silent
FROM counts c
"""

SECOND_PURCHASE_OFFERS_SQL = """
WITH lines AS (
  SELECT DISTINCT customer_id, stock_code, dense_rank() OVER (PARTITION BY customer_id ORDER BY invoice_ts) AS purchase
  FROM ({clean}) c),
buyers AS (SELECT customer_id, max(purchase) AS purchases FROM lines GROUP BY customer_id),
goods AS (SELECT * FROM lines JOIN buyers USING (customer_id) WHERE regexp_matches(stock_code, '^[0-9]')),
firsts AS (SELECT * FROM goods WHERE purchase = 1 AND purchases > 1),
starters AS (SELECT stock_code AS a, count(*) AS n FROM firsts GROUP BY a),
shares AS (
  SELECT f.stock_code AS a, s.stock_code AS b, count(*) / any_value(n) AS share
  FROM firsts f JOIN goods s ON s.customer_id = f.customer_id AND s.purchase = 2
  JOIN starters ON starters.a = f.stock_code GROUP BY f.stock_code, s.stock_code),
recipients AS (
  SELECT customer_id, stock_code AS a, count(*) OVER (PARTITION BY customer_id) AS n FROM goods WHERE purchases = 1),
scores AS (
  SELECT customer_id, b AS stock_code, round(sum(share) / any_value(n), 9) AS score
  FROM recipients JOIN shares USING (a) GROUP BY customer_id, b),
ranked AS (
  SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, stock_code) AS INTEGER) AS rank,
         stock_code, score
  FROM scores WHERE score > 0)
SELECT * FROM ranked WHERE rank <= 5
"""
