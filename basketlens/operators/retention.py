"""Retention lists and churn-timing reports.

Rule lists are filters of the RFM table:

* welcome_back: one purchase and silent for more than 45 days;
* second_purchase_bonus: one or two purchases;
* we_miss_you: silent for more than 60 days.

vip_outreach takes the highest spenders the churn model flags; safe
loyalists are the buyers on no list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions import elapsed_days, shift_days
from basketlens.operators.anchors import CHURN_HORIZON_DAYS, earliest, latest

WELCOME_BACK_DAYS = 45
SILENT_DAYS = 60
VIP_LIST_SIZE = 200
SECOND_PURCHASE_DAYS = 45


def lapsed_one_time_rule() -> Column:
    return (F.col("frequency") == 1) & (F.col("recency") > WELCOME_BACK_DAYS)


def low_frequency_rule() -> Column:
    return F.col("frequency").isin(1, 2)


def silent_rule() -> Column:
    return F.col("recency") > SILENT_DAYS


LIST_RULES = [
    ("welcome_back", lapsed_one_time_rule),
    ("second_purchase_bonus", low_frequency_rule),
    ("we_miss_you", silent_rule),
]


def lapsed_one_time_buyers(rfm_table: DataFrame) -> DataFrame:
    return rfm_table.where(lapsed_one_time_rule())


def low_frequency_buyers(rfm_table: DataFrame) -> DataFrame:
    return rfm_table.where(low_frequency_rule())


def silent_customers(rfm_table: DataFrame) -> DataFrame:
    return rfm_table.where(silent_rule())


def retention_lists(rfm_table: DataFrame) -> DataFrame:
    """One row per (list, buyer): every rule list in one table.

    Each buyer row is expanded into the lists it belongs to with an array of
    at most three names, so the RFM table is read once, without a union.
    """
    names = F.array_compact(
        F.array(*[F.when(rule(), F.lit(name)) for name, rule in LIST_RULES])
    )
    return rfm_table.select(F.explode(names).alias("list_name"), "customer_id", "recency", "frequency", "monetary")


def vip_outreach(report: DataFrame, n: int = VIP_LIST_SIZE) -> DataFrame:
    """The ``n`` highest-spending buyers the model flags (ties by id).

    A top-k: each task keeps its best ``n`` rows and only those are merged,
    so the final ranking window sees at most ``n`` rows.
    """
    top = report.where(F.col("prediction") == 1).orderBy(F.desc("monetary"), "customer_id").limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("monetary"), "customer_id"))
    return top.select("customer_id", "monetary", "churn_probability", rank.cast("int").alias("rank"))


def safe_loyalists(rfm_table: DataFrame, vip: DataFrame) -> DataFrame:
    """Buyers on no rule list and not on the outreach list.

    The outreach list holds at most ``VIP_LIST_SIZE`` rows, so it is broadcast.
    """
    on_rule_list = lapsed_one_time_rule() | low_frequency_rule() | silent_rule()
    return rfm_table.where(~on_rule_list).join(F.broadcast(vip.select("customer_id")), "customer_id", "left_anti")


def second_purchase_churn(
    clean: DataFrame, days: int = CHURN_HORIZON_DAYS, window_days: int = SECOND_PURCHASE_DAYS
) -> DataFrame:
    """Churn rate of buyers who did, or did not, buy again within 45 days.

    Per buyer with history, f is its first history purchase; buyers with
    f > C - 45 days are left out (observed too briefly).  The flag is true
    when a history line falls in (f, f + 45 days].

    Lines are first reduced to each buyer's earliest and latest time of a day,
    which decide the flag as well as all times do.  So what meets for one
    buyer is bounded by the days covered, however many lines it has.
    """
    cutoff = shift_days(latest(clean, "invoice_ts"), -days)
    by_day = (
        clean.select("customer_id", "invoice_ts", (F.col("invoice_ts") < cutoff).alias("is_history"))
        .groupBy("customer_id", "is_history", F.col("invoice_ts").cast("date").alias("day"))
        .agg(F.min("invoice_ts").alias("first"), F.max("invoice_ts").alias("last"))
    )
    history = F.col("is_history")
    buyers = by_day.groupBy("customer_id").agg(
        F.min(F.when(history, F.col("first"))).alias("first_ts"),
        F.collect_list(F.when(history, F.array("first", "last"))).alias("times"),
        F.min(F.when(history, 1).otherwise(0)).cast("int").alias("is_churn"),
    )
    in_window = lambda t: (t > F.col("first_ts")) & (t <= shift_days("first_ts", window_days))
    observed = buyers.where(F.col("first_ts") <= shift_days(cutoff, -window_days))
    return (
        observed.groupBy(F.exists(F.flatten("times"), in_window).alias("second_within_45"))
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("is_churn").cast("long").alias("churned"))
        .withColumn("churn_rate", F.col("churned") / F.col("customers"))
    )


def cohort_retention(clean: DataFrame) -> DataFrame:
    """Per month of first purchase and month since: how many buyers came back.

    Months without purchases are included up to the latest month of all.  A
    buyer's months are few, so its whole history is one small row."""
    month = F.date_trunc("MONTH", "invoice_ts").cast("timestamp_ntz")
    number = F.year("invoice_ts") * 12 + F.month("invoice_ts")
    buyers = clean.groupBy("customer_id").agg(
        F.min(month).alias("cohort"), F.min(number).alias("start"), F.collect_set(number).alias("months")
    )
    active = (
        buyers.select("cohort", "start", F.explode("months").alias("month"))
        .groupBy("cohort", "start", "month")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    cohorts = active.groupBy("cohort", "start").agg(
        F.map_from_entries(F.collect_list(F.struct((F.col("month") - F.col("start")).alias("since"), "active"))).alias("active"),
        F.max("month").alias("last"),
    )
    last = F.max("last").over(Window.partitionBy(F.lit(0)))  # one row per cohort
    spread = cohorts.withColumn("months_since", F.sequence(F.lit(0), last - F.col("start"))).select(
        "cohort", F.explode("months_since").alias("months_since"), F.col("active")[0].alias("cohort_size"), "active"
    )
    here = F.coalesce(F.try_element_at("active", "months_since"), F.lit(0)).cast("long")
    return spread.select("cohort", "months_since", "cohort_size", here.alias("active")).withColumn(
        "retention", F.col("active") / F.col("cohort_size")
    )


def sliding_snapshots(clean: DataFrame, history_months: int = 9, target_months: int = 3) -> DataFrame:
    """Monthly churn snapshots: 9 months of history features, 3-month label.

    Cutoffs c are month-start midnights with c - 9 months at or after the
    start of the first clean line's month and c + 3 months at or before the
    last clean line.

    Lines are summed by buyer and month once.  Frames that slide over a buyer's
    months combine these sums, so no line or invoice is copied.  An invoice
    with lines in several months is in the count of each; where a frame holds
    both its month and the one before, it is taken off again.
    """
    number = F.year("invoice_ts") * 12 + F.month("invoice_ts") - 1
    parts = clean.groupBy("customer_id", "invoice", number.alias("month")).agg(
        F.max("invoice_ts").alias("last_ts"), F.sum("total_price").alias("spend")
    )
    first_month, last_ts = earliest(parts, "month"), latest(parts, "last_ts")
    gap = F.col("month") - F.lag("month").over(Window.partitionBy("customer_id", "invoice").orderBy("month"))
    gaps = range(1, history_months)
    months = (
        parts.withColumn("gap", F.when(F.col("invoice").isNotNull(), gap))
        .groupBy("customer_id", "month")
        .agg(
            F.max("last_ts").alias("last_ts"),
            F.sum("spend").alias("spend"),
            F.count("invoice").alias("invoices"),
            *[F.count_if(F.col("gap") == g).alias(f"again{g}") for g in gaps],
        )
    )
    # A row for each month in which the buyer's history can be looked back on.
    buyer = Window.partitionBy("customer_id").orderBy("month")
    until = F.coalesce(F.lead("month").over(buyer) - F.col("month") - 1, F.lit(history_months))
    later = F.sequence(F.lit(0), F.least(until, F.lit(history_months)))
    values = [c for c in months.columns if c not in ("customer_id", "month")]
    rows = months.withColumn("later", later).withColumn("later", F.explode("later")).select(
        "customer_id",
        (F.col("month") + F.col("later")).alias("month"),
        *[F.when(F.col("later") == 0, F.col(c)).alias(c) for c in values],
    )
    history = lambda f, c, shorter=0: f(c).over(buyer.rangeBetween(shorter - history_months, -1))
    again = [F.coalesce(history(F.sum, f"again{g}", g), F.lit(0)) for g in gaps]
    cutoff = lambda months: F.make_date(F.floor(months / 12).cast("int"), months % 12 + 1, F.lit(1)).cast("timestamp_ntz")
    snapshots = rows.select(
        "customer_id",
        "month",
        cutoff(F.col("month")).alias("cutoff"),
        history(F.max, "last_ts").alias("last_ts"),
        sum((-x for x in again), history(F.sum, "invoices")).alias("frequency"),
        history(F.sum, "spend").alias("spend"),
        F.count("last_ts").over(buyer.rangeBetween(0, target_months - 1)).alias("target"),
    )
    full = (F.col("month") - history_months >= first_month) & (cutoff(F.col("month") + target_months) <= last_ts)
    return snapshots.where(F.col("last_ts").isNotNull() & full).select(
        "cutoff",
        "customer_id",
        elapsed_days("last_ts", "cutoff").alias("recency"),
        F.col("frequency").cast("long").alias("frequency"),
        F.col("spend").cast("double").alias("monetary"),
        F.when(F.col("target") == 0, 1).otherwise(0).cast("int").alias("is_churn"),
    )


# DuckDB statements (``rfm`` is the RFM statement, ``clean`` the clean lines).
LAPSED_ONE_TIME_BUYERS_SQL = "SELECT * FROM ({rfm}) r WHERE frequency = 1 AND recency > 45"
LOW_FREQUENCY_BUYERS_SQL = "SELECT * FROM ({rfm}) r WHERE frequency IN (1, 2)"
SILENT_CUSTOMERS_SQL = "SELECT * FROM ({rfm}) r WHERE recency > 60"
RETENTION_LISTS_SQL = """
WITH r AS ({rfm})
SELECT 'welcome_back' AS list_name, * FROM r WHERE frequency = 1 AND recency > 45
UNION ALL SELECT 'second_purchase_bonus', * FROM r WHERE frequency IN (1, 2)
UNION ALL SELECT 'we_miss_you', * FROM r WHERE recency > 60
"""

SECOND_PURCHASE_CHURN_SQL = """
WITH clean AS ({clean}),
cut AS (SELECT max(invoice_ts) - INTERVAL 90 DAY AS c FROM clean),
hist AS (SELECT clean.* FROM clean, cut WHERE invoice_ts < c),
targ AS (SELECT DISTINCT customer_id FROM clean, cut WHERE invoice_ts >= c),
firsts AS (SELECT customer_id, min(invoice_ts) AS f FROM hist GROUP BY customer_id),
obs AS (SELECT firsts.* FROM firsts, cut WHERE f <= c - INTERVAL 45 DAY),
flag AS (
  SELECT o.customer_id,
         EXISTS (SELECT 1 FROM hist h WHERE h.customer_id = o.customer_id
                 AND h.invoice_ts > o.f AND h.invoice_ts <= o.f + INTERVAL 45 DAY) AS second_within_45,
         CASE WHEN t.customer_id IS NULL THEN 1 ELSE 0 END AS is_churn
  FROM obs o LEFT JOIN targ t ON o.customer_id = t.customer_id)
SELECT second_within_45, CAST(count(*) AS BIGINT) AS customers, CAST(sum(is_churn) AS BIGINT) AS churned,
       sum(is_churn) / count(*) AS churn_rate
FROM flag GROUP BY second_within_45
"""

SLIDING_SNAPSHOTS_SQL = """
WITH clean AS ({clean}),
bounds AS (SELECT date_trunc('month', min(invoice_ts)) AS fm, max(invoice_ts) AS l FROM clean),
cuts AS (
  SELECT CAST(c AS TIMESTAMP) AS c
  FROM bounds, generate_series(CAST(fm AS TIMESTAMP), CAST(l AS TIMESTAMP), INTERVAL 1 MONTH) g(c)
  WHERE c - INTERVAL 9 MONTH >= fm AND c + INTERVAL 3 MONTH <= l),
hist AS (
  SELECT cuts.c, clean.* FROM clean JOIN cuts
    ON clean.invoice_ts >= cuts.c - INTERVAL 9 MONTH AND clean.invoice_ts < cuts.c),
targ AS (
  SELECT DISTINCT cuts.c, clean.customer_id FROM clean JOIN cuts
    ON clean.invoice_ts >= cuts.c AND clean.invoice_ts < cuts.c + INTERVAL 3 MONTH)
SELECT h.c AS cutoff, h.customer_id, date_sub('day', max(h.invoice_ts), h.c) AS recency,
       CAST(count(DISTINCT h.invoice) AS BIGINT) AS frequency, CAST(sum(h.total_price) AS DOUBLE) AS monetary,
       CAST(CASE WHEN max(t.customer_id) IS NULL THEN 1 ELSE 0 END AS INTEGER) AS is_churn
FROM hist h LEFT JOIN targ t ON h.c = t.c AND h.customer_id = t.customer_id
GROUP BY h.c, h.customer_id
"""

COHORT_RETENTION_SQL = """
WITH clean AS ({clean}),
visits AS (SELECT DISTINCT customer_id, date_trunc('month', invoice_ts) AS m FROM clean),
firsts AS (SELECT customer_id, min(m) AS cohort FROM visits GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY cohort),
months AS (SELECT DISTINCT CAST(c AS TIMESTAMP) AS m FROM (SELECT min(m) AS a, max(m) AS b FROM visits) r,
           generate_series(CAST(a AS TIMESTAMP), CAST(b AS TIMESTAMP), INTERVAL 1 MONTH) g(c)),
act AS (SELECT cohort, m, count(*) AS active FROM visits JOIN firsts USING (customer_id) GROUP BY cohort, m)
SELECT CAST(s.cohort AS TIMESTAMP) AS cohort, CAST(date_diff('month', s.cohort, months.m) AS INTEGER) AS months_since,
       CAST(cohort_size AS BIGINT) AS cohort_size, CAST(coalesce(active, 0) AS BIGINT) AS active,
       coalesce(active, 0) / cohort_size AS retention
FROM sizes s JOIN months ON months.m >= s.cohort LEFT JOIN act ON act.cohort = s.cohort AND act.m = months.m
"""
