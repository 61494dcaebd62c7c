"""Retention messages, each triggered once while invoice lines land.

A purchase makes ``welcome_back`` due after 45 days, if it is the buyer's only
one, and ``we_miss_you`` after 60, if it is the latest.  What had landed by the
due time decides; lines that land later withdraw nothing.

The landing time is the stream's clock (its watermark).  Buyers are dealt into
groups; Spark keeps the recent purchases of each group as state and wakes it when
the clock has passed its next due time, so messages need no further line of a
buyer.  A buyer's purchases too old to be due are merged into the latest of them,
which bounds the state by the buyers and the purchases of 60 days.  State, clock and sink are committed with each batch, so a
restarted stream loses no message and sends none twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from basketlens.functions import customer_id_text
from basketlens.operators.cleaning import is_clean
from basketlens.operators.retention import SILENT_DAYS, WELCOME_BACK_DAYS
from basketlens.streaming.clean_stream import landing_stream

DAY = 86_400_000_000  # microseconds
#: Groups of buyers; each is followed in one go, which costs far less than each buyer alone.
BUYER_GROUPS = 1024


def _instant(wall_clock: str) -> Column:
    """A wall-clock time as if it were UTC: watermarks need a time with zone."""
    parts = [F.extract(F.lit(p), F.col(wall_clock)) for p in ("YEAR", "MONTH", "DAY", "HOUR", "MINUTE", "SECOND")]
    return F.make_timestamp(*parts, F.lit("UTC"))


def _wall_clock(micros: Column) -> Column:
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(secs=(micros.cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)"))


def due_messages(
    buyers: np.ndarray, times: np.ndarray, landed: np.ndarray, since: int, now: int
) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """Messages due at or after ``since`` and before ``now``, in microseconds:
    name, places of the purchases and due times.  ``buyers`` are numbers from 0;
    a buyer's ``times`` are distinct."""
    found = []
    _, by_time = np.unique(times, return_inverse=True)
    for name, days in (("welcome_back", WELCOME_BACK_DAYS), ("we_miss_you", SILENT_DAYS)):
        due = times + days * DAY
        asked = np.flatnonzero((due >= since) & (due < now) & (landed <= due))
        # Moments become small numbers, so that one number orders buyer and moment.
        moments, place = np.unique(np.concatenate([landed, due[asked]]), return_inverse=True)
        arrival = buyers * len(moments) + place[: len(times)]
        order = np.argsort(arrival, kind="stable")
        newest = np.maximum.accumulate((buyers * len(times) + by_time)[order])
        known = np.searchsorted(arrival[order], buyers[asked] * len(moments) + place[len(times) :], "right")
        if name == "welcome_back":
            sent = known - np.searchsorted(buyers[order], buyers[asked]) == 1
        else:
            sent = newest[known - 1] == (buyers * len(times) + by_time)[asked]
        found.append((name, asked[sent], due[asked[sent]]))
    return found


def _first_landings(parts: list[pd.DataFrame]) -> pd.DataFrame:
    return pd.concat(parts).groupby(["customer_id", "purchase"], as_index=False, sort=False)["landed_us"].min()


def _follow_buyers(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    clock = max(state.getCurrentWatermarkMs(), 0)
    now = 1000 * clock
    names, times, landed, since = state.get if state.exists else ([], [], [], 0)
    parts = [pd.DataFrame({"customer_id": np.array(names, object), "purchase": np.array(times, np.int64), "landed_us": np.array(landed, np.int64)})]
    if not state.hasTimedOut:
        parts += [_first_landings([rows[["customer_id", "purchase", "landed_us"]]]) for rows in batches]
    known = _first_landings(parts)
    buyers, names = pd.factorize(known["customer_id"])
    times, landed = known["purchase"].to_numpy(), known["landed_us"].to_numpy()
    messages = due_messages(buyers, times, landed, since, now)

    past = (times + SILENT_DAYS * DAY < now) & (landed <= now)
    latest = np.full(len(names), np.iinfo(np.int64).min)
    np.maximum.at(latest, buyers[past], times[past])
    keep = ~past | (times == latest[buyers])
    buyers, times, landed = buyers[keep], times[keep], landed[keep]
    state.update((names[buyers].tolist(), times.tolist(), landed.tolist(), now))
    due = np.concatenate([times + days * DAY for days in (WELCOME_BACK_DAYS, SILENT_DAYS)])
    ahead = due[due >= now]
    if len(ahead):
        state.setTimeoutTimestamp(max(int(ahead.min()) // 1000, clock + 1))
    for name, sent, due in messages:
        yield pd.DataFrame(
            {
                "message": name,
                "customer_id": known["customer_id"].to_numpy()[sent],
                "purchase": known["purchase"].to_numpy()[sent],
                "due": due,
            }
        )


def retention_messages(lines: DataFrame, late_by: str = "1 day") -> DataFrame:
    """The messages of a stream of landing lines.

    Lines may arrive out of landing order by up to ``late_by``; the clock runs
    that much behind, and lines that are later still are dropped.  Every line moves
    the clock, also those that cleaning removes."""
    # Tied to the clock's column, the rule can't be applied before the clock is read.
    clean = F.when(F.col("landed").isNotNull(), is_clean())
    purchases = (
        lines.withColumn("landed", _instant("loaded_at"))
        .withWatermark("landed", late_by)
        .where(clean)
        .select(
            customer_id_text("customer_id").alias("customer_id"),
            F.unix_micros(_instant("invoice_date")).alias("purchase"),
            F.unix_micros("landed").alias("landed_us"),
            "landed",
        )
    )
    sent = purchases.withColumn("buyers", F.pmod(F.xxhash64("customer_id"), F.lit(BUYER_GROUPS))).groupBy("buyers").applyInPandasWithState(
        _follow_buyers,
        "message string, customer_id string, purchase long, due long",
        "names array<string>, times array<long>, landed array<long>, since long",
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    return sent.select(
        "message", "customer_id", _wall_clock(F.col("purchase")).alias("last_purchase"), _wall_clock(F.col("due")).alias("due_at")
    )


def start_retention_messages(
    spark: SparkSession,
    landing_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    late_by: str = "1 day",
) -> StreamingQuery:
    """Appends the messages of all lines landed so far to ``sink_dir``, then stops."""
    return (
        retention_messages(landing_stream(spark, landing_dir, max_files_per_trigger), late_by)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


# DuckDB statement of all messages due by the latest clean line.
RETENTION_MESSAGES_SQL = """
WITH firsts AS (
  SELECT customer_id, invoice_ts AS p, min(loaded_at) AS landed FROM ({clean}) c GROUP BY customer_id, invoice_ts),
due AS (
  SELECT 'welcome_back' AS message, *, p + INTERVAL 45 DAY AS due_at FROM firsts
  UNION ALL SELECT 'we_miss_you', *, p + INTERVAL 60 DAY FROM firsts)
SELECT message, customer_id, p AS last_purchase, due_at FROM due
WHERE landed <= due_at AND due_at <= (SELECT max(p) FROM firsts) AND NOT EXISTS (
  SELECT 1 FROM firsts o
  WHERE o.customer_id = due.customer_id AND o.landed <= due_at
    AND CASE WHEN message = 'welcome_back' THEN o.p <> due.p ELSE o.p > due.p END)
"""
