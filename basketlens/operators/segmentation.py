"""Buyer segmentation in z-scored log-RFM space.

1. ``log_rfm``: ln(1 + x) of recency, frequency, monetary (kept buyers).
2. ``standardize``: z = (x - mean) / population deviation; a constant
   column scores 0.  The statistics are a one-row table kept for scoring
   later buyers.
3. Clustering: k-means from several seeds, for one or many numbers of
   clusters, all advanced by the same passes over the buyers until every buyer
   sits nearest the mean of its own cluster; the lowest-cost start wins.
4. Naming: clusters in ascending order of mean raw monetary are named
   Hibernating, Potential Loyalists, Champions.

Only model-sized data (k centres, k profile rows) ever reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LOG_COLUMNS = ["recency_log", "frequency_log", "monetary_log"]
Z_COLUMNS = ["recency_z", "frequency_z", "monetary_z"]

# Segment names, from the lowest to the highest mean spend.
SEGMENT_NAMES = ["Hibernating", "Potential Loyalists", "Champions"]

# Stand-in centres in z-space (recency, frequency, monetary), numbered 0..2.
FIXED_CENTRES = [(1.0, -1.0, -1.0), (0.0, 0.0, 0.0), (-1.0, 1.0, 1.0)]

DEFAULT_K = 3
DEFAULT_RESTARTS = 10
DEFAULT_SEED = 42


# --------------------------------------------------------------- scaling
def scaler_stats(logs: DataFrame, cols: list[str] = LOG_COLUMNS) -> DataFrame:
    """One row: mean and population standard deviation of each column."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"{c}_mean"), F.stddev_pop(c).alias(f"{c}_std")]
    return logs.agg(*aggs)


def standardize(
    logs: DataFrame,
    stats: DataFrame | None = None,
    cols: list[str] = LOG_COLUMNS,
    out_cols: list[str] = Z_COLUMNS,
) -> DataFrame:
    """Add z-scores of ``cols`` using ``stats`` (fitted on ``logs`` if absent)."""
    st = stats if stats is not None else scaler_stats(logs, cols)
    # All statistics travel in one struct: a single scalar subquery.
    with_stats = logs.withColumn("_stats", st.select(F.struct(*st.columns)).scalar())
    zs = []
    for c, z in zip(cols, out_cols):
        mean, std = F.col(f"_stats.{c}_mean"), F.col(f"_stats.{c}_std")
        zs.append(F.when(std > 0, (F.col(c) - mean) / std).otherwise(F.lit(0.0)).alias(z))
    return with_stats.select(*logs.columns, *zs)


# ------------------------------------------------------ nearest centres
def _sq_dist(centre: tuple[float, ...], cols: list[str]) -> Column:
    terms = [(F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v))) for c, v in zip(cols, centre)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def nearest_centre(
    points: DataFrame, centres: list[tuple[float, ...]], cols: list[str] = Z_COLUMNS
) -> DataFrame:
    """Add ``cluster`` (nearest centre, lowest number on ties) and ``distance``."""
    sq = [_sq_dist(c, cols) for c in centres]
    with_d = points.withColumn("_dmin", F.least(*sq) if len(sq) > 1 else sq[0])
    pick = F.when(sq[0] == F.col("_dmin"), F.lit(0))
    for i in range(1, len(sq)):
        pick = pick.when(sq[i] == F.col("_dmin"), F.lit(i))
    return (
        with_d.withColumn("cluster", pick.cast("int"))
        .withColumn("distance", F.sqrt("_dmin"))
        .drop("_dmin")
    )


def fixed_centre_clusters(z_points: DataFrame) -> DataFrame:
    """Stand-in clustering: nearest of the three fixed centres."""
    return nearest_centre(z_points, FIXED_CENTRES)


# --------------------------------------------------------------- k-means
@dataclass
class KMeansResult:
    """A fitted clustering: centres (each the mean of its members) and cost."""

    k: int
    centres: list[tuple[float, ...]]
    cost: float
    restart_costs: list[float] = field(default_factory=list)
    chosen: int = 0


#: Expected number of points on which starts settle before they go over all points.
START_POINTS = 20_000


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances, a column for each centre."""
    return ((points[:, None, :] - centres[None]) ** 2).sum(2)


def _start(points: np.ndarray, k: int, seed: int, max_steps: int) -> np.ndarray:
    """First centres: ``k`` of the points, drawn one after another with
    probabilities in proportion to the squared distance to the nearest so far,
    then moved to the means of the points nearest them until they settle."""
    draw = np.random.default_rng(seed)
    centres = points[draw.integers(len(points), size=1)]
    while len(centres) < k:
        far = np.cumsum(_distances(points, centres).min(1))
        # With fewer distinct points than centres, one of them is repeated.
        centres = np.vstack([centres, points[min(np.searchsorted(far, draw.random() * far[-1], "right"), len(points) - 1)]])
    for _ in range(max_steps):
        own = _distances(points, centres).argmin(1)
        sizes = np.bincount(own, minlength=k)
        sums = np.stack([np.bincount(own, x, k) for x in points.T], 1)
        means = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
        if np.allclose(means, centres, rtol=1e-9, atol=1e-9):
            break
        centres = means
    return centres


def _starts(z_points: DataFrame, cols: list[str], places: list[tuple[int, int]], seed: int, max_steps: int) -> dict[int, np.ndarray]:
    """First centres for each place (k, start), worked out side by side on about
    ``START_POINTS`` points, chosen by a hash of their key, or all if there are fewer."""
    share = START_POINTS / max(z_points.count(), 1)
    drawn = F.pmod(F.xxhash64("customer_id"), F.lit(1 << 30)) < share * (1 << 30)
    chosen = z_points.where(drawn).select(*cols).toArrow().sort_by([(c, "ascending") for c in cols])
    if not len(chosen):
        return {n: np.zeros((k, len(cols))) for n, (k, _) in enumerate(places)}
    sample = np.stack([chosen[c].to_numpy() for c in cols], 1).astype(float)

    @F.pandas_udf("array<double>")
    def centres(numbers: pd.Series) -> pd.Series:
        found = [_start(sample, places[n][0], seed + places[n][1], max_steps) for n in numbers]
        return pd.Series([c.ravel() for c in found])

    session = z_points.sparkSession
    rows = session.range(0, len(places), 1, min(len(places), session.sparkContext.defaultParallelism))
    return {r.id: np.array(r.centres).reshape(-1, len(cols)) for r in rows.select("id", centres("id").alias("centres")).collect()}


def _step(points: DataFrame, fits: dict[int, np.ndarray]) -> dict[int, tuple[np.ndarray, float]]:
    """The means of the points nearest each centre and their cost, for all
    sets of centres in one pass.  A centre without points stays."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {fit: np.zeros((len(c), c.shape[1] + 2)) for fit, c in fits.items()}
        for batch in batches:
            rows = np.stack([c.to_numpy() for c in batch.columns], 1).astype(float)
            for fit, centres in fits.items():
                distance = _distances(rows, centres)
                own = distance.argmin(1)
                for i, values in enumerate([np.ones(len(rows)), distance.min(1), *rows.T]):
                    total[fit][:, i] += np.bincount(own, values, len(centres))
        numbers = np.repeat(list(total), [len(t) for t in total.values()]).astype(np.int32)
        places = np.concatenate([np.arange(len(t), dtype=np.int32) for t in total.values()])
        columns = [numbers, places, *np.concatenate(list(total.values())).T]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["fit", "cluster", *names])

    names = ["n", "sse", *points.columns]
    parts = points.mapInArrow(sums, "fit int, cluster int, " + ", ".join(f"{c} double" for c in names))
    after = {fit: (centres.copy(), 0.0) for fit, centres in fits.items()}
    for fit, cluster, n, sse, *total in parts.groupBy("fit", "cluster").agg(*[F.sum(c).alias(c) for c in names]).collect():
        means, cost = after[fit]
        if n:
            means[cluster] = np.array(total) / n
        after[fit] = means, cost + sse
    return after


def kmeans_fits(
    z_points: DataFrame,
    ks: Iterable[int],
    restarts: int = DEFAULT_RESTARTS,
    seed: int = DEFAULT_SEED,
    cols: list[str] = Z_COLUMNS,
    max_steps: int = 1000,
) -> dict[int, KMeansResult]:
    """The best of ``restarts`` seeded k-means fits for each k.

    Starts settle on a bounded sample first.  Then all starts of all k advance
    together over all points: each pass is one aggregate that moves every
    centre to the mean of the points nearest it, so the number of passes is
    that of the slowest fit.  A fit is done when each centre is the mean of its
    points.  Only the sample and centres reach the driver.  Raises an error if
    some centres still move after ``max_steps``."""
    ks = sorted(set(ks))
    if not ks or ks[0] < 1:
        raise ValueError("k must be at least 1")
    places = [(k, i) for k in ks for i in range(restarts)]
    open_fits = _starts(z_points, cols, places, seed, max_steps)
    points = z_points.select(*cols).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        done: dict[int, tuple[np.ndarray, float]] = {}
        for _ in range(max_steps):
            after = _step(points, open_fits)
            settled = {n: a for n, a in after.items() if np.allclose(a[0], open_fits[n], rtol=1e-9, atol=1e-9)}
            done |= settled
            open_fits = {n: means for n, (means, _) in after.items() if n not in settled}
            if not open_fits:
                break
        else:
            raise RuntimeError(f"k-means has not settled after {max_steps} steps")
    finally:
        points.unpersist()
    results = {}
    for k in ks:
        own = [done[n] for n, (of, _) in enumerate(places) if of == k]
        costs = [cost for _, cost in own]
        best = costs.index(min(costs))
        results[k] = KMeansResult(k, [tuple(c) for c in own[best][0].tolist()], costs[best], costs, best)
    return results


def kmeans_fit(z_points: DataFrame, k: int = DEFAULT_K, **settings) -> KMeansResult:
    """The best of several seeded k-means fits for one k (see ``kmeans_fits``)."""
    return kmeans_fits(z_points, [k], **settings)[k]


def kmeans_clusters(z_points: DataFrame, result: KMeansResult, cols: list[str] = Z_COLUMNS) -> DataFrame:
    """Assign each buyer to the nearest fitted centre; fail unless all k are used."""
    assigned = nearest_centre(z_points, result.centres, cols)
    used = assigned.select(F.count_distinct("cluster")).scalar()
    return assigned.withColumn(
        "cluster",
        F.when(used == result.k, F.col("cluster")).otherwise(
            F.raise_error(F.lit(f"k-means left a cluster empty (k={result.k})"))
        ).cast("int"),
    )


def restart_costs(result: KMeansResult, spark) -> DataFrame:
    """One row per start: restart number, cost, and whether it was kept."""
    rows = [(i, float(c), i == result.chosen) for i, c in enumerate(result.restart_costs)]
    return spark.createDataFrame(rows, "restart int, cost double, chosen boolean")


# -------------------------------------------------------------- profiles
def cluster_profile(clustered: DataFrame) -> DataFrame:
    """Per non-empty cluster: size and mean raw recency, frequency, monetary."""
    return clustered.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("recency").alias("recency"),
        F.avg("frequency").alias("frequency"),
        F.avg("monetary").alias("monetary"),
    )


def name_segments(profile: DataFrame, names: list[str] = SEGMENT_NAMES) -> DataFrame:
    """Name clusters by ascending mean monetary (ties by cluster number).

    The profile has one row per cluster (a handful of rows), so the ranking
    window over it is small.  Fails unless there are exactly as many
    non-empty clusters as names.
    """
    n = profile.select(F.count(F.lit(1))).scalar()
    rank = F.row_number().over(Window.orderBy("monetary", "cluster"))
    name = F.element_at(F.array(*[F.lit(x) for x in names]), rank)
    checked = F.when(n == len(names), name).otherwise(
        F.raise_error(F.lit(f"segment naming needs exactly {len(names)} non-empty clusters"))
    )
    return profile.select(F.col("cluster").cast("int"), checked.alias("segment"), "monetary")


def assign_segments(clustered: DataFrame, named: DataFrame) -> DataFrame:
    """Attach each buyer's segment name through its cluster.

    ``named`` has one row per cluster, so broadcasting it is bounded by k.
    """
    return clustered.join(F.broadcast(named.select("cluster", "segment")), "cluster", "left")


def segment_counts(segmented: DataFrame) -> DataFrame:
    """Buyers per segment, rank 1 for the largest (ties by name)."""
    counts = segmented.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"))
    rank = F.row_number().over(Window.orderBy(F.desc("customers"), "segment"))
    return counts.select("segment", "customers", rank.cast("int").alias("rank"))


def churn_by_segment(segmented: DataFrame, labels: DataFrame) -> DataFrame:
    """Per segment: labelled buyers, churned buyers and their ratio.

    Both inputs have one row per buyer, so the join is balanced.
    """
    joined = segmented.select("customer_id", "segment").join(
        labels.select("customer_id", "is_churn"), "customer_id", "left"
    )
    return joined.groupBy("segment").agg(
        F.count("is_churn").alias("customers"),
        F.coalesce(F.sum("is_churn"), F.lit(0)).cast("long").alias("churned"),
    ).withColumn("churn_rate", F.try_divide(F.col("churned").cast("double"), F.col("customers")))


def segment_moves(snapshots: DataFrame) -> DataFrame:
    """Buyers by their segment at a snapshot and at the one before.

    ``snapshots`` has ``snapshot``, ``customer_id`` and ``segment``, with no
    gaps once a buyer is in.  ``from_segment`` is null for buyers who are new."""
    before = F.lag("segment").over(Window.partitionBy("customer_id").orderBy("snapshot"))
    moves = snapshots.select("snapshot", before.alias("from_segment"), F.col("segment").alias("to_segment"))
    return moves.groupBy("snapshot", "from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers"))


# DuckDB statements.  ``rfm`` is the RFM statement; ``labels`` the churn labels.
SCORED_BUYERS_CTE = """
WITH kept AS (
  SELECT *, ln(1 + recency) AS recency_log, ln(1 + frequency) AS frequency_log,
         ln(1 + monetary) AS monetary_log
  FROM ({rfm}) r WHERE monetary > 0 AND frequency > 0),
st AS (SELECT avg(recency_log) AS mr, stddev_pop(recency_log) AS sr,
              avg(frequency_log) AS mf, stddev_pop(frequency_log) AS sf,
              avg(monetary_log) AS mm, stddev_pop(monetary_log) AS sm FROM kept),
z AS (
  SELECT kept.*,
         CASE WHEN sr > 0 THEN (recency_log - mr) / sr ELSE 0 END AS recency_z,
         CASE WHEN sf > 0 THEN (frequency_log - mf) / sf ELSE 0 END AS frequency_z,
         CASE WHEN sm > 0 THEN (monetary_log - mm) / sm ELSE 0 END AS monetary_z
  FROM kept, st),
d AS (
  SELECT *,
    (recency_z - 1.0) * (recency_z - 1.0) + (frequency_z - -1.0) * (frequency_z - -1.0)
      + (monetary_z - -1.0) * (monetary_z - -1.0) AS d0,
    (recency_z - 0.0) * (recency_z - 0.0) + (frequency_z - 0.0) * (frequency_z - 0.0)
      + (monetary_z - 0.0) * (monetary_z - 0.0) AS d1,
    (recency_z - -1.0) * (recency_z - -1.0) + (frequency_z - 1.0) * (frequency_z - 1.0)
      + (monetary_z - 1.0) * (monetary_z - 1.0) AS d2
  FROM z),
c AS (
  SELECT *, CAST(CASE WHEN d0 = least(d0, d1, d2) THEN 0 WHEN d1 = least(d0, d1, d2) THEN 1 ELSE 2 END AS INTEGER)
              AS cluster,
         sqrt(least(d0, d1, d2)) AS distance
  FROM d),
prof AS (
  SELECT cluster, CAST(count(*) AS BIGINT) AS customers, avg(recency) AS recency,
         avg(frequency) AS frequency, avg(monetary) AS monetary
  FROM c GROUP BY cluster),
named AS (
  SELECT cluster, monetary,
         CASE row_number() OVER (ORDER BY monetary, cluster)
           WHEN 1 THEN 'Hibernating' WHEN 2 THEN 'Potential Loyalists' ELSE 'Champions' END AS segment
  FROM prof),
seg AS (SELECT c.*, named.segment FROM c JOIN named USING (cluster))
"""

STANDARDIZE_RFM_SQL = SCORED_BUYERS_CTE + "SELECT customer_id, recency_z, frequency_z, monetary_z FROM z"
FIXED_CENTRE_CLUSTERS_SQL = SCORED_BUYERS_CTE + "SELECT customer_id, cluster, distance FROM c"
CLUSTER_PROFILE_SQL = SCORED_BUYERS_CTE + "SELECT * FROM prof"
NAME_SEGMENTS_SQL = SCORED_BUYERS_CTE + "SELECT cluster, segment, monetary FROM named"
ASSIGN_SEGMENTS_SQL = SCORED_BUYERS_CTE + "SELECT customer_id, cluster, segment FROM seg"
SEGMENT_COUNTS_SQL = (
    SCORED_BUYERS_CTE
    + """, cnt AS (SELECT segment, CAST(count(*) AS BIGINT) AS customers FROM seg GROUP BY segment)
SELECT segment, customers, CAST(row_number() OVER (ORDER BY customers DESC, segment) AS INTEGER) AS rank
FROM cnt"""
)
SEGMENT_POINTS_SQL = (
    SCORED_BUYERS_CTE + "SELECT customer_id, recency_log, frequency_log, monetary_log, segment FROM seg"
)
CHURN_BY_SEGMENT_SQL = (
    SCORED_BUYERS_CTE
    + """, labels AS ({labels})
SELECT segment, CAST(count(l.is_churn) AS BIGINT) AS customers,
       CAST(coalesce(sum(l.is_churn), 0) AS BIGINT) AS churned,
       CAST(coalesce(sum(l.is_churn), 0) AS DOUBLE) / nullif(count(l.is_churn), 0) AS churn_rate
FROM seg LEFT JOIN labels l USING (customer_id) GROUP BY segment"""
)
