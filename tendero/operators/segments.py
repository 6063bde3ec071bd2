"""Customer segmentation: spending features, z-scores, K-Means, profiles and personas.

* Features are one hash aggregate by customer; a wholesale account with a
  large share of all lines is absorbed by the map-side partial aggregate, and
  the exact distinct counts are spread over (customer, value) keys first.
* Standardising needs one row of statistics (mean and population standard
  deviation per feature), which is model-sized and applied as literals.
* K-Means starts from k-means++ centres. All restarts, for every k, share
  their passes over one persisted vector table: each pass sums the customers
  nearest to every centre of every fit. The chosen fit is iterated
  to a fixed point, so that every customer is assigned to the nearest mean of
  its own cluster. Only centres and their sums travel to the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tendero.functions import PERSONA_NAMES, persona_strategy, round_half_even, segment_label, sum_or_zero
from tendero.sources.sinks import stored

FEATURES = ("total_spent", "avg_spent", "order_count", "unique_categories")
K = 3
N_INIT = 10
SEED = 42
MAX_ITER = 300
# A fit has settled when no centre moves further.
TOLERANCE = 1e-9
# Customers compared with all centres at a time, which bounds the distances held in memory.
BLOCK_ROWS = 4096
ELBOW_KS = tuple(range(2, 9))
ROWS_PER_PARTITION = 25_000
POSITIVE_LABEL = "Positivo"


class FeatureSelectionError(ValueError):
    """Raised when fewer than two clustering features are chosen."""


def customer_features(order_lines: DataFrame) -> DataFrame:
    """Per non-null customer: total spent, mean line amount, distinct orders and categories."""
    return (
        order_lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            sum_or_zero("total_amount").alias("total_spent"),
            F.avg(F.col("total_amount").cast("double")).alias("avg_spent"),
            F.count_distinct("order_id").alias("order_count"),
            F.count_distinct("category").alias("unique_categories"),
        )
    )


def select_features(cols: tuple[str, ...] | list[str] | None = None) -> list[str]:
    """The chosen clustering features (default: all four); at least two known ones are required."""
    chosen = list(FEATURES if cols is None else cols)
    unknown = [c for c in chosen if c not in FEATURES]
    if unknown:
        raise FeatureSelectionError(f"unknown clustering features: {', '.join(unknown)}")
    if len(set(chosen)) < 2:
        raise FeatureSelectionError("choose at least two clustering features")
    return list(dict.fromkeys(chosen))


def standardize(features: DataFrame, cols: list[str], reference: DataFrame | None = None) -> DataFrame:
    """Customers with all chosen features non-null, plus ``z_<feature>`` columns.

    z = (x - mean) / population sd; a constant feature becomes 0. Means and
    deviations are those of ``reference``, by default of the customers themselves.
    """
    complete = F.expr(" AND ".join(f"{c} IS NOT NULL" for c in cols)) if cols else F.lit(True)
    kept = features.where(complete)
    stats = (kept if reference is None else reference.where(complete)).agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in cols],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in cols],
    ).first()
    zs = []
    for c in cols:
        mean, sd = stats[f"m_{c}"], stats[f"s_{c}"]
        if mean is None or not sd:
            zs.append(F.lit(0.0).alias(f"z_{c}"))
        else:
            zs.append(((F.col(c).cast("double") - F.lit(mean)) / F.lit(sd)).alias(f"z_{c}"))
    return kept.select("*", *zs)


def assign_segments(features: DataFrame, segmentation: Segmentation, reference: DataFrame) -> DataFrame:
    """``(customer_id, cluster)``: the nearest of the segments once found for ``reference``.

    Features are put on the scale of ``reference``. Customers with a null feature are
    left out, and all are if there are no segments.
    """
    scaled = standardize(features, segmentation.features, reference)
    if not segmentation.centres:
        return scaled.select("customer_id", F.lit(None).cast("int").alias("cluster")).limit(0)
    zcols = [f"z_{c}" for c in segmentation.features]
    return _assign(scaled, zcols, segmentation.centres).select("customer_id", "cluster")


def _vectors(scaled: DataFrame, cols: list[str]) -> DataFrame:
    assembler = VectorAssembler(inputCols=[f"z_{c}" for c in cols], outputCol="features")
    return assembler.transform(scaled)


def _sized(vectors: DataFrame, n_rows: int) -> DataFrame:
    """About ``ROWS_PER_PARTITION`` customers per partition, in a fixed layout, for the fits.

    Every pass over the customers is a Spark job over these partitions; many tiny
    partitions make a pass cost more in scheduling than in work, while large
    inputs still spread over the whole cluster. Rows are hashed
    to partitions by customer and sorted inside them: k-means++ draws by
    position, and rows coming out of a shuffle have no fixed order, so this
    is what makes a fit with a given seed repeatable.
    """
    parts = max(1, math.ceil(n_rows / ROWS_PER_PARTITION))
    return vectors.repartition(parts, "customer_id").sortWithinPartitions("customer_id")


@dataclass
class Fit:
    """One K-Means restart: its centres, the customers of each, and the sum of squared distances."""

    centres: np.ndarray
    sizes: np.ndarray
    cost: float

    def clusterCenters(self) -> list[np.ndarray]:
        """The centres, as MLlib's models give them."""
        return list(self.centres)


def _starts(points: DataFrame, width: int, jobs: list[tuple[int, int]]) -> list[np.ndarray]:
    """The first centres of each fit ``(k, seed)``, chosen as k-means++ does.

    Each next centre is a point drawn with a chance in proportion to its squared
    distance from the centres so far. One pass draws it for all fits. A fit gets fewer
    centres if there are fewer different points.
    """
    starts = [np.empty((0, width)) for _ in jobs]
    for step in range(max((k for k, _ in jobs), default=0)):
        growing = [n for n, (k, _) in enumerate(jobs) if step < k and len(starts[n]) == step]
        for n, point in _drawn(points, width, {n: (starts[n], [step, *jobs[n]]) for n in growing}):
            starts[n] = np.vstack([starts[n], point])
    return starts


def _drawn(points: DataFrame, width: int, fits: dict[int, tuple[np.ndarray, list[int]]]) -> list[tuple[int, list[float]]]:
    """One drawn point for each fit that has points away from its centres."""
    block = BLOCK_ROWS

    def draw(batches):
        part = TaskContext.get().partitionId()
        chance = {n: np.random.default_rng([part, *(x % 2**32 for x in seeds)]) for n, (_, seeds) in fits.items()}
        # Every point waits for a random time, shorter the further away it is; the first one is drawn.
        first = {}
        for batch in batches:
            rows = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            for some in np.split(rows, range(block, len(rows), block)):
                for n, (centres, _) in fits.items():
                    away = np.ones(len(some)) if not len(centres) else np.full(len(some), np.inf)
                    for centre in centres:
                        np.minimum(away, ((some - centre) ** 2).sum(axis=1), out=away)
                    waits = np.full(len(some), np.inf)
                    np.divide(chance[n].exponential(size=len(some)), away, out=waits, where=away > 0)
                    if len(some) and waits.min() < first.get(n, (np.inf,))[0]:
                        first[n] = float(waits.min()), some[waits.argmin()].tolist()
        found = [{"fit": n, "wait": wait, "point": point} for n, (wait, point) in first.items()]
        if found:
            yield pa.RecordBatch.from_pylist(found, pa.schema({"fit": pa.int32(), "wait": pa.float64(), "point": pa.list_(pa.float64())}))

    parts = points.mapInArrow(draw, "fit int, wait double, point array<double>")
    return [tuple(row) for row in parts.groupBy("fit").agg(F.min_by("point", "wait")).collect()]


def restarts(vectors: DataFrame, jobs: list[tuple[int, int]]) -> list[Fit]:
    """One K-Means fit for each ``(k, seed)``.

    Every pass over the customers moves the centres of all fits that have not settled,
    so the number of passes is that of the slowest fit, not the sum over all.
    """
    points = vectors.select(vector_to_array("features").alias("point"))
    width = len(vectors.first()["features"])
    fits = [Fit(centres, np.zeros(len(centres)), 0.0) for centres in _starts(points, width, jobs)]
    moving = fits
    for _ in range(MAX_ITER):
        if not moving:
            break
        moving = [fit for fit, sums in zip(moving, _nearest_sums(points, moving), strict=True) if _move(fit, sums)]
    return fits


def _move(fit: Fit, sums: np.ndarray) -> bool:
    """Put the centres of a fit on the means of their customers; whether any moved.

    A centre without customers stays where it is.
    """
    fit.sizes = sums[:, -2]
    means = np.where(fit.sizes[:, None] > 0, sums[:, :-2] / np.maximum(fit.sizes, 1)[:, None], fit.centres)
    moved = ((means - fit.centres) ** 2).sum(axis=1)
    # Seen from their mean, the customers' squares are less by the way it moved.
    fit.cost = max(0.0, float(sums[:, -1].sum() - (fit.sizes * moved).sum()))
    fit.centres = means
    return bool(moved.max() > TOLERANCE**2)


def _nearest_sums(points: DataFrame, fits: list[Fit]) -> list[np.ndarray]:
    """Sums over the points nearest to each centre, for all fits in one pass.

    One array per fit and one row per centre: the sum of each feature and the number of
    points. A last column adds up to the squared distances of the whole fit. Of equally
    near centres the first counts.
    """
    centres = np.vstack([fit.centres for fit in fits])
    ends = np.cumsum([len(fit.centres) for fit in fits])
    width, block = centres.shape[1], BLOCK_ROWS
    names = [f"s{n}" for n in range(width + 2)]

    def add_up(batches):
        half = (centres**2).sum(axis=1)[:, None] / 2
        sums = np.zeros((len(centres), width + 2))
        for batch in batches:
            rows = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            for at in range(0, len(rows), block):
                some = rows[at : at + block]
                # Half the squared distance to every centre, less a part that all centres share.
                far = half - centres @ some.T
                nearest = np.empty(far.shape)
                for first, end in zip([0, *ends], ends):
                    least = far[first:end].min(axis=0)
                    own = far[first:end] == least
                    if np.count_nonzero(own) > len(some):
                        own = far[first:end].argmin(axis=0) == np.arange(end - first)[:, None]
                    nearest[first:end] = own
                    sums[first, -1] += (some**2).sum() + 2 * least.sum()
                sums[:, :-1] += nearest @ np.column_stack([some, np.ones(len(some))])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(centres), dtype=np.int32)), *map(pa.array, sums.T.copy())], names=["centre", *names]
        )

    parts = points.mapInArrow(add_up, "centre int, " + ", ".join(f"{name} double" for name in names))
    found = np.zeros((len(centres), width + 2))
    for row in parts.groupBy("centre").agg(*[F.sum(name) for name in names]).collect():
        found[row[0]] = row[1:]
    return np.split(found, ends[:-1])


def best_fit(vectors: DataFrame, k: int, n_init: int = N_INIT, seed: int = SEED) -> tuple[Fit, float]:
    """Best (lowest within-cluster sum of squares) of ``n_init`` fits with seeds seed, seed+1, ...

    Fits that come back with fewer than k non-empty clusters lose to any fit
    with k of them.
    """
    fits = restarts(vectors, [(k, seed + i) for i in range(n_init)])
    best = min(fits, key=lambda fit: (np.count_nonzero(fit.sizes) < k, fit.cost))
    return best, best.cost


def _assign(scaled: DataFrame, zcols: list[str], centres: list[list[float]]) -> DataFrame:
    """Cluster number of the nearest centre (lowest index on ties) as column ``cluster``."""
    dists = [
        sum(((F.col(z) - F.lit(float(c[i]))) ** 2 for i, z in enumerate(zcols)), F.lit(0.0)) for c in centres
    ]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    cluster = F.coalesce(*[F.when(d == best, F.lit(j)) for j, d in enumerate(dists)])
    return scaled.withColumn("cluster", cluster.cast("int"))


def lloyd_fixed_point(scaled: DataFrame, zcols: list[str], centres: list[list[float]], max_rounds: int = 1000):
    """Iterate assignment and means from ``centres`` until the means stop moving (to 1e-12).

    Returns the final centres (means of the final assignment, empty clusters
    dropped and renumbered) so that every point is nearest to its own mean.
    """
    current = [list(c) for c in centres]
    for _ in range(max_rounds):
        assigned = _assign(scaled, zcols, current)
        rows = (
            assigned.groupBy("cluster")
            .agg(*[F.avg(z).alias(z) for z in zcols])
            .orderBy("cluster")
            .collect()
        )
        means = [[r[z] for z in zcols] for r in rows]
        settled = len(means) == len(current) and all(
            abs(a - b) <= 1e-12 * max(1.0, abs(a)) for m, c in zip(means, current) for a, b in zip(m, c)
        )
        current = means
        if settled:
            return current
    raise RuntimeError(f"cluster means still move after {max_rounds} rounds")


@dataclass
class Segmentation:
    """Result of segmenting customers: one row per customer with its cluster."""

    customers: DataFrame
    features: list[str]
    centres: list[list[float]]
    inertia: float


def segment_customers(
    features: DataFrame,
    cols: list[str] | tuple[str, ...] | None = None,
    k: int = K,
    n_init: int = N_INIT,
    seed: int = SEED,
) -> Segmentation:
    """K-Means on the standardized features; appends ``cluster`` and ``cluster_label``.

    Customers with a null chosen feature keep null cluster and label. The
    cluster numbers are arbitrary but repeatable for the same input.
    """
    chosen = select_features(cols)
    zcols = [f"z_{c}" for c in chosen]
    scaled = stored(standardize(features, chosen), "scaled")
    n = scaled.count()
    if n == 0:
        empty = features.select(
            "*", F.lit(None).cast("int").alias("cluster"), F.lit(None).cast("string").alias("cluster_label")
        )
        return Segmentation(empty, chosen, [], 0.0)
    if min(k, n) == 1:
        starts = [[0.0] * len(zcols)]
    else:
        vectors = _sized(_vectors(scaled, chosen), n).persist(StorageLevel.MEMORY_AND_DISK)
        model, _ = best_fit(vectors, min(k, n), n_init, seed)
        starts = [list(map(float, c)) for c in model.clusterCenters()]
        vectors.unpersist()
    centres = lloyd_fixed_point(scaled, zcols, starts)
    assigned = _assign(scaled, zcols, centres)
    inertia_row = assigned.select(
        sum(
            (
                (F.col(z) - F.element_at(F.array(*[F.lit(float(c[i])) for c in centres]), F.col("cluster") + 1)) ** 2
                for i, z in enumerate(zcols)
            ),
            F.lit(0.0),
        ).alias("d")
    ).agg(F.sum("d")).first()
    clustered = assigned.select("customer_id", "cluster")
    out = features.join(clustered, "customer_id", "left").select(
        "customer_id",
        *FEATURES,
        F.col("cluster").cast("int").alias("cluster"),
        F.when(F.col("cluster").isNotNull(), segment_label("cluster")).alias("cluster_label"),
    )
    return Segmentation(out, chosen, centres, float(inertia_row[0] or 0.0))


def elbow_curve(
    features: DataFrame,
    cols: list[str] | tuple[str, ...] | None = None,
    ks: tuple[int, ...] = ELBOW_KS,
    n_init: int = N_INIT,
    seed: int = SEED,
) -> list[tuple[int, float]]:
    """Within-cluster sum of squares of the best of ``n_init`` fits for each k.

    Values of k above the number of customers are skipped. All fits share one
    persisted vector table and the passes over it.
    """
    chosen = select_features(cols)
    scaled = stored(standardize(features, chosen), "scaled")
    n = scaled.count()
    usable = [k for k in ks if 1 < k <= n]
    if not usable:
        return []
    vectors = _sized(_vectors(scaled, chosen), n).persist(StorageLevel.MEMORY_AND_DISK)
    jobs = [(k, seed + i) for k in usable for i in range(n_init)]
    fits = restarts(vectors, jobs)
    vectors.unpersist()
    best: dict[int, float] = {}
    for (k, _), fit in zip(jobs, fits):
        best[k] = min(fit.cost, best.get(k, fit.cost))
    return [(k, best[k]) for k in usable]


def segment_profiles(customers: DataFrame, cols: list[str] | tuple[str, ...] = FEATURES) -> DataFrame:
    """Per segment: customers and the mean of each feature in original units, rounded to 2 decimals."""
    clustered = customers.where(F.col("cluster").isNotNull())
    return clustered.groupBy("cluster_label").agg(
        F.count(F.lit(1)).alias("customers"),
        *[round_half_even(F.avg(F.col(c).cast("double")), 2).alias(c) for c in cols],
    )


def segment_personas(customers: DataFrame) -> DataFrame:
    """Name each cluster VIP, potential or occasional from its mean spend and order count.

    Ratios divide each cluster's mean by the largest mean over clusters (null
    when that is 0). Both ratios above 0.6: VIP; otherwise either above 0.4:
    potential; otherwise occasional. The window spans the k cluster rows only.
    """
    means = (
        customers.where(F.col("cluster").isNotNull())
        .groupBy("cluster", "cluster_label")
        .agg(
            F.avg(F.col("total_spent").cast("double")).alias("mean_total_spent"),
            F.avg(F.col("order_count").cast("double")).alias("mean_order_count"),
        )
    )
    # One row per cluster (k rows), so the maxima's window is tiny.
    everything = Window.partitionBy()
    spent = F.try_divide(F.col("mean_total_spent"), F.nullif(F.max("mean_total_spent").over(everything), F.lit(0.0)))
    freq = F.try_divide(F.col("mean_order_count"), F.nullif(F.max("mean_order_count").over(everything), F.lit(0.0)))
    vip, potential, occasional = PERSONA_NAMES
    with_ratios = means.select("*", spent.alias("spent_ratio"), freq.alias("freq_ratio"))
    persona = (
        F.when((F.col("spent_ratio") > 0.6) & (F.col("freq_ratio") > 0.6), F.lit(vip))
        .when((F.col("spent_ratio") > 0.4) | (F.col("freq_ratio") > 0.4), F.lit(potential))
        .otherwise(F.lit(occasional))
    )
    return with_ratios.select(
        F.col("cluster").cast("int").alias("cluster"),
        "cluster_label",
        "mean_total_spent",
        "mean_order_count",
        "spent_ratio",
        "freq_ratio",
        F.coalesce(persona, F.lit(occasional)).alias("persona"),
    )


def segment_strategies(personas: DataFrame) -> DataFrame:
    """The recommended marketing action of every persona that occurs."""
    return personas.select("persona").distinct().select("persona", persona_strategy("persona").alias("strategy"))


def segment_points(customers: DataFrame) -> DataFrame:
    """Spend and order count of every clustered customer with its segment."""
    return customers.where(F.col("cluster").isNotNull()).select(
        "customer_id", "cluster_label", "total_spent", "order_count"
    )


def review_stats_by_customer(reviews: DataFrame, positive: str = POSITIVE_LABEL) -> DataFrame:
    """Per non-null reviewer: number of reviews, rating sum and count, and positive reviews.

    Pre-aggregating per customer before any join keeps a prolific reviewer
    from skewing the join.
    """
    return (
        reviews.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("n_reviews"),
            F.sum(F.col("rating").cast("double")).alias("rating_sum"),
            F.count("rating").alias("rating_n"),
            F.sum(F.when(F.col("sentiment") == positive, 1).otherwise(0)).alias("n_positive"),
        )
    )


def segment_sentiment(customers: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per segment: reviews by its customers, their mean rating and positive share."""
    members = customers.where(F.col("cluster").isNotNull()).select("customer_id", "cluster_label")
    stats = members.join(review_stats_by_customer(reviews), "customer_id", "left")
    n = F.coalesce(F.sum("n_reviews"), F.lit(0)).cast("bigint")
    return stats.groupBy("cluster_label").agg(
        n.alias("reviews"),
        F.try_divide(F.sum("rating_sum"), F.sum("rating_n")).alias("avg_rating"),
        F.try_divide(F.lit(100.0) * F.sum("n_positive"), F.nullif(n, F.lit(0))).alias("positive_pct"),
    )


def customer_review_profile(features: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per buying customer: total spent and orders with review count, mean rating and positive share."""
    stats = review_stats_by_customer(reviews)
    joined = features.select("customer_id", "total_spent", "order_count").join(stats, "customer_id", "left")
    n = F.coalesce(F.col("n_reviews"), F.lit(0)).cast("bigint")
    return joined.select(
        "customer_id",
        "total_spent",
        "order_count",
        n.alias("reviews"),
        F.try_divide(F.col("rating_sum"), F.col("rating_n").cast("double")).alias("avg_rating"),
        F.try_divide(F.lit(100.0) * F.col("n_positive"), F.nullif(n, F.lit(0)).cast("double")).alias("positive_pct"),
    )


def repeat_purchase_rate(order_lines: DataFrame) -> DataFrame:
    """Customers by month of their first order, and the share who ordered again.

    Per non-null customer: the month of the earliest non-null ``order_date`` and
    the number of distinct non-null orders (one aggregate by customer, partial
    map-side, so a wholesale account does not overload a task). Customers
    without any dated line have no cohort and are left out.
    """
    per_customer = (
        order_lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("order_date").alias("first_order"), F.count_distinct("order_id").alias("orders"))
        .where(F.col("first_order").isNotNull())
    )
    return (
        per_customer.groupBy(F.trunc(F.to_date("first_order"), "month").alias("cohort_month"))
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum(F.when(F.col("orders") >= 2, 1).otherwise(0)).cast("bigint").alias("repeat_customers"),
        )
        .withColumn("repeat_pct", F.lit(100.0) * F.col("repeat_customers") / F.col("customers"))
    )
