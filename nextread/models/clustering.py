"""K-means clustering of articles, with metrics for choosing the number of clusters.

MLlib fits one k from one initialization at a time. Here each scan updates every initialization for every requested k,
so each k in a sweep is fitted the same way as a final clustering and gives the same result.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, expr, get, lit

from nextread.models.batch_sums import BatchSums
from nextread.operators.sampling import DEFAULT_SEED
from nextread.session import register_pickle_by_value
from nextread.sources.scratch import materialize, create_small_dataframe

register_pickle_by_value(__name__)

N_CLUSTERS = 5
CLUSTER_COUNTS = range(2, 11)
MAX_ITERATIONS = 1_000
SWEEP_SCHEMA = "k int, n_articles bigint, cluster_sizes array<bigint>, inertia double, silhouette double"
# Column offsets in a cluster's sufficient statistics: point count, sum of squared norms, then the coordinate sums.
COUNT, SQUARES, COORDINATES = range(3)


@dataclass(frozen=True)
class KMeansSettings:
    """K-means hyperparameters. Uses multiple restarts, as a single run often merges two topics and splits a third.

    ``n_seedings`` k-means++ initializations run on a sample of ``seeding_points`` distinct points. The best
    ``n_starts`` then run on the full dataset until the relative decrease in inertia would fall below ``tolerance``.
    """

    n_seedings: int = 20
    seeding_points: int = 2_000
    n_starts: int = 4
    tolerance: float = 1e-5
    seed: int = DEFAULT_SEED


class _Clustering(NamedTuple):
    """Cluster centres and the sufficient statistics of the points assigned to each."""

    centres: np.ndarray
    sums: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return self.sums[:, COUNT]

    @property
    def means(self) -> np.ndarray:
        return self.sums[:, COORDINATES:] / self.sizes[:, None]

    @property
    def inertias(self) -> np.ndarray:
        return np.maximum(
            self.sums[:, SQUARES] - self.sizes * (self.means**2).sum(axis=1), 0
        )

    def is_settled(self, tolerance: float) -> bool:
        inertia_decrease = self.sizes @ ((self.means - self.centres) ** 2).sum(axis=1)
        return (
            inertia_decrease
            <= tolerance * self.inertias.sum() + 1e-20 * self.sums[:, SQUARES].sum()
        )


def assign_clusters(
    points_df: DataFrame,
    k: int = N_CLUSTERS,
    settings: KMeansSettings = KMeansSettings(),
) -> DataFrame:
    """Cluster on ``components`` and add ``cluster_no`` and ``cluster_size``. Caps ``k`` at the distinct point count."""
    stored = materialize(points_df, "points")
    with _prepare_scans_and_sample(stored, k, settings) as (aggregator, sample):
        if not len(sample):
            return stored.withColumns(
                {"cluster_no": lit(0), "cluster_size": lit(0).cast("bigint")}
            )
        (best,) = _fit_best_clusterings(
            aggregator, sample, [min(k, len(sample))], settings
        )

    @arrow_udf("int")
    def predict(components: pa.Array) -> pa.Array:
        return pa.array(
            _find_nearest_centres(_to_coordinate_matrix(components), best.centres),
            pa.int32(),
        )

    sizes = lit(best.sizes.astype(np.int64))
    return stored.withColumn("cluster_no", predict("components")).withColumn(
        "cluster_size", get(sizes, "cluster_no")
    )


def sweep_cluster_counts(
    points_df: DataFrame,
    k_values: Sequence[int] = CLUSTER_COUNTS,
    settings: KMeansSettings = KMeansSettings(),
) -> DataFrame:
    """Return cluster sizes, inertia and squared Euclidean silhouette for each k up to the distinct point count."""
    stored = materialize(points_df.select("components"), "points")
    with _prepare_scans_and_sample(stored, max(k_values), settings) as (
        aggregator,
        sample,
    ):
        clusterings = _fit_best_clusterings(
            aggregator, sample, [k for k in k_values if k <= len(sample)], settings
        )
        silhouette_sums = (
            aggregator.total(
                partial(_silhouette_sums, clusterings), (len(clusterings),)
            )
            if clusterings
            else []
        )
    rows = []
    for clustering, silhouette_sum in zip(clusterings, silhouette_sums, strict=True):
        sizes = sorted(map(int, clustering.sizes), reverse=True)
        rows.append(
            (
                len(sizes),
                sum(sizes),
                sizes,
                float(clustering.inertias.sum()),
                float(silhouette_sum) / sum(sizes),
            )
        )
    return create_small_dataframe(points_df.sparkSession, rows, SWEEP_SCHEMA)


@contextmanager
def _prepare_scans_and_sample(
    stored: DataFrame, k: int, settings: KMeansSettings
) -> Iterator[tuple[BatchSums, np.ndarray]]:
    """Yield an aggregator over all points and count-weighted sufficient statistics for a deduplicated sample."""
    # Treat points that differ only by rounding error as duplicates, since distances cannot distinguish them.
    dedup_key = expr(
        "xxhash64(transform(components, x -> bigint(rint(x * 1e6)))) AS identity"
    )
    distinct_df = stored.groupBy(dedup_key).agg(
        F.min("components").alias("components"), count("*").alias("copies")
    )
    sample_table = (
        distinct_df.orderBy("identity").limit(max(settings.seeding_points, k)).toArrow()
    )
    sample = (
        _sufficient_statistics(_to_coordinate_matrix(sample_table["components"]))
        * sample_table["copies"].to_numpy()[:, None]
    )
    with closing(BatchSums(stored.select("components"))) as aggregator:
        yield aggregator, sample


def _fit_best_clusterings(
    aggregator: BatchSums,
    sample: np.ndarray,
    k_values: Sequence[int],
    settings: KMeansSettings,
) -> list[_Clustering]:
    """Return the run with the lowest final inertia for each k."""

    def aggregate_all_points(centres_by_run: list[np.ndarray]) -> np.ndarray:
        def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
            return _cluster_sums(
                _sufficient_statistics(_to_coordinate_matrix(batch["components"])),
                centres_by_run,
            )

        return aggregator.total(
            aggregate_batch, (sum(map(len, centres_by_run)), sample.shape[1])
        )

    initial_centres = []
    for k in k_values:
        rng = np.random.default_rng([settings.seed, k])
        candidate_centres = [
            _seed_centres(sample, k, rng) for _ in range(settings.n_seedings)
        ]
        sample_runs = _run_lloyd(
            partial(_cluster_sums, sample), candidate_centres, settings.tolerance
        )
        initial_centres += [run.centres for run in sample_runs[: settings.n_starts]]
    runs = _run_lloyd(aggregate_all_points, initial_centres, settings.tolerance)
    return [next(run for run in runs if len(run.centres) == k) for k in k_values]


def _run_lloyd(
    sum_clusters: Callable, initial_centres: list[np.ndarray], tolerance: float
) -> list[_Clustering]:
    """Iterate all runs together until each converges or would empty a cluster. Return them by ascending inertia."""
    runs, active = {}, dict(enumerate(initial_centres))
    for _ in range(MAX_ITERATIONS):
        if not active:
            return sorted(runs.values(), key=lambda run: run.inertias.sum())
        run_sums = np.split(
            sum_clusters(list(active.values())),
            np.cumsum(list(map(len, active.values())))[:-1],
        )
        updated = {
            run_id: _Clustering(active[run_id], sums)
            for run_id, sums in zip(active, run_sums, strict=True)
        }
        updated = {run_id: run for run_id, run in updated.items() if run.sizes.all()}
        runs |= updated
        active = {
            run_id: run.means
            for run_id, run in updated.items()
            if not run.is_settled(tolerance)
        }
    raise RuntimeError(f"k-means did not settle in {MAX_ITERATIONS} steps")


def _seed_centres(sample: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Initialize centres with k-means++, sampling points weighted by squared distance to the nearest chosen centre."""
    counts = sample[:, COUNT]
    points = sample[:, COORDINATES:] / counts[:, None]
    centres = []
    distances, weights = np.inf, counts
    for _ in range(k):
        centres.append(points[rng.choice(len(points), p=weights / weights.sum())])
        distances = np.minimum(distances, ((points - centres[-1]) ** 2).sum(axis=1))
        weights = counts * distances
    return np.array(centres)


def _to_coordinate_matrix(components: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = pc.list_flatten(components).to_numpy()
    return values.reshape(len(components), len(values) // max(len(components), 1))


def _sufficient_statistics(points: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(points)), (points**2).sum(axis=1), points])


def _find_nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)


def _cluster_sums(summands: np.ndarray, runs: Sequence[np.ndarray]) -> np.ndarray:
    points = summands[:, COORDINATES:] / summands[:, [COUNT]]
    return np.vstack(
        [
            np.eye(len(centres))[_find_nearest_centres(points, centres)].T @ summands
            for centres in runs
        ]
    )


def _silhouette_sums(
    clusterings: Sequence[_Clustering], batch: pa.RecordBatch
) -> np.ndarray:
    """Sum the batch's silhouette coefficients for each clustering.

    A point's mean squared distance to a cluster equals its squared distance to the cluster mean plus the cluster
    variance, so no pairwise distances are needed.
    """
    points = _to_coordinate_matrix(batch["components"])
    totals = []
    for clustering in clusterings:
        assignments = np.arange(len(points)), _find_nearest_centres(
            points, clustering.centres
        )
        dist_to_means = np.column_stack(
            [((points - mean) ** 2).sum(axis=1) for mean in clustering.means]
        )
        distances = dist_to_means + clustering.inertias / clustering.sizes
        size = clustering.sizes[assignments[1]]
        intra_dist = distances[assignments] * size / np.maximum(size - 1, 1)
        distances[assignments] = np.inf
        inter_dist = distances.min(axis=1)
        totals.append(
            (size > 1)
            @ ((inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist))
        )
    return np.array(totals)
