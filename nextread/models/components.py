"""Principal component analysis (PCA) of sparse article vectors.

MLlib's PCA builds and decomposes the full covariance matrix, which takes 200 MB per task for 5,000 terms. The block
Krylov method (Musco and Musco, 2015) only needs that matrix's product with a tall-and-skinny block, which the
executors aggregate in one scan. It converges in a few scans and collects only terms-by-directions matrices.
"""

from collections.abc import Iterable, Iterator
from contextlib import closing
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    collect_list,
    count,
    sort_array,
    struct,
)

from nextread.models.batch_sums import BatchSums
from nextread.operators.sampling import DEFAULT_SEED
from nextread.session import register_pickle_by_value
from nextread.sources.scratch import materialize

register_pickle_by_value(__name__)

N_OVERSAMPLES = 40
# Well above what any dataset has needed. Failing to converge within this limit raises an error.
MAX_SCANS = 30
# Stop when a scan increases the explained variance by less than this fraction.
# Improvements shrink about tenfold per scan, so the remaining error is well below this threshold.
MIN_IMPROVEMENT = 0.03
ROWS_PER_CHUNK = 256
# Each task returns a terms-by-directions matrix, so it needs this many rows to amortize the overhead.
MIN_ROWS_PER_TASK = 2_500


def principal_coordinates(
    weights_df: DataFrame,
    pages_df: DataFrame,
    n_components: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Project each page's mean-centred vector onto the principal axes, returning the coordinates as ``components``.

    ``weights_df`` holds the vectors in long format (``page_id``, ``term_no``, ``weight``); a page with no rows is
    treated as the zero vector. Coordinates beyond the rank of the data are zero.
    """
    entries_df = weights_df.groupBy("page_id").agg(
        sort_array(collect_list(struct("term_no", "weight"))).alias("entry")
    )
    joined_df = pages_df.join(entries_df, "page_id", "left").withColumn(
        "entry", coalesce("entry", array())
    )
    materialized_df = materialize(
        joined_df.select("page_id", "entry.term_no", "entry.weight"), "article-vectors"
    )
    n_rows, max_term_no = materialized_df.agg(
        count("*"), F.max(array_max("term_no"))
    ).first()
    vectors_df = materialized_df.coalesce(n_rows // MIN_ROWS_PER_TASK + 1)
    with closing(BatchSums(vectors_df.select("term_no", "weight"))) as aggregator:
        mean, principal_axes = _compute_principal_axes(
            aggregator, (max_term_no or 0) + 1, n_rows, n_components, seed
        )
    directions = np.pad(
        principal_axes, ((0, 0), (0, n_components - principal_axes.shape[1]))
    )
    return vectors_df.mapInArrow(
        partial(_project, mean, directions), "page_id string, components array<double>"
    )


def _compute_principal_axes(
    aggregator: BatchSums, n_terms: int, n_rows: int, n_components: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean vector and the principal axes, ordered by descending explained variance.

    Each scan extends an orthonormal basis with the product of the scatter matrix and the latest basis block.
    """
    basis, scatter_basis = np.zeros((2, n_terms, 0))
    krylov_block = np.random.default_rng(seed).standard_normal(
        (n_terms, n_components + N_OVERSAMPLES)
    )
    explained_variance = np.zeros(2)
    for _ in range(MAX_SCANS):
        block = np.linalg.qr(np.hstack([basis, krylov_block]))[0][:, basis.shape[1] :]
        products = aggregator.total(
            partial(_compute_gram_products, block), (n_terms, block.shape[1] + 1)
        )
        mean = products[:, -1] / max(n_rows, 1)
        krylov_block = products[:, :-1] - n_rows * np.outer(mean, mean @ block)
        basis, scatter_basis = np.hstack([basis, block]), np.hstack(
            [scatter_basis, krylov_block]
        )
        eigvals, eigvecs = (
            part[..., ::-1][..., :n_components]
            for part in np.linalg.eigh(basis.T @ scatter_basis)
        )
        previous_variance = explained_variance
        explained_variance = np.array([eigvals[0], eigvals.sum()])
        if basis.shape[1] == n_terms or np.all(
            explained_variance <= previous_variance * (1 + MIN_IMPROVEMENT)
        ):
            break
    else:
        raise RuntimeError(
            f"the principal directions did not settle in {MAX_SCANS} scans"
        )
    directions = basis @ eigvecs
    # An axis's sign is arbitrary; make its largest-magnitude loading positive to keep maps consistent across runs.
    top_loadings = np.take_along_axis(
        directions, np.abs(directions).argmax(axis=0)[None], axis=0
    )
    return mean, directions * np.sign(top_loadings)


def _nonzero_entries(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the non-zero entries in COO format: row indices, term indices and weights."""
    terms, weights = (
        batch[name].flatten().to_numpy() for name in ("term_no", "weight")
    )
    return (
        np.repeat(np.arange(len(batch)), pc.list_value_length(batch["term_no"])),
        terms,
        weights,
    )


def _compute_gram_products(block: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    """Compute ``X.T @ X @ block`` for the batch's vectors X, with the sum of the vectors appended as a last column."""
    products = np.zeros((len(block), block.shape[1] + 1))
    for start in range(0, len(batch), ROWS_PER_CHUNK):
        chunk = batch.slice(start, ROWS_PER_CHUNK)
        rows, terms, weights = _nonzero_entries(chunk)
        unique_terms, columns = np.unique(terms, return_inverse=True)
        dense = np.zeros((len(chunk), len(unique_terms)))
        dense[rows, columns] = weights
        products[unique_terms] += dense.T @ np.column_stack(
            [dense @ block[unique_terms], np.ones(len(chunk))]
        )
    return products


def _project(
    mean: np.ndarray, directions: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Project the mean-centred vectors onto ``directions``.

    Each row is summed independently in term order, so identical vectors get exactly the same coordinates.
    """
    projected_mean = mean @ directions
    for batch in batches:
        rows, terms, weights = _nonzero_entries(batch)
        projections = [
            np.bincount(rows, weights * direction[terms], len(batch))
            for direction in directions.T
        ]
        points = pa.FixedSizeListArray.from_arrays(
            (np.column_stack(projections) - projected_mean).ravel(), len(projected_mean)
        )
        yield pa.record_batch(
            {
                "page_id": batch["page_id"],
                "components": points.cast(pa.list_(pa.float64())),
            }
        )
