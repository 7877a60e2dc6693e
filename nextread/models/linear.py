"""Ridge regression: the simplest plug-in model, and a baseline for the boosted trees."""

from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nextread.columns import as_doubles
from nextread.models.batch_sums import BatchSums
from nextread.models.scorer import Scorer
from nextread.session import register_pickle_by_value

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class LinearModel(Scorer):
    """Linear model with an intercept. Nulls are treated as 0, and scores are rounded so near-equal values tie."""

    intercept: float
    weights: Mapping[str, float]
    decimals: int = 6
    version: str = "unsaved"

    kind = "linear"

    @property
    def input_names(self) -> list[str]:
        return list(self.weights)

    def predict(self, inputs: Mapping[str, np.ndarray]) -> np.ndarray:
        terms = (
            weight * np.nan_to_num(inputs[name])
            for name, weight in self.weights.items()
        )
        return np.round(sum(terms, self.intercept), self.decimals)


@dataclass(frozen=True)
class Ridge:
    """Fits least squares with L2 regularization strength ``penalty`` in one scan. The intercept is not penalized."""

    penalty: float = 1.0

    def fit(self, rows: DataFrame, inputs: Sequence[str], label: str) -> LinearModel:
        n_columns = len(inputs) + 2
        with closing(
            BatchSums(rows.select(*as_doubles([*inputs, label])).fillna(0.0))
        ) as aggregator:
            gram_matrix = aggregator.total(_compute_gram_matrix, (n_columns, n_columns))
        normal_matrix = gram_matrix[:-1, :-1] + np.diag(
            [0.0] + [self.penalty] * len(inputs)
        )
        intercept, *weights = np.linalg.lstsq(normal_matrix, gram_matrix[:-1, -1])[
            0
        ].tolist()
        return LinearModel(intercept, dict(zip(inputs, weights, strict=True)))

    def describe(self) -> dict[str, object]:
        return {"objective": "ridge", "settings": asdict(self)}


def _compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
    columns = np.column_stack([np.ones(len(batch)), *batch.columns])
    return columns.T @ columns
