"""Model interfaces for training, persistence and prediction, so that any model type can be plugged in."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from typing import ClassVar, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit
from pyspark.sql.types import DoubleType

from nextread.columns import as_doubles, require_columns
from nextread.session import register_pickle_by_value

register_pickle_by_value(__name__)


class Scorer(ABC):
    """Base class for fitted models. Input features are matched by name.

    To add a model type, subclass this as a frozen dataclass and set ``kind``. Its fields must include ``version``
    and be JSON-serializable, as the model store saves and restores them.
    """

    kind: ClassVar[str]
    version: str

    @property
    @abstractmethod
    def input_names(self) -> list[str]:
        """Names of the features the model uses."""

    @abstractmethod
    def predict(self, inputs: Mapping[str, np.ndarray]) -> np.ndarray:
        """Return a score for each row, given one array of doubles per feature. NaN represents null."""

    def thresholds(self, feature: str) -> list[float] | None:
        """Return the feature's split thresholds in ascending order, or None if any change can affect the score."""
        return None if feature in self.input_names else []

    def predict_grid(
        self, readers: Mapping[str, np.ndarray], articles: Mapping[str, np.ndarray]
    ) -> np.ndarray:
        """Score all reader-article pairs by broadcasting their features. The result broadcasts to the full grid."""
        inputs = {**readers, **articles}
        grids = np.broadcast_arrays(*inputs.values())
        pair_features = {
            name: grid.ravel() for name, grid in zip(inputs, grids, strict=True)
        }
        return self.predict(pair_features).reshape(grids[0].shape)

    def score_of(self, df: DataFrame) -> Column:
        """Return a column expression that scores ``df``, which must contain all of the model's features."""
        feature_names = self.input_names
        require_columns(df, feature_names, f"the input of model {self.version}")
        if not feature_names:
            return lit(float(self.predict({})))

        @arrow_udf(DoubleType())
        def score(*columns: pa.Array) -> pa.Array:
            arrays = (column.to_numpy(zero_copy_only=False) for column in columns)
            return pa.array(self.predict(dict(zip(feature_names, arrays, strict=True))))

        return score(*as_doubles(feature_names))

    @classmethod
    def kinds(cls) -> dict[str, type["Scorer"]]:
        """Return a mapping from ``kind`` to model class, covering only classes that have been imported."""
        registry = {cls.kind: cls} if "kind" in vars(cls) else {}
        return registry | {
            kind: model
            for subclass in cls.__subclasses__()
            for kind, model in subclass.kinds().items()
        }


class Learner(Protocol):
    """Interface for training algorithms."""

    def fit(self, rows: DataFrame, inputs: Sequence[str], label: str) -> Scorer:
        """Fit a model that predicts ``label``, using all rows of a materialized table."""

    def describe(self) -> dict[str, object]:
        """Return the ``objective`` and ``settings`` for the model card."""
