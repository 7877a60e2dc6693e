"""Ranking model storage: an input table of pretrained trees, and the versioned registry that training writes to."""

import json
import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, replace
from datetime import datetime
from typing import NamedTuple, Protocol

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nextread.models.encoder import FrequencyEncoderModel
from nextread.models.linear import LinearModel
from nextread.models.scorer import Scorer
from nextread.models.trees import CONSTANT_MODEL, Ensemble, Node
from nextread.sources.filesystem import (
    SUCCESS_MARKER,
    list_committed_ids,
    is_complete,
    join_path,
    list_files,
    read_text,
    write_text,
)
from nextread.sources.schemas import RANKER_TREES
from nextread.sources.scratch import create_small_dataframe
from nextread.sources.tables import table_path

logger = logging.getLogger(__name__)

CHAMPION = "champion"
STAGING = "staging"
# The model is serialized with every scoring task, so its size is checked at load time.
MAX_TREES = 50_000
VERSION_PREFIX = "version-"
MARK_PREFIX = "mark-"
BUILT_IN_KINDS = {model.kind: model for model in (Ensemble, LinearModel)}


class ModelUnreadableError(RuntimeError):
    """Raised when a stored model cannot be read."""


class ServingPeriod(NamedTuple):
    """A model that serves requests from ``since`` until the next period starts. The first period has no start time."""

    since: datetime | None
    model: Scorer


class ModelSource(Protocol):
    """Interface that the prediction and evaluation jobs use to load models."""

    def find(self, alias: str) -> Scorer | None:
        """Return the model with the given alias, or None."""

    def versions(self) -> Iterator[Scorer]:
        """Lazily load every stored model, oldest first."""

    def reigns(self, alias: str) -> list[ServingPeriod]:
        """Return the alias's serving periods in chronological order."""


def load_model(source: ModelSource, alias: str = CHAMPION) -> Scorer:
    """Load the model with the given alias, falling back to the constant scorer with a warning."""
    return _model_or_fallback(source.find(alias), alias)


class TreeTableModelSource:
    """Model source backed by a data root's ``ranker_trees`` table, which has one row per tree."""

    def __init__(self, spark: SparkSession, data_root: str):
        self.spark = spark
        self.path = table_path(data_root, "ranker_trees")

    def find(self, alias: str) -> Ensemble | None:
        with _read_trees(self.spark, self.path) as trees:
            return _build_ensemble(trees.where(col("model_alias") == alias), self.path)

    def versions(self) -> Iterator[Ensemble]:
        with _read_trees(self.spark, self.path) as trees:
            for (version,) in (
                trees.select("model_version")
                .distinct()
                .orderBy("model_version")
                .collect()
            ):
                yield _build_ensemble(
                    trees.where(col("model_version").eqNullSafe(version)), self.path
                )

    def reigns(self, alias: str) -> list[ServingPeriod]:
        return [ServingPeriod(None, load_model(self, alias))]


class ModelStore:
    """File-based registry of numbered model versions and their aliases. Supports only one writer at a time.

    Each version holds its trees or parameters, its encoder and a model card. The card is written last and commits
    the version. Alias updates are appended to a log, so an alias never points to a partially written model.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._reigning: dict[int, Scorer] = {}

    def save(
        self,
        model: Scorer,
        encoder: FrequencyEncoderModel | None,
        model_card: Mapping[str, object],
    ) -> int:
        """Save the model as a new version and return the version number."""
        version_paths = list_files(self.spark, self.folder, f"{VERSION_PREFIX}[0-9]*")
        version = 1 + max(
            (int(path.rpartition(VERSION_PREFIX)[2]) for path in version_paths),
            default=0,
        )
        if isinstance(model, Ensemble):
            rows = [
                (tree_id, version, None, list(tree))
                for tree_id, tree in enumerate(model.trees, start=1)
            ]
            create_small_dataframe(self.spark, rows, RANKER_TREES).coalesce(
                1
            ).write.parquet(self._path(version, "trees"))
        else:
            self.record(
                version, "parameters", {"kind": model.kind, "fields": asdict(model)}
            )
        if encoder:
            encoder.write_json(self._path(version, "encoder"))
        self.record(version, "card", model_card)
        return version

    def adopt(self, model: Scorer) -> int:
        """Register an externally trained model. It keeps its original version label when served."""
        return self.save(
            model, None, {"known_as": model.version, "inputs": model.input_names}
        )

    def load(self, version: int) -> Scorer:
        self._require_whole(version)
        if is_complete(self.spark, self._path(version, "parameters")):
            params = self.recorded(version, "parameters")
            model_classes = Scorer.kinds() | BUILT_IN_KINDS
            if params["kind"] not in model_classes:
                raise ModelUnreadableError(
                    f"version {version} is of the kind {params['kind']!r}, which is not imported"
                )
            model = model_classes[params["kind"]](**params["fields"])
        else:
            with _read_trees(self.spark, self._path(version, "trees")) as trees:
                model = _build_ensemble(trees, self.folder)
        return replace(
            model, version=self.recorded(version, "card").get("known_as", str(version))
        )

    def encoder(self, version: int) -> FrequencyEncoderModel:
        return FrequencyEncoderModel.read_json(
            self.spark, self._path(version, "encoder")
        )

    def record(self, version: int, name: str, document: Mapping[str, object]) -> None:
        """Write a named JSON document, such as metrics, for a version."""
        self._write_document(self._path(version, name), document)

    def recorded(self, version: int, name: str) -> dict:
        """Read a named JSON document, such as the model card, for a version."""
        return self._read_document(self._path(version, name))

    def set_alias(
        self, alias: str, version: int | None, effective_from: datetime | None = None
    ) -> None:
        """Point an alias to a committed version, or unset it with None. To roll back, pass an older version.

        If given, ``effective_from`` must be timezone-aware. Earlier requests are still served by the previous model.
        """
        if version is not None:
            self._require_whole(version)
        if effective_from and effective_from.utcoffset() is None:
            raise ValueError("the time of a promotion needs a time zone")
        folder = join_path(self.folder, "aliases", alias)
        update_id = 1 + max(
            list_committed_ids(self.spark, folder, MARK_PREFIX), default=0
        )
        self._write_document(
            join_path(folder, f"{MARK_PREFIX}{update_id}"),
            {
                "version": version,
                "since": effective_from and effective_from.isoformat(),
            },
        )

    def version_of(self, alias: str) -> int | None:
        return next((update["version"] for update in self._marks(alias)), None)

    def find(self, alias: str) -> Scorer | None:
        version = self.version_of(alias)
        return None if version is None else self.load(version)

    def versions(self) -> Iterator[Scorer]:
        markers = list_files(
            self.spark, self.folder, f"{VERSION_PREFIX}[0-9]*/card/{SUCCESS_MARKER}"
        )
        return map(
            self.load,
            sorted(
                int(marker.split("/")[-3].removeprefix(VERSION_PREFIX))
                for marker in markers
            ),
        )

    def reigns(self, alias: str) -> list[ServingPeriod]:
        periods: list[ServingPeriod] = []
        for update in self._marks(alias):
            effective_from = update.get("since") and datetime.fromisoformat(
                update["since"]
            )
            version = update["version"]
            if effective_from and periods and effective_from >= periods[0].since:
                continue
            if version is not None and version not in self._reigning:
                self._reigning[version] = self.load(version)
            periods.insert(
                0,
                ServingPeriod(
                    effective_from,
                    _model_or_fallback(self._reigning.get(version), alias),
                ),
            )
            if not effective_from:
                return periods
        return [ServingPeriod(None, _model_or_fallback(None, alias)), *periods]

    def _marks(self, alias: str) -> Iterator[dict]:
        """Yield the alias's committed updates, newest first."""
        folder = join_path(self.folder, "aliases", alias)
        for update_id in reversed(list_committed_ids(self.spark, folder, MARK_PREFIX)):
            yield self._read_document(join_path(folder, f"{MARK_PREFIX}{update_id}"))

    def _path(self, version: int, artifact: str) -> str:
        return join_path(self.folder, f"{VERSION_PREFIX}{version}", artifact)

    def _require_whole(self, version: int) -> None:
        if not is_complete(self.spark, self._path(version, "card")):
            raise ModelUnreadableError(
                f"version {version} in {self.folder} is missing or was not saved whole"
            )

    def _write_document(self, folder: str, document: Mapping[str, object]) -> None:
        write_text(
            self.spark, join_path(folder, "part-document.json"), json.dumps(document)
        )
        write_text(self.spark, join_path(folder, SUCCESS_MARKER), "")

    def _read_document(self, folder: str) -> dict:
        if not is_complete(self.spark, folder):
            raise ModelUnreadableError(f"{folder} is missing or was not written whole")
        return json.loads(
            read_text(self.spark, list_files(self.spark, folder, "part-*")[-1])
        )


def _model_or_fallback(model: Scorer | None, alias: str) -> Scorer:
    if model is None:
        logger.warning(
            "no model has the alias %r; every article gets the same score", alias
        )
    return model or CONSTANT_MODEL


@contextmanager
def _read_trees(spark: SparkSession, path: str) -> Iterator[DataFrame]:
    try:
        yield spark.read.schema(RANKER_TREES).parquet(path)
    except (PySparkException, Py4JJavaError) as error:
        raise ModelUnreadableError(
            f"cannot read the stored models at {path}"
        ) from error


def _build_ensemble(trees: DataFrame, path: str) -> Ensemble | None:
    """Collect the trees into an ensemble, or return None if there are none.

    The ensemble's version is the trees' distinct model versions joined with ``+``.
    """
    rows = trees.limit(MAX_TREES + 1).collect()
    if len(rows) > MAX_TREES:
        raise ModelUnreadableError(f"a model at {path} has more than {MAX_TREES} trees")
    if any(
        row.tree_id is None or row.model_version is None or not row.nodes
        for row in rows
    ):
        raise ModelUnreadableError(f"a tree at {path} lacks its id, version or nodes")
    rows.sort(key=lambda row: (row.model_version, row.tree_id))
    version = "+".join(dict.fromkeys(str(row.model_version) for row in rows))
    return (
        Ensemble([[Node(*node) for node in row.nodes] for row in rows], version)
        if rows
        else None
    )
