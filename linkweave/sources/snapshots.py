"""Snapshots of component labels, written during a run so that a later run can resume."""

import json
import logging
import time
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from linkweave.sources.schemas import COMPONENTS
from linkweave.sources.scratch import observed
from linkweave.sources.workspace import Workspace

log = logging.getLogger(__name__)

_MANIFEST = "_manifest.json"


class SnapshotMismatchError(ValueError):
    """Raised when a snapshot belongs to another graph, so resuming would produce wrong labels."""


@dataclass(frozen=True)
class Manifest:
    """Snapshot metadata, written after the data so that only complete snapshots have it."""

    iteration: int
    converged: bool
    graph_id: str
    n_rows: int
    written_at_ns: int


@dataclass(frozen=True)
class SnapshotStore:
    """Stores one graph's label snapshots as ``<folder>/iteration_<n>`` datasets in a workspace.

    ``graph_id`` identifies the graph (see ``operators.graphs.fingerprint_edges``). A snapshot is
    due every ``interval`` iterations and at convergence. Snapshots are never deleted.
    """

    workspace: Workspace
    graph_id: str
    interval: int = 3
    folder: str = "checkpoint"

    def __post_init__(self) -> None:
        if self.interval < 1:
            raise ValueError(
                f"the snapshot interval must be at least 1, not {self.interval}"
            )

    def store(self, labels: DataFrame, iteration: int, converged: bool) -> DataFrame:
        """Write the ``(vertex, component_id)`` labels for ``iteration`` and read them back."""
        name = self._name(iteration)
        df, observation = observed(
            labels.select("vertex", "component_id").toDF(*COMPONENTS.names)
        )
        snapshot = self._store.store(name, df)
        manifest = Manifest(
            iteration,
            converged,
            self.graph_id,
            observation.get["n_rows"],
            time.time_ns(),
        )
        (self._store.root / name / _MANIFEST).write_text(json.dumps(asdict(manifest)))
        log.info("stored labels in %s", name)
        return snapshot.withColumnRenamed("pageid", "vertex")

    def labels(self, iteration: int) -> DataFrame:
        """Read the ``(vertex, component_id)`` labels stored for ``iteration``."""
        snapshot = self._store.read(self._name(iteration), COMPONENTS)
        return snapshot.withColumnRenamed("pageid", "vertex")

    def newest(self) -> Manifest | None:
        """Return the manifest of the latest complete snapshot, which must belong to this graph."""
        manifests = filter(None, map(self._manifest, self._store.root.names()))
        for manifest in sorted(manifests, key=lambda m: m.written_at_ns, reverse=True):
            name = self._name(manifest.iteration)
            if manifest.graph_id != self.graph_id:
                raise SnapshotMismatchError(
                    f"{name} holds the labels of a different graph"
                )
            if self.labels(manifest.iteration).count() == manifest.n_rows:
                return manifest
            log.warning("ignoring %s, which has lost rows", name)
        return None

    @property
    def _store(self) -> Workspace:
        return self.workspace.within(self.folder)

    def _name(self, iteration: int) -> str:
        return f"iteration_{iteration}"

    def _manifest(self, snapshot_name: str) -> Manifest | None:
        location = self._store.root / snapshot_name / _MANIFEST
        try:
            return (
                Manifest(**json.loads(location.read_text()))
                if location.exists()
                else None
            )
        except json.JSONDecodeError:
            return None
