"""Atomic publishing of related datasets, such as pairs and the components derived from them."""

from pyspark.sql import DataFrame

from linkweave.sources.folders import Location
from linkweave.sources.inputs import MissingDatasetError


class ReleaseStore:
    """Numbered releases of Parquet datasets, each committed once all its datasets are written.

    Readers see the latest committed release, even if a later write is incomplete. Concurrent
    writers are not supported.
    """

    def __init__(self, root: Location):
        self._root = root

    def publish(self, **datasets: DataFrame) -> None:
        release = (
            self._root / f"{max(map(int, self._published()), default=-1) + 1:012d}"
        )
        for name, df in datasets.items():
            (release / name).write_parquet(df)
        (release / "_SUCCESS").write_text("")

    def read(self, name: str) -> DataFrame:
        if not (published := self._published()):
            raise MissingDatasetError(f"{self._root.uri} has no complete release")
        return self._root.spark.read.parquet((self._root / published[-1] / name).uri)

    def _published(self) -> list[str]:
        return [
            name for name in self._root.names() if (self._root / name).is_complete()
        ]
