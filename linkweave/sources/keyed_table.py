"""A merge-on-read Parquet table that supports upserts and deletes without a rewrite each time."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lit, row_number

from linkweave.sources.folders import Location
from linkweave.sources.inputs import MissingDatasetError

DELETED = "is_deleted"

# When a version has both folders, the full snapshot sorts after the patch.
_PATCH, _WHOLE = "patch", "whole"
_BASE = "base"


class KeyedTable:
    """A folder of numbered versions, each a full snapshot or a patch to the previous version.

    A version is committed once Spark writes its ``_SUCCESS`` marker, and committed versions are
    immutable, so an interrupted write leaves the table unchanged. More than ``max_patches``
    consecutive patches are compacted into a full snapshot, which bounds read amplification.
    Concurrent writers are not supported.

    A *base* is the table's state in a dump. It is not a version and is only visible through patches
    applied to it, so storing a dump never rolls the table back past its last merge.
    """

    def __init__(self, root: Location, keys: Sequence[str], max_patches: int = 8):
        self.spark = root.spark
        self._root = root
        self._keys = list(keys)
        self._max_patches = max_patches

    @property
    def version(self) -> int:
        """The latest committed version number, or -1 if there is none."""
        folders = self._live_folders()
        return int(folders[-1].partition("-")[0]) if folders else -1

    def exists(self) -> bool:
        return bool(self._live_folders())

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        folders = self._live_folders()
        if not folders:
            raise MissingDatasetError(f"table {self._root.uri} has no complete version")
        snapshot, *patches = (
            self.spark.read.parquet((self._root / name).uri) for name in folders
        )
        return self._patched(snapshot, patches)

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Write ``df`` as a full snapshot in the next version."""
        self._folder(self._next_version(version), _WHOLE).write_parquet(df)

    def base(self, dump_id: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Read the base for a dump, computing and writing it first if it isn't stored yet."""
        folder = self._root / f"{_BASE}-{dump_id}"
        if not folder.is_complete():
            folder.write_parquet(compute())
        return self.spark.read.parquet(folder.uri)

    def patch(
        self, changes: DataFrame, version: int | None = None, onto: str = ""
    ) -> None:
        """Upsert ``changes``, which must have one row per key, replacing all rows for those keys.

        Keys whose optional ``DELETED`` column is true are deleted instead. The changes apply to
        the latest version or, if ``onto`` is given, to the base of the dump with that ID.
        """
        if DELETED not in changes.columns:
            changes = changes.withColumn(DELETED, lit(False))
        if onto:
            self._folder(self._next_version(version), f"{onto}-{_PATCH}").write_parquet(
                changes
            )
        elif not self.exists():
            self.replace(changes.where(~col(DELETED)).drop(DELETED), version)
        else:
            version = self._next_version(version)
            self._folder(version, _PATCH).write_parquet(changes)
            if len(self._live_folders()) - 1 > self._max_patches:
                self._folder(version, _WHOLE).write_parquet(self.read())

    def _next_version(self, requested: int | None) -> int:
        current = self.version
        if requested is not None and requested <= current:
            raise ValueError(f"table {self._root.uri} is already at version {current}")
        return current + 1 if requested is None else requested

    def _folder(self, version: int, kind: str) -> Location:
        return self._root / f"{version:012d}-{kind}"

    def _live_folders(self) -> list[str]:
        """List the latest full snapshot or base and the patches after it, oldest first."""
        folders: list[str] = []
        for name in reversed(self._root.names()):
            if not name.startswith(_BASE) and (self._root / name).is_complete():
                _, *dump_ids, kind = name.split("-")
                folders = [
                    *(f"{_BASE}-{dump_id}" for dump_id in dump_ids),
                    name,
                    *folders,
                ]
                if dump_ids or kind == _WHOLE:
                    break
        return folders

    def _patched(self, snapshot: DataFrame, patches: list[DataFrame]) -> DataFrame:
        if not patches:
            return snapshot
        latest = patches[0]
        if len(patches) > 1:
            numbered = (
                patch.withColumn("_patch", lit(i)) for i, patch in enumerate(patches)
            )
            newest_first = Window.partitionBy(*self._keys).orderBy(desc("_patch"))
            latest = reduce(DataFrame.unionByName, numbered)
            latest = latest.withColumn("_age", row_number().over(newest_first)).where(
                "_age = 1"
            )
        return apply_patch(snapshot, latest, self._keys)


def apply_patch(df: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``changes`` into ``df`` by ``keys``, deleting the keys flagged as ``DELETED``."""
    join_condition = [col(f"old.{key}").eqNullSafe(col(f"new.{key}")) for key in keys]
    unchanged = df.alias("old").join(changes.alias("new"), join_condition, "left_anti")
    return unchanged.union(changes.where(~col(DELETED)).select(*df.columns))
