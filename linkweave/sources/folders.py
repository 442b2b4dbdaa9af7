"""Path operations on any file system Spark supports, such as HDFS, S3 or a local disk."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Location:
    """A file or folder URI with the metadata operations that the DataFrame API lacks."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> Self:
        return type(self)(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def resolve(self, path: str) -> "Location":
        """Resolve ``path`` relative to this folder, unless it is absolute."""
        is_absolute = path.startswith("/") or ":/" in path
        return Location(self.spark, path if is_absolute else (self / path).uri)

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_folder(self) -> bool:
        return self._file_system.getFileStatus(self._path).isDirectory()

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._path)
        return sorted(entry.getPath().getName() for entry in entries)

    def file_versions(self) -> dict[str, str]:
        """Map the URI of each data file under this location to its size and modification time."""
        files = self.spark.read.load(
            self.uri, format="binaryFile", recursiveFileLookup=True
        )
        version_expr = "concat_ws('@', length, unix_millis(modificationTime))"
        return dict(files.selectExpr("path", version_expr).collect())

    def write_parquet(self, df: DataFrame, partition_by: str | None = None) -> None:
        """Overwrite this folder with ``df`` and write a ``_SUCCESS`` marker on commit."""
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer = writer.option("partitionOverwriteMode", "static")
        writer.parquet(self.uri, mode="overwrite", partitionBy=partition_by)

    def is_complete(self) -> bool:
        return (self / "_SUCCESS").exists()

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._file_system.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def move_to(self, destination: Self) -> None:
        if not self._file_system.rename(self._path, destination._path):
            raise OSError(f"could not move {self.uri} to {destination.uri}")

    @property
    def _path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.uri)

    @property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class TempFolder(Location):
    """A uniquely named temporary folder that this run created and can safely delete."""

    def remove(self) -> None:
        self._file_system.delete(self._path, True)
