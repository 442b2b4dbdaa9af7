"""Named output datasets under one root folder."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linkweave.sources.folders import Location
from linkweave.sources.inputs import locate_dataset
from linkweave.sources.scratch import new_temp_folder


class Workspace:
    """Stores a job's datasets as Parquet or JSON Lines.

    If ``root`` is omitted, datasets are written to a new folder in the shared scratch space.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        file_format: Literal["parquet", "json"] = "parquet",
    ):
        self.spark = spark
        self.root = Location(
            spark, str(root or new_temp_folder(spark, "workspace").uri)
        )
        self.file_format = file_format

    def within(self, folder: str) -> "Workspace":
        """Return a workspace with the same format, rooted at a subfolder or an absolute path."""
        return Workspace(
            self.spark, self.root.resolve(str(folder)).uri, self.file_format
        )

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a dataset. If ``schema`` is omitted, Spark infers it from the files."""
        path = locate_dataset(self.root, name, [name]).uri
        return self.spark.read.load(path, format=self.file_format, schema=schema)

    def store(
        self,
        name: str,
        df: DataFrame,
        mode: str = "overwrite",
        single_file: bool = False,
    ) -> DataFrame:
        """Write a dataset with the given Spark save mode and read it back.

        ``single_file`` shuffles all rows into one partition, so use it only for small results.
        """
        output_df = df.repartition(1) if single_file else df
        output_df.write.save((self.root / name).uri, format=self.file_format, mode=mode)
        return self.read(name, df.schema)
