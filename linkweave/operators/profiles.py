"""Column profiling for tables whose schemas aren't known in advance."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructField

from linkweave.sources.scratch import ScratchSpace

_SCALAR_TYPES = "bigint", "double", "boolean", "string"
_FIELD_KEY = ["dataset", "field_name"]


def profile_field_types(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return ``(dataset, field_name, field_type, n_values)``, materialized in ``spark``."""
    n_values = count_if("has_value").alias("n_values")
    return _unpivot_and_profile(
        spark,
        tables,
        lambda cells: cells.groupBy(*_FIELD_KEY, "field_type").agg(n_values),
    )


def profile_values(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null and distinct counts and min/max per column, materialized in ``spark``."""
    numeric_value = coalesce("double", "bigint")
    n_distinct = count_distinct(when(col("has_value"), struct(*_SCALAR_TYPES)))
    metrics = {
        "n_rows": count("*"),
        "n_null": count_if(~col("has_value")),
        "n_distinct": when(F.max("field_type").isin(*_SCALAR_TYPES), n_distinct),
        "min_number": F.min(numeric_value),
        "max_number": F.max(numeric_value),
        "min_text": F.min("string"),
        "max_text": F.max("string"),
    }
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    return _unpivot_and_profile(
        spark, tables, lambda cells: cells.groupBy(*_FIELD_KEY).agg(*aggregates)
    )


def _unpivot_and_profile(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    profile_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Unpivot all tables to one row per cell and profile them in a single aggregation."""
    unpivoted = []
    for dataset, df in (tables or {"": spark.range(0)}).items():
        # Reference columns by position, since their names may contain special characters.
        aliases = [f"_{i}" for i in range(len(df.columns))]
        cells = array(*map(_build_cell_struct, df.schema, map(col, aliases)))
        unpivoted.append(
            df.toDF(*aliases).select(lit(dataset).alias("dataset"), inline(cells))
        )
    return ScratchSpace(spark).save(profile_fn(reduce(DataFrame.union, unpivoted)))


def _build_cell_struct(field: StructField, value: Column) -> Column:
    field_type = (
        field.dataType.simpleString().partition("<")[0].replace("map", "struct")
    )
    return struct(
        lit(field.name).alias("field_name"),
        lit(field_type).alias("field_type"),
        value.isNotNull().alias("has_value"),
        *(
            (value if field_type == name else lit(None).cast(name)).alias(name)
            for name in _SCALAR_TYPES
        ),
    )
