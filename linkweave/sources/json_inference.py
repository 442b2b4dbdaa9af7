"""Schema inference for JSON Lines datasets.

Unlike Spark's built-in inference, this skips malformed lines entirely and keeps fields that differ
only in case or are always empty.
"""

import re
from collections import defaultdict
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    explode,
    from_json,
    inline,
    lit,
    schema_of_variant,
    schema_of_variant_agg,
    try_parse_json,
    when,
)
from pyspark.sql.types import DataType, StructType

from linkweave.functions.json_lines import is_json_object, infer_value_type
from linkweave.session import clone_session
from linkweave.sources.folders import Location

MAX_FIELDS = 20_000

_INFERENCE_CONFIG = {
    "spark.sql.caseSensitive": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Maps type names in a variant schema to the DDL types used for stored columns.
_NESTED_TYPES = {
    "OBJECT<>": "MAP<STRING, STRING>",
    "OBJECT<": "STRUCT<",
    "DECIMAL": "DOUBLE",
    "VARIANT": "STRING",
    "VOID": "STRING",
}
_NAME_OR_TYPE = re.compile(rf"`[^`]*`|\w+:|({'|'.join(_NESTED_TYPES)})(?:\(\d+,\d+\))?")


def read_inferred(
    spark: SparkSession, datasets: Mapping[str, Location]
) -> dict[str, DataFrame]:
    """Read each dataset's well-formed JSON objects with a schema inferred from all its lines.

    Datasets with no fields are omitted. The returned DataFrames belong to a separate,
    case-sensitive session.
    """
    session = clone_session(spark, _INFERENCE_CONFIG)
    json_objects = {
        name: session.read.text(location.uri).where(is_json_object(col("value")))
        for name, location in datasets.items()
    }
    tables = {}
    for name, schema in infer_schemas(json_objects).items():
        corrupt_record_col = "_" * (max(map(len, schema.names)) + 1)
        parsed = from_json(
            "value", schema, {"columnNameOfCorruptRecord": corrupt_record_col}
        )
        tables[name] = json_objects[name].select(inline(array(parsed)))
    return tables


def infer_schemas(json_objects: Mapping[str, DataFrame]) -> dict[str, StructType]:
    """Infer each dataset's schema from the JSON objects in column ``value``, in one aggregation.

    A mix of integers and other numbers widens to double; any other type mix falls back to string.
    """
    if not json_objects:
        return {}
    entries = explode(try_parse_json("value").try_cast("map<string, variant>"))
    fields = reduce(
        DataFrame.union,
        (df.select(lit(name), entries) for name, df in json_objects.items()),
    ).toDF("dataset", "field_name", "value")
    kind = col("kind")
    nested_type = schema_of_variant_agg(
        when(kind.isin("array", "struct"), col("value"))
    )
    field_type = (
        when(bool_and(kind == "array") | bool_and(kind == "struct"), nested_type)
        .when(F.min(kind) == F.max(kind), F.min(kind))
        .when(bool_and(kind.isin("bigint", "double")), "double")
        .otherwise("string")
    )
    inferred_fields = (
        fields.withColumn("written", schema_of_variant("value"))
        .withColumn("kind", infer_value_type(col("written")))
        .groupBy("dataset", "field_name")
        .agg(field_type)
        .take(MAX_FIELDS + 1)
    )
    if len(inferred_fields) > MAX_FIELDS:
        raise ValueError(f"the datasets have more than {MAX_FIELDS} fields")
    schemas = defaultdict(StructType)
    for dataset, field_name, type_ddl in sorted(inferred_fields):
        type_ddl = _NAME_OR_TYPE.sub(
            lambda match: _NESTED_TYPES.get(match[1], match[0]), type_ddl
        )
        schemas[dataset].add(field_name, DataType.fromDDL(type_ddl))
    return dict(schemas)
