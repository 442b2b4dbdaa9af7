"""Dataset schemas. All fields are nullable and no key constraints are enforced."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_ID = LongType()
_NAMESPACE = IntegerType()
_TEXT = StringType()
_TIME = TimestampType()


def _schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# The four tables of a wiki dump. Dumps store the redirect flag as the string "true" or "false".
PAGE = _schema(
    page_id=_ID,
    page_title=_TEXT,
    page_namespace=_NAMESPACE,
    page_content_model=_TEXT,
    page_is_redirect=_TEXT,
)
PAGELINKS = _schema(pl_from=_ID, pl_from_namespace=_NAMESPACE, pl_target_id=_ID)
REDIRECT = _schema(
    rd_from=_ID, rd_namespace=_NAMESPACE, rd_title=_TEXT, rd_fragment=_TEXT
)
LINKTARGET = _schema(lt_id=_ID, lt_title=_TEXT, lt_namespace=_NAMESPACE)
DUMP_TABLES = {
    "page": PAGE,
    "pagelinks": PAGELINKS,
    "redirect": REDIRECT,
    "linktarget": LINKTARGET,
}

_CHANGE = _schema(change_id=_ID, changed_at=_TIME, logged_at=_TIME, change_type=_TEXT)
LINK_CHANGES = StructType([*_CHANGE, *PAGELINKS])
PAGE_CHANGES = StructType([*_CHANGE, *PAGE])

PAIRS = _schema(page_a=_ID, page_b=_ID)
COMPONENTS = _schema(pageid=_ID, component_id=_ID)

INPUTS = {
    **{f"wiki_{name}": schema for name, schema in DUMP_TABLES.items()},
    "link_changes": LINK_CHANGES,
    "page_changes": PAGE_CHANGES,
    "related_pairs": PAIRS,
    "page_topics": _schema(page_id=_ID, topic=_TEXT, held_out=BooleanType()),
    "dump_lines": _schema(line_id=_ID, dataset=_TEXT, raw_line=_TEXT),
}
