"""Utilities for processing text within tasks as size-bounded batches, byte buffers or words."""

import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from linkweave.llm.arrays import lengths_to_offsets, runs

BATCH_BYTES = 4 << 20
# Annotators also hold models and caches, which leaves less memory for intermediate arrays.
ANNOTATION_BATCH_BYTES = 2 << 20

Annotator = Callable[..., dict[str, pa.Array | np.ndarray | list]]


def sanitize_text(column: str = "text") -> Column:
    """Convert nulls in a text column to empty strings and replace invalid UTF-8 sequences."""
    return make_valid_utf8(coalesce(column, lit("")))


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``(doc_id, text)`` for documents with a non-null ID, the join key for results."""
    docs_with_id = docs.where(col("doc_id").isNotNull())
    return docs_with_id.select(
        col("doc_id").cast("long"), sanitize_text().alias("text")
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``batch_bytes`` of ``text`` to limit memory usage."""
    for batch in batches:
        starts = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )[:-1]
        yield from map(batch.slice, *runs(starts // batch_bytes))


def annotate(
    docs: DataFrame,
    annotator_factory: Callable[..., Annotator],
    model: Iterable,
    schema: str,
    *input_cols: str,
) -> DataFrame:
    """Add the columns in ``schema``, computed from ``text`` and ``input_cols`` without a shuffle.

    ``model`` is broadcast, so it must be plain data of bounded size. ``annotator_factory(*model)``
    returns the function applied to each batch. Each Python worker reuses that function, and
    anything it has cached, across tasks.
    """
    broadcast_state = docs.sparkSession.sparkContext.broadcast({"model": tuple(model)})

    def annotate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in split_batches(
            map(pa.RecordBatch.from_struct_array, batches), ANNOTATION_BATCH_BYTES
        ):
            if "annotator" not in broadcast_state.value:
                broadcast_state.value["annotator"] = annotator_factory(
                    *broadcast_state.value["model"]
                )
            yield pa.record_batch(
                broadcast_state.value["annotator"](*batch.columns)
            ).to_struct_array()

    # Mark the UDF as nondeterministic so that predicate pushdown does not evaluate it twice.
    annotate_udf = arrow_udf(annotate_batches, schema).asNondeterministic()
    return with_struct_fields(
        docs, annotate_udf(F.struct(sanitize_text().alias("text"), *input_cols))
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct)
    fields = {name: col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    return df.withColumns(fields).drop(temp_col)


def temp_column_name() -> str:
    """Generate a unique temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, treating nulls as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``flatten_to_bytes``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


class Words(NamedTuple):
    """Tokenized texts: word bytes, word starts in ``flatten_to_bytes``, and per-text offsets."""

    values: pa.Array
    starts: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace without normalizing the words."""
    data, offsets = flatten_to_bytes(texts)
    in_word = ~is_whitespace(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    inclusive_ends = np.flatnonzero(in_word & ~continues_word[1:])
    values = to_binary_array(
        data[in_word], lengths_to_offsets(inclusive_ends - starts + 1)
    )
    return Words(values, starts, np.searchsorted(starts, offsets))


def hash_strings(values: pa.Array, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each value. For dictionary arrays, each entry is hashed only once."""
    if pa.types.is_dictionary(values.type):
        return hash_strings(values.dictionary, seed)[values.indices.to_numpy()]
    byte_strings = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings, repeat(seed)),
        np.uint64,
        len(byte_strings),
    )
