"""Shared Spark SQL and Arrow helpers for consistent text handling across operators."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotewright.functions.columns import project

# Word delimiters: space and the ASCII range from tab to carriage return.
WHITESPACE = " \t\n\x0b\x0c\r"


def sanitize_text(column: str) -> str:
    """Return a SQL expression that replaces null with an empty string and invalid UTF-8 with U+FFFD."""
    return f"coalesce(make_valid_utf8({column}), '')"


# Identifies a row even if ids are duplicated or null, and sorts by id. The cast matches the key's type
# once stored; otherwise a join would add its own cast and reshuffle rows that are already partitioned.
ROW_KEY = f"CAST(struct(doc_id, xxhash64({sanitize_text('text')})) AS struct<id: bigint, hash: bigint>)"


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Return each document's `row_key` and sanitized `text`."""
    return project(docs, row_key=ROW_KEY, text=sanitize_text("text"))


def filter_by_row_keys(docs: DataFrame, row_keys: DataFrame) -> DataFrame:
    """Return one full row of `docs` for each `row_key` in `row_keys`. Texts are shuffled only once."""
    deduplicated = project(docs, row_key=ROW_KEY, whole="struct(*)").dropDuplicates(
        ["row_key"]
    )
    return deduplicated.join(row_keys.select("row_key"), "row_key", "left_semi").select(
        "whole.*"
    )


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, slice_bytes: int
) -> Callable[..., Column]:
    """Wrap `func` as an Arrow UDF that takes SQL expressions, the first of which is the text.

    `func` receives sanitized texts in slices of about `slice_bytes` to bound memory usage.
    """

    @F.arrow_udf(return_type)
    def apply_in_slices(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for start, end in batch_ranges(to_utf8_buffer(columns[0])[1], slice_bytes):
                yield func(*(column[start:end] for column in columns))

    return lambda text_expr, *other_exprs: apply_in_slices(
        *map(F.expr, (sanitize_text(text_expr), *other_exprs))
    )


def batch_ranges(bounds: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Group the items delimited by `bounds` into index ranges of about `target_size`, without splitting an item."""
    starts = np.unique(bounds[:-1] // target_size, return_index=True)[1]
    return pairwise([*starts.tolist(), len(bounds) - 1])


def group_starts(batch: pa.RecordBatch, *columns: str) -> np.ndarray:
    """Return the start index of each run of consecutive rows with equal values in `columns`."""
    is_start = np.arange(len(batch)) == 0
    for column in columns:
        values = batch[column].to_numpy(False)
        is_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes, and the offsets that delimit each text."""
    _, offsets, data = texts.buffers()
    is_large_type = texts.type in (pa.large_string(), pa.large_binary())
    bounds = np.frombuffer(
        offsets, np.int64 if is_large_type else np.int32, texts.offset + len(texts) + 1
    )[texts.offset :]
    return np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], (
        bounds - bounds[0]
    ).astype(np.int64)


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets. The inverse of `to_utf8_buffer`."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def is_code_point_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that start a code point."""
    return (data & 0xC0) != 0x80


def to_code_point_offsets(
    data: np.ndarray, *byte_offsets: np.ndarray
) -> list[np.ndarray]:
    """Convert arrays of UTF-8 byte offsets to code point offsets."""
    continuations = np.flatnonzero(~is_code_point_start(data))
    return [
        offsets - np.searchsorted(continuations, offsets) for offsets in byte_offsets
    ]


def lengths_to_bounds(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert lengths to offsets: their cumulative sum with a leading zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by `starts` and `lengths`."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def to_list_array(values: pa.Array | np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Build an Arrow struct array from the named fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
