"""Helpers for running numpy code over texts inside Spark tasks, in batches of a few megabytes."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelrank.llm.corpus import text_or_empty

# Approximate bytes of text per function call. A slice always contains at least one whole text.
SLICE_BYTES = 2**21


def map_texts(
    df: DataFrame,
    func: Callable[..., Sequence],
    output_ddl: str,
    arg_cols: Sequence[str] = (),
) -> DataFrame:
    """Replace ``text`` and ``arg_cols`` with the columns in ``output_ddl``, one output row per input row.

    ``func`` receives the texts as a binary Arrow array of UTF-8, with nulls as empty texts, followed by
    the ``arg_cols`` columns. It returns a list, a numpy array or an Arrow array for each new column.
    """
    passthrough_fields = [
        field for field in df.schema if field.name not in ("text", *arg_cols)
    ]
    schema = StructType(passthrough_fields + StructType.fromDDL(output_ddl).fields)
    passthrough_cols = [field.name for field in passthrough_fields]
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slice_bounds(batch["text"]):
                batch_slice = batch[start:end]
                outputs = func(
                    batch_slice["text"].cast(pa.large_binary()),
                    *(batch_slice[name] for name in arg_cols),
                )
                values = [*(batch_slice[name] for name in passthrough_cols), *outputs]
                yield pa.record_batch(
                    [*map(_as_arrow, values, arrow_schema.types)], schema=arrow_schema
                )

    return df.withColumn("text", text_or_empty().cast("binary")).mapInArrow(
        process_batches, schema
    )


def slice_bounds(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Return ``(start, end)`` index ranges that each cover about ``SLICE_BYTES`` of text."""
    slice_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // SLICE_BYTES
    return pairwise([*run_starts(slice_ids), len(texts)])


def cache_per_worker[T](spark: SparkSession, build: Callable[[], T]) -> Callable[[], T]:
    """Return a getter that lazily builds one object per worker and reuses it, with its caches, across tasks."""
    broadcast_state = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(build)})

    def get_or_create() -> T:
        cache = broadcast_state.value
        if "object" not in cache:
            cache["object"] = pickle.loads(cache["recipe"])()
        return cache["object"]

    return get_or_create


def flatten_bytes(texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array by splitting ``data`` at ``offsets``, which are in elements rather than bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array | dict, sizes: np.ndarray) -> pa.ListArray:
    """Split values into consecutive lists of the given sizes. A dict of columns yields lists of structs."""
    if isinstance(values, dict):
        values = pa.StructArray.from_arrays(list(values.values()), list(values))
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given consecutive segment sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows that are equal in all the given columns."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return np.flatnonzero(changed)


def _as_arrow(values, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)
