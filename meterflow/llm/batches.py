"""Size-bounded batching of text for Python workers, and flat NumPy views of Arrow arrays."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

SLICE_BYTES = 2 * 2**20

Columns = Sequence[pa.Array | np.ndarray | list]


class WorkerLocal[V]:
    """A value that is lazily initialized once per Python worker and reused across tasks."""

    def __init__(self, spark: SparkSession, build: Callable[[], V]) -> None:
        self._slot = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    def get(self) -> V:
        """Return this worker's value, building it on first access."""
        cache = self._slot.value
        if "value" not in cache:
            cache["value"] = cloudpickle.loads(cache["build"])()
        return cache["value"]


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit(""))).alias(column)


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only `doc_id` and sanitized `text` to avoid collisions with an operator's columns."""
    return documents.select(F.col("doc_id").cast("long"), sanitize_text())


def slice_bounds(texts: pa.Array) -> list[slice]:
    """Return row slices of about `SLICE_BYTES` each; a slice may exceed that by one text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy())
    split_indices = np.flatnonzero(np.diff(end_offsets // SLICE_BYTES)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *split_indices, len(texts)])
        if end > start
    ]


def slices(
    batches: Iterator[pa.RecordBatch], text: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split record batches by text size to bound memory usage."""
    for batch in batches:
        yield from (batch[bounds] for bounds in slice_bounds(batch[text]))


def arrow_schema(schema_ddl: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema_ddl: str,
    text: str = "text",
) -> DataFrame:
    """Map each size-bounded batch to the columns returned by `func`, without a shuffle."""
    schema = arrow_schema(schema_ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            yield pa.record_batch(list(func(batch)), schema=schema)

    return df.mapInArrow(process_partition, schema_ddl)


def as_list(values: pa.Array) -> list:
    """Convert a string or binary array to a list; several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_first)


def unpack(
    values: pa.Array | pa.ChunkedArray, dtype: str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary array's data as a flat `dtype` array, along with row offsets."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    flat_values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return flat_values, (offsets - offsets[0]) // flat_values.itemsize


def pack(flat_values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from flat values and row offsets; the inverse of `unpack`."""
    buffers = [
        None,
        pa.py_buffer(offsets * flat_values.itemsize),
        pa.py_buffer(flat_values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
