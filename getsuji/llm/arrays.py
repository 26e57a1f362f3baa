"""Helpers for processing text and token lists within a task as flat NumPy arrays, in blocks of bounded size."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from uuid import uuid4

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Small enough for a block and its derived arrays to fit in the CPU cache.
BLOCK_BYTES = 1 << 19
# The JVM and the Python worker each hold several copies of a batch outside Spark-managed memory.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1 << 21

Blocks = Iterator[pa.RecordBatch]


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's run index and position within that run, given the run lengths."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - lengths_to_offsets(lengths)[run_ids]


def take_runs(
    items: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Gather the runs with the given starts and lengths into a flat array, and return it with their offsets."""
    offsets = lengths_to_offsets(lengths)
    return (
        items[np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])],
        offsets,
    )


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the rows in each run. Empty runs sum to zero."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(
        (len(non_empty), *values.shape[1:]), np.result_type(values, np.int64)
    )
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def unpack_binary(
    values: pa.Array, dtype: type | np.dtype = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat zero-copy view of a string or binary array, and its offsets. The array must have no nulls."""
    is_large = values.type in (pa.large_string(), pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(
        offsets, np.int64 if is_large else np.int32, values.offset + len(values) + 1
    )
    offsets = offsets[values.offset :].astype(np.int64)
    items = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return items, (offsets - offsets[0]) // items.itemsize


def pack_binary(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat items and offsets. The inverse of `unpack_binary`."""
    offsets_buffer = pa.array(offsets * items.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(items)]
    )


def iter_block_slices(values: pa.Array) -> Iterator[slice]:
    """Return consecutive slices of about `BLOCK_BYTES`. Values are never split, so large ones can exceed this."""
    is_list = pa.types.is_list(values.type)
    offsets = (
        values.offsets.to_numpy().astype(np.int64) * 4
        if is_list
        else unpack_binary(values)[1]
    )
    # Add a fixed per-row overhead to cap the row count of a block even when values are very short.
    cumulative_bytes = offsets[:-1] + 256 * np.arange(len(values))
    starts = np.flatnonzero(
        np.diff(cumulative_bytes // BLOCK_BYTES, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def extract_windows(
    items: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int, padding: int
) -> np.ndarray:
    """Extract a window of `width` items at each start, padding positions at or beyond the corresponding end."""
    windows = sliding_window_view(np.pad(items, (0, width)), width)[starts]
    windows[np.arange(width) >= (ends - starts)[:, None]] = padding
    return windows


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


class _PickledByValue:
    """Wrapper that unpickles to the wrapped value, even where the value's class is not installed."""

    def __init__(self, value: object):
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size. Each Python worker deserialises it once and caches it across tasks."""
    return spark.sparkContext.broadcast(_PickledByValue(model))


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size in bytes for long texts, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def map_blocks(
    df: DataFrame, func: Callable[[Blocks], Blocks], schema: str, sized_by: str = "text"
) -> DataFrame:
    """Apply `func` to blocks of rows via `mapInArrow`. The `sized_by` column sets block size and must not be null."""

    def process_batches(batches: Blocks) -> Blocks:
        return func(
            batch[block]
            for batch in batches
            for block in iter_block_slices(batch[sized_by])
        )

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_batches, schema)


def with_arrow_columns(
    df: DataFrame, func: Callable[..., Sequence], schema: str, *inputs: Column
) -> DataFrame:
    """Add or replace the columns in `schema` by calling `func` on blocks of `inputs`, passed as Arrow arrays.

    The first input determines the block size and must not be null. Columns not in `inputs` stay in the JVM.
    """
    _limit_arrow_batch_size(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def compute_block(columns: Sequence[pa.Array]) -> pa.Array:
        outputs = zip(func(*columns), fields, strict=True)
        return pa.StructArray.from_arrays(
            [pa.array(values, field.type) for values, field in outputs], fields=fields
        )

    def compute_batch(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                compute_block([column[block] for column in columns])
                for block in iter_block_slices(columns[0])
            ]
        )

    # Mark the UDF as nondeterministic so the optimiser does not re-evaluate it for a filter on its result.
    batch_udf = arrow_udf(compute_batch, return_type).asNondeterministic()
    temp_column = f"_{uuid4().hex}"
    output_columns = {field: col(temp_column)[field] for field in return_type.names}
    return (
        df.withColumn(temp_column, batch_udf(*inputs))
        .withColumns(output_columns)
        .drop(temp_column)
    )
