"""Arrow batch helpers that keep Python worker memory independent of the amount of text in a batch."""

import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_BYTES = 2 * 2**20
# Both the JVM and the Python worker buffer a full batch, outside the executor heap.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 * CHUNK_BYTES)}


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into chunks holding at most ``chunk_bytes`` bytes of ``column``, plus one row."""
    for batch in batches:
        chunk_ids = (
            np.cumsum(pc.binary_length(batch[column]).fill_null(0).to_numpy())
            // chunk_bytes
        )
        chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
        for start, stop in pairwise([*chunk_starts, batch.num_rows]):
            yield batch.slice(start, stop - start)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_column(rows: Sequence[np.ndarray], dtype: type) -> pa.ListArray:
    """Build an Arrow list array with one list per row, reinterpreting the bits as ``dtype``."""
    values = np.concatenate([np.empty(0, dtype), *(row.view(dtype) for row in rows)])
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(row) for row in rows]).astype(np.int32), values
    )


def list_column_to_arrays(column: pa.ListArray) -> list[np.ndarray]:
    """Return each list in ``column`` as a NumPy view. The column must not contain nulls."""
    values = column.values.to_numpy()
    offsets = column.offsets.to_numpy()
    return [values[start:stop] for start, stop in pairwise(offsets)]
