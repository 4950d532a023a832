"""Process Arrow batches in Python in size-bounded chunks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

CHUNK_BYTES = 8 * 1024 * 1024
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession, max_bytes: int) -> None:
    """Limit Arrow batches to about ``max_bytes`` for the rest of the session, unless a limit is already set.

    The JVM and every Python worker, including idle ones, retain off-heap buffers sized for their largest batch.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, max_bytes)


def iter_chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a batch into row slices that each hold about ``max_bytes`` of text, plus at most one long text."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    starts = np.flatnonzero(np.diff(ends // max_bytes, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def map_texts(
    texts: Column,
    make_mapper: Callable[[], Callable[[pa.Array], list]],
    return_type: pa.DataType,
) -> Column:
    """Compute one value per text with an Arrow UDF, while the other columns stay in the JVM.

    ``make_mapper`` runs once per task and returns a function that maps a chunk of texts to a list of values.
    """

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapper = make_mapper()
        for batch in batches:
            yield pa.concat_arrays(
                [
                    pa.array(mapper(batch[rows]), return_type)
                    for rows in iter_chunk_slices(batch)
                ]
            )
        # Release memory, since this worker may stay idle while workers for another kind of operation need it.
        pa.default_memory_pool().release_unused()

    return arrow_udf(map_batches, from_arrow_type(return_type))(texts)


def binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of the slices of ``values`` between consecutive ``bounds``."""
    offsets = np.asarray(bounds, np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
