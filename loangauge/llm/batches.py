"""Helpers for applying Python functions to texts and groups of rows in bounded-size batches."""

from collections.abc import Callable, Iterable, Iterator
from functools import wraps
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Small enough that the arrays derived from a text chunk roughly fit in the CPU cache.
CHUNK_BYTES = 256 * 1024

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * 1024 * 1024


def with_small_batches(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an entry point to set a small Arrow batch size on its session, unless one is already configured.

    A batch of ten thousand documents takes tens of megabytes, and each task holds several copies of it
    off-heap. The operators themselves never modify the session configuration.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
            spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
        return job(spark, *args, **kwargs)

    return wrapper


def map_texts(
    text_col: Column, func: Callable[[list[str]], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to a column of non-null texts as an Arrow UDF, in small chunks of whole texts."""

    def process_batch(texts: pa.Array) -> pa.Array:
        chunk_ids = (
            np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // CHUNK_BYTES
        )
        boundaries = [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(texts)]
        return pa.concat_arrays(
            [func(texts[start:end].to_pylist()) for start, end in pairwise(boundaries)]
        )

    return F.arrow_udf(process_batch, result_type)(text_col)


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[dict]], Iterable[dict]],
    schema: str,
    batch_size: int = 256,
) -> DataFrame:
    """Stream each partition's rows, in order and as dictionaries, through the generator ``func``."""
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, batch_size)
            for batch in batches
            for start in range(0, len(batch), batch_size)
        )
        output_rows = iter(func(row for chunk in chunks for row in chunk.to_pylist()))
        while output_batch := list(islice(output_rows, batch_size)):
            yield pa.RecordBatch.from_pylist(output_batch, arrow_schema)

    return df.mapInArrow(process_partition, output_schema)


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition and sort within partitions by ``keys``, with a fixed partition count so AQE cannot coalesce it.

    Partitioning on a hash of the keys stops Spark from reusing an earlier, coalesced shuffle on the same keys.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, F.xxhash64(*keys)).sortWithinPartitions(*keys)


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))
