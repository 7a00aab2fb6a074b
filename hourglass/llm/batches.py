"""Shared steps: reading the corpus tables, per-batch Python work, staged tables."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hourglass.session import new_work_dir
from hourglass.sinks.files import note_written, remove_own

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows handed to Python code at a time: bounds a task's memory when texts are long.
SLICE_BYTES = 2 << 20
# Whether Spark removes the shuffle files of a query when it ends.
REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def slices(batches: Iterator[pa.RecordBatch], limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes; a longer row stands alone."""
    for batch in batches:
        start = 0
        while start < batch.num_rows:
            rows = batch.num_rows - start
            while rows > 1 and batch.slice(start, rows).get_total_buffer_size() > 0 \
                    and batch.slice(start, rows).nbytes > limit:
                rows = (rows + 1) // 2
            yield batch.slice(start, rows)
            start += rows


def with_results(df: DataFrame, results: str,
                 compute: Callable[[pa.RecordBatch], list]) -> DataFrame:
    """``df`` with further columns that ``compute`` returns for each batch of rows.

    ``results`` names them with their types, as in ``"a long, b string"``.  An
    input column with the name of a result is replaced by it.
    """
    new = StructType.fromDDL(results)
    taken = {f.name.lower() for f in new}
    kept = [i for i, f in enumerate(df.schema) if f.name.lower() not in taken]
    schema = StructType([df.schema[i] for i in kept] + list(new))
    names = schema.names
    from pyspark.sql.pandas.types import to_arrow_schema
    types = [f.type for f in to_arrow_schema(new)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            made = [pa.array(values, kind) for values, kind in zip(compute(batch), types)]
            yield pa.RecordBatch.from_arrays([batch.column(i) for i in kept] + made, names)

    return df.mapInArrow(run, schema)


def texts(batch: pa.RecordBatch, column: str) -> list[str]:
    """The batch's texts; null counts as empty."""
    return [t or "" for t in batch.column(column).to_pylist()]


def raw_texts(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """The batch's texts as UTF-8 bytes; null counts as empty."""
    column = batch.column(column)
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [t or b"" for t in column.cast(kind).to_pylist()]


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once below the shared checkpoint folder and read back.

    Later steps read the files, so neither a second use nor a lost executor
    repeats the work behind them, and the shuffles behind them are removed.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    before = spark.conf.get(REMOVE_SHUFFLES)
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(REMOVE_SHUFFLES, before)
    note_written(spark, path)
    table = spark.read.schema(df.schema).parquet(path)
    table.staged_in = path
    return table


def discard(*tables: DataFrame) -> None:
    """Remove the files of staged tables that nothing reads any more."""
    for table in tables:
        remove_own(table.sparkSession, table.staged_in)
