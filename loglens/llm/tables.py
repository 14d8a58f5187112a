"""Readers and small helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from loglens.session import run_dir


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The Parquet table ``<base>/<name>.parquet`` (a file or a folder of part files)."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def store(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once into the shared folder and read it back.

    Later plans read the files, so lost executors cost no recomputation of what
    lies before them.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_slices(df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]], schema: str,
               text: str = "text", slice_bytes: int = 8 << 20) -> DataFrame:
    """``mapInArrow`` over slices of about ``slice_bytes`` of the column ``text``.

    ``make`` runs once per task and returns the function for one slice.  A slice
    holds at least one row, however long its text is.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = make()
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = max(1, int(batch.num_rows * slice_bytes / max(1, batch.column(text).nbytes)))
            for start in range(0, batch.num_rows, rows):
                yield step(batch.slice(start, rows))
    return df.mapInArrow(run, schema)
