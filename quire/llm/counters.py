"""Arrays of counters that tasks fill on their own and Spark adds up."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE = 1 << 18
SCHEMA = "slice int, kind string, counts binary"


def _row(k: int, counts: np.ndarray) -> dict:
    counts = counts.astype(np.min_scalar_type(counts.max()))  # most tasks need one byte for each
    return {
        "slice": pa.array([k], pa.int32()), "kind": pa.array([counts.dtype.str]),
        "counts": pa.array([counts.tobytes()], pa.binary()),
    }


def slices(counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A row for each slice of a task's counters that is not all zero."""
    for k in range(0, len(counts), SLICE):
        if counts[k : k + SLICE].any():
            yield pa.record_batch(_row(k // SLICE, counts[k : k + SLICE]))


def _add(key: tuple, table: pa.Table) -> pa.Table:
    parts = zip(table["counts"], table["kind"].to_pylist())
    return pa.table(_row(key[0].as_py(), sum(np.frombuffer(x.as_buffer(), kind).astype(np.int64) for x, kind in parts)))


def total(tasks: DataFrame, size: int) -> np.ndarray:
    """The sum of all tasks' slices: one array of ``size`` counters, however many rows were counted.

    It is added up in two steps, so that no task gathers the slices of more
    than a few hundred others.
    """
    lots = tasks.withColumn("lot", (F.spark_partition_id() / 256).cast("int"))
    lots = lots.groupBy("slice", "lot").applyInArrow(_add, SCHEMA)
    counts = np.zeros(size, np.int64)
    for row in lots.groupBy("slice").applyInArrow(_add, SCHEMA).toLocalIterator():
        part = np.frombuffer(row["counts"], row["kind"])
        counts[row["slice"] * SLICE : row["slice"] * SLICE + len(part)] = part
    return counts
