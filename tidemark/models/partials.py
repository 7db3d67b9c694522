"""Distributed sums of per-partition statistics.

Many learners here need, per pass over the data, a fixed-size vector of sums
(gradients, Hessians, Gram matrices, class moments). Each partition computes
its part with NumPy on Arrow batches. A few short vectors go to the driver as
they are; more or longer ones are cut into blocks that Spark adds up first, so
the driver receives one vector whatever the data size.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

DEFAULT_FANOUT = 256
BLOCK = 8_192               # doubles that one task adds up at a time
MAX_COLLECTED = 2_000_000   # doubles that all partitions together may send to the driver


def feature_matrix(batch: pa.RecordBatch, col: str = "features") -> np.ndarray:
    """Rows of an array column as a matrix; missing values are NaN."""
    values = batch.column(col)
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False).reshape(len(values), -1)


def column(batch: pa.RecordBatch, col: str) -> np.ndarray:
    return batch.column(col).to_numpy(zero_copy_only=False)


def sum_partials(df: DataFrame, fn: Callable[[pa.RecordBatch], np.ndarray], size: int,
                 fanout: int = DEFAULT_FANOUT) -> np.ndarray:
    """Return the sum over all partitions of ``fn(batch)``, a 1-D array of ``size``."""
    n = df.rdd.getNumPartitions()
    direct = n <= fanout and n * size <= MAX_COLLECTED
    block = size if direct else BLOCK

    def partial(batches):
        total, found = np.zeros(size, dtype=np.float64), False
        for batch in batches:
            if batch.num_rows:
                total += fn(batch)
                found = True
        part = TaskContext.get().partitionId()
        for start in range(0, size if found else 0, block):
            yield pa.RecordBatch.from_pydict({"start": pa.array([start], pa.int64()), "part": pa.array([part], pa.int64()),
                                              "v": pa.array([total[start:start + block].tobytes()], pa.binary())})

    def added(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("part")    # the same order of additions in every run
        total = sum(np.frombuffer(v) for v in group["v"])
        return pd.DataFrame({"start": group["start"].iloc[:1], "part": 0, "v": [total.tobytes()]})

    schema = "start long, part long, v binary"
    parts = df.mapInArrow(partial, schema)
    if not direct:
        parts = parts.groupBy("start").applyInPandas(added, schema)
    total = np.zeros(size, dtype=np.float64)
    for start, _, v in parts.collect():
        total[start:start + len(v) // 8] += np.frombuffer(v)
    return total
