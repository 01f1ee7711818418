"""Vectorised per-batch kernels over Arrow record batches (``mapInArrow``).

Spark partitions the rows; each task hands bounded Arrow batches (``maxRecordsPerBatch`` rows) to
a NumPy kernel. Array columns arrive as 2-D float arrays, and the kernel returns columns of equal
length (it may emit several output rows per input row, e.g. one per feature). This is the path
for model evaluations and explainers whose arithmetic is a dense matrix product per batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructType, _parse_datatype_string


# Python workers are forked from a daemon: a threaded BLAS pool started before the fork can
# deadlock on large products, and Spark already runs one task per core. Workers of these kernels
# therefore run single-threaded BLAS (PySpark starts a separate daemon for this environment).
SINGLE_THREAD_ENV = {"OPENBLAS_NUM_THREADS": "1", "OMP_NUM_THREADS": "1", "MKL_NUM_THREADS": "1"}


def dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Matrix product of two 2-D arrays (single-threaded BLAS inside workers)."""
    return a @ b


def to_numpy(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type) or pa.types.is_large_list(column.type):
        n = len(column)
        if n == 0:
            return np.zeros((0, 0))
        values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
        width = len(values) // n if n else 0
        return values.reshape(n, width)
    return column.to_numpy(zero_copy_only=False)


def _to_arrow(values, field) -> pa.Array:
    if isinstance(values, pa.Array):
        return values
    if isinstance(field.dataType, ArrayType):
        arr = np.asarray(values, dtype=float)
        n, width = (arr.shape[0], arr.shape[1]) if arr.ndim == 2 else (0, 0)
        offsets = pa.array(np.arange(0, (n + 1) * width, width if width else 1)[: n + 1], pa.int32())
        return pa.ListArray.from_arrays(offsets, pa.array(arr.reshape(-1), pa.float64()))
    return pa.array(values)


def spread(df: DataFrame, key: str = "row_id") -> DataFrame:
    """Hash-partition rows over the cluster's default parallelism when the input has fewer
    partitions than that (a small file is one partition); large inputs are left as they are.
    Used before compute-heavy kernels, where one task per core matters more than the shuffle."""
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, key)


def map_batches(df: DataFrame, kernel: Callable[[dict], dict], schema: str | StructType,
                columns: Sequence[str] | None = None) -> DataFrame:
    """Run ``kernel(batch) -> columns`` over Arrow batches of ``df[columns]``.

    ``batch`` maps column names to NumPy arrays (array columns as 2-D arrays). The returned dict
    must hold every field of ``schema``; Arrow conversion follows the declared types.
    """
    from flowlens.session import ship_package

    ship_package(df.sparkSession)
    for key, value in SINGLE_THREAD_ENV.items():
        df.sparkSession.sparkContext.environment.setdefault(key, value)
    out_schema = schema if isinstance(schema, StructType) else _parse_datatype_string(schema)
    source = df.select(*columns) if columns else df

    def run(batches):
        for rb in batches:
            if rb.num_rows == 0:
                continue
            batch = {name: to_numpy(rb.column(i)) for i, name in enumerate(rb.schema.names)}
            result = kernel(batch)
            arrays = [_to_arrow(result[f.name], f) for f in out_schema.fields]
            yield pa.RecordBatch.from_arrays(
                [a.cast(_arrow_type(f)) if not isinstance(f.dataType, ArrayType) else a
                 for a, f in zip(arrays, out_schema.fields)],
                names=[f.name for f in out_schema.fields])

    return source.mapInArrow(run, out_schema)


def _arrow_type(field) -> pa.DataType:
    name = field.dataType.typeName()
    return {"long": pa.int64(), "integer": pa.int32(), "double": pa.float64(), "string": pa.string(),
            "boolean": pa.bool_(), "float": pa.float32(), "short": pa.int16()}.get(name, pa.string())
