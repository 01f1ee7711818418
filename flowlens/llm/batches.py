"""Running NumPy kernels over bounded slices of a text column."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType, _parse_datatype_string

from flowlens.session import ship_package

# Text handed to a kernel at once. A single longer text is handed over alone, never cut.
SLICE_BYTES = 2 << 20


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; a null row is empty."""
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if len(offsets) == 0 or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, text: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows that hold at most ``max_bytes`` of text (one row at least)."""
    _, offsets = text_buffer(batch.column(batch.schema.get_field_index(text)))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


def map_texts(df: DataFrame, kernel: Callable[[pa.RecordBatch], dict], schema: str | StructType, text: str = "text",
              max_bytes: int = SLICE_BYTES) -> DataFrame:
    """Apply ``kernel`` to slices of ``df``; it returns the output columns as Arrow arrays."""
    ship_package(df.sparkSession)
    names = schema.names if isinstance(schema, StructType) else _parse_datatype_string(schema).names

    def run(batches):
        for batch in batches:
            for part in slices(batch, text, max_bytes):
                columns = kernel(part)
                out = pa.RecordBatch.from_arrays([columns[n] for n in names], names)
                if out.num_rows:
                    yield out

    return df.mapInArrow(run, schema)
