"""CSV sources and sinks for captures as delivered: headers with stray spaces and repeated names,
headerless files read by position, and exported missing-value tokens.

Nothing is inferred: columns stay text unless a schema is given, and casts are explicit.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def snake_case(name: str) -> str:
    """' Flow Bytes/s' → 'flow_bytes_s'; runs of other characters become one underscore."""
    return re.sub(r"[^0-9a-z]+", "_", name.strip().lower()).strip("_")


def read_flow_csv(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str] | None = None,
                  encoding: str = "ISO-8859-1") -> DataFrame:
    """Capture files with a header: column names normalised to snake_case (a repeated name gets
    a numeric suffix), optionally only ``columns``, plus the source file name as ``capture``.
    Names come from the first header line (one row), since the reader itself renames repeats.

    ISO-8859-1 keeps every byte of a label (e.g. a 0x96 separator) so it can be repaired later.
    """
    sources = list(paths) if not isinstance(paths, str) else paths
    raw = spark.read.option("header", True).option("encoding", encoding).csv(sources)
    header = spark.read.option("encoding", encoding).text(sources).limit(1).first()
    names = next(csv.reader([header[0]])) if header else raw.columns
    seen: dict[str, int] = {}
    renamed = []
    for c in names:
        base = snake_case(c)
        seen[base] = seen.get(base, 0) + 1
        renamed.append(base if seen[base] == 1 else f"{base}_{seen[base] - 1}")
    df = raw.toDF(*renamed).withColumn("capture", F.element_at(F.split(F.input_file_name(), "/"), -1))
    return df.select(*(columns or renamed), "capture")


def read_headerless_csv(spark: SparkSession, path: str | Sequence[str], schema: StructType | str) -> DataFrame:
    """A headerless file whose columns are named and typed by position."""
    return spark.read.schema(schema).option("header", False).csv(path)


def read_with_null_tokens(spark: SparkSession, path: str | Sequence[str], schema: StructType,
                          tokens: Sequence[str] = ("na", "-", "")) -> DataFrame:
    """Read every column as text, turn the missing-value tokens into NULL, then cast to the schema
    (a value that does not convert also becomes NULL)."""
    text = StructType([StructField(f.name, StringType()) for f in schema.fields])
    raw = spark.read.schema(text).option("header", True).option("nullValue", None).csv(path)
    return raw.select(*[F.when(~F.trim(F.col(f.name)).isin(*tokens), F.trim(F.col(f.name)))
                        .try_cast(f.dataType).alias(f.name) for f in schema.fields])


def write_report_csv(df: DataFrame, path: str) -> None:
    """Write a result table as CSV files with a header line each."""
    df.write.mode("errorifexists").option("header", True).csv(path)
