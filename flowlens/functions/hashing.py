"""Reproducible per-row random draws computed from a row key.

A draw is ``u(id, purpose, seed)``: the first 13 hex digits of ``md5('<id>:<purpose>:<seed>')``
read as an integer and divided by 2^52, so it lies in [0, 1). It depends only on the key, never on
partitioning or row order, and any SQL engine with md5 reproduces it. Each operator uses its own
purpose string so that, for example, sampling and splitting are not correlated.
"""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = float(2 ** 52)


def _as_col(key) -> Column:
    return F.col(key) if isinstance(key, str) else key


def uniform(key, purpose: str, seed: int | str = 0) -> Column:
    """Draw in [0, 1) from ``key`` (a column or column name), ``purpose`` and ``seed``."""
    text = F.concat_ws(":", _as_col(key).cast("string"), F.lit(str(purpose)), F.lit(str(seed)))
    digits = F.substring(F.md5(text), 1, 13)
    return F.conv(digits, 16, 10).cast("long") / F.lit(TWO_POW_52)


def uniform_from(key, purpose: Column, seed: int | str = 0) -> Column:
    """Like :func:`uniform`, with the purpose taken from a column (e.g. one per repeat)."""
    text = F.concat_ws(":", _as_col(key).cast("string"), purpose.cast("string"), F.lit(str(seed)))
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("long") / F.lit(TWO_POW_52)


def uniform_value(key, purpose: str, seed: int | str = 0) -> float:
    """The same draw computed in Python, for small parameter tables and tests."""
    text = f"{key}:{purpose}:{seed}".encode()
    return int(hashlib.md5(text).hexdigest()[:13], 16) / TWO_POW_52


def gaussian(key, purpose: str, seed: int | str = 0) -> Column:
    """Standard normal draw by the Box-Muller transform of two independent uniform draws."""
    u1 = uniform(key, f"{purpose}:radius", seed)
    u2 = uniform(key, f"{purpose}:angle", seed)
    return F.sqrt(-2.0 * F.log(F.lit(1.0) - u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def uniform_sql(key_sql: str, purpose: str, seed: int | str = 0) -> str:
    """DuckDB expression of the same draw, used by expected-result SQL."""
    return (f"(('0x' || substr(md5(CAST({key_sql} AS VARCHAR) || ':{purpose}:{seed}'), 1, 13))::BIGINT"
            f" / 4503599627370496.0)")
