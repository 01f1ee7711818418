"""Parsing headerless connection-record lines into typed records, with a quarantine for bad lines.

Every line is split on commas after removing trailing carriage returns; each field is trimmed of
spaces. A line is valid with 43 fields, or 42 (no difficulty), when every numeric field parses
(whole numbers for integer fields, decimals for rate fields) and the four text fields are
non-empty. Everything is column expressions, so parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The 43 fields of a connection record, in file order, with their types.
FIELDS = [
    ("duration", "long"), ("protocol_type", "string"), ("service", "string"), ("flag", "string"),
    ("src_bytes", "long"), ("dst_bytes", "long"), ("land", "long"), ("wrong_fragment", "long"),
    ("urgent", "long"), ("hot", "long"), ("num_failed_logins", "long"), ("logged_in", "long"),
    ("num_compromised", "long"), ("root_shell", "long"), ("su_attempted", "long"), ("num_root", "long"),
    ("num_file_creations", "long"), ("num_shells", "long"), ("num_access_files", "long"),
    ("num_outbound_cmds", "long"), ("is_host_login", "long"), ("is_guest_login", "long"),
    ("count", "long"), ("srv_count", "long"), ("serror_rate", "double"), ("srv_serror_rate", "double"),
    ("rerror_rate", "double"), ("srv_rerror_rate", "double"), ("same_srv_rate", "double"),
    ("diff_srv_rate", "double"), ("srv_diff_host_rate", "double"), ("dst_host_count", "long"),
    ("dst_host_srv_count", "long"), ("dst_host_same_srv_rate", "double"), ("dst_host_diff_srv_rate", "double"),
    ("dst_host_same_src_port_rate", "double"), ("dst_host_srv_diff_host_rate", "double"),
    ("dst_host_serror_rate", "double"), ("dst_host_srv_serror_rate", "double"),
    ("dst_host_rerror_rate", "double"), ("dst_host_srv_rerror_rate", "double"), ("label", "string"),
    ("difficulty", "int"),
]
TEXT_FIELDS = ["protocol_type", "service", "flag", "label"]
CATEGORY_FIELDS = ["protocol_type", "service", "flag"]
NUMERIC_FIELDS = [name for name, kind in FIELDS if kind in ("long", "double")]
TRAIN_FILE = "kdd_train.csv"
TEST_FILE = "kdd_test.csv"

_WHOLE = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _field(parts: Column, i: int) -> Column:
    return F.trim(F.element_at(parts, i + 1))


def _parses(value: Column, kind: str) -> Column:
    if kind == "string":
        return value != F.lit("")
    if kind == "double":
        return value.rlike(_DECIMAL)
    return value.rlike(_WHOLE) & value.try_cast(kind).isNotNull()


def parse_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into (records, quarantine). Records keep line_id, file and line_no."""
    body = F.regexp_replace(F.col("line"), r"\r+$", "")
    parts = F.split(body, ",", -1)
    # A generator's output is computed once per line; a plain column would be copied into every check.
    split = F.struct(body.alias("_body"), parts.alias("_parts"))
    staged = lines.select("line_id", "file", "line_no", F.inline(F.array(split))).withColumn("_n", F.size("_parts"))
    checks = []
    for i, (name, kind) in enumerate(FIELDS):
        value = _field(F.col("_parts"), i)
        ok = _parses(value, kind)
        if name == "difficulty":
            ok = (F.col("_n") == 42) | ok
        checks.append(ok)
    all_ok = checks[0]
    for c in checks[1:]:
        all_ok = all_ok & c
    text_ok = F.lit(True)
    for name in TEXT_FIELDS:
        text_ok = text_ok & (_field(F.col("_parts"), [f for f, _ in FIELDS].index(name)) != F.lit(""))
    reason = (F.when(F.trim(F.col("_body")) == "", F.lit("empty line"))
              .when(~F.col("_n").isin(42, 43), F.lit("field count"))
              .when(~text_ok, F.lit("empty text field"))
              .when(~all_ok, F.lit("unparsable number")))
    judged = staged.withColumn("_reason", reason)
    typed = []
    for i, (name, kind) in enumerate(FIELDS):
        value = _field(F.col("_parts"), i)
        if name == "difficulty":
            value = F.when(F.col("_n") == 43, value)
        typed.append((value if kind == "string" else value.try_cast(kind)).alias(name))
    records = judged.where(F.col("_reason").isNull()).select("line_id", "file", "line_no", *typed)
    quarantine = judged.where(F.col("_reason").isNotNull()).select(
        "line_id", "file", "line_no", F.col("_reason").alias("reason"))
    return records, quarantine


def record_columns() -> list[str]:
    return ["line_id", "file", "line_no", *[name for name, _ in FIELDS]]
