"""Supported file formats, with reader and writer options that round-trip text losslessly."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

FORMAT_OPTIONS: dict[str, dict[str, str]] = {
    "parquet": {},
    "json": {"primitivesAsString": "true"},
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}
# By default, Spark reads a JSON line that is corrupt, or has a string of over 20 MB, as a row of nulls.
READ_OPTIONS = FORMAT_OPTIONS | {
    "json": FORMAT_OPTIONS["json"]
    | {"maxStringLen": str(2**31 - 1), "mode": "FAILFAST"}
}

# At this size and above, reading a CSV file in a single task is slower than pre-scanning its lines in parallel.
LARGE_CSV_BYTES = 512 << 20
_CSV_FIELD = r'(?:(?:"[^"\r]*+")++|[^",\r]*+)'
_CSV_RECORD = rf"(?![\x00-\x20]++\z){_CSV_FIELD}(?:,{_CSV_FIELD})*+"


def read_options(spark: SparkSession, path: str, file_format: str) -> dict[str, str]:
    """Return the ``READ_OPTIONS`` for the files currently at ``path``, making large CSV files splittable if safe.

    With ``multiLine`` enabled, Spark reads each CSV file in a single task. The option is unnecessary if every
    line is a complete record. It stays enabled if there are stray quotes, whitespace-only lines or mixed line
    endings, so that the optimization never changes the parsed rows.
    """
    options = READ_OPTIONS[file_format]
    if file_format != "csv":
        return options
    lines = spark.read.text(path, lineSep="\n")
    sample_line = lines.filter(F.col("_metadata.file_size") >= LARGE_CSV_BYTES).first()
    if sample_line is None:
        return options
    line_end = r"\r" if sample_line.value.endswith("\r") else ""
    ambiguous_lines = lines.filter(
        ~F.col("value").rlike(rf"\A{_CSV_RECORD}{line_end}\z")
    )
    return options | {"multiLine": "false"} if ambiguous_lines.isEmpty() else options
