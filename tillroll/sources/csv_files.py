"""CSV scan and sink.

The sink writes UTF-8 CSV with a header, comma separated; a field holding the
separator, a quote or a line break is quoted, inner quotes are doubled, text
is never trimmed, nulls are empty fields and empty text is a quoted empty
field.  Timestamps are written as yyyy-MM-dd HH:mm:ss.  Reading back with the
same rules and a declared schema gives the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schema import CSV_TIMESTAMP_FORMAT, PREPARED_SCHEMA, RAW_CSV_NULL_TOKENS
from tillroll.sources.tables import normalize_headers, require_columns

# Writer and reader options shared by sink and scan.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "timestampNTZFormat": CSV_TIMESTAMP_FORMAT,
}

# A file whose fields may span lines is read by one task, so files stay small.
LINES_PER_FILE = 500_000

# On read, an unquoted empty field comes back as the null marker and a quoted
# empty field as empty text; a marker that cannot occur in a file keeps the
# two apart.
_READ_NULL_MARKER = "\u0000"

# Spark does not know the Python name for Latin-1.
_CHARSETS = {"latin1": "ISO-8859-1", "latin-1": "ISO-8859-1"}


def write_csv(df: DataFrame, path: str, **options: str) -> None:
    """Write ``df`` as a CSV folder of files with at most ``LINES_PER_FILE`` rows, replacing earlier output."""
    df.write.mode("overwrite").options(**{**CSV_OPTIONS, "maxRecordsPerFile": str(LINES_PER_FILE), **options}).csv(path)


def read_csv_text(spark: SparkSession, path: str, sep: str = ",", encoding: str = "UTF-8",
                  mode: str = "FAILFAST", multi_line: bool = True) -> DataFrame:
    """Scan a CSV file or folder with a header, every column as text.

    Quoted fields may span lines, which keeps each file in one task; with
    ``multi_line`` off, large files are split among tasks.  Malformed rows fail the read unless
    ``mode`` says otherwise.
    """
    return (spark.read.options(**{**CSV_OPTIONS, "sep": sep, "encoding": _CHARSETS.get(encoding.lower(), encoding),
                                  "nullValue": _READ_NULL_MARKER, "emptyValue": "", "multiLine": str(multi_line).lower(),
                                  "mode": mode,
                                  "inferSchema": "false"})
            .csv(path))


def cast_by_name(text: DataFrame, schema: T.StructType) -> DataFrame:
    """Match columns by header name, in any order, and cast to ``schema``.

    Fails naming the columns the file lacks.
    """
    require_columns(text, schema.fieldNames(), "CSV input")
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.TimestampNTZType):
            c = F.to_timestamp_ntz(c, F.lit(CSV_TIMESTAMP_FORMAT))
        else:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return text.select(*cols)


def read_prepared_csv(spark: SparkSession, path: str, encoding: str = "UTF-8", sep: str = ",",
                      multi_line: bool = True) -> DataFrame:
    """Read a folder of prepared lines written by ``write_csv``; nothing is derived."""
    return cast_by_name(read_csv_text(spark, path, sep, encoding, multi_line=multi_line), PREPARED_SCHEMA)


def scan_raw_csv(spark: SparkSession, path: str, sep: str = ",", encoding: str = "latin1",
                 mode: str = "FAILFAST", null_tokens: Sequence[str] = RAW_CSV_NULL_TOKENS,
                 multi_line: bool = True) -> DataFrame:
    """Scan a raw invoice CSV: text columns with snake-case names.

    Empty fields and the ``null_tokens`` become null; other text is kept as
    written.  A file without a header row fails, since it has no columns to
    find by name.
    """
    text = normalize_headers(read_csv_text(spark, path, sep, encoding, mode, multi_line))
    if not text.columns:
        raise ValueError(f"no header row in {path}")
    tokens = list(null_tokens)
    return text.select(*[F.when(~F.col(c).isin(tokens), F.col(c)).alias(c) for c in text.columns])
