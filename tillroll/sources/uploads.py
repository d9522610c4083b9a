"""Uploaded CSV text files: headers, field splitting, validation and quarantine.

Uploads arrive as one row per physical line (file_name, line_no, text) with
a manifest giving each file's separator.  Line 1 is the header.  A data line
is split on the separator outside double quotes; a quoted field may hold the
separator, and two quotes inside it stand for one.  Null tokens become null.

A line is good when it has exactly eight fields, its quantity is an
optionally signed integer, its unit price a decimal number with a point and
its invoice time a real d/M/yyyy H:mm time (nulls allowed).  Other non-empty
lines are quarantined with the first failing reason; a file whose header
lacks an invoice column is quarantined as a whole at its line 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import day_first_time
from tillroll.schema import INVOICE_COLUMNS, NULL_TOKENS
from tillroll.store import keep

_QUANTITY = r"^[+-]?\d+$"
_PRICE = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def normalized_name(raw: Column) -> Column:
    """Lower-case, strip surrounding white space, each space becomes '_'."""
    stripped = F.regexp_replace(F.lower(raw), r"(?U)^\s+|\s+$", "")
    return F.regexp_replace(stripped, " ", "_")


def _split_outside_quotes(text: Column, sep: Column) -> Column:
    """Split on the character ``sep`` outside quotes, in one pass from left to right.

    A quote that is never closed runs to the end of the line.
    """
    mark = F.concat(F.lit("\\x{"), F.hex(F.ascii(sep)), F.lit("}"))
    field = F.concat(mark, F.lit('((?:"[^"]*+(?:"|$)|[^"'), mark, F.lit("]++)*+)"))
    return F.regexp_extract_all(F.concat(sep, text), field, F.lit(1))


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, 2, 10**9), '"$', "")
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)


def _null_token(field: Column) -> Column:
    return F.when(~field.isin(NULL_TOKENS), field)


def header_table(feed_text: DataFrame, feed_files: DataFrame) -> DataFrame:
    """One row per uploaded file: separator, header names by position, completeness.

    Columns: file_name, sep, names (normalised names in file order),
    complete (the header names every invoice column).
    """
    headers = (feed_text.where(F.col("line_no") == 1).select("file_name", "text")
               .join(feed_files.select("file_name", "sep"), "file_name"))
    names = F.transform(F.split(F.col("text"), F.concat(F.lit("\\Q"), F.col("sep"), F.lit("\\E")), -1),
                        normalized_name)
    complete = F.lit(True)
    for c in INVOICE_COLUMNS:
        complete = complete & F.array_contains(F.col("names"), F.lit(c))
    return headers.select("file_name", "sep", names.alias("names")).withColumn("complete", complete)


def header_names(feed_text: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Each header field of each file: file_name, position (1-based), raw_name, column_name."""
    headers = (feed_text.where(F.col("line_no") == 1).select("file_name", "text")
               .join(feed_files.select("file_name", "sep"), "file_name"))
    fields = F.split(F.col("text"), F.concat(F.lit("\\Q"), F.col("sep"), F.lit("\\E")), -1)
    return (headers.select("file_name", F.posexplode(fields).alias("pos", "raw_name"))
            .select("file_name", (F.col("pos") + 1).cast("int").alias("position"), "raw_name",
                    normalized_name(F.col("raw_name")).alias("column_name")))


def parse_lines(feed_text: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Every data line of every complete-header file, split, typed and checked.

    Columns: file_name, line_no, text, the eight invoice columns (typed) and
    reason (null for a good line).  Empty lines are left out.  The headers are
    written first, so Spark knows their size when it plans the join with the
    lines.
    """
    headers = keep(header_table(feed_text, feed_files).where("complete"))
    data = feed_text.where((F.col("line_no") > 1) & (F.col("text") != "")).select("file_name", "line_no", "text")
    joined = data.join(headers, "file_name")
    fields = F.transform(_split_outside_quotes(F.col("text"), F.col("sep")), lambda f: _null_token(_unquote(f)))
    parsed = joined.select("file_name", "line_no", "text", "names", fields.alias("fields"))

    def field(name: str) -> Column:
        pos = F.array_position(F.col("names"), F.lit(name)).cast("int")
        return F.get("fields", pos - 1)

    raw = parsed.select("file_name", "line_no", "text", F.size("fields").alias("n_fields"),
                        *[field(c).alias(c) for c in INVOICE_COLUMNS])
    q, p, d = F.col("quantity"), F.col("unit_price"), F.col("invoice_date")
    when_bad = (F.when(F.col("n_fields") != len(INVOICE_COLUMNS), F.lit("field_count"))
                .when(q.isNotNull() & (~q.rlike(_QUANTITY) | q.try_cast("bigint").isNull()), F.lit("bad_quantity"))
                .when(p.isNotNull() & ~p.rlike(_PRICE), F.lit("bad_price"))
                .when(d.isNotNull() & day_first_time(d).isNull(), F.lit("bad_date")))
    return raw.withColumn("reason", when_bad)


def typed_lines(parsed: DataFrame) -> DataFrame:
    """Good parsed lines with typed quantity, unit price and invoice time."""
    good = parsed.where(F.col("reason").isNull())
    return good.select(
        "file_name", F.col("line_no").cast("bigint"), "invoice_no", "stock_code", "description",
        F.col("quantity").cast("bigint").alias("quantity"),
        day_first_time(F.col("invoice_date")).alias("invoice_date"),
        F.col("unit_price").cast("double").alias("unit_price"),
        "customer_id", "region",
    )


def quarantined_lines(parsed: DataFrame, feed_text: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Rejected lines with the reason: bad data lines and line 1 of incomplete-header files."""
    bad = parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "text", "reason")
    headers = header_table(feed_text, feed_files).where(~F.col("complete")).select("file_name")
    first = (feed_text.where(F.col("line_no") == 1).join(headers, "file_name", "left_semi")
             .select("file_name", "line_no", "text", F.lit("missing_column").alias("reason")))
    return bad.unionByName(first)


def reconcile_files(feed_files: DataFrame, invoice_lines: DataFrame, feed_text: DataFrame) -> DataFrame:
    """Declared against arrived rows per delivered file.

    Landing files count their invoice lines (repeats too); upload files their
    lines after the header (empty lines too).  status: 'undeclared', 'match'
    or 'mismatch'.
    """
    landed = invoice_lines.groupBy(F.col("source_file").alias("file_name")).agg(F.count(F.lit(1)).alias("_landed"))
    uploaded = (feed_text.where(F.col("line_no") > 1).groupBy("file_name")
                .agg(F.count(F.lit(1)).alias("_uploaded")))
    files = feed_files.select("file_name", "channel", "declared_rows")
    out = files.join(landed, "file_name", "left").join(uploaded, "file_name", "left")
    actual = (F.when(F.col("channel") == "landing", F.coalesce(F.col("_landed"), F.lit(0)))
              .when(F.col("channel") == "upload", F.coalesce(F.col("_uploaded"), F.lit(0)))
              .otherwise(F.lit(0))).cast("bigint")
    status = (F.when(F.col("declared_rows").isNull(), F.lit("undeclared"))
              .when(F.col("declared_rows") == F.col("actual_rows"), F.lit("match"))
              .otherwise(F.lit("mismatch")))
    return (out.select("file_name", "channel", F.col("declared_rows").cast("bigint"), actual.alias("actual_rows"))
            .withColumn("status", status))


def upload_summary(feed_text: DataFrame, feed_files: DataFrame, lines: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Per uploaded file: data lines, lines ingested, lines quarantined, empty lines.

    header_ok is false for a file whose header lacks an invoice column (its
    data lines are then neither ingested nor quarantined).  For a file with a
    complete header, ingested + quarantined + empty equals data_lines.
    """
    uploads = feed_files.where(F.col("channel") == "upload").select("file_name")
    text = feed_text.join(uploads, "file_name", "left_semi")
    per_file = text.groupBy("file_name").agg(
        F.count_if(F.col("line_no") > 1).alias("data_lines"),
        F.count_if((F.col("line_no") > 1) & (F.col("text") == "")).alias("empty_lines"))
    ingested = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("ingested_lines"))
    bad = quarantine.groupBy("file_name").agg(
        F.count_if(F.col("reason") != "missing_column").alias("quarantined_lines"),
        F.count_if(F.col("reason") == "missing_column").alias("_missing"))
    out = (uploads.join(per_file, "file_name", "left").join(ingested, "file_name", "left")
           .join(bad, "file_name", "left"))
    zero = F.lit(0).cast("bigint")
    return out.select(
        "file_name",
        F.coalesce("data_lines", zero).alias("data_lines"),
        F.coalesce("ingested_lines", zero).alias("ingested_lines"),
        F.coalesce("quarantined_lines", zero).alias("quarantined_lines"),
        F.coalesce("empty_lines", zero).alias("empty_lines"),
        (F.coalesce("_missing", zero) == 0).alias("header_ok"),
    )
