"""Preparation: raw invoice lines to cleaned, classified lines.

The stages, in order:

* ingest: pick the eight invoice columns by name, parse the invoice time,
  derive the line amount, month and year; NaN prices become null.
* resolve nulls: deduplicate, drop lines missing a critical value, count the
  remaining nulls of description and customer, fill them with 'unknown'.
* clean values: drop zero prices, deduplicate again (filling can make two
  lines equal), then the quantity fence and the unit price fence in turn.
* classify: label each line a sale, a return or other.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_invoice_date
from tillroll.functions.quantiles import FENCE_FACTOR
from tillroll.functions.values import line_total, nan_to_null, transaction_type
from tillroll.operators.cleaning import (
    critical_null,
    dedup_rows,
    drop_critical_nulls,
    drop_zero_price,
    fill_unknown,
    null_counts,
    surplus_copies,
)
from tillroll.functions.quantiles import fence_values
from tillroll.operators.fences import bounds_predicate
from tillroll.schema import (
    CRITICAL_COLUMNS, FILL_COLUMNS, FILL_TEXT, INVOICE_COLUMNS, LINE_COLUMNS, PREPARED_COLUMNS, PURCHASE_COLUMNS,
    SPECIAL_STOCK_CODES)
from tillroll.sources.tables import invoice_columns
from tillroll.store import keep

FENCED_COLUMNS = ("quantity", "unit_price")


def ingest(raw: DataFrame) -> DataFrame:
    """Typed invoice lines with total_cost, month and year; nothing removed.

    Fails when an invoice column is missing, and (on evaluation) when an
    invoice time text names no real time.
    """
    df = invoice_columns(raw)
    df = df.withColumns({
        "unit_price": nan_to_null(F.col("unit_price")),
        "invoice_date": parse_invoice_date(F.col("invoice_date")),
    })
    return derive(df)


def derive(lines: DataFrame) -> DataFrame:
    """Add total_cost, month and year to typed invoice columns."""
    return lines.withColumns({
        "total_cost": line_total(F.col("quantity"), F.col("unit_price")),
        "month": F.month("invoice_date"),
        "year": F.year("invoice_date"),
    }).select(*LINE_COLUMNS)


def _derive_anew(lines: DataFrame) -> DataFrame:
    """``derive`` with minus zero amounts as zero, since copies may differ in that."""
    return derive(lines).withColumn("total_cost", F.col("total_cost") + F.lit(0.0))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One copy of each distinct ingested line.

    Derived columns follow from the others, so they are added again afterwards
    instead of being shuffled and compared.
    """
    return _derive_anew(dedup_rows(lines.select(*INVOICE_COLUMNS), PURCHASE_COLUMNS))


def repeated_lines(lines: DataFrame) -> DataFrame:
    """The copies that ``distinct_lines`` removes."""
    return _derive_anew(surplus_copies(lines.select(*INVOICE_COLUMNS), PURCHASE_COLUMNS))


def resolve_nulls(lines: DataFrame, fill: Sequence[str] = FILL_COLUMNS,
                  critical: Sequence[str] = CRITICAL_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Deduplicate, drop critical nulls, fill ``fill`` columns with 'unknown'.

    Returns the lines and, as a second table, the null counts of the fill
    columns taken after the drop and before the fill.
    """
    kept = drop_critical_nulls(distinct_lines(lines), critical)
    return fill_unknown(kept, fill), null_counts(kept, fill)


def classify(lines: DataFrame, codes: Sequence[str] = SPECIAL_STOCK_CODES, ignore_case: bool = False) -> DataFrame:
    """Add transaction_type: 'otros', 'ventas' or 'devoluciones'.

    ``codes`` are the stock codes of non-product lines, matched exactly
    unless ``ignore_case``.
    """
    return lines.withColumn("transaction_type",
                            transaction_type(F.col("stock_code"), F.col("quantity"), codes, ignore_case))


def prepare(raw: DataFrame) -> DataFrame:
    """Raw invoice lines to prepared lines.

    The deduplicated lines are written to the shared folder once; the two
    fences and the result all read them from there.
    """
    lines = keep(pre_fence(raw))
    return within_fences(lines, chained_fences(lines))


def within_fences(lines: DataFrame, bounds: Sequence[tuple[str, float | None, float | None]]) -> DataFrame:
    """The prepared lines: those of ``fence_input`` within the given bounds, classified."""
    return classify(apply_fences(lines, bounds)).select(*PREPARED_COLUMNS)


def fence_input(lines: DataFrame) -> DataFrame:
    """The lines the fences run on: resolved, zero prices dropped, deduplicated.

    Deduplication commutes with row filters and with the row-wise fill, so
    deduplicating once after the critical drop and the fill gives the same
    rows as deduplicating before and after: one full-row shuffle instead of two.
    """
    filled = fill_unknown(drop_critical_nulls(lines))
    return distinct_lines(drop_zero_price(filled))


def pre_fence(raw: DataFrame) -> DataFrame:
    """``fence_input`` of the raw lines."""
    return fence_input(ingest(raw))


def rejects(raw: DataFrame, factor: float = FENCE_FACTOR) -> DataFrame:
    """Every ingested line preparation removes, with the first stage that removed it.

    Reasons: 'duplicate', 'critical_null', 'zero_price', 'quantity_outlier',
    'price_outlier'.  Rejects plus prepared lines give back the ingested lines
    as a multiset, with filled descriptions as 'unknown'.
    """
    return rejects_of_lines(ingest(raw), None, factor)


def chained_fences(lines: DataFrame, columns: Sequence[str] = FENCED_COLUMNS,
                   factor: float = FENCE_FACTOR) -> list[tuple[str, float | None, float | None]]:
    """The bounds of each column's fence in turn, each over the previous survivors.

    Returns (column, lower_bound, upper_bound) per column; applying them in
    order with ``apply_fences`` equals ``iqr_filter`` column by column.
    """
    bounds = []
    for c in columns:
        f = fence_values(lines, c, factor)
        bounds.append((c, f["lower_bound"], f["upper_bound"]))
        lines = lines.where(bounds_predicate(lines, c, f["lower_bound"], f["upper_bound"]))
    return bounds


def apply_fences(lines: DataFrame, bounds: Sequence[tuple[str, float | None, float | None]]) -> DataFrame:
    """Keep the lines within every given (column, lower, upper) bound."""
    for c, lower, upper in bounds:
        lines = lines.where(bounds_predicate(lines, c, lower, upper))
    return lines


def rejects_of_lines(lines: DataFrame, fenced_input: DataFrame | None = None,
                     factor: float = FENCE_FACTOR,
                     bounds: Sequence[tuple[str, float | None, float | None]] | None = None) -> DataFrame:
    """``rejects`` from already ingested lines.

    ``fenced_input``, when given, is ``fence_input(lines)`` kept as a table, so
    the fence stage starts from it instead of recomputing it; ``bounds``, when
    given, are the fences ``chained_fences`` found on it.
    """
    distinct = distinct_lines(lines)
    out = [repeated_lines(lines).withColumn("reason", F.lit("duplicate")),
           distinct.where(critical_null(distinct)).withColumn("reason", F.lit("critical_null"))]
    filled = fill_unknown(drop_critical_nulls(distinct))
    zero = F.col("unit_price").eqNullSafe(F.lit(0.0))
    out.append(filled.where(zero).withColumn("reason", F.lit("zero_price")))
    nonzero = filled.where(~zero)
    # Distinct lines can only have become equal where a value was filled in.
    filled_in = reduce(Column.__or__, [F.col(c) == FILL_TEXT for c in FILL_COLUMNS])
    out.append(repeated_lines(nonzero.where(filled_in)).withColumn("reason", F.lit("duplicate")))
    current = fenced_input if fenced_input is not None else distinct_lines(nonzero)
    if bounds is None:
        bounds = chained_fences(current, FENCED_COLUMNS, factor)
    reasons = {"quantity": "quantity_outlier", "unit_price": "price_outlier"}
    for column, lower, upper in bounds:
        keep = F.coalesce(bounds_predicate(current, column, lower, upper), F.lit(False))
        out.append(current.where(~keep).withColumn("reason", F.lit(reasons[column])))
        current = current.where(keep)
    result = out[0]
    for part in out[1:]:
        result = result.unionByName(part)
    return result


def reject_counts(rejected: DataFrame, ingested_rows: DataFrame) -> DataFrame:
    """Removed lines per reason and their share of the ingested lines.

    Columns: reason, lines, share (lines divided by all ingested lines).
    """
    total = ingested_rows.count()
    return (rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("lines"))
            .withColumn("share", F.col("lines") / F.lit(float(total)) if total else F.lit(None).cast("double"))
            .orderBy(F.desc("lines"), "reason"))
