"""Column expressions shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schema import OTHER, RETURN, SALE, SPECIAL_STOCK_CODES


def nan_to_null(c: Column) -> Column:
    """Turn a floating NaN into null, so it behaves as a missing value."""
    return F.nanvl(c, F.lit(None).cast("double"))


def line_total(quantity: Column, unit_price: Column) -> Column:
    """Signed line amount, quantity times unit price, unrounded."""
    return quantity.cast("double") * unit_price


def transaction_type(stock_code: Column, quantity: Column,
                     codes: Iterable[str] = SPECIAL_STOCK_CODES, ignore_case: bool = False) -> Column:
    """Classify a line; the first match wins.

    A special stock code makes it 'otros'; otherwise a positive quantity is a
    sale, a negative one a return, and zero or null is 'otros'.  Codes match
    exactly unless ``ignore_case``.
    """
    codes = list(codes)
    code = stock_code
    if ignore_case:
        code = F.lower(stock_code)
        codes = [c.lower() for c in codes]
    special = code.isin(codes) & code.isNotNull()
    return (F.when(special, F.lit(OTHER))
            .when(quantity > 0, F.lit(SALE))
            .when(quantity < 0, F.lit(RETURN))
            .otherwise(F.lit(OTHER)))


def round_half_even(c: Column, digits: int = 2) -> Column:
    """Round to ``digits`` decimals, halves to even on the scaled value."""
    scale = float(10 ** digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)
