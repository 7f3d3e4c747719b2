"""Functions over the nested order lines, ``books: array<struct<book_id, quantity, subtotal>>``.

Higher-order functions (``filter``, ``transform``) work on each order's array in
place, so no explode and no shuffle is needed for per-order results.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Price factor after the 20 percent discount, as an exact decimal.
DISCOUNT_FACTOR = Decimal("0.8")


def explode_lines(orders: DataFrame, keep: list[str], lines: str = "books", line_alias: str = "line") -> DataFrame:
    """One row per element of ``lines``; null and empty arrays give no row."""
    return orders.select(*keep, F.explode(lines).alias(line_alias))


def lines_with_copies(lines: Column | str = "books", min_quantity: int = 2) -> Column:
    """The order's lines bought in ``min_quantity`` or more copies, in their order."""
    c = F.col(lines) if isinstance(lines, str) else lines
    return F.filter(c, lambda line: line["quantity"] >= min_quantity)


def discounted_subtotals(lines: Column | str = "books", factor: Decimal = DISCOUNT_FACTOR) -> Column:
    """Each line's subtotal times ``factor``, truncated toward zero to an integer."""
    c = F.col(lines) if isinstance(lines, str) else lines
    return F.transform(c, lambda line: (line["subtotal"] * F.lit(factor)).cast("int"))
