"""Repairs of the sales measures.

Both repairs read the raw amount, quantity and price; apply them in one
``select`` so neither sees the other's result.  A comparison with NULL is
not true, so a row whose expected amount is NULL keeps a positive amount.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.cleanse import ColumnOrName, _col


def repair_amount(amount: ColumnOrName, qty: ColumnOrName, price: ColumnOrName) -> Column:
    """``qty * abs(price)`` when the amount is NULL, not positive or differs from it.

    NULL where that product is beyond the range of an int.
    """
    a, q, p = _col(amount), _col(qty), _col(price)
    expected = q.cast("long") * F.abs(p.cast("long"))
    bad = a.isNull() | (a <= 0) | (a != expected)
    return F.when(bad, expected.try_cast("int")).otherwise(a)


def repair_price(amount: ColumnOrName, qty: ColumnOrName, price: ColumnOrName) -> Column:
    """Raw amount divided by quantity, truncated toward zero, when the price is
    NULL or not positive; NULL when the quantity is 0 or anything is NULL."""
    a, q, p = _col(amount), _col(qty), _col(price)
    # Casting the quotient of two ints to int truncates toward zero, and is
    # exact: a double holds every int quotient closely enough.
    quotient = F.try_divide(a, F.nullif(q, F.lit(0))).cast("int")
    bad = p.isNull() | (p <= 0)
    return F.when(bad, quotient).otherwise(p)
