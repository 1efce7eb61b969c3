"""Prices, amounts in text and currency conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as quoted by the rate service: optional sign, digits, optional fraction.
DECIMAL_TEXT = r"^\s*[-+]?(\d+(\.\d*)?|\.\d+)\s*$"

# Placeholder currency of a game without a listed price.
NO_CURRENCY = "-"

# Rate used when no usable quote exists for a currency.
FALLBACK_RATE = 1.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_money(text) -> Column:
    """Formatted amount to double: keep digits, ',', '.', '-'; commas become dots.

    Empty or unparseable text gives 0.0 (so '1.234,56' gives 0.0 and '1,200' gives 1.2).
    """
    kept = F.regexp_replace(_col(text), r"[^0-9,.\-]", "")
    dotted = F.regexp_replace(kept, ",", ".")
    return F.coalesce(F.nullif(dotted, F.lit("")).try_cast("double"), F.lit(0.0))


def parse_decimal(text) -> Column:
    """Decimal text to double; NULL unless the whole text is a decimal number."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_TEXT), F.trim(t).try_cast("double"))


def minor_to_major(amount) -> Column:
    """An amount in hundredths to units, as double."""
    return (_col(amount).cast("decimal(38,0)") / 100).cast("double")


def round2(value) -> Column:
    """Half-up rounding to 2 places through decimal, so binary fractions do not shift ties."""
    return F.round(_col(value).cast("decimal(38,10)"), 2).cast("double")


def convert_currency(price, rate, is_free) -> Column:
    """0.0 for a free game, else price * rate rounded half up to 2 places (NULL if either is NULL)."""
    # These widths hold the whole product, so it is rounded only once.
    p = _col(price).cast("decimal(18,6)")
    r = _col(rate).cast("decimal(18,10)")
    return F.when(_col(is_free), F.lit(0.0)).otherwise(F.round(p * r, 2).cast("double"))


def reconcile_free_flag(price, is_free) -> Column:
    """A zero price marks a game free; other flags stay as they were."""
    return F.when(_col(price) == 0, F.lit(True)).otherwise(_col(is_free))
