"""Column expressions shared by the jobs.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.config import UNDEFINED_SELLER

MONEY_TYPE = "decimal(18,2)"

# A seller code is 'NV' (any case) followed by a digit; the code is the six
# characters starting at that 'NV'.  The search starts at the label's second
# character, so a label that *starts* with the code does not match.
SELLER_CODE_PATTERN = r"(?is)(nv[0-9].{0,3})"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lit_date(value: dt.date | str) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def norm_code(c: str | Column) -> Column:
    """A code as it is compared: trimmed and upper-cased (NULL stays NULL)."""
    return F.upper(F.trim(col(c)))


def clean_code(c: str | Column) -> Column:
    """norm_code with blank turned into NULL."""
    t = norm_code(c)
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def seller_code(label: str | Column) -> Column:
    """Employee code found in a free-text seller label, else 'Undefined'."""
    found = F.regexp_extract(F.substring(col(label), 2, 1 << 30), SELLER_CODE_PATTERN, 1)
    return F.coalesce(F.nullif(F.upper(found), F.lit("")), F.lit(UNDEFINED_SELLER))


def money(c: str | Column) -> Column:
    return col(c).cast(MONEY_TYPE)


def ratio_round(numer: Column, denom: Column, scale: int = 0) -> Column:
    """Exactly round numer/denom half away from zero to ``scale`` decimals.

    Decimal division in Spark keeps only six fractional digits when the
    operands are wide, which can move a value lying just below .5 onto .5
    before rounding.  Here the quotient is split into an integral part
    (``div`` truncates toward zero and is exact) and an exact remainder, and
    the remainder decides the rounding.  NULL when ``denom`` is 0 or either
    side is NULL.
    """
    n = numer * F.lit(10**scale) if scale else numer
    d = F.when(denom != 0, denom)
    q = F.call_function("div", n, d).cast("decimal(38,0)")
    r = n - q * d
    step = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    rounded = q + F.when((r != 0) & (F.abs(r) * 2 >= F.abs(d)), step).otherwise(F.lit(0))
    if scale:
        return (rounded.cast("decimal(38,0)") / F.lit(10**scale)).cast(f"decimal(38,{scale})")
    return rounded.cast("decimal(38,0)")


def round_half_up(c: Column, scale: int = 0) -> Column:
    """Round half away from zero (Spark's ``round`` on decimals does this)."""
    return F.round(c, scale)


def whole(c: Column) -> Column:
    """Round to whole units, kept as money."""
    return F.round(c, 0).cast(MONEY_TYPE)


def tidy_text(c: str | Column) -> Column:
    """Trim, collapse inner runs of spaces, and turn an empty result into NULL."""
    t = F.trim(F.regexp_replace(col(c), " +", " "))
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def title_case(c: str | Column) -> Column:
    """First character of each space-separated word upper-cased, the rest lower-cased."""
    return F.initcap(col(c))


def epoch_utc_date(epoch_seconds: str | Column) -> Column:
    """UTC calendar date of epoch seconds; 0 means 'none' and gives NULL."""
    e = col(epoch_seconds)
    return F.when(e.isNotNull() & (e != 0), F.date_from_unix_date(F.floor(e / 86400).cast("int")))


def month_key(d: str | Column) -> Column:
    return F.date_format(col(d), "yyyy-MM")


def year_key(d: str | Column) -> Column:
    return F.date_format(col(d), "yyyy")


def dmy_date(text: Column) -> Column:
    """Strict d/M/yyyy (one or two digit day and month, four-digit year) or NULL."""
    m = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
    iso = F.concat_ws(
        "-",
        F.regexp_extract(text, m, 3),
        F.lpad(F.regexp_extract(text, m, 2), 2, "0"),
        F.lpad(F.regexp_extract(text, m, 1), 2, "0"),
    )
    return F.when(F.regexp_like(text, F.lit(m)), F.try_to_date(iso, "yyyy-MM-dd"))


def ddmmyyyy_date(text: Column) -> Column:
    """Exactly eight digits read as ddMMyyyy, else NULL."""
    m = r"^([0-9]{2})([0-9]{2})([0-9]{4})$"
    iso = F.concat_ws(
        "-", F.regexp_extract(text, m, 3), F.regexp_extract(text, m, 2), F.regexp_extract(text, m, 1)
    )
    return F.when(F.regexp_like(text, F.lit(m)), F.try_to_date(iso, "yyyy-MM-dd"))
