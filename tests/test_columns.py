"""Column helpers checked on small frames built here, including odd values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shelfwise.functions import columns as C


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_seller_code_found_after_first_character(spark):
    rows = [("Mr NV123 Lan",), ("nv045",), ("xnv9",), (None,), ("no code",), ("  nV7ab-x",)]
    got = _one(spark, rows, "label string", C.seller_code("label"))
    # The code is "nv", a digit and up to three more characters of any kind; a
    # label starting with the code skips its first character, so "nv045" has none.
    assert got == ["NV123 ", "Undefined", "NV9", "Undefined", "Undefined", "NV7AB-"]


def test_clean_code_blank_is_null(spark):
    got = _one(spark, [(" ab ",), ("   ",), (None,)], "c string", C.clean_code("c"))
    assert got == ["AB", None, None]


def test_ratio_round_is_exact_half_away_from_zero(spark):
    rows = [(Decimal("5"), Decimal("2")), (Decimal("-5"), Decimal("2")), (Decimal("1"), Decimal("3")),
            (Decimal("2"), Decimal("3")), (Decimal("1"), Decimal("0")), (None, Decimal("2"))]
    got = _one(spark, rows, "n decimal(20,2), d decimal(20,2)", C.ratio_round(F.col("n"), F.col("d")))
    assert got == [Decimal(3), Decimal(-3), Decimal(0), Decimal(1), None, None]


def test_ratio_round_keeps_values_just_below_half(spark):
    # 4999999999999999/10^16 lies just below .5 and must round down.
    rows = [(Decimal("4999999999999999"), Decimal("10000000000000000"))]
    got = _one(spark, rows, "n decimal(38,0), d decimal(38,0)", C.ratio_round(F.col("n"), F.col("d")))
    assert got == [Decimal(0)]


def test_epoch_zero_means_no_date(spark):
    got = _one(spark, [(0,), (86400 * 3 + 5,), (None,)], "e long", C.epoch_utc_date("e"))
    assert got == [None, dt.date(1970, 1, 4), None]


def test_strict_day_month_year_parsing(spark):
    rows = [("1/2/2026",), ("31/12/2025",), ("31/2/2026",), ("2026-01-01",), ("01022026",), (None,)]
    got = _one(spark, rows, "t string", C.dmy_date(F.col("t")))
    assert got == [dt.date(2026, 2, 1), dt.date(2025, 12, 31), None, None, None, None]
    got8 = _one(spark, rows, "t string", C.ddmmyyyy_date(F.col("t")))
    assert got8 == [None, None, None, None, dt.date(2026, 2, 1), None]


def test_tidy_text(spark):
    got = _one(spark, [("  a   b ",), ("   ",), (None,)], "t string", C.tidy_text("t"))
    assert got == ["a b", None, None]
