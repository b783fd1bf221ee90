"""Personal targets, and estimates of distinct customers."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from shelfwise.plans import catalog


def test_only_employed_advisors_have_targets(spark, small_dir):
    result = catalog.staff_target_vs_actual(spark, small_dir).where("leg = 'rostered'")
    shares = catalog.staff_day_targets(spark, small_dir).where("employed")
    got = {(r[0], r[1]): r[2] for r in result.groupBy("day", "store_id").agg(F.sum("target")).collect() if r[2]}
    expected = {(r[0], r[1]): r[2] for r in shares.groupBy("day", "store_id").agg(F.sum("share")).collect() if r[2]}
    assert got and got == {k: expected[k] for k in got} and len(got) == len(expected)
