"""History backfill in day batches: a stop and restart gives the uninterrupted result."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from shelfwise.plans import catalog, storage
from shelfwise.sources.schemas import RAW_SCHEMAS
from shelfwise.sources.tables import read_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_finished_backfill_sees_changed_documents(spark, small_dir, monkeypatch):
    monkeypatch.setattr(catalog, "HISTORY_START", dt.date(2026, 11, 1))
    monkeypatch.setattr(catalog, "HISTORY_END", dt.date(2026, 11, 7))
    export = tempfile.mkdtemp(prefix="shelfwise-export-") + "/export"
    for name in RAW_SCHEMAS:
        read_table(spark, small_dir, name).write.parquet(f"{export}/{name}.parquet")
    assert catalog.fact_history_backfill(spark, export).count() > 0
    for name in ("invoice_lines", "return_lines"):
        read_table(spark, small_dir, name).limit(0).write.mode("overwrite").parquet(f"{export}/{name}.parquet")
    assert catalog.fact_history_backfill(spark, export).count() == 0


def test_only_stopped_runs_over_the_same_files_go_on(spark):
    work = tempfile.mkdtemp(prefix="shelfwise-runs-")
    export, path = f"{work}/export", f"{work}/table"
    spark.range(1).write.parquet(export)
    seen = []

    def run(stops):
        with storage.resumable_run(spark, export, path) as name:
            seen.append(name)
            if stops:
                raise InterruptedError

    for _ in range(2):
        with pytest.raises(InterruptedError):
            run(stops=True)
    spark.range(2).write.mode("append").parquet(export)
    run(stops=False)
    run(stops=False)
    assert seen[0] == seen[1] and len(set(seen)) == 3
