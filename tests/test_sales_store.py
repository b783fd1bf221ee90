"""The stored ledger and facts equal those from the documents, and change only where documents do."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import facts, ledger
from shelfwise.plans import catalog, sales_store, storage
from shelfwise.sources.tables import Sources, read_sources

START, END = dt.date(2025, 1, 1), dt.date(2026, 12, 31)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _stored(spark, src, root):
    return Sources(**{**vars(src), "stored": sales_store.stored_sales(spark, root)})


@pytest.fixture(scope="module")
def stored(spark, odd_dir):
    src = read_sources(spark, odd_dir)
    root = tempfile.mkdtemp(prefix="shelfwise-sales-")
    sales_store.refresh_sales(src, root)
    return src, _stored(spark, src, root), root


@pytest.mark.parametrize(
    "read",
    [
        facts.product_sales_core,
        facts.daily_store_sales,
        lambda src, a, b: facts.daily_store_sales(src, a, b, known_invoices_only=True),
        facts.sold_lines,
        lambda src, a, b: facts.sold_lines(src, a, b, include_cancelled=True),
        lambda src, a, b: facts.returned_lines(src, a, b).select("line_id", "return_code", "sku", "quantity", "price", "customer_code"),
    ],
)
def test_stored_sales_equal_the_documents(stored, read):
    documents, kept, _ = stored
    for first, last in ((START, END), (dt.date(2026, 11, 3), dt.date(2026, 11, 9))):
        expected = _rows(read(documents, first, last))
        assert expected and _rows(read(kept, first, last)) == expected


def test_only_the_days_asked_for_are_read(stored):
    _, kept, _ = stored
    for df in (
        facts.product_sales_core(kept, dt.date(2026, 11, 3), dt.date(2026, 11, 9)),
        facts.daily_store_sales(kept, dt.date(2026, 11, 3), dt.date(2026, 11, 9)),
        facts.sold_lines(kept, dt.date(2026, 11, 3), dt.date(2026, 11, 9)),
    ):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "2026-11-03" in plan.split("PartitionFilters: [")[1].split("]")[0]
        days = {f.split("day=")[-1].split("date=")[-1].split("/")[0] for f in df.inputFiles() if "=" in f}
        assert days and "invoice" not in " ".join(df.inputFiles())


def test_a_later_refresh_writes_changed_days_and_equals_a_rebuild(spark, stored):
    """Without the invoices and returns of the last days, the ledger is as it was then."""
    documents, _, root = stored
    early = documents.with_tables(
        invoices=documents.invoices.where("updated_at < '2026-11-20'"),
        return_docs=documents.return_docs.where("created_at < '2026-11-20'"),
    )
    kept = tempfile.mkdtemp(prefix="shelfwise-sales-")
    sales_store.refresh_sales(early, kept)
    days = sales_store.refresh_sales(documents, kept)
    assert sales_store.refresh_sales(documents, kept) == []
    before = _stored(spark, documents, kept).stored
    rebuilt = _stored(spark, documents, root).stored
    for name in ("ledger", "product_sales", "store_sales"):
        assert _rows(getattr(before, name)) == _rows(getattr(rebuilt, name))
    late = documents.invoices.where("updated_at >= '2026-11-20'").select(F.to_date("created_at")).distinct().count()
    assert 0 < len(days) < 200 and late > 0


def test_export_is_read_again_only_after_a_change(spark, small_dir, monkeypatch):
    runs = []
    monkeypatch.setattr(storage, "output_folder", lambda *_, folder=tempfile.mkdtemp(): folder)
    monkeypatch.setattr(sales_store, "refresh_sales", lambda src, root: runs.append(root))
    state = ["first"]
    monkeypatch.setattr(storage, "source_state", lambda *_: state[0])
    sales_store.sources_with_sales(spark, small_dir)
    sales_store.sources_with_sales(spark, small_dir)
    assert len(runs) == 1
    state[0] = "second"
    sales_store.sources_with_sales(spark, small_dir)
    assert len(runs) == 2


def test_reports_take_another_run_date(spark, small_dir):
    fact = catalog.daily_product_sales(spark, small_dir, dt.date(2026, 10, 15))
    days = {r["sale_date"] for r in fact.select("sale_date").distinct().collect()}
    assert days and min(days) >= dt.date(2026, 10, 8) and max(days) <= dt.date(2026, 10, 14)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_the_store_fact_shuffles_sales_and_returns_once(stored):
    _, kept, _ = stored
    assert _plan(facts.store_sales_of_ledger(kept.stored.ledger)).count("Exchange hashpartitioning") == 2


def test_returned_invoices_are_found_once(spark, stored):
    documents, _, _ = stored
    sales = storage.staged(ledger.ledger_sales(documents), "sales")
    assert _plan(ledger.ledger_returns(documents, sales)).count("/return_docs.parquet") == 1


def test_invoice_totals_are_summed_once(spark, odd_dir):
    """Pricing a line uses its invoice's sum many times; it is one window function all the same."""
    plan = ledger.ledger_sales(read_sources(spark, odd_dir))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("windowspecdefinition") == 1


def test_digest_is_the_sum_of_the_lines_hashes(spark):
    lines = spark.range(1000).selectExpr("date'2026-11-01' + cast(id % 3 as int) as day", "id", "if(id % 7 = 0, null, id) as sku")
    hashes = lines.select("day", F.xxhash64(*lines.columns).alias("h")).collect()
    assert min(r.h for r in hashes) < 0 < max(r.h for r in hashes)
    for row in sales_store._digests(lines).collect():
        of_day = [r.h for r in hashes if r.day == row.day]
        assert (row.lines, int(row.digest)) == (len(of_day), sum(of_day))
