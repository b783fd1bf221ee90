"""Reading the raw exports.

``Sources`` is a bag of lazily read DataFrames, one per raw table, each read
with its declared schema.  Jobs take a ``Sources`` (or single DataFrames) so
that the same code runs over Parquet folders, catalog tables or frames built
in a test.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field, replace
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources.schemas import RAW_SCHEMAS


@dataclass(frozen=True)
class StoredSales:
    """Valued sale and return lines and the two sales facts, stored by day.

    A reader that filters days opens only the files of those days.
    """

    ledger: DataFrame
    product_sales: DataFrame
    store_sales: DataFrame


#: Written reports by name and run date (None for reports without one).
Reports = dict[tuple[str, dt.date | None], DataFrame]

@dataclass(frozen=True)
class Sources:
    stores: DataFrame
    employees: DataFrame
    targets: DataFrame
    products: DataFrame
    members: DataFrame
    invoices: DataFrame
    invoice_lines: DataFrame
    return_docs: DataFrame
    return_lines: DataFrame
    stock_daily: DataFrame
    lots: DataFrame
    stock_moves: DataFrame
    #: Where given, the sales facts come from here and not from the documents.
    stored: StoredSales | None = None
    #: What earlier steps of the same run have written from these tables.
    reports: Reports = field(default_factory=dict)

    def with_tables(self, **tables: DataFrame) -> "Sources":
        """A copy with some tables replaced (e.g. a filtered or streamed batch), without what is stored of them."""
        return replace(self, stored=None, reports={}, **tables)

    @property
    def spark(self) -> SparkSession:
        return self.invoices.sparkSession


@dataclass(frozen=True)
class Run:
    """A run that is under way: its folder, the reports it has written and the sources it has read, by reader."""

    folder: str
    reports: Reports = field(default_factory=dict)
    sources: dict[Callable[[SparkSession, str], Sources], Sources] = field(default_factory=dict)


_run: ContextVar[Run | None] = ContextVar("run", default=None)


def read_once(read: Callable[[SparkSession, str], Sources]) -> Callable[[SparkSession, str], Sources]:
    """For a reader of an export: all steps of a run share what it returns first, so files are listed once."""

    @wraps(read)
    def shared(spark: SparkSession, folder: str) -> Sources:
        run = _run.get()
        if run is None or run.folder != folder:
            return read(spark, folder)
        if read not in run.sources:
            run.sources[read] = read(spark, folder)
        return run.sources[read]

    return shared


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table, read as Parquet with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(folder, name))


@read_once
def read_sources(spark: SparkSession, folder: str) -> Sources:
    """All raw tables of an export folder (``<folder>/<table>.parquet``)."""
    run = _run.get()
    reports = run.reports if run is not None and run.folder == folder else {}
    return Sources(**{name: read_table(spark, folder, name) for name in RAW_SCHEMAS}, reports=reports)


@contextmanager
def reports_of_run(folder: str) -> Iterator[Reports]:
    """Within it, reports on ``folder`` start from the written reports that are put into the dictionary.

    They all read the export as the first of them found it.
    """
    run = Run(folder)
    token = _run.set(run)
    try:
        yield run.reports
    finally:
        _run.reset(token)


def written_once(name: str) -> Callable[[Callable[..., DataFrame]], Callable[..., DataFrame]]:
    """For a function of sources and a run date: read the report ``name`` where the run has written it already."""

    def decorate(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(build)
        def read_or_build(src: Sources, as_of: dt.date | None = None) -> DataFrame:
            found = src.reports.get((name, as_of))
            if found is not None:
                return found
            return build(src) if as_of is None else build(src, as_of)

        return read_or_build

    return decorate


def empty_like(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], RAW_SCHEMAS[name])
