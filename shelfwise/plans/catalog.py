"""Named reports: one callable per report, taking (spark, folder) and the run date.

Each callable reads the raw exports of ``folder`` (``<folder>/<table>.parquet``)
with their declared schemas, applies the report's default parameters and
returns the report as a lazy DataFrame.  Sales come from the stored ledger and facts of the
export, which the first report after new documents brings up to date.  Jobs that write tables
write under the session's work folder and return what they wrote, read back.

A report for the run date ``as_of`` covers the days before it: ``_yesterday`` is the last one
and ``_month`` its calendar month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import (
    assortment,
    audit,
    baskets,
    customers,
    facts,
    forecast,
    households,
    inventory,
    ledger,
    marketing,
    replenishment,
    reports,
    stock_ledger,
    takings,
    targets,
)
from shelfwise.plans import publication, refresh, sales_store, storage
from shelfwise.sources import conform as cf
from shelfwise.sources.tables import Sources, read_sources, written_once
from shelfwise.streaming import day_facts

#: The run date of the export at hand; the nightly run passes its own.
AS_OF = dt.date(2026, 12, 1)
HISTORY_START = dt.date(2025, 1, 1)
HISTORY_END = AS_OF - dt.timedelta(days=1)


def _yesterday(as_of: dt.date) -> dt.date:
    return as_of - dt.timedelta(days=1)


def _month(as_of: dt.date) -> dt.date:
    return _yesterday(as_of).replace(day=1)


def _month_days(as_of: dt.date) -> tuple[dt.date, dt.date]:
    """The first and the last day of that month."""
    return _month(as_of), cf.month_end(_month(as_of))


def _src(spark: SparkSession, folder: str) -> Sources:
    return sales_store.sources_with_sales(spark, folder)


def _published(df: DataFrame, folder: str, label: str) -> DataFrame:
    """Replace the published table ``label`` of this export with ``df`` and read it back."""
    path = storage.output_folder(df.sparkSession, folder, label)
    storage.overwrite_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# ----------------------------------------------------------------- facts


def conform_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """One current, typed row per invoice with a cleaned customer code."""
    cur = cf.current_invoices(read_sources(spark, folder).invoices, with_points=True)
    return cur.select(
        "invoice_id",
        "invoice_code",
        "store_id",
        "customer_code",
        "is_anonymous",
        "status",
        "cancelled",
        "total",
        "points_paid",
        "sale_date",
        "created_at",
        "updated_at",
        "version_count",
    )


def prorated_line_net(spark: SparkSession, folder: str) -> DataFrame:
    """Sale lines with the invoice discount spread over them."""
    s = read_sources(spark, folder)
    return facts.prorated_line_net(s.invoice_lines, s.invoices)


def seller_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Seller code and employee of each sale line's free-text label."""
    s = read_sources(spark, folder)
    return facts.seller_attribution(s.invoice_lines, s.employees)


def valued_return_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Completed return lines valued as negative sales, all days."""
    s = read_sources(spark, folder)
    return facts.valued_return_lines(s.return_docs, s.return_lines, s.invoices, s.invoice_lines)


def category_rule_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Top-category label per product by the default ordered rules."""
    return facts.category_rule_labels(read_sources(spark, folder).products)


def seller_status_on_sale_day(spark: SparkSession, folder: str) -> DataFrame:
    """Employee name, title and status per seller and sale day."""
    s = read_sources(spark, folder)
    return facts.seller_status_on_sale_day(s.invoice_lines, s.invoices, s.employees)


def daily_product_sales(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Product fact for the last seven sale days of the export."""
    return facts.daily_product_sales(_src(spark, folder), as_of - dt.timedelta(days=7), _yesterday(as_of))


def return_reversals(spark: SparkSession, folder: str) -> DataFrame:
    """Per completed return, the counts and value the store fact subtracts."""
    s = read_sources(spark, folder)
    return facts.return_reversals(s.return_docs, s.return_lines, s.invoices, s.invoice_lines)


def daily_store_sales(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Store fact for the last 32 sale days of the export."""
    return facts.daily_store_sales(_src(spark, folder), as_of - dt.timedelta(days=32), _yesterday(as_of))


def missing_fact_dates(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Sale days with no product fact row (against an empty fact)."""
    s = read_sources(spark, folder)
    return facts.missing_fact_dates(s.invoice_lines, s.invoices, as_of)


def intraday_store_sales(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Store fact for the export's last sale day, intraday return rule."""
    return facts.intraday_store_sales(_src(spark, folder), _yesterday(as_of))


def live_month_sales(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Month-to-date store sales per seller including the last sale day."""
    return facts.live_month_sales(_src(spark, folder), _yesterday(as_of))


def _history_core(src: Sources, as_of: dt.date) -> DataFrame:
    """Product fact grain and measures over all sale days of the export."""
    return facts.product_sales_core(src, HISTORY_START, _yesterday(as_of))


# ------------------------------------------------------------ assortment


@written_once("sku_year_performance")
def _perf(src: Sources, as_of: dt.date) -> DataFrame:
    return assortment.sku_year_performance(_history_core(src, as_of), src.products, src.stock_daily, src.stores, as_of)


def sku_year_performance(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """This and last year's quantity and revenue per merchandise SKU."""
    return _perf(_src(spark, folder), as_of)


@written_once("assortment_scores")
def _scores(src: Sources, as_of: dt.date) -> DataFrame:
    return assortment.assortment_scores(_perf(src, as_of))


def assortment_scores(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Weighted profit, revenue and quantity score per merchandise SKU."""
    return _scores(_src(spark, folder), as_of)


@written_once("range_classes")
def _classes(src: Sources, as_of: dt.date) -> DataFrame:
    return assortment.range_classes(_scores(src, as_of), src.products)


def range_classes(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """CORE / RANGE / OUT per merchandise SKU."""
    return _classes(_src(spark, folder), as_of)


def margin_quadrants(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Revenue-margin quadrant per merchandise SKU."""
    src = _src(spark, folder)
    perf = storage.staged(_perf(src, as_of), "sku-year-performance")  # used several times below
    return assortment.margin_quadrants(perf, assortment.assortment_scores(perf))


@written_once("enriched_item_master")
def _item_master(src: Sources, as_of: dt.date) -> DataFrame:
    return assortment.enriched_item_master(src.products, _classes(src, as_of))


def enriched_item_master(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Item master with range class and creation date."""
    return _item_master(_src(spark, folder), as_of)


# ------------------------------------------------------------- inventory


@written_once("stock_sales_position")
def _position(src: Sources, as_of: dt.date) -> DataFrame:
    fact = facts.product_sales_core(src, as_of - dt.timedelta(days=91), _yesterday(as_of))
    return inventory.stock_sales_position(fact, src.stock_daily, src.products, src.stores, as_of)


def stock_sales_position(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Today's stock rows with 91-day sales, valued at DC cost."""
    return _position(_src(spark, folder), as_of)


def inventory_trend(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Closing stock units and value over the last 91 snapshot days."""
    s = read_sources(spark, folder)
    return inventory.inventory_trend(s.stock_daily, s.products, as_of)


@written_once("stockout_days")
def _stockouts(src: Sources, as_of: dt.date) -> DataFrame:
    return inventory.stockout_days(src.stock_daily, src.stock_moves, src.stores, as_of)


def stockout_days(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Zero-stock closing days per store and SKU since the first receipt."""
    return _stockouts(read_sources(spark, folder), as_of)


def lot_register(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The DC's non-empty lots with parsed dates and FEFO rank."""
    s = read_sources(spark, folder)
    return inventory.lot_register(s.lots, s.stores, as_of)


def expiry_warnings(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Lots expiring within 30 days or already expired."""
    return inventory.expiry_warnings(read_sources(spark, folder).lots, as_of)


def buyer_margin_kpi(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Monthly margin per buyer and merchandise SKU."""
    s = _src(spark, folder)
    fact = facts.daily_product_sales(s, *_month_days(as_of))
    return inventory.buyer_margin_kpi(fact, s.products, _month(as_of))


def availability_kpi(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Dense day x SKU availability grid for the month."""
    s = _src(spark, folder)
    fact = facts.product_sales_core(s, *_month_days(as_of))
    return inventory.availability_kpi(fact, s.stock_daily, s.products, s.stores, _month(as_of))


def expiry_loss_forecast(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Units of each lot that expire unsold at the current rate of sale, and their cost."""
    s = _src(spark, folder)
    fact = facts.product_sales_core(s, as_of - dt.timedelta(days=91), _yesterday(as_of))
    return inventory.expiry_loss_forecast(fact, s.lots, s.stock_daily, s.stores, as_of)


#: The first day with stock snapshots.
STOCK_START = dt.date(2026, 8, 1)


def stock_reconciliation(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Closing stocks against the day's movements per location and SKU, since the first snapshot."""
    s, days = _src(spark, folder), (STOCK_START, _yesterday(as_of))
    sold, returned = facts.sold_lines(s, *days), facts.returned_lines(s, *days)
    return stock_ledger.stock_reconciliation(sold, returned, s.stock_daily, s.stock_moves, *days)


# --------------------------------------------------------- replenishment


@written_once("demand_velocity")
def _velocity(src: Sources, as_of: dt.date) -> DataFrame:
    position, outs = _position(src, as_of), _stockouts(src, as_of)
    return replenishment.demand_velocity(position, src.products, src.stock_moves, outs, src.stores, as_of)


def demand_velocity(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Daily sales velocity per store and SKU over 90 selling days."""
    return _velocity(_src(spark, folder), as_of)


@written_once("display_stock_levels")
def _display(src: Sources, as_of: dt.date) -> DataFrame:
    return replenishment.display_stock_levels(_velocity(src, as_of), _item_master(src, as_of), as_of)


def display_stock_levels(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Display units per store and SKU from velocity and display days."""
    return _display(_src(spark, folder), as_of)


# --------------------------------------------------------------- targets


def _phased(src: Sources) -> DataFrame:
    cal = targets.trading_calendar(src.spark, src.targets.select("month"))
    return targets.phased_store_targets(src.targets, cal)


def phased_store_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Day and week targets per store for every target month."""
    return _phased(read_sources(spark, folder))


def _month_store_fact(src: Sources, as_of: dt.date) -> DataFrame:
    return facts.daily_store_sales(src, *_month_days(as_of))


def _carried(src: Sources, as_of: dt.date, fact: DataFrame | None = None) -> DataFrame:
    return targets.carried_forward_targets(_phased(src), _month_store_fact(src, as_of) if fact is None else fact, _month(as_of))


def carried_forward_targets(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The month's day targets with in-week shortfalls carried forward."""
    return _carried(_src(spark, folder), as_of).drop("manager_code")


def _staff_targets(src: Sources, as_of: dt.date, fact: DataFrame | None = None) -> DataFrame:
    return targets.staff_day_targets(_carried(src, as_of, fact), src.employees, src.stores, _month(as_of))


def staff_day_targets(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Store-day targets split among the advisors employed that day."""
    return _staff_targets(_src(spark, folder), as_of)


def staff_target_vs_actual(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Daily target versus actual per store and seller in four legs."""
    src = _src(spark, folder)
    fact = _month_store_fact(src, as_of)
    return targets.staff_target_vs_actual(_staff_targets(src, as_of, fact), fact, src.employees, src.targets, _month(as_of))


def store_mtd_comparison(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Month-to-date store totals beside the same span of last month."""
    src = _src(spark, folder)
    (_, last), (first, _) = targets.mtd_periods(as_of)
    fact = facts.daily_store_sales(src, first, last)
    return targets.store_mtd_comparison(fact, src.targets, as_of)


def store_sales_forecast(spark: SparkSession, folder: str, cutoff: dt.date = dt.date(2026, 10, 31)) -> DataFrame:
    """Expected net sales per store for the 30 days after ``cutoff``, beside the actual ones."""
    fact = facts.daily_store_sales(_src(spark, folder), HISTORY_START, cutoff + dt.timedelta(days=30))
    return forecast.store_sales_forecast(fact, cutoff)


# ------------------------------------------------------------- customers


def clean_members(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The cleaned member master for the run date, published in full and read back."""
    s = read_sources(spark, folder)
    return _published(customers.clean_members(s.members, s.stores, as_of), folder, "clean-members")


def customer_types_by_store(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Walk-in, new and returning shoppers per day and store for the month."""
    s = read_sources(spark, folder)
    return customers.customer_types_by_store(s.invoices, s.members, s.targets, s.stores, _month(as_of))


def customer_types_by_region(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Walk-in, new and returning shoppers per day and region for the month."""
    s = read_sources(spark, folder)
    return customers.customer_types_by_region(s.invoices, s.members, s.stores, _month(as_of))


def lapsed_customer_tiers(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Members who bought last month but not since, tiered for win-back calls."""
    s = read_sources(spark, folder)
    return customers.lapsed_customer_tiers(s.invoices, s.members, as_of)


def approx_store_day_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers per store and day over all history."""
    return customers.approx_store_day_customers(read_sources(spark, folder).invoices)


def member_households(spark: SparkSession, folder: str) -> DataFrame:
    """The household of each member by shared phone numbers, with its purchases."""
    s = read_sources(spark, folder)
    return households.member_households(s.members, s.invoices)


def customer_retention(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """How many of each month's first-time buyers buy again in every later month."""
    return customers.customer_retention(read_sources(spark, folder).invoices, as_of)


# ------------------------------------------------------------- marketing


@written_once("customer_product_net_sales")
def _net_sales(s: Sources, as_of: dt.date) -> DataFrame:
    month = _month_days(as_of)
    return marketing.customer_product_net_sales(
        facts.sold_lines(s, *month), facts.returned_lines(s, *month), s.products, s.stock_daily, as_of
    )


def customer_product_net_sales(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Customer x stocked SKU sold, returned and net for Y's month."""
    return _net_sales(_src(spark, folder), as_of)


def marketing_sku_report(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Customer x SKU rows that moved, with DC stock and cost."""
    s = _src(spark, folder)
    return marketing.marketing_sku_report(_net_sales(s, as_of), s.stock_daily, s.stores, as_of)


def promotion_calendar_sales(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Day x SKU grid with promotion flags and monthly unpromoted baselines."""
    s = _src(spark, folder)
    fact = facts.product_sales_core(s, cf.add_months(_month(as_of), -2), cf.month_end(_month(as_of)))
    return marketing.promotion_calendar_sales(fact, s.products, marketing.default_promotions(spark), _month(as_of))


@written_once("marketing_actuals")
def _actuals(s: Sources, as_of: dt.date) -> DataFrame:
    month = _month_days(as_of)
    lines, store_fact = facts.sold_lines(s, *month), facts.daily_store_sales(s, *month)
    return marketing.marketing_actuals(lines, s.invoices, s.return_docs, s.products, store_fact, _month(as_of))


def marketing_actuals(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Daily marketing actuals for the month as a long table."""
    return _actuals(_src(spark, folder), as_of)


# --------------------------------------------------------------- reports


def _month_fact(s: Sources, as_of: dt.date, months_back: int = 0, enriched: bool = False) -> DataFrame:
    start = cf.add_months(_month(as_of), -months_back)
    build = facts.daily_product_sales if enriched else facts.product_sales_core
    return build(s, start, cf.month_end(_month(as_of)))


def category_sales(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Merchandise sales per SKU and store: daily this month, monthly the two before."""
    s = _src(spark, folder)
    return reports.category_sales(_month_fact(s, as_of, 2), s.products, _month(as_of))


def category_mtd_comparison(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Month-to-date merchandise sales per SKU and store beside last month."""
    s = _src(spark, folder)
    return reports.category_mtd_comparison(_month_fact(s, as_of, 1), s.products, as_of)


def category_only_baskets(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Sale lines of baskets made only of diapers and milk."""
    s = _src(spark, folder)
    return reports.category_only_baskets(facts.sold_lines(s, *_month_days(as_of)), s.invoices, s.products, s.targets, _month(as_of))


def staff_productivity(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Monthly seller totals over the last three full months."""
    s = _src(spark, folder)
    fact = facts.daily_store_sales(s, cf.add_months(as_of.replace(day=1), -3), _yesterday(as_of))
    return reports.staff_productivity(fact, s.stores, s.employees, as_of)


@written_once("category_commission")
def _commission(s: Sources, as_of: dt.date) -> DataFrame:
    return reports.category_commission(_month_fact(s, as_of, 1, enriched=True), s.products, reports.default_rates(s.spark), as_of)


@written_once("campaign_bonus")
def _bonus(s: Sources, as_of: dt.date) -> DataFrame:
    return reports.campaign_bonus(_month_fact(s, as_of, 1, enriched=True), reports.default_campaigns(s.spark), as_of)


def category_commission(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Category commission per day, seller, store and top category."""
    return _commission(_src(spark, folder), as_of)


def campaign_bonus(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per-unit campaign bonus per day, seller, store and SKU."""
    return _bonus(_src(spark, folder), as_of)


def _feed(s: Sources, as_of: dt.date) -> DataFrame:
    store_fact = facts.daily_store_sales(s, cf.add_months(_month(as_of), -1), cf.month_end(_month(as_of)))
    return reports.seller_daily_feed(store_fact, _commission(s, as_of), _bonus(s, as_of), as_of)


def seller_daily_feed(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per day and seller: sales totals, commission, bonus and payout; published in full and read back."""
    return _published(_feed(_src(spark, folder), as_of), folder, "seller-daily-feed")


def basket_line_detail(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Sale lines of fully known baskets with prices, DC cost and store-day counts."""
    s = _src(spark, folder)
    lines = facts.sold_lines(s, *_month_days(as_of))
    return reports.basket_line_detail(lines, s.invoices, s.products, s.stock_daily, s.stores, _month(as_of))


def sku_customer_reach(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Distinct buyers and gross revenue per SKU for the month."""
    s = _src(spark, folder)
    return reports.sku_customer_reach(facts.sold_lines(s, *_month_days(as_of)))


def approx_sku_customer_reach(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Estimated distinct buyers per SKU over all history."""
    s = _src(spark, folder)
    return reports.approx_sku_customer_reach(facts.sold_lines(s, HISTORY_START, _yesterday(as_of)))


def _stock_vs_sales(s: Sources, as_of: dt.date) -> DataFrame:
    fact = facts.product_sales_core(s, as_of - dt.timedelta(days=31), _yesterday(as_of))
    reach = reports.sku_customer_reach(facts.sold_lines(s, _yesterday(as_of), _yesterday(as_of)))
    return reports.sku_stock_vs_sales(fact, s.products, s.stock_daily, s.stores, reach, as_of)


def sku_stock_vs_sales(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per SKU: today's stock beside the last 31 days of sales."""
    return _stock_vs_sales(_src(spark, folder), as_of)


def _profit_history(s: Sources, a: dt.date, b: dt.date) -> DataFrame:
    fact = facts.daily_product_sales(s, a, b)
    return reports.product_profit_history(
        fact, facts.sold_lines(s, a, b, include_cancelled=True), s.return_docs, s.return_lines, a, b
    )


def product_profit_history(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Six months of day x SKU x store quantity, revenue, profit and buyers, kept by day.

    Each run restates the last 31 days, and earlier ones from the first that no run has finished.  Documents
    that arrive later for earlier days are not taken in.
    """
    s = _src(spark, folder)
    path = storage.output_folder(spark, folder, "product-profit-history")
    first, last = reports.profit_history_range(as_of)
    lacking = set(storage.day_range(first, last)) - refresh.finished_days(spark, f"{path}_days")
    start = max(first, min([last - dt.timedelta(days=30), *lacking]))
    rows = _profit_history(s, start, last)
    storage.restate_days(rows, path, storage.day_range(start, last))
    refresh.record_days(spark, f"{path}_days", sorted(lacking))
    table = storage.read_partitioned(spark, path).select(*rows.columns)
    return table.where(F.col("sale_date").between(F.lit(first), F.lit(last)))


def store_profit_ranking(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The month's product fact rows with their store's revenue and profit ranks."""
    s = _src(spark, folder)
    return reports.store_profit_ranking(_month_fact(s, as_of, 0, enriched=True), s.products, _month(as_of))


def basket_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Merchandise SKUs that are bought together, with confidence and lift."""
    s = _src(spark, folder)
    return baskets.basket_affinity(facts.sold_lines(s), s.products)


#: The reports that are published by run date, and the column that their control totals sum.
PUBLISHED = {
    "stock_sales_position": "net",
    "sku_stock_vs_sales": "net_31",
    "store_mtd_comparison": "net",
    "category_mtd_comparison": "revenue",
    "staff_productivity": "net",
    "lapsed_customer_tiers": "avg_total",
}


def report_publication(
    spark: SparkSession, folder: str, run_dates: tuple[dt.date, ...] = (dt.date(2026, 11, 16), AS_OF)
) -> DataFrame:
    """Publish the management reports for each run date; returns the rows and a control total of each."""
    builders = {
        "stock_sales_position": stock_sales_position,
        "sku_stock_vs_sales": sku_stock_vs_sales,
        "store_mtd_comparison": store_mtd_comparison,
        "category_mtd_comparison": category_mtd_comparison,
        "staff_productivity": staff_productivity,
        "lapsed_customer_tiers": lapsed_customer_tiers,
    }
    root = storage.output_folder(spark, folder, "reports")
    for day in run_dates:
        found = {name: build(spark, folder, day) for name, build in builders.items()}
        publication.publish(found, root, day)
    return publication.publication_totals(found, PUBLISHED, root, run_dates)


# ----------------------------------------------------------------- audits


def takings_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Payments against invoice totals per store and day; the invoices that don't balance are published."""
    paid = takings.invoice_takings(read_sources(spark, folder).invoices)
    _published(paid.filter("not balanced").drop("balanced"), folder, "unbalanced-invoices")
    return takings.takings_reconciliation(paid)


def source_freshness(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Latest day per source against the day the run expects; appended to the audit history."""
    rows = storage.cut_lineage(audit.source_freshness(read_sources(spark, folder), as_of))
    storage.append_table(
        rows.withColumn("checked_for", F.lit(as_of)), f"{storage.work_root(spark).rstrip('/')}/audit/source_freshness"
    )
    return rows


def sales_document_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of bad raw sales, return and stock rows, written with cleaned copies of the tables."""
    src = read_sources(spark, folder)
    out = storage.new_run_folder(spark, "validation")
    storage.overwrite_table(audit.document_problems(src), f"{out}/quarantine")
    clean = audit.clean_documents(src)
    for name in ("invoices", "invoice_lines", "return_docs", "return_lines", "stock_daily"):
        storage.overwrite_table(getattr(clean, name), f"{out}/clean/{name}")
    return spark.read.parquet(f"{out}/quarantine")


# -------------------------------------------------------------- streaming


def stream_store_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The store fact maintained from the four document streams, read back after the stream drains."""
    path = storage.output_folder(spark, folder, "store-fact-stream")
    with storage.resumable_run(spark, folder, path) as run:
        return day_facts.stream_store_sales(spark, folder, f"{path}/{run}")


def stream_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The product fact maintained from the four document streams, read back after the stream drains."""
    path = storage.output_folder(spark, folder, "product-fact-stream")
    with storage.resumable_run(spark, folder, path) as run:
        return day_facts.stream_product_sales(spark, folder, f"{path}/{run}")


def fact_history_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The product fact for all history, built in resumable day batches, read back."""
    path = storage.output_folder(spark, folder, "product-history")
    with storage.resumable_run(spark, folder, path) as run:
        refresh.backfill_product_fact(_src(spark, folder), path, HISTORY_START, HISTORY_END, run=run)
    return refresh.read_product_fact(spark, path)


# ---------------------------------------------------------------- refresh


def sales_ledger_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The stored ledger of all sale and return lines, after the days with changed lines were written again."""
    stored = _src(spark, folder).stored
    return stored.ledger.filter(F.col("kind") != facts.CANCELLED).select(*ledger.LINE_COLUMNS)


def product_sales_fact_refresh(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Daily product fact refresh into a new table: last seven days plus missing days, read back."""
    path = f"{storage.new_run_folder(spark, 'product-fact')}/fact"
    days = refresh.refresh_product_fact(_src(spark, folder), path, as_of)
    return refresh.read_days(spark, path, refresh.PRODUCT_REFRESH_COLUMNS, days)


def store_sales_fact_refresh(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Daily store fact refresh into a new table: the last 32 days, read back."""
    path = f"{storage.new_run_folder(spark, 'store-fact')}/fact"
    days = refresh.refresh_store_fact(_src(spark, folder), path, as_of)
    return refresh.read_days(spark, path, refresh.STORE_FACT_COLUMNS, days)


def customer_master_refresh(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Publish the clean member table in full for the run date, read back."""
    s = read_sources(spark, folder)
    path = storage.output_folder(spark, folder, "members")
    storage.overwrite_table(customers.clean_members(s.members, s.stores, as_of), path)
    return spark.read.parquet(path).select(
        "customer_code", "name", "phone", "age_months", "city", "district", "full_address", "store_id"
    )


def assortment_review_refresh(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Write stock position, the range review, stock-out days and the item master; return the item master.

    The yearly SKU performance feeds four outputs, so it is computed once and
    its lineage cut in the checkpoint folder before the writes.
    """
    s = _src(spark, folder)
    out = storage.output_folder(spark, folder, "assortment-review")
    perf = storage.cut_lineage(_perf(s, as_of))
    scores = assortment.assortment_scores(perf)
    classes = storage.cut_lineage(assortment.range_classes(scores, s.products))
    quadrants = assortment.margin_quadrants(perf, scores)
    storage.overwrite_table(_position(s, as_of), f"{out}/stock_sales_position")
    storage.overwrite_table(assortment.range_review(perf, scores, classes, quadrants), f"{out}/range_review")
    storage.overwrite_table(inventory.stockout_days(s.stock_daily, s.stock_moves, s.stores, as_of), f"{out}/stockout_days")
    storage.overwrite_table(assortment.enriched_item_master(s.products, classes), f"{out}/item_master")
    return spark.read.parquet(f"{out}/item_master").select(
        "sku", "item_type", "display_days", "created_date", "range_class"
    )


def intraday_target_refresh(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Replace today's rows of the intraday table and publish month-to-date totals per seller."""
    s = _src(spark, folder)
    out = storage.output_folder(spark, folder, "intraday")
    today = facts.intraday_store_sales(s, _yesterday(as_of))
    storage.restate_days(today, f"{out}/intraday_store_sales", [_yesterday(as_of)], "sale_date")
    live = facts.live_month_sales(s, _yesterday(as_of))
    storage.overwrite_table(live.select("month", "store_id", "seller_code", "invoices", "net"), f"{out}/live_month")
    return spark.read.parquet(f"{out}/live_month")
