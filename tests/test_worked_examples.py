"""Each rule on a few made-up rows whose result can be worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as Dec

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import baskets, facts, forecast, households, inventory, reports
from shelfwise.operators import stock_ledger, takings
from shelfwise.plans import catalog, publication

DAY = dt.date(2026, 12, 1)
AT = dt.datetime(2026, 11, 3, 10)


def _values(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def _invoice(number, **values):
    return {"invoice_id": number, "store_id": 1, "status": 1, "created_at": AT, "updated_at": AT} | values


def _line(number, invoice, sku="A", quantity=1, **values):
    return {"line_id": number, "invoice_id": invoice, "sku": sku, "quantity": Dec(quantity), "price": Dec(0), "subtotal": Dec(0)} | values


@pytest.mark.parametrize(
    ("subtotals", "total", "nets"),
    [((600, 400), 900, [360, 540]), ((600, 400), 1_100, [400, 600]), ((100, 100, 100), 200, [67, 67, 67])],
)
def test_discount_is_spread_over_the_lines(raw, subtotals, total, nets):
    lines = raw("invoice_lines", *(_line(i, 1, subtotal=Dec(s)) for i, s in enumerate(subtotals)))
    got = facts.prorated_line_net(lines, raw("invoices", _invoice(1, total=Dec(total))))
    assert _values(got, "net") == [(n,) for n in nets]


@pytest.mark.parametrize(("returned", "whole"), [("A", 0), ("AB", -1)])
def test_only_a_full_return_takes_the_invoice_back(raw, returned, whole):
    lines = raw("invoice_lines", _line(1, 1, "A"), _line(2, 1, "B"))
    docs = raw("return_docs", {"return_code": "R", "invoice_id": 1, "store_id": 1, "status": 1, "created_at": AT})
    back = ({"line_id": i, "return_code": "R", "sku": s, "quantity": Dec(1), "price": Dec(5)} for i, s in enumerate(returned))
    got = facts.return_reversals(docs, raw("return_lines", *back), raw("invoices", _invoice(1)), lines)
    assert _values(got, "invoices", "customers", "skus") == [(whole, whole, -len(returned))]


def _performance(spark, rows):
    schema = "sku string, peer_group string, item_type string, profit_cy decimal(18,2), revenue_cy decimal(18,2), qty_cy decimal(18,2)"
    return spark.createDataFrame([(s, g, "HH", Dec(p), Dec(r), Dec(q)) for s, g, p, r, q in rows], schema)


def test_commission_and_stacked_campaigns(spark, raw):
    day = dt.date(2026, 11, 16)
    schema = "sale_date date, seller_code string, store_id int, sku string, title string, quantity decimal(18,2), net decimal(18,2)"
    rows = [(day, "NV1", 1, "A", "Cashier", Dec(3), Dec(1_000)), (day, "NV2", 1, "A", "Store manager", Dec(9), Dec(9_000))]
    fact = spark.createDataFrame(rows, schema)
    rates = spark.createDataFrame([("Milk", Dec("0.003"))], reports.RATE_SCHEMA)
    products = raw("products", {"product_id": 1, "sku": "A", "category": "Formula", "top_category": "Milk"})
    assert _values(reports.category_commission(fact, products, rates, DAY), "seller_code", "commission") == [("NV1", 3)]
    first, last = dt.date(2026, 11, 1), dt.date(2026, 11, 30)
    campaigns = [("A", first, dt.date(2026, 11, 20), Dec(100)), ("a ", dt.date(2026, 11, 15), last, Dec(50)), ("A", last, last, Dec(7))]
    bonus = reports.campaign_bonus(fact, spark.createDataFrame(campaigns, reports.CAMPAIGN_SCHEMA), DAY)
    assert _values(bonus, "seller_code", "bonus") == [("NV1", 450)]


def test_lots_share_the_demand_until_they_expire(spark, raw):
    """90 units sell in 90 days; lots of 10 expire in 5, 12 and 100 days.  An expired lot sells nothing."""
    fact = spark.createDataFrame([(AT.date(), 1, "A", Dec(90))], "sale_date date, store_id long, sku string, quantity decimal(18,2)")
    lots = [
        {"lot_id": i, "store_id": store, "sku": "a", "lot_label": f"L-{(DAY + dt.timedelta(days=d)).strftime('%d/%m/%Y')}",
         "on_hand": Dec(10), "snapshot_date": DAY}
        for i, (store, d) in enumerate([(1, -2), (1, 5), (1, 12), (1, 100), (9, 15), (2, 50)])
    ]
    stock = raw("stock_daily", {"snapshot_date": DAY, "store_id": 1, "sku": "A", "on_hand": Dec(30), "cost": Dec("2.50")})
    stores = raw("stores", {"store_id": 1, "store_type": "store"}, {"store_id": 9, "store_type": "dc"})
    got = inventory.expiry_loss_forecast(fact, raw("lots", *lots), stock, stores, DAY)
    assert _values(got, "lot_id", "sold", "unsold", "loss") == [
        (0, 0, 10, 25), (1, 5, 5, Dec("12.5")), (2, 7, 3, Dec("7.5")), (3, 10, 0, 0), (4, 10, 0, None), (5, 0, 10, None),
    ]


def test_missing_stock_is_what_movements_do_not_explain(spark, raw):
    snaps = [
        {"snapshot_date": AT.date() + dt.timedelta(days=i), "store_id": 1, "sku": "A", "on_hand": Dec(q), "cost": Dec(c)}
        for i, q, c in ((0, 10, 3), (1, 11, 4))
    ]
    move = {"move_id": 1, "kind": "purchase", "sku": "a ", "to_store_id": 1, "quantity": Dec(5), "status": 3, "created_at": AT, "received_at": AT}
    sold = spark.createDataFrame([(AT.date(), 1, "A", Dec(3))], "sale_date date, store_id long, sku string, quantity decimal(18,2)")
    args = raw("stock_daily", *snaps, snaps[0]), raw("stock_moves", move, move), AT.date(), AT.date()
    got = stock_ledger.stock_reconciliation(sold, sold.limit(0).withColumnRenamed("sale_date", "return_date"), *args)
    assert _values(got, "opening", "received", "sold", "expected", "closing", "difference", "difference_value") == [(10, 5, 3, 12, 11, -1, -4)]


def test_lift_compares_with_chance(spark, raw):
    bought = [(1, "A"), (1, "B"), (2, "A"), (2, "B"), (2, "B"), (3, "A"), (4, "C"), (4, "GIFT")]
    items = ({"product_id": i, "sku": s, "item_type": "KM" if s == "GIFT" else "HH"} for i, s in enumerate(["A", "B", "C", "GIFT"]))
    got = baskets.basket_affinity(spark.createDataFrame(bought, "invoice_id long, sku string"), raw("products", *items), min_baskets=1)
    assert [tuple(r) for r in got.collect()] == [("A", "B", 2, 3, 2, pytest.approx(2 / 3), 1.0, pytest.approx(4 / 3))]


def test_a_chain_of_shared_numbers_is_one_household(raw):
    """Made-up phone numbers; the long chain needs several rounds."""
    phones = {"M2": "090 000 0001", "M1": "090-000-0001; 0900000002", "M3": "0900000002/123", "M4": None, "M5": "123"}
    phones |= {f"N{i:02}": f"08000000{i:02}, 08000000{i + 1:02}" for i in range(40)}
    members = raw("members", *({"customer_code": c, "phone": p} for c, p in phones.items()))
    invoices = raw("invoices", _invoice(1, customer_code=" m3", total=Dec(7)), _invoice(2, customer_code="M1"), _invoice(3, customer_code="M1", status=2))
    found = households.member_households(members, invoices)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()  # members would pass the driver
    got = {r[0]: tuple(r)[1:] for r in found.collect()}
    assert got["M1"] == got["M2"] == got["M3"] == ("M1", 3, 2, 7)
    assert got["M4"] == ("M4", 1, 0, 0) and got["M5"][1] == 1
    assert {got[f"N{i:02}"][:2] for i in range(40)} == {("N00", 40)}


def test_takings_can_balance_in_sum_only(raw):
    def paid(*amounts):
        return [{"method": m, "amount": Dec(a)} for m, a in amounts]

    first = _invoice(1, total=Dec(100), payments=paid((" Cash", 20), ("card", 100)))
    rows = [first, first, _invoice(2, total=Dec(200), payments=paid(("card", 180))), _invoice(2, total=Dec(1), updated_at=AT - dt.timedelta(days=1))]
    got = takings.takings_reconciliation(takings.invoice_takings(raw("invoices", *rows)))
    assert _values(got, "invoices", "invoiced", "paid", "cash", "difference", "unbalanced") == [(2, 300, 300, 20, 0, 2)]


def _store_days(spark, weeks, level):
    """Made-up sales: twice as much on Saturdays."""
    first = dt.date(2026, 11, 1) - dt.timedelta(weeks=weeks)
    days = [first + dt.timedelta(days=i) for i in range(7 * (weeks + 5))]
    rows = [(d, 1, "NV1", Dec(level * (2 if d.weekday() == 5 else 1))) for d in days]
    return spark.createDataFrame(rows, "sale_date date, store_id int, seller_code string, net decimal(18,2)")


def test_forecast_follows_the_week_and_only_the_past(spark):
    fact = _store_days(spark, 30, 70)
    cutoff = dt.date(2026, 10, 31)
    got = forecast.store_sales_forecast(fact, cutoff)
    assert got.count() == 30 and got.where("abs(forecast - actual) > 0.01").count() == 0
    past = forecast.store_sales_forecast(fact.where(F.col("sale_date") <= F.lit(cutoff)), cutoff)
    assert _values(past, "day", "forecast") == _values(got, "day", "forecast")
    assert past.where("actual <> 0").count() == 0


def test_publishing_a_date_again_replaces_only_that_date(spark, tmp_path):
    dates = dt.date(2026, 11, 16), DAY
    root = str(tmp_path / "reports")

    def publish(date, *amounts):
        report = spark.createDataFrame([(a,) for a in amounts], "amount int")
        publication.publish({"sales": report, "none": report.limit(0)}, root, date)
        totals = publication.publication_totals({"sales": report, "none": report}, {"sales": "amount", "none": "amount"}, root, dates)
        return {(r["run_date"], r["report"]): (r["row_count"], r["control_total"]) for r in totals.collect()}

    assert publish(dates[1], 1, 2)[dates[1], "sales"] == (2, 3)
    publish(dates[0], 5)
    again = publish(dates[1], 4)
    assert again == {(dates[0], "sales"): (1, 5), (dates[1], "sales"): (1, 4), (dates[0], "none"): (0, 0), (dates[1], "none"): (0, 0)}
    assert publish(dates[0])[dates[0], "sales"] == (0, 0)


def test_forecast_beats_repeating_the_last_week(spark, data_dir):
    """By at least a tenth, over all stores and days."""
    cutoff = dt.date(2026, 10, 31)
    got = catalog.store_sales_forecast(spark, f"{data_dir}/sf0.01", cutoff)
    fact = catalog.daily_store_sales(spark, f"{data_dir}/sf0.01", cutoff + dt.timedelta(days=1))
    week = fact.where(F.col("sale_date") > F.lit(cutoff - dt.timedelta(days=7))).groupBy("store_id", F.dayofweek("sale_date").alias("weekday"))
    both = got.withColumn("weekday", F.dayofweek("day")).join(week.agg(F.sum("net").alias("repeated")), ["store_id", "weekday"], "left")
    errors = [F.sqrt(F.avg(F.pow(F.coalesce(c, F.lit(0)).cast("double") - F.col("actual").cast("double"), F.lit(2)))) for c in ("forecast", "repeated")]
    learned, repeated = both.agg(*errors).first()
    assert learned <= 0.9 * repeated
