"""Business rules and thresholds, kept out of the operators.

Everything chain-specific (excluded item types, category lists, commission
rates, rule sets) lives here as frozen values so that a caller can pass a
different policy without touching operator code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Location types (stores.store_type).
DC = "dc"
HOLDING = "holding"
STORE = "store"
ONLINE = "online"
MARKETING = "marketing"
BACK_OFFICE = (DC, HOLDING)

# Invoice status 2 is a cancelled sale; return status 1 is a completed return.
CANCELLED_INVOICE = 2
COMPLETED_RETURN = 1

# stock_moves.status values.
MOVE_PENDING = 1
MOVE_IN_TRANSIT = 2
MOVE_RECEIVED = 3

UNDEFINED_SELLER = "Undefined"

# Item types that are not merchandise: gifts and promotions, fixed assets,
# consumables, promotion stock.
NON_MERCHANDISE_ITEM_TYPES = ("KM", "TSCD", "VTTH", "QKM")

# Categories that are not merchandise for sales reports.
NON_MERCHANDISE_CATEGORIES = ("Fixed assets", "Vouchers", "Store supplies", "Packaging")

# Categories left out of the stock position (gifts are given away, assets and
# vouchers are not stock for sale).
STOCK_POSITION_EXCLUDED_CATEGORIES = ("Gift sets", "Fixed assets", "Vouchers")

# Categories left out of the inventory trend.
TREND_EXCLUDED_CATEGORIES = ("Fixed assets", "Vouchers")

# Range-class overrides by item type: these are always OUT or always CORE.
RANGE_OUT_ITEM_TYPES = ("QKM", "ORDER", "TSCD", "VTTH", "CLO")
RANGE_CORE_ITEM_TYPES = ("HHSX", "HM", "KG")

# Item type of clearance goods; such SKUs never get a margin quadrant above 4.
CLEARANCE_ITEM_TYPE = "CLO"

# Item type of free gifts, valued at a flat amount per unit in marketing actuals.
GIFT_ITEM_TYPE = "KM"
GIFT_UNIT_VALUE = 50_000

STORE_MANAGER_TITLE = "Store manager"
SALES_ADVISOR_TITLE = "Sales advisor"

# Default top-category rules: (kind, pattern, label), first match wins.
DEFAULT_CATEGORY_RULES: tuple[tuple[str, str, str], ...] = (
    ("prefix", "Diapers", "Diapers"),
    ("prefix", "Formula milk", "Milk"),
    ("contains", "milk", "Milk"),
    ("equals", "Gift sets", "Gifts"),
    ("prefix", "Clearance", "Clearance"),
)

# Default commission rate per top category.
DEFAULT_COMMISSION_RATES: tuple[tuple[str, float], ...] = (
    ("Diapers", 0.005),
    ("Milk", 0.003),
    ("Food", 0.005),
    ("Fashion", 0.02),
    ("Toys", 0.015),
    ("Household", 0.01),
    ("Toiletries", 0.01),
)

# Default SKU campaigns: (sku, from_date, to_date, unit_bonus).
DEFAULT_CAMPAIGNS: tuple[tuple[str, dt.date, dt.date, int], ...] = (
    ("BAG00001", dt.date(2026, 11, 1), dt.date(2026, 11, 20), 100),
    ("BAG00001", dt.date(2026, 11, 15), dt.date(2026, 11, 30), 50),
    ("GIFT0001", dt.date(2026, 10, 1), dt.date(2026, 11, 30), 500),
)

# Default category-only basket report.
DEFAULT_BASKET_CATEGORIES = ("Diapers", "Milk")


# SKUs that are never ordered for stores by these rules.
BLOCKED_SKUS = ("BAG00001",)


@dataclass(frozen=True)
class AssortmentWeights:
    """Weights of the profit, revenue and quantity shares in the SKU score."""

    profit: float = 0.5
    revenue: float = 0.4
    quantity: float = 0.1
    out_fraction: float = 0.97
    core_fraction: float = 0.20
    recommend_fraction: float = 0.2


@dataclass(frozen=True)
class ReplenishmentPolicy:
    """Look-back, display and ordering defaults of store replenishment."""

    selling_days: int = 90
    lookback_days: int = 91
    default_display_days: int = 7
    peak_display_days: int = 9
    peak_extra_days: int = 2
    peak_weekdays: tuple[int, ...] = (5, 6, 7)  # dayofweek: Thursday, Friday, Saturday
    peak_dates: tuple[dt.date, ...] = field(default_factory=tuple)
    dc_lead_days: int = 2
    transfer_cycle_days: int = 7
    supplier_lead_days: int = 3
    purchase_cycle_days: int = 7


DEFAULT_ASSORTMENT = AssortmentWeights()
DEFAULT_REPLENISHMENT = ReplenishmentPolicy()
