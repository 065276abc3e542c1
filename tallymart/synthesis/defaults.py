"""Default parameters for generating synthetic orders for a demo business."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallymart.policy import DiscountPolicy
from tallymart.schemas import SCHEMAS
from tallymart.sources.tables import literal_table

FIRST_DAY = date(2023, 1, 1)
LAST_DAY = date(2025, 12, 31)

# Mean and minimum daily order counts, and seasonal weights for January to December.
MEAN_VOLUME = 30
MIN_VOLUME = 8
MONTH_WEIGHTS = (0.92, 0.95, 1.02, 1.03, 1.05, 1.09, 1.12, 1.07, 1.00, 1.04, 1.24, 1.38)

# Each dimension member's share of the orders.
MEMBER_WEIGHTS = {
    "region": {"Northeast": 0.24, "Midwest": 0.22, "South": 0.31, "West": 0.23},
    "channel": {"Online": 0.56, "Retail": 0.30, "Wholesale": 0.14},
    "customer_segment": {
        "Consumer": 0.52,
        "Corporate": 0.21,
        "Home Office": 0.14,
        "Small Business": 0.13,
    },
}

# The discount band of each channel above.
DEMO_POLICY = DiscountPolicy(
    {"Online": (0.05, 0.18), "Retail": (0.01, 0.12), "Wholesale": (0.10, 0.28)}
)

# Range of units in a regular order, and the share and multiplier range of bulk orders.
UNITS = (1, 10)
BULK_SHARE = 0.008
BULK_MULTIPLIER = (6, 14)

# Standard deviations of the price (relative) and the cost ratio, and the minimum price.
PRICE_DEVIATION = 0.14
COST_RATIO_DEVIATION = 0.04
MIN_PRICE = 3.00

# Each category's share of the orders, base price and cost ratio.
CATEGORIES = {
    "Electronics": (0.31, 620, 0.66),
    "Furniture": (0.20, 340, 0.61),
    "Office Supplies": (0.24, 44, 0.52),
    "Apparel": (0.17, 78, 0.57),
    "Food & Beverage": (0.08, 26, 0.60),
}

# The products of each category.
PRODUCTS = {
    "Electronics": ["Laptop", "Smartphone", "Tablet", "Headphones"],
    "Furniture": ["Desk", "Office Chair", "Bookshelf", "Cabinet"],
    "Office Supplies": ["Printer Paper", "Pen Pack", "Stapler", "Ink Cartridge"],
    "Apparel": ["T-Shirt", "Jacket", "Sneakers", "Backpack"],
    "Food & Beverage": ["Coffee Beans", "Energy Drink", "Snack Box", "Protein Bar"],
}


def demo_catalog(spark: SparkSession) -> DataFrame:
    """Return the demo categories and their products as a catalog table."""
    rows = [
        (category, *(Decimal(str(value)) for value in values), PRODUCTS[category])
        for category, values in CATEGORIES.items()
    ]
    return literal_table(spark, rows, SCHEMAS["category_catalog"])
