"""Input and output table schemas, and warehouse constraint definitions."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)
TOTAL = DecimalType(28, 2)
RATE = DecimalType(5, 4)

_ID = LongType()
_INT = IntegerType()
_TEXT = StringType()
_DATE = DateType()
_TEXT_ARRAY = ArrayType(_TEXT)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class UniqueKey:
    """A unique constraint on one or more columns of a table."""

    table: str
    columns: tuple[str, ...]

    def __str__(self) -> str:
        return f"{self.table}({', '.join(self.columns)})"


@dataclass(frozen=True)
class Dimension:
    """A mapping from a flat order column to its dimension table in the star schema."""

    column: str
    table: str
    key: str
    label: str

    @property
    def primary_key(self) -> UniqueKey:
        """The dimension's primary key, referenced by foreign keys in other tables."""
        return UniqueKey(self.table, (self.key,))


DATE = Dimension("order_date", "dim_date", "date_id", "order_date")
REGION = Dimension("region", "dim_region", "region_id", "region_name")
CHANNEL = Dimension("channel", "dim_channel", "channel_id", "channel_name")
SEGMENT = Dimension(
    "customer_segment", "dim_customer_segment", "segment_id", "segment_name"
)
CATEGORY = Dimension("category", "dim_category", "category_id", "category_name")
PRODUCT = Dimension("product_name", "dim_product", "product_id", "product_name")

DIMENSIONS = (DATE, REGION, CHANNEL, SEGMENT, CATEGORY, PRODUCT)
NAMED_DIMENSIONS = (REGION, CHANNEL, SEGMENT, CATEGORY)
FILTER_COLUMNS = ("region", "channel", "category", "customer_segment")

_MEASURE_TYPES = {
    "units_sold": _INT,
    "unit_price": MONEY,
    "discount_pct": RATE,
    "gross_revenue": MONEY,
    "net_revenue": MONEY,
    "cost": MONEY,
    "profit": MONEY,
}
_ORDER_TYPES = {
    "order_id": _ID,
    "order_date": _DATE,
    "region": _TEXT,
    "channel": _TEXT,
    "customer_segment": _TEXT,
    "category": _TEXT,
    "product_name": _TEXT,
    **_MEASURE_TYPES,
}

MEASURES = tuple(_MEASURE_TYPES)
ORDER_COLUMNS = tuple(_ORDER_TYPES)
ORDER_SCHEMA = _build_schema(**_ORDER_TYPES)

FACT = "fact_sales"
FACT_KEYS = ("date_id", "region_id", "channel_id", "segment_id", "product_id")
FACT_COLUMNS = ("order_id", *FACT_KEYS, *MEASURES)
WAREHOUSE_TABLES = (FACT, *(dimension.table for dimension in DIMENSIONS))

FEED = "sales_transactions"

SCHEMAS = {
    FEED: _build_schema(**_ORDER_TYPES, feed_seq=_ID, received_at=TimestampNTZType()),
    FACT: _build_schema(
        order_id=_ID, **dict.fromkeys(FACT_KEYS, _ID), **_MEASURE_TYPES
    ),
    "dim_date": _build_schema(
        date_id=_ID,
        order_date=_DATE,
        year=_INT,
        month=_INT,
        month_name=_TEXT,
        quarter=_TEXT,
    ),
    "dim_region": _build_schema(region_id=_ID, region_name=_TEXT),
    "dim_channel": _build_schema(channel_id=_ID, channel_name=_TEXT),
    "dim_customer_segment": _build_schema(segment_id=_ID, segment_name=_TEXT),
    "dim_category": _build_schema(category_id=_ID, category_name=_TEXT),
    "dim_product": _build_schema(product_id=_ID, product_name=_TEXT, category_id=_ID),
    "export_lines": _build_schema(file_name=_TEXT, line_no=_ID, line_text=_TEXT),
    "order_drafts": _build_schema(
        draft_id=_ID,
        order_date=_DATE,
        channel=_TEXT,
        category=_TEXT,
        units_sold=_INT,
        unit_price=MONEY,
        discount_pct=RATE,
        cost_ratio=RATE,
    ),
    "category_catalog": _build_schema(
        category=_TEXT,
        weight=RATE,
        base_price=MONEY,
        cost_ratio=RATE,
        products=_TEXT_ARRAY,
    ),
    "saved_slices": _build_schema(
        slice_id=_ID,
        start_date=_DATE,
        end_date=_DATE,
        regions=_TEXT_ARRAY,
        channels=_TEXT_ARRAY,
        categories=_TEXT_ARRAY,
        segments=_TEXT_ARRAY,
    ),
}

# In addition to these unique constraints, every warehouse column must be non-null.
UNIQUE_KEYS = (
    UniqueKey(FACT, ("order_id",)),
    *(dimension.primary_key for dimension in DIMENSIONS),
    *(
        UniqueKey(dimension.table, (dimension.label,))
        for dimension in (DATE, *NAMED_DIMENSIONS)
    ),
    UniqueKey(PRODUCT.table, ("product_name", "category_id")),
)

# Maps each child table to the dimensions it references.
FOREIGN_KEYS = {
    FACT: (DATE, REGION, CHANNEL, SEGMENT, PRODUCT),
    PRODUCT.table: (CATEGORY,),
}
