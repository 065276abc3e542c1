"""Product performance: top sellers, ABC classification, price-volume bridge and losses.

Facts are aggregated by product before joining the product table, so best-sellers don't cause skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymart.functions.money import percent, ratio, total, total_or_zero
from tallymart.operators.ranking import running_totals, top_k
from tallymart.operators.star import join_dimensions, with_product_names
from tallymart.operators.totals import aggregate_totals
from tallymart.schemas import DATE, TOTAL
from tallymart.sources.scratch import stage
from tallymart.sources.warehouse import Warehouse


def _yearly_product_totals(fact: DataFrame, warehouse: Warehouse) -> DataFrame:
    with_dates = join_dimensions(fact, warehouse, DATE)
    yearly_totals = aggregate_totals(
        with_dates, "product_id", F.year("order_date").alias("year")
    )
    return with_product_names(yearly_totals, warehouse).withColumnRenamed(
        "net_revenue", "revenue"
    )


def top_products(warehouse: Warehouse, k: int = 10) -> DataFrame:
    """Return the top `k` products by revenue per category and year, with their revenue share."""
    keys = ["year", "category"]
    columns = [*keys, "product_id", "product_name", "revenue", "profit", "units_sold"]
    products = stage(_yearly_product_totals(warehouse.fact, warehouse).select(*columns))
    category_totals = products.groupBy(*keys).agg(total("revenue").alias("whole"))
    top_sellers = top_k(products, keys, [F.desc("revenue"), "product_id"], k).join(
        category_totals, keys
    )
    return top_sellers.select(
        *columns, percent("revenue", "whole").alias("share_pct"), "sort_order"
    )


def classify_abc(
    fact: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank all products by revenue and assign ABC classes.

    A product's class depends on the cumulative share of positive revenue ranked above it.
    """
    revenue = F.col("revenue")
    products = fact.groupBy("product_id").agg(total("net_revenue").alias("revenue"))
    ranked = running_totals(
        products,
        [revenue.desc(), "product_id"],
        sort_order=F.lit(1),
        cumulative_revenue=revenue,
    ).withColumn("cumulative_revenue", F.col("cumulative_revenue").cast(TOTAL))
    positive_revenue = F.lit(
        ranked.agg(total_or_zero(F.when(revenue > 0, revenue))).first()[0]
    )
    scaled_preceding_revenue = (F.col("cumulative_revenue") - revenue) * 100
    abc_class = (
        F.when(revenue <= 0, "C")
        .when(scaled_preceding_revenue < positive_revenue * a_percent, "A")
        .when(scaled_preceding_revenue < positive_revenue * b_percent, "B")
        .otherwise("C")
    )
    return ranked.withColumn("abc_class", abc_class)


def price_volume_bridge(warehouse: Warehouse) -> DataFrame:
    """Split each category's yearly revenue change into volume, price, new and dropped products.

    Product returns are excluded because they would distort the unit price.
    """
    yearly_totals = _yearly_product_totals(
        warehouse.fact.filter(F.col("units_sold") > 0), warehouse
    )
    product_prior_year = (
        Window.partitionBy("product_id").orderBy("year").rangeBetween(-1, -1)
    )
    yearly_totals = yearly_totals.withColumn(
        "prior", F.first(F.struct("units_sold", "revenue")).over(product_prior_year)
    )

    revenue = F.col("revenue")
    units = F.col("units_sold")
    prior = F.col("prior")
    prior_price = ratio(prior["revenue"], prior["units_sold"])

    def sum_effect(product_effect: Column) -> Column:
        return F.coalesce(F.sum(product_effect), F.lit(0.0))

    category_totals = yearly_totals.groupBy("category", "year").agg(
        total(revenue).alias("revenue"),
        sum_effect((units - prior["units_sold"]) * prior_price).alias("volume_effect"),
        sum_effect(revenue - units * prior_price).alias("price_effect"),
        total_or_zero(F.when(prior.isNull(), revenue)).alias("new_products"),
        total_or_zero(prior["revenue"]).alias("continued"),
    )
    category_prior_year = (
        Window.partitionBy("category").orderBy("year").rangeBetween(-1, -1)
    )
    bridge = category_totals.withColumn(
        "prior_revenue", F.first("revenue").over(category_prior_year)
    )
    return bridge.dropna(subset="prior_revenue").select(
        "category",
        "year",
        "prior_revenue",
        "revenue",
        "volume_effect",
        "price_effect",
        "new_products",
        (F.col("continued") - F.col("prior_revenue"))
        .cast(TOTAL)
        .alias("dropped_products"),
    )


def loss_making_products(warehouse: Warehouse) -> DataFrame:
    """Return products with loss-making orders, counting the losses caused solely by discounts."""
    is_loss = F.col("profit") < 0
    covered_at_full_price = F.col("gross_revenue") >= F.col("cost")
    products = (
        warehouse.fact.filter(F.col("units_sold") > 0)
        .groupBy("product_id")
        .agg(
            F.count("*").alias("orders"),
            total("profit").alias("total_profit"),
            F.count_if(is_loss).alias("loss_orders"),
            total(F.when(is_loss, F.col("profit"))).alias("loss_amount"),
            F.count_if(is_loss & covered_at_full_price).alias("discount_losses"),
        )
    )
    enriched = with_product_names(products.filter(F.col("loss_orders") > 0), warehouse)
    return enriched.select(
        "product_id", "product_name", "category", *products.columns[1:]
    )
