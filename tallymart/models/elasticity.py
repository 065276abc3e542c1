"""Price elasticity of demand, estimated from units per order and the price paid."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.operators.star import with_product_names
from tallymart.sources.warehouse import Warehouse


def price_elasticity(warehouse: Warehouse) -> DataFrame:
    """Estimate the least-squares slope of log units on log net price for each category.

    Orders are compared only within the same product and customer segment (fixed effects). Otherwise
    cheap products and bulk buyers would confound the estimate.
    """
    units = F.col("units_sold")
    price = F.col("unit_price")
    discount = F.col("discount_pct")
    sales = warehouse.fact.filter((units > 0) & (price > 0) & (discount < 1))
    sales = sales.withColumns({"x": F.log(price * (1 - discount)), "y": F.log(units)})

    # Rounding error gives a constant column a tiny variance, which must not be used as a divisor.
    x_varies = F.min("x") < F.max("x")
    y_varies = F.min("y") < F.max("y")
    group_stats = sales.groupBy("product_id", "segment_id").agg(
        F.count("*").alias("orders"),
        F.when(x_varies, F.regr_sxx("y", "x")).alias("xx"),
        F.when(y_varies, F.regr_syy("y", "x")).alias("yy"),
        F.when(x_varies & y_varies, F.regr_sxy("y", "x")).otherwise(0.0).alias("xy"),
    )
    sxx = F.sum("xx")
    syy = F.sum("yy")
    sxy = F.sum("xy")
    return (
        with_product_names(group_stats, warehouse)
        .groupBy("category")
        .agg(
            F.sum("orders").alias("orders"),
            F.try_divide(sxy, sxx).alias("elasticity"),
            F.try_divide(sxy * sxy, sxx * syy).alias("r_squared"),
        )
    )
