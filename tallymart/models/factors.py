"""The effect of region, channel, segment, category and season on order value, all else equal.

Order value is modelled as a base times one factor per dimension, such that each dimension member's
fitted revenue equals its observed revenue. This is a log-linear Poisson model, fitted by a
Hessian-free Newton method: each step is solved by conjugate gradients, and each Hessian-vector
product is one Spark aggregation over the cube cells that collects only one number per member.
"""

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.functions.constants import constant
from tallymart.operators.joins import skew_safe_join
from tallymart.operators.star import build_period_cube
from tallymart.operators.totals import aggregate_totals
from tallymart.schemas import FILTER_COLUMNS
from tallymart.sources.scratch import scratch_scope, stage
from tallymart.sources.tables import literal_table
from tallymart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_DIMENSIONS = [*FILTER_COLUMNS, "month"]
_SCHEMA = "dimension string, member string, orders bigint, factor double"
_TOLERANCE = 1e-10
# Regularisation that keeps the step finite when factors are collinear.
_RIDGE = 1e-12
# After this many iterations without improvement, the remaining error is attributed to rounding.
_MAX_ITERATIONS = 30


@dataclass(frozen=True)
class _DesignMatrix:
    """`orders` per combination of dimension members, with each member encoded as a vector index."""

    table: DataFrame
    members: int

    def _own(self, values: np.ndarray) -> Column:
        """Sum the entries of `values` for each cell's members."""
        values_array = constant(values.tolist(), "array<double>")
        return sum(values_array[F.col(dimension)] for dimension in _DIMENSIONS)

    def fitted(
        self, effects: np.ndarray, direction: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each member's fitted revenue, or its derivative along `direction` if given."""
        amount = F.col("orders") * F.exp(self._own(effects))
        if direction is not None:
            amount = amount * self._own(direction)
        contributions = self.table.withColumn("amount", amount).select(
            F.explode(F.array(*_DIMENSIONS)).alias("place"), "amount"
        )
        indices, sums = zip(*contributions.groupBy("place").sum("amount").collect())
        return np.bincount(indices, sums, self.members)


def _newton_step(
    design: _DesignMatrix, effects: np.ndarray, fitted: np.ndarray, revenue: np.ndarray
) -> np.ndarray:
    """Solve by conjugate gradients with an adaptive tolerance, preconditioned by `fitted`."""
    step = np.zeros_like(effects)
    residual = revenue - fitted
    error = np.abs(residual / fitted).max()
    tolerance = max(error * min(0.1, error), _TOLERANCE / 2)
    direction = residual / fitted
    norm_sq = residual @ direction
    for _ in range(2 * design.members):
        hessian_product = (
            design.fitted(effects, direction) + _RIDGE * fitted * direction
        )
        step_size = norm_sq / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        if np.abs(residual / fitted).max() <= tolerance:
            break
        prev_norm_sq = norm_sq
        norm_sq = residual @ (residual / fitted)
        direction = residual / fitted + norm_sq / prev_norm_sq * direction
    return step


def _fit_log_factors(
    design: _DesignMatrix,
    member_dims: np.ndarray,
    orders: np.ndarray,
    revenue: np.ndarray,
) -> np.ndarray:
    """Fit each member's log factor, up to an additive constant per dimension."""
    log_mean = np.log(revenue.sum() / orders.sum())
    effects = np.log(revenue / orders) - log_mean * (1 - 1 / len(_DIMENSIONS))
    best_effects = effects
    best_error = np.inf
    stalled_iterations = 0
    while stalled_iterations < _MAX_ITERATIONS:
        fitted = design.fitted(effects)
        error = np.abs(np.log(revenue / fitted)).max()
        if error < _TOLERANCE:
            return effects
        stalled_iterations += 1
        if error < 0.99 * best_error:
            best_effects = effects
            best_error = error
            stalled_iterations = 0
        if error < 1 or stalled_iterations:
            step = _newton_step(design, effects, fitted, revenue)
            effects = effects + step / max(1.0, np.abs(step).max())
        if error >= 1 or stalled_iterations:
            # Iterative proportional fitting is slow, but progresses where Newton's method stalls.
            for dimension in _DIMENSIONS:
                effects = effects + (member_dims == dimension) * np.log(
                    revenue / design.fitted(effects)
                )
    log.warning("The revenue factors fit only to within a share of %.1e", best_error)
    return best_effects


@scratch_scope()
def revenue_factors(warehouse: Warehouse) -> DataFrame:
    """Estimate the base and each member's factor from the paid orders that match all dimensions.

    Each dimension's factors are normalised to an order-weighted geometric mean of 1.
    """
    paid = warehouse.replacing(
        fact_sales=warehouse.fact.filter(F.col("net_revenue") > 0)
    )
    cube = build_period_cube(paid, F.col("month_name").alias("month"))
    spark = cube.sparkSession
    cells = stage(cube.select(*_DIMENSIONS, "orders", "net_revenue"))
    unpivoted = cells.unpivot(
        ["orders", "net_revenue"], _DIMENSIONS, "dimension", "member"
    )
    totals = sorted(aggregate_totals(unpivoted, "dimension", "member").collect())
    if not totals:
        return literal_table(spark, [], _SCHEMA)
    member_dims, members, orders, revenue = zip(*totals)
    for dimension in _DIMENSIONS:
        lookup_rows = [
            (members[i], i) for i, dim in enumerate(member_dims) if dim == dimension
        ]
        lookup = literal_table(spark, lookup_rows, f"{dimension} string, place int")
        encoded = skew_safe_join(cells, lookup, [dimension]).drop(dimension)
        cells = encoded.withColumnRenamed("place", dimension)
    member_arrays = np.array(member_dims), np.array(orders), np.array(revenue, float)
    effects = _fit_log_factors(
        _DesignMatrix(stage(cells), len(members)), *member_arrays
    )

    intercept = 0.0
    for dimension in _DIMENSIONS:
        in_dimension = np.array(member_dims) == dimension
        mean_effect = np.average(effects, weights=in_dimension * orders)
        effects[in_dimension] -= mean_effect
        intercept += mean_effect
    rows = [*zip(member_dims, members, orders, np.exp(effects).tolist())]
    rows.append(
        ("base", "all", sum(orders) // len(_DIMENSIONS), float(np.exp(intercept)))
    )
    return literal_table(spark, rows, _SCHEMA)
