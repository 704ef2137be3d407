"""Standard inventory formulas. Every policy parameter may be a scalar or a column."""

from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

from replenish.config import DAYS_PER_YEAR, DEFAULT_POLICY
from replenish.functions.normal import normal_quantile

ColumnOrFloat = Column | float


def service_level_z(level: ColumnOrFloat = DEFAULT_POLICY.service_level) -> Column:
    """Return the z-score for a service level, in standard deviations of lead-time demand."""
    if isinstance(level, Column):
        return normal_quantile(level)
    return F.lit(NormalDist().inv_cdf(level))


def safety_stock(
    sigma: Column,
    z: ColumnOrFloat,
    lead_time: ColumnOrFloat = DEFAULT_POLICY.lead_time_days,
) -> Column:
    """Return the safety stock covering a daily demand error of ``sigma`` over the lead time."""
    return z * sigma * F.sqrt(F.lit(lead_time))


def reorder_point(
    mean_demand: Column,
    safety_units: Column,
    lead_time: ColumnOrFloat = DEFAULT_POLICY.lead_time_days,
) -> Column:
    """Return the reorder point: expected lead-time demand plus safety stock."""
    return mean_demand * lead_time + safety_units


def economic_order_qty(
    annual_demand: Column,
    order_cost: ColumnOrFloat = DEFAULT_POLICY.order_cost,
    holding_cost: ColumnOrFloat = DEFAULT_POLICY.holding_cost,
) -> Column:
    """Return the EOQ, which minimises ordering plus holding cost, or null for negative demand."""
    eoq_squared = 2 * annual_demand * order_cost / holding_cost
    return F.when(eoq_squared >= 0, F.sqrt(eoq_squared))


def stock_levels(
    mean_demand: Column,
    sigma: Column,
    lead_time_days: ColumnOrFloat,
    service_level: ColumnOrFloat,
    order_cost: ColumnOrFloat,
    holding_cost: ColumnOrFloat,
) -> dict[str, Column]:
    """Return the unrounded safety stock, reorder point and EOQ, for use with ``withColumns``."""
    safety_units = safety_stock(sigma, service_level_z(service_level), lead_time_days)
    return {
        "safety_stock_units": safety_units,
        "reorder_point_units": reorder_point(mean_demand, safety_units, lead_time_days),
        "economic_order_qty_units": economic_order_qty(
            mean_demand * DAYS_PER_YEAR, order_cost, holding_cost
        ),
    }


def replenishment_order_qty(
    position: Column, reorder_level: Column, lot_size: Column
) -> Column:
    """Return the smallest multiple of ``lot_size`` that raises ``position`` above ``reorder_level``.

    The result is 0 if the inventory position is already above that level.
    """
    n_lots = F.floor((reorder_level - position) / lot_size) + 1
    return F.when(
        position <= reorder_level, n_lots * lot_size.cast("bigint")
    ).otherwise(0)
