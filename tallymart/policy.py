"""Discount policy shared by the compliance audit and the synthetic order generator."""

from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymart.schemas import RATE


@dataclass(frozen=True)
class DiscountPolicy:
    """Minimum and maximum discount per channel, plus the extra holiday allowance."""

    bands: Mapping[str, tuple[float, float]]
    holiday_months: tuple[int, ...] = (11, 12)
    holiday_share: float = 0.18
    holiday_extra: tuple[float, float] = (0.02, 0.08)
    holiday_cap: float = 0.40

    def band(self, channel_column: str = "channel") -> tuple[Column, Column]:
        """Return the channel's lower and upper discount bounds, or nulls if it has no band."""

        def get_bound(index: int) -> Column:
            cases = [
                F.when(F.col(channel_column) == c, rate_literal(b[index]))
                for c, b in self.bands.items()
            ]
            return F.coalesce(*cases)

        return get_bound(0), get_bound(1)

    def in_holidays(self, date_column: str = "order_date") -> Column:
        """Return a boolean column that is true for dates in the holiday season."""
        return F.month(date_column).isin(*self.holiday_months)


def rate_literal(fraction: float) -> Column:
    """Convert a fraction to an exact decimal literal with scale 4."""
    return F.lit(Decimal(str(fraction))).cast(RATE)


RETAILER_POLICY = DiscountPolicy(
    {"Webshop": (0.05, 0.18), "Storefront": (0.01, 0.12), "Trade Desk": (0.10, 0.28)}
)
