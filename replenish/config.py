"""Business settings and their defaults: calendars, features, holdout and inventory policy."""

import datetime
import math
from dataclasses import dataclass

# Model labels as they appear in metrics files, in the order those files list them.
NAIVE = "Naive Baseline"
FOREST = "RandomForest"
BOOSTING = "GradientBoosting"
MODEL_ORDER = (NAIVE, FOREST, BOOSTING)

# Fraction of each SKU's feature rows held out for testing, taken from the end of its series.
TEST_FRACTION = 0.15

DAYS_PER_YEAR = 365


@dataclass(frozen=True)
class Promotion:
    """A date range that recurs every year, with each bound encoded as month * 100 + day.

    Both bounds are inclusive. If the start is after the end, the range wraps into the next year.
    """

    start_mmdd: int
    end_mmdd: int
    strength: float = 1.0

    def __post_init__(self) -> None:
        for mmdd in (self.start_mmdd, self.end_mmdd):
            try:
                datetime.date(2024, mmdd // 100, mmdd % 100)
            except ValueError:
                raise ValueError(
                    f"{mmdd} is not month * 100 + day of a real day"
                ) from None


Calendar = tuple[Promotion, ...]

# The announced sale season, and the promotions inside it with their strengths.
# October 16 to 19 is in the season but is not covered by any promotion.
SALE_SEASON: Calendar = (Promotion(1001, 1105), Promotion(1225, 101))
PEAK_PROMOTIONS: Calendar = (Promotion(1001, 1015, 1.0), Promotion(1020, 1105, 1.0))
YEAR_END_PROMOTIONS: Calendar = (Promotion(1225, 101, 0.6),)
PROMOTIONS: Calendar = PEAK_PROMOTIONS + YEAR_END_PROMOTIONS

CALENDAR_FEATURES = (
    "day_of_week",
    "is_weekend",
    "day_of_month",
    "month",
    "day_of_year",
    "is_sale_season",
)


@dataclass(frozen=True)
class FeatureSpec:
    """Model feature configuration. Lags and windows are measured in rows of a SKU's series."""

    lags: tuple[int, ...] = (1, 2, 3, 7, 14)
    windows: tuple[int, ...] = (7, 14, 30)
    sale_season: Calendar = SALE_SEASON

    def __post_init__(self) -> None:
        if not self.lags or min(self.lags) < 1:
            raise ValueError(
                f"lags must be one or more numbers from 1 up, got {self.lags}"
            )
        if not self.windows or min(self.windows) < 2:
            raise ValueError(
                f"windows must be one or more numbers from 2 up, got {self.windows}"
            )
        if len(set(self.columns)) < len(self.columns):
            raise ValueError("lags and windows must not repeat")

    @property
    def history(self) -> int:
        """The lookback, in rows, needed to compute one day's features."""
        return max(*self.lags, *self.windows)

    @property
    def columns(self) -> list[str]:
        """Feature names in model order: lags, rolling means and standard deviations, calendar."""
        names = [f"lag_{k}" for k in self.lags]
        names += [f"roll_{stat}_{n}" for stat in ("mean", "std") for n in self.windows]
        return [*names, *CALENDAR_FEATURES]


@dataclass(frozen=True)
class InventoryPolicy:
    """Inventory policy parameters. The defaults are the shop's standard procurement terms.

    ``service_level`` is the probability of no stockout during the lead time,
    ``order_cost`` is per purchase order and ``holding_cost`` is per unit per year.
    """

    lead_time_days: int = 5
    service_level: float = 0.95
    order_cost: float = 50.0
    holding_cost: float = 8.0

    def __post_init__(self) -> None:
        if not 0 < self.service_level < 1:
            raise ValueError(
                f"service_level must lie between 0 and 1, got {self.service_level}"
            )
        if not 0 < self.holding_cost < math.inf:
            raise ValueError(f"holding_cost must be positive, got {self.holding_cost}")
        if not (self.lead_time_days >= 0 and float(self.lead_time_days).is_integer()):
            raise ValueError(
                f"lead_time_days must be 0, 1, 2, ..., got {self.lead_time_days}"
            )
        if not 0 <= self.order_cost < math.inf:
            raise ValueError(f"order_cost must not be negative, got {self.order_cost}")


DEFAULT_FEATURES = FeatureSpec()
DEFAULT_POLICY = InventoryPolicy()
