"""Parameters of the warehouse, KPIs and forecasts, with their defaults."""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal


# Age band edges (right-closed intervals) and their labels.
AGE_EDGES = (17, 24, 34, 44, 54, 120)
AGE_LABELS = ("18-24", "25-34", "35-44", "45-54", "55+")

# Product categories as the cleaned feed spells them (title-cased after any non-letter).
EXPECTED_CATEGORIES = (
    "Beauty", "Clothing", "Décor", "Electronics", "Grocery",
    "Home & Kitchen", "Men'S Footwear", "Sports", "Toys",
)

# Gender values the customer dimension allows.
ALLOWED_GENDERS = ("Male", "Female", "Other")

# Forecast model labels, in the order the forecast extract lists them.
MODEL_MOVING_AVERAGE = "Moving Average ({window}M)"
MODEL_LINEAR = "Linear Regression"
MODEL_SEASONAL_NAIVE = "Seasonal Naive"
MODEL_ENSEMBLE = "Ensemble"

MONTH_COLUMNS = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)


@dataclass(frozen=True)
class Params:
    """Every tunable constant of the jobs, with the defaults the reports use."""

    margin: Decimal = Decimal("0.30")
    default_country: str = "India"
    year: int = 2023
    before: str = "2024-07"
    window: int = 3
    horizon: int = 6
    band: float = 0.10
    peak: float = 120.0
    trough: float = 80.0
    lateness_days: int = 7
    date_from: str = "2021-01-01"
    date_to: str = "2024-12-31"
    age_min: int = 18
    age_max: int = 64
    aov_low: float = 25.0
    aov_high: float = 2000.0
    categories: tuple[str, ...] = EXPECTED_CATEGORIES
    genders: tuple[str, ...] = ALLOWED_GENDERS
    age_edges: tuple[int, ...] = AGE_EDGES
    age_labels: tuple[str, ...] = AGE_LABELS
    date_formats: tuple[str, ...] = field(default=("yyyy-MM-dd",))

    @property
    def margin_pct(self) -> float:
        return float(self.margin * 100)

    def model_names(self) -> tuple[str, str, str, str]:
        return (
            MODEL_MOVING_AVERAGE.format(window=self.window),
            MODEL_LINEAR,
            MODEL_SEASONAL_NAIVE,
            MODEL_ENSEMBLE,
        )


DEFAULT = Params()
