"""Business constants and configurable forecast settings."""

from dataclasses import dataclass

ACTIVE_DAYS = 28
"""A product is active if it sold within this many days of the latest sale."""

RANKING_MONTHS = 6
"""Best sellers are ranked over this many calendar months."""

RANKING_SIZE = 10
"""Number of products in a best-seller ranking."""

ROLLING_LINES = 4
"""Rolling window size in sales lines, including the current line."""

CAP_FACTOR = 1.5
"""Forecasts are capped at this multiple of the product's largest sales line."""


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient-boosted tree hyperparameters. Training takes up to trees x max_depth passes."""

    trees: int = 20
    max_depth: int = 6
    step_size: float = 0.3
    max_bins: int = 256


@dataclass(frozen=True)
class ForecastSettings:
    """Settings for candidate selection and quantity prediction in the two-stage forecast.

    Attributes:
        sell_threshold: Exclusive lower bound on a candidate line's sell probability.
        min_average: Exclusive lower bound on a candidate line's four-line rolling mean.
        min_idle_weeks: If set, only products unsold for strictly more weeks are candidates.
        likeliest_lines: If set, the maximum number of candidate lines to keep.
        cap_factor: Forecasts are capped at this multiple of the product's largest sales line.
        holdout_share: Fraction of lines held out from training.
        seed: Random seed for the train/holdout split and the models.
        boosting: Hyperparameters for both models.
    """

    sell_threshold: float = 0.7
    min_average: float = 1.0
    min_idle_weeks: float | None = None
    likeliest_lines: int | None = None
    cap_factor: float = CAP_FACTOR
    holdout_share: float = 0.2
    seed: int = 42
    boosting: BoostingSettings = BoostingSettings()


DEFAULT_SETTINGS = ForecastSettings()
