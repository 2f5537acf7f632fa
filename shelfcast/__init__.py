"""Retail sales cleaning, best-seller ranking and demand forecasting on Apache Spark."""

from shelfcast.settings import BoostingSettings, ForecastSettings

__all__ = ["BoostingSettings", "ForecastSettings"]
