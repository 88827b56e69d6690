"""Retail demand modelling and price optimisation on Apache Spark."""

from pricewalk.config import DateRange, Method, PricingConfig

__all__ = ["DateRange", "Method", "PricingConfig"]
