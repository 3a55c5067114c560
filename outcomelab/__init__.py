"""Spark-native analytics for survey tables with a binary outcome.

The package loads and validates survey records, profiles them against the
outcome, rebalances classes, trains and evaluates logistic scorecards, and
scores new records in batch and with Structured Streaming.  Every operator is
a DataFrame-to-DataFrame function; only aggregates and model coefficients ever
reach the driver.
"""

from outcomelab.spec import SURVEY, SurveySpec

__all__ = ["SURVEY", "SurveySpec"]
