"""Predicates on the rating columns."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

# Valid star ratings: 0.5 to 5 in steps of 0.5.
STAR_SCALE = [step / 2 for step in range(1, 11)]


def has_ids() -> Column:
    """Check that ``user_id`` and ``item_id`` are both non-null."""
    return expr("user_id IS NOT NULL AND item_id IS NOT NULL")


def is_complete() -> Column:
    """Check that the row is usable for training: user, item and rating are all non-null."""
    return expr("user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL")


def is_on_scale() -> Column:
    """Check that the rating is one of the ten valid star values."""
    return col("rating").isin(STAR_SCALE)


def star_fraction() -> Column:
    """Return the fractional part of the rating: 0 for whole stars and 0.5 for half stars."""
    return expr("rating - floor(rating)")
