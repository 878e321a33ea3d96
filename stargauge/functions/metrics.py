"""Prediction error metrics."""

from pyspark.sql import Column
from pyspark.sql.functions import avg, expr, sqrt

# Acceptance threshold: a final model's validation RMSE must be below this value.
TARGET_RMSE = 0.8649

# Scores within this tolerance are treated as equal, since distributed summation order can
# introduce floating-point differences of this size.
SCORE_TOLERANCE = 1e-10


def finite_or_null(sql_expr: str) -> Column:
    """Replace NaN and infinite values with null."""
    return expr(f"if(abs({sql_expr}) < double('inf'), {sql_expr}, NULL)")


def rmse(prediction: Column | str = "prediction") -> Column:
    """Return the RMSE aggregate against ``rating``, ignoring rows where either value is null."""
    prediction_col = expr(prediction) if isinstance(prediction, str) else prediction
    return sqrt(avg((expr("rating") - prediction_col) ** 2))
