"""Forecast error metrics as aggregate expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from replenish.config import MODEL_ORDER


def mae(actual: Column, prediction: Column) -> Column:
    """Return the mean absolute error."""
    return F.avg(F.abs(actual - prediction))


def rmse(actual: Column, prediction: Column) -> Column:
    """Return the root mean squared error, clamped so rounding cannot push it below the MAE."""
    error = (actual - prediction).cast("double")
    return F.greatest(F.sqrt(F.avg(error * error)), mae(actual, prediction))


def mape(actual: Column, prediction: Column) -> Column:
    """Return the mean absolute percentage error over non-zero actuals, or null if all are zero."""
    return F.avg(F.abs(F.try_divide(actual - prediction, actual))) * 100


def model_rank(model: Column) -> Column:
    """Return the sort key: 1 for naive, 2 for random forest, 3 for boosting, otherwise null."""
    return F.nullif(F.array_position(F.lit(list(MODEL_ORDER)), model), F.lit(0))
