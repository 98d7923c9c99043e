"""MAE, RMSE, R2 and MAPE as aggregate expressions, so all four can be computed in one pass for any grouping."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from termcast.functions.values import clip_lower, has_multiple_values


def forecast_error(actual_col: str, prediction_col: str) -> Column:
    return F.col(prediction_col).cast("double") - F.col(actual_col)


def percentage_error(actual_col: str, prediction_col: str) -> Column:
    """Return the absolute percentage error. The denominator is clipped to at least 1 to avoid division by zero."""
    return (
        100
        * F.abs(forecast_error(actual_col, prediction_col))
        / clip_lower(actual_col, 1)
    )


def regression_metrics(
    actual_col: str = "target", prediction_col: str = "prediction"
) -> list[Column]:
    """Return mae, rmse, r2 and mape aggregates for rows with both values. r2 is null if the actuals are constant."""
    error = forecast_error(actual_col, prediction_col)
    mse = F.avg(error * error)
    return [
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(mse).alias("rmse"),
        F.when(
            has_multiple_values(actual_col),
            1 - F.try_divide(mse, F.var_pop(actual_col)),
        ).alias("r2"),
        F.avg(percentage_error(actual_col, prediction_col)).alias("mape"),
    ]


def error_sums(actual_col: str, prediction_col: str) -> list[Column]:
    """Return partial aggregates that `pooled_metrics` can combine across groups."""
    error = forecast_error(actual_col, prediction_col)
    actual = F.col(actual_col).cast("double")
    return [
        F.count("*").alias("n"),
        F.sum(F.abs(error)).alias("absolute_errors"),
        F.sum(error * error).alias("squared_errors"),
        F.sum(percentage_error(actual_col, prediction_col)).alias("percentage_errors"),
        F.sum(actual).alias("actuals"),
        F.sum(actual * actual).alias("squared_actuals"),
        F.min(actual_col).alias("lowest_actual"),
        F.max(actual_col).alias("highest_actual"),
    ]


def pooled_metrics() -> list[Column]:
    """Combine the partial aggregates from `error_sums` into n, mae, rmse, r2 and mape."""
    n = F.sum("n")
    residual_sum_squares = F.sum("squared_errors")
    total_sum_squares = (
        F.sum("squared_actuals") - F.sum("actuals") * F.sum("actuals") / n
    )
    has_variance = F.min("lowest_actual") < F.max("highest_actual")
    return [
        n.alias("n"),
        (F.sum("absolute_errors") / n).alias("mae"),
        F.sqrt(residual_sum_squares / n).alias("rmse"),
        F.when(
            has_variance, 1 - F.try_divide(residual_sum_squares, total_sum_squares)
        ).alias("r2"),
        (F.sum("percentage_errors") / n).alias("mape"),
    ]
