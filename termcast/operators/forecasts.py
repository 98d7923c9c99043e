"""Selection of issued forecasts and the actual enrolments to evaluate them against."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termcast.functions.values import is_finite
from termcast.operators.keyed import filter_non_null_keys, last_per_key
from termcast.schema import DATE, ENROLLMENT, SCHOOL

PREDICTED = "predicted_enrollment"
TARGET_KEY = (SCHOOL, "target_date")
FORECAST_KEY = ("model_type", *TARGET_KEY)
FORECAST_ORDER = ("issued_at", "forecast_id")


def filter_timely_forecasts(log: DataFrame) -> DataFrame:
    """Keep finite predictions issued before their target term began, to avoid look-ahead bias."""
    is_timely = F.col("issued_at") < F.col("target_date").cast("timestamp_ntz")
    return filter_non_null_keys(log, TARGET_KEY).filter(
        is_finite(PREDICTED) & is_timely
    )


def standing_forecasts(log: DataFrame) -> DataFrame:
    """Return the latest timely forecast for each model type, school and term."""
    timely_df = filter_non_null_keys(filter_timely_forecasts(log), FORECAST_KEY).select(
        *FORECAST_KEY, *FORECAST_ORDER, PREDICTED
    )
    return last_per_key(timely_df, FORECAST_KEY, FORECAST_ORDER)


def get_actuals(panel_df: DataFrame) -> DataFrame:
    """Return non-null enrolments keyed by `TARGET_KEY`. The input must have one row per school and date."""
    actuals_df = panel_df.filter(F.col(ENROLLMENT).isNotNull())
    return actuals_df.select(
        SCHOOL, F.col(DATE).alias("target_date"), F.col(ENROLLMENT).alias("actual")
    )
