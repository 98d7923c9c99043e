"""Lags, targets and running stock balances for panel data.

Except for the two `with_next_row_*` functions, these expect one row per entity and period (see `operators.keyed`).
An entity then has at most one row per calendar day however often it reported, so it fits in one window partition.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from termcast.operators.ordered import with_next_value
from termcast.schema import DATE, ENROLLMENT, LAG1, LAG2, NEXT_ENROLLMENT, SCHOOL, TREND


def build_entity_window(entity: str = SCHOOL, period: str = DATE) -> WindowSpec:
    return Window.partitionBy(entity).orderBy(period)


def with_lags(
    panel_df: DataFrame,
    output_columns: tuple[str, str, str] = (LAG1, LAG2, TREND),
    measure: str = ENROLLMENT,
    entity: str = SCHOOL,
    period: str = DATE,
) -> DataFrame:
    """Add lags 1 and 2 of the measure (0 if there is no such row) and their difference as `output_columns`."""
    lag1, lag2 = (
        F.lag(measure, offset, 0).over(build_entity_window(entity, period))
        for offset in (1, 2)
    )
    return panel_df.withColumns(
        dict(zip(output_columns, (lag1, lag2, F.try_subtract(lag1, lag2))))
    )


def lead_measure(
    measure: str = ENROLLMENT, entity: str = SCHOOL, period: str = DATE
) -> Column:
    return F.lead(measure).over(build_entity_window(entity, period))


def prior_year_measure(
    measure: str = ENROLLMENT, entity: str = SCHOOL, period: str = DATE
) -> Column:
    """Return the measure on the same month and day of the previous year, or null if the entity has no such row."""
    year_offset = 10_000
    date_key = (
        F.year(period).cast("bigint") * year_offset
        + F.month(period) * 100
        + F.dayofmonth(period)
    )
    return F.max(measure).over(
        Window.partitionBy(entity)
        .orderBy(date_key)
        .rangeBetween(-year_offset, -year_offset)
    )


def with_next_row_value(
    df: DataFrame,
    value_column: str,
    output_column: str,
    entity: str = SCHOOL,
    period: str = DATE,
    tie_breaker: str = "id",
) -> DataFrame:
    """Add `value_column` from the entity's next row as `output_column`, dropping rows with a null entity.

    Duplicate periods are kept as consecutive rows and null periods sort last, so an entity's row count is unbounded.
    """
    order = [F.col(period).isNull(), period, tie_breaker]
    return with_next_value(
        df.filter(F.col(entity).isNotNull()),
        [entity],
        order,
        value_column,
        output_column,
    )


def with_next_row_target(
    df: DataFrame,
    output_column: str = NEXT_ENROLLMENT,
    measure: str = ENROLLMENT,
    entity: str = SCHOOL,
    period: str = DATE,
    tie_breaker: str = "id",
) -> DataFrame:
    """Add the measure from the entity's next row as `output_column`, dropping rows where it is null."""
    return with_next_row_value(
        df, measure, output_column, entity, period, tie_breaker
    ).filter(F.col(output_column).isNotNull())


def with_running_stock(
    panel_df: DataFrame,
    initial: str,
    inflow: str,
    demand: str,
    entity: str = SCHOOL,
    period: str = DATE,
) -> DataFrame:
    """Add opening, outflow and closing for a stock that starts at the first row's `initial` and is floored at zero.

    Flooring at every step is equivalent to subtracting the running minimum, when negative, from the unfloored
    balance, so the recurrence reduces to two running aggregates.
    """
    entity_window = build_entity_window(entity, period)
    running_window = entity_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    balance = F.first(initial).over(running_window) + F.sum(
        F.col(inflow) - F.col(demand)
    ).over(running_window)
    return (
        panel_df.withColumn("_balance", balance)
        .withColumn(
            "closing",
            F.col("_balance")
            - F.least(F.min("_balance").over(running_window), F.lit(0)),
        )
        .withColumn(
            "opening", F.coalesce(F.lag("closing").over(entity_window), F.col(initial))
        )
        .withColumn("outflow", F.col("opening") + F.col(inflow) - F.col("closing"))
        .drop("_balance")
    )
