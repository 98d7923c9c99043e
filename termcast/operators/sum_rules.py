"""Validation and repair of totals that should equal the sum of their parts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termcast.functions.sums import (
    POPULATION_SUM,
    REASON_SUM,
    STUDY_YEAR_SUM,
    SUM_RULES,
    SumRule,
)
from termcast.functions.values import row_total


class SumRuleError(ValueError):
    """Raised when rows violate a required sum rule."""


def check_sum_rules(df: DataFrame, rules: Sequence[SumRule] = SUM_RULES) -> DataFrame:
    """Return one row per rule with its violation count and total absolute mismatch, computed in a single pass."""
    rule_metrics = [
        F.struct(
            F.lit(rule.name).alias("rule"),
            F.count("*").alias("rows_checked"),
            F.count_if(rule.is_broken()).alias("violations"),
            F.count_if(F.col(rule.total).isNull()).alias("null_totals"),
            F.zeroifnull(F.sum(F.abs(rule.mismatch()))).alias("abs_mismatch"),
        )
        for rule in rules
    ]
    report_df = df.agg(F.array(*rule_metrics).alias("results")).select(
        F.inline("results")
    )
    return report_df.withColumn("passed", F.col("violations") == 0)


def require_sum_rules(
    df: DataFrame, rules: Sequence[SumRule] = SUM_RULES, allow_null_totals: bool = False
) -> None:
    """Raise `SumRuleError` listing the violated rules if any row fails validation."""
    violation_count = F.col("violations") - (
        F.col("null_totals") if allow_null_totals else 0
    )
    counts = check_sum_rules(df, rules).select("rule", violation_count).collect()
    violated_rules = [f"{rule} ({count} rows)" for rule, count in counts if count]
    if violated_rules:
        raise SumRuleError(f"Broken sum rules: {', '.join(violated_rules)}")


def repair_sums(
    df: DataFrame,
    recompute_rules: Sequence[SumRule] = (POPULATION_SUM,),
    balance_rules: Sequence[SumRule] = (STUDY_YEAR_SUM, REASON_SUM),
) -> DataFrame:
    """Recompute totals from their parts for `recompute_rules`; fit the last part to the total for `balance_rules`."""
    totals = {rule.total: row_total(rule.parts) for rule in recompute_rules}
    return df.withColumns(
        totals | {rule.parts[-1]: rule.balancing_part() for rule in balance_rules}
    )
