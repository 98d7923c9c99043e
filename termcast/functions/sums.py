"""Rules that reconcile totals with their parts, and proportional allocation of a total into integer parts."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from termcast.functions.values import as_column, row_total
from termcast.schema import (
    ENROLLMENT,
    POPULATIONS,
    REASON_COUNTS,
    STUDENTS,
    STUDY_YEAR_COUNTS,
)


@dataclass(frozen=True)
class SumRule:
    """Validation rule: `total` must be non-null and equal the sum of `parts`, treating null parts as 0."""

    name: str
    total: str
    parts: tuple[str, ...]

    def mismatch(self) -> Column:
        """Return the total minus the sum of its parts, or null if the total is null."""
        return F.try_subtract(F.col(self.total), row_total(self.parts))

    def is_broken(self) -> Column:
        return ~self.mismatch().eqNullSafe(0)

    def balancing_part(self) -> Column:
        """Return the value of the last part that satisfies the rule, or its existing value if the total is null."""
        remainder = F.try_subtract(F.col(self.total), row_total(self.parts[:-1]))
        return F.coalesce(remainder, F.col(self.parts[-1]))


POPULATION_SUM = SumRule("population_sum", STUDENTS, POPULATIONS)
STUDY_YEAR_SUM = SumRule("study_year_sum", ENROLLMENT, STUDY_YEAR_COUNTS)
REASON_SUM = SumRule("reason_sum", ENROLLMENT, REASON_COUNTS)
SUM_RULES = (POPULATION_SUM, STUDY_YEAR_SUM, REASON_SUM)


def split_by_shares(total: Column | str, percentages: Sequence[int]) -> list[Column]:
    """Split `total` into non-negative integers that sum to it. Return nulls if it is null or negative.

    Rounding each part independently can change the total, so the cumulative shares are rounded (half up)
    and differenced. Multiples of 100 are factored out first to avoid 64-bit overflow.
    """
    if sum(percentages) != 100 or min(percentages) < 0:
        raise ValueError(
            f"Shares must be non-negative and add up to 100, got {list(percentages)}"
        )
    count = F.when(as_column(total) >= 0, as_column(total))
    hundreds = F.call_function("div", count, F.lit(100))
    remainder = count % 100
    cumulative = [
        hundreds * pct + F.floor((remainder * pct + 50) / 100)
        for pct in accumulate(percentages, initial=0)
    ]
    return [upper - lower for lower, upper in pairwise(cumulative)]
