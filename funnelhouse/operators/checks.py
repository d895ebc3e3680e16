"""Not-null and uniqueness checks that report failures instead of raising exceptions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count, expr, inline, lit

from funnelhouse.functions.columns import record
from funnelhouse.operators.merging import find_duplicate_keys, union_all

NOT_NULL, UNIQUE = "not_null", "unique"


@dataclass(frozen=True)
class Check:
    """A data quality check on one column, applied to rows matching the SQL predicate `where`."""

    subject: str
    column: str
    test: str
    where: str = "true"

    def result(self, failure_count: Column) -> Column:
        """Build the result struct for this check."""
        return record(
            subject=lit(self.subject),
            column_name=lit(self.column),
            test=lit(self.test),
            failures=failure_count,
        )


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with `subject`, `column_name`, `test`, `failures` and `passed`.

    Not-null checks count one failure per null and share a single scan. Uniqueness checks count
    one failure per duplicated non-null value.
    """
    null_counts = [
        check.result(expr(f"count_if(({check.where}) AND {check.column} IS NULL)"))
        for check in checks
        if check.test == NOT_NULL
    ]
    results = [df.agg(array(*null_counts).alias("results"))] if null_counts else []
    for check in checks:
        if check.test == UNIQUE:
            duplicates = find_duplicate_keys(df.filter(check.where), [check.column])
            results.append(
                duplicates.agg(array(check.result(count("*"))).alias("results"))
            )
    return (
        union_all(results)
        .select(inline("results"))
        .selectExpr("*", "failures = 0 AS passed")
    )
