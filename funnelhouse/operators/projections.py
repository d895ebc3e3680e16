"""Projections that block predicate pushdown."""

from pyspark.sql import Column, DataFrame


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like `withColumns`, but prevent filters on them from being pushed down.

    Spark pushes a filter below a projection by inlining every expression it references, so an
    expensive expression may be evaluated many times. Wrapping them in a generator prevents this.
    """
    if not columns:
        return rows
    temp_columns = {f"_{name}": value for name, value in columns.items()}
    generator_expr = (
        f"inline(array(struct({', '.join(temp_columns)}))) AS ({', '.join(columns)})"
    )
    return (
        rows.withColumns(temp_columns)
        .drop(*columns)
        .selectExpr("*", generator_expr)
        .drop(*temp_columns)
    )
