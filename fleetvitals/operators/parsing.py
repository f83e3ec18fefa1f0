"""Optimizer barriers that prevent expensive expressions from being re-evaluated for a row.

Catalyst pushes a predicate down by inlining the expressions of the columns it references, which
would reparse a document for every reference. It cannot inline through a generator, so these
helpers use one that yields exactly one row.
"""

from pyspark.sql import DataFrame


def with_struct_fields(rows: DataFrame, struct_sql: str) -> DataFrame:
    """Add a column for each field of ``struct_sql``, evaluating the expression once per row."""
    return rows.selectExpr("*", f"inline(array({struct_sql}))")


def stop_pushdown(rows: DataFrame, *columns: str) -> DataFrame:
    """Prevent downstream filters on ``columns`` from being pushed into the plan of ``rows``."""
    other_columns = [f"`{name}`" for name in rows.columns if name not in columns]
    return rows.selectExpr(
        *other_columns, f"inline(array(struct({', '.join(columns)})))"
    )
