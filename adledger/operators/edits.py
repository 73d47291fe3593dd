"""DELETE, INSERT and UPDATE operations on a DataFrame, with row-level change tracking.

A *draft* is a table's rows plus audit columns naming the step that inserted, deleted or updated each row. Any
number of steps compose into one Spark plan and one write; per-step row counts are derived from those columns.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit, when

CHANGE_COLUMNS = ("inserted_by", "deleted_by", "updated_by")
NOT_DELETED = "deleted_by IS NULL"


def create_draft(df: DataFrame) -> DataFrame:
    """Create a draft with all audit columns set to null."""
    return df.selectExpr(
        "*", *(f"CAST(NULL AS STRING) AS {column}" for column in CHANGE_COLUMNS)
    )


def delete_where(draft: DataFrame, step: str, condition: Column) -> DataFrame:
    """Soft-delete rows where the condition is true. Rows where it is null are unchanged."""
    return draft.withColumn("deleted_by", coalesce("deleted_by", when(condition, step)))


def insert(draft: DataFrame, step: str, new_rows: DataFrame) -> DataFrame:
    """Append rows without deduplicating."""
    return draft.unionByName(
        new_rows.withColumn("inserted_by", lit(step)), allowMissingColumns=True
    )


def replace_where(
    draft: DataFrame, step: str, condition: Column, new_rows: DataFrame
) -> DataFrame:
    """Soft-delete all rows matching the condition, even if `new_rows` is empty, then insert `new_rows`."""
    return insert(delete_where(draft, step, condition), step, new_rows)


def update_where(
    draft: DataFrame, step: str, condition: Column, values: Mapping[str, Column]
) -> DataFrame:
    """Update non-deleted rows where the condition is true. All values are evaluated against the pre-update row."""
    unknown_columns = sorted(set(values) - set(draft.columns))
    if unknown_columns:
        raise ValueError(f"cannot set unknown columns: {', '.join(unknown_columns)}")
    should_update = expr(NOT_DELETED) & condition
    assignments = {
        name: value.cast(draft.schema[name].dataType) for name, value in values.items()
    }
    assignments["updated_by"] = lit(step)
    return draft.withColumns(
        {
            name: when(should_update, value).otherwise(draft[name])
            for name, value in assignments.items()
        }
    )
