"""Cell-level comparison and update-only merge of keyed tables, driven by the old table's schema.

A cell has changed when its old and new string values are both non-null and differ, so a null never overwrites a value
and is never filled in. Arrays are compared as comma-joined strings, including order and whitespace; a null array is
treated as empty.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tagloom.functions.tags import join_tags
from tagloom.operators.upsert import require_unique

MergeMode = Literal["all", "first_changed"]


@dataclass(frozen=True)
class ComparedColumn:
    """A column to compare. In the joined table, `name` holds its new value and `old_name` its old value."""

    name: str
    is_list: bool

    @property
    def old_name(self) -> str:
        """Name of the column holding the old value."""
        return f"_old_{self.name}"

    def text(self, column: Column | str) -> Column:
        """Convert a value of this column to the string used for comparison and logging."""
        value = F.col(column) if isinstance(column, str) else column
        return join_tags(value) if self.is_list else value.cast("string")

    def changed(self) -> Column:
        """Return whether the cell has changed; never null."""
        return F.coalesce(
            self.text(self.old_name) != self.text(self.name), F.lit(False)
        )

    def merged(self) -> Column:
        """Return the new value if the cell has changed, otherwise the old value."""
        return F.when(self.changed(), F.col(self.name)).otherwise(F.col(self.old_name))


def get_compared_columns(
    old_df: DataFrame, new_df: DataFrame, key: str
) -> list[ComparedColumn]:
    """Return the non-key columns present in both DataFrames, in `old_df` schema order."""
    new_names = set(new_df.columns) - {key}
    return [
        ComparedColumn(field.name, isinstance(field.dataType, ArrayType))
        for field in old_df.schema
        if field.name in new_names
    ]


def alias_old_columns(
    old_df: DataFrame, columns: Iterable[ComparedColumn]
) -> DataFrame:
    """Rename each compared column to its `old_name` to avoid collisions when joining with the new table."""
    return old_df.withColumnsRenamed(
        {column.name: column.old_name for column in columns}
    )


def changes(columns: Sequence[ComparedColumn]) -> Column:
    """Return a joined row's changes in column order, as structs of `column_name`, `previous_value` and `new_value`."""
    comparisons = [
        F.struct(
            F.lit(column.name).alias("column_name"),
            column.text(column.old_name).alias("previous_value"),
            column.text(column.name).alias("new_value"),
        )
        for column in columns
    ]
    return F.filter(
        F.array(*comparisons), lambda cell: cell.previous_value != cell.new_value
    )


def find_changed_rows(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of `new_df` that differ from the `old_df` row with the same key, adding a `changes` array."""
    columns = get_compared_columns(old_df, new_df, key)
    joined_df = new_df.join(alias_old_columns(old_df, columns), key)
    return joined_df.select(*new_df.columns, changes(columns).alias("changes")).filter(
        "size(changes) > 0"
    )


def build_change_log(
    old_df: DataFrame, new_df: DataFrame, key: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per changed cell, using a single join: the `keep` columns of `new_df`, the key and the change."""
    return find_changed_rows(old_df, new_df, key).select(
        *keep, key, F.inline("changes")
    )


def merge_changed_columns(
    target_df: DataFrame,
    source_df: DataFrame,
    key: str,
    mode: MergeMode = "all",
    check: bool = True,
) -> DataFrame:
    """Apply the changed cells of `source_df` to `target_df` without inserting or deleting rows.

    Mode 'first_changed' applies only each row's first changed cell, like a SQL MERGE with one clause per column.
    Disable `check` only if the source keys are guaranteed to be unique.
    """
    if mode not in ("all", "first_changed"):
        raise ValueError(f"Unknown merge mode {mode!r}.")
    if check:
        require_unique(source_df, key)
    columns = get_compared_columns(target_df, source_df, key)
    updates_df = source_df.select(
        key, *(column.name for column in columns), F.lit(True).alias("_listed")
    )
    merged, can_update = {}, F.col("_listed")
    for column in columns:
        merged[column.name] = F.when(can_update, column.merged()).otherwise(
            F.col(column.old_name)
        )
        if mode == "first_changed":
            can_update = can_update & ~column.changed()
    return (
        alias_old_columns(target_df, columns)
        .join(updates_df, key, "left")
        .withColumns(merged)
        .select(*target_df.columns)
    )
