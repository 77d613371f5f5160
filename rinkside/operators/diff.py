"""Null-safe, column-level change detection between rows and their `before` values."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Struct column holding a row's previous values; null for inserted rows.
BEFORE = "before"


def mark_as_inserted(df: DataFrame) -> DataFrame:
    """Mark every row as an insert by adding a null `before` struct."""
    return df.selectExpr("*", f"if(false, struct(*), NULL) AS {BEFORE}")


def is_new_or_changed(columns: Collection[str]) -> Column:
    """Return whether a row is new or has changed in any of the given columns."""
    current, previous = (
        ", ".join(f"{prefix}{name}" for name in columns)
        for prefix in ("", f"{BEFORE}.")
    )
    return F.expr(f"{BEFORE} IS NULL OR NOT struct({current}) <=> struct({previous})")


def digest(columns: Collection[str]) -> Column:
    """Hash the columns with SHA-256 so rows can be compared without shuffling their values."""
    row_json = F.to_json(
        F.struct(*columns), {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    )
    return F.unhex(F.sha2(row_json, 256))


def changed_columns(columns: Collection[str]) -> Column:
    """Return a sorted array of the names in `columns` whose values have changed."""
    exprs = (
        f"if({name} <=> {BEFORE}.{name}, NULL, '{name}')" for name in sorted(columns)
    )
    return F.expr(f"array_compact(array({', '.join(exprs)}))")


def changed_array_items(
    names: Sequence[str], current: Column, previous: Column
) -> Column:
    """Return the sorted `names` of the positions at which two arrays differ."""
    changed = F.filter(
        F.lit(list(names)), lambda _, i: ~current[i].eqNullSafe(previous[i])
    )
    return F.array_sort(changed)
