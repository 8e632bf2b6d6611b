"""Projections that conform a product table to a target layout."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Removes columns at once; names resolve case-insensitively."""
    return df.drop(*names)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    return df.withColumnsRenamed(dict(mapping))


def add_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    return df.withColumns({c: F.lit(v) for c, v in values.items()})


def add_null_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Adds typed NULL columns (an untyped NULL cannot be written to CSV)."""
    return df.withColumns({c: F.lit(None).cast(t) for c, t in types.items()})


def select_target(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keeps the target columns, in target order."""
    return df.select(*[F.col(f"`{c}`") for c in columns])


def split_value_unit(df: DataFrame, column: str, separator: str = " ") -> DataFrame:
    """Replaces ``column`` by ``extracted-value-<column>`` and
    ``extracted-unit-<column>``: its first two pieces when cut at every
    ``separator`` (no trimming; a missing piece is NULL, later ones dropped).
    """
    from feedcat.functions.text import piece

    out = df.withColumns(
        {f"extracted-value-{column}": piece(column, 0, separator), f"extracted-unit-{column}": piece(column, 1, separator)}
    )
    return out.drop(column)
