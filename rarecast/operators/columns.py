"""Column roles: which columns of a table are numeric features and which are categories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T


def column_roles(df: DataFrame, label: str, exclude: list[str] | None = None) -> tuple[list[str], list[str]]:
    """Split the non-label columns into (numeric, categorical) by their type.

    Text columns are categorical; numeric and boolean columns are numeric.
    Other types (dates, arrays, ...) are left out.
    """
    skip = {label, *(exclude or [])}
    fields = [f for f in df.schema.fields if f.name not in skip]
    return ([f.name for f in fields if isinstance(f.dataType, (T.NumericType, T.BooleanType))],
            [f.name for f in fields if isinstance(f.dataType, T.StringType)])
