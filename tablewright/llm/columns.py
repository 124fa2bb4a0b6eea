"""Helpers for passing input columns through an operator, regardless of their names.

An operator packs them into the `row` struct to avoid name collisions with its intermediate columns.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unpack_row(packed_df: DataFrame, new_columns: Mapping[str, Column]) -> DataFrame:
    """Flatten the `row` struct and append `new_columns`, replacing same-named columns in place."""
    names = packed_df.schema["row"].dataType.names
    columns = {name.lower(): F.col("row")[name].alias(name) for name in names}
    columns |= {
        name.lower(): column.alias(name) for name, column in new_columns.items()
    }
    return packed_df.select(*columns.values())
