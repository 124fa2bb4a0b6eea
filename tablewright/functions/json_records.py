"""Strict JSON parsing for feeds and requests where type mismatches must be detected.

With a typed schema, `from_json` coerces numbers to strings, cannot distinguish a missing field from
a null one, and ignores trailing content after the first value. Fields are therefore parsed as
variants.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Group 1 captures a number in decimal notation. A cast alone would also accept `NaN` and `12d`.
DECIMAL_NUMBER_PATTERN = (
    r"\A\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*\z"
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_object(
    column: str, fields: Sequence[str], listed_under: str | None = None
) -> Column:
    """Parse a JSON string into a struct with one variant per top-level field.

    Returns null unless the string is exactly one complete object. If `listed_under` is given, the
    struct instead has a single field of that name, holding an array of records with `fields`.
    """
    schema = ", ".join(f"`{name}`: variant" for name in fields)
    if listed_under:
        schema = f"`{listed_under}`: array<struct<{schema}>>"
    # Wrap the input in an array, followed by a sentinel holding its digest. The input cannot
    # contain its own digest, so the sentinel comes second only if the input is exactly one value.
    digest = F.sha2(column, 256)
    wrapped = F.concat(F.lit("["), column, F.lit(',{"_seal":"'), digest, F.lit('"}]'))
    parsed = F.from_json(
        wrapped, f"array<struct<{schema}, _seal: string>>", _STRICT_JSON_OPTIONS
    )

    def extract_single_value(values: Column) -> Column:
        is_single_value = (F.size(values) == 2) & (F.get(values, 1)["_seal"] == digest)
        return F.when(is_single_value, F.get(values, 0))

    # Transforming a one-element array lets the parsed value be reused without parsing it again.
    value = F.get(F.transform(F.array(parsed), extract_single_value), 0)
    return F.when(F.btrim(column, F.lit(" \t\r\n")).endswith("}"), value)


def parse_json_number(
    field: Column, low: float, high: float, whole: bool = False
) -> Column:
    """Parse a quoted or unquoted number from a variant; null unless finite and in [low, high].

    If `whole` is set, the value must also be an integer; 40.0 counts as one.
    """

    def is_valid(number: Column) -> Column:
        in_range = number.between(low, high) & (F.abs(number) < float("inf"))
        return in_range & (number % 1 == 0) if whole else in_range

    number_str = F.regexp_extract(field.try_cast("string"), DECIMAL_NUMBER_PATTERN, 1)
    parsed = F.nullif(number_str, F.lit("")).try_cast("double")
    number = F.get(F.filter(F.array(parsed), is_valid), 0)
    return number.cast("int") if whole else number
