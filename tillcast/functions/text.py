"""Column expressions for number formatting, string templating and tokenization."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    format_number,
    format_string,
    lit,
    lower,
    regexp_extract_all,
    replace,
)

_WORD_PATTERN = r"[\p{L}\p{N}]+"


def format_with_commas(value: Column | str, decimal_places: int = 0) -> Column:
    """Format a number with comma thousands separators, rounding half to even."""
    return format_number(value, decimal_places)


def format_fixed_point(value: Column | str, decimal_places: int = 0) -> Column:
    """Format a number without thousands separators, rounding half to even. Null becomes 'nan'."""
    return coalesce(replace(format_number(value, decimal_places), lit(",")), lit("nan"))


def format_template(template: str, **fields: Column) -> Column:
    """Fill each ``{name}`` placeholder from ``fields``, falling back to the column of that name."""
    parts = list(Formatter().parse(template))
    pattern = "".join(
        text.replace("%", "%%") + ("%s" if name else "") for text, name, *_ in parts
    )
    values = [
        fields.get(name, expr(f"string({name})")) for _, name, *_ in parts if name
    ]
    return format_string(pattern, *values)


def tokenize(column: str) -> Column:
    """Split text into an ordered array of lowercase tokens of Unicode letters and digits."""
    return regexp_extract_all(lower(column), lit(_WORD_PATTERN), 0)
