"""Strict parsers for manually entered values. Input that does not match exactly becomes null.

Spark's built-in casts are too lenient for this: they parse '2019' as a date and 'y' as true.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallywell.functions.columns import ColumnOrName, as_column
from tallywell.functions.text import lower_case

# Accepted boolean spellings, in lower case.
TRUE_VALUES = ("1", "true", "да")
FALSE_VALUES = ("0", "false", "нет")

MIN_DATE = date(1900, 1, 1)


def _cast_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    text = as_column(text)
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))


def parse_int(text: ColumnOrName) -> Column:
    """Parse a 32-bit integer from ASCII digits with an optional minus sign."""
    return _cast_if_matches(text, "-?[0-9]+", "int")


def parse_score(text: ColumnOrName) -> Column:
    """Parse a score of one or two digits with optional decimals, such as a 0 to 10 rating."""
    return _cast_if_matches(text, r"[0-9]{1,2}(?:\.[0-9]+)?", "double")


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid date in YYYY-MM-DD or DD.MM.YYYY format. Dates before 1900 become null."""
    iso_text = F.regexp_replace(
        text, r"\A([0-9]{2})\.([0-9]{2})\.([0-9]{4})\z", "$3-$2-$1"
    )
    parsed_date = _cast_if_matches(iso_text, "[0-9]{4}-[0-9]{2}-[0-9]{2}", "date")
    return F.when(parsed_date >= MIN_DATE, parsed_date)


def parse_flag(text: ColumnOrName) -> Column:
    """Parse a boolean, ignoring case."""
    lowered = lower_case(text)
    return F.when(lowered.isin(*TRUE_VALUES), True).when(
        lowered.isin(*FALSE_VALUES), False
    )


STRICT_PARSERS = {"int": parse_int, "date": parse_date, "boolean": parse_flag}


def parse_as(text: ColumnOrName, data_type: str) -> Column:
    """Parse text as ``data_type`` using its strict parser, falling back to ``try_cast``."""
    parser = STRICT_PARSERS.get(data_type)
    return parser(text) if parser else as_column(text).try_cast(data_type)
