"""Extract typed top-level properties from JSON strings."""

from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    StructField,
    StructType,
    VariantType,
)

from tallywell.functions.columns import ColumnOrName, as_column

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The JSON value types accepted for each Spark type, as reported by schema_of_variant.
ACCEPTED_JSON_TYPES = {
    "string": "STRING",
    "double": "BIGINT|DECIMAL|DOUBLE",
    "bigint": "BIGINT",
    "boolean": "BOOLEAN",
}

_END_SENTINEL = "_end_of_text"


def parse_json_object(text: ColumnOrName, keys: Collection[str]) -> Column:
    """Parse ``keys`` into a struct of variants, all null unless the text is a single JSON object.

    Spark stops parsing after the first value and so accepts trailing garbage. To detect it, the
    text is parsed as the first element of an array whose second element must be a sentinel.
    """
    fields = [StructField(key, VariantType()) for key in keys]
    element_schema = StructType([*fields, StructField(_END_SENTINEL, BooleanType())])
    wrapped = F.concat(F.lit("["), text, F.lit(f',{{"{_END_SENTINEL}":true}}]'))
    parsed = F.array(
        F.from_json(wrapped, ArrayType(element_schema), STRICT_JSON_OPTIONS)
    )

    def extract_single_object(elements: Column) -> Column:
        is_valid = (F.size(elements) == 2) & F.get(elements, 1)[_END_SENTINEL]
        return F.when(is_valid, F.get(elements, 0))

    # Skip parsing if the text contains none of the keys and no escapes that could encode one.
    may_contain_key = reduce(
        or_, (as_column(text).contains(substr) for substr in (*keys, "\\"))
    )
    # Bind the parsed array to a lambda argument so the text is parsed once, not once per use.
    return F.when(may_contain_key, F.transform(parsed, extract_single_object)[0])


def cast_property(value: Column, data_type: str) -> Column:
    """Cast a variant to ``data_type``, or return null if its JSON type is incompatible.

    For example, the string ``"12"`` is not accepted as a number.
    """
    is_compatible = F.schema_of_variant(value).rlike(
        f"^(?:{ACCEPTED_JSON_TYPES[data_type]})"
    )
    return F.when(is_compatible, value.try_cast(data_type))
