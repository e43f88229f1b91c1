"""Property-based tests. All strings are synthetic, generated by the strategies below.

Running a Spark job per value is too slow, so each example is a batch of values.
"""

import json
import unicodedata
from fractions import Fraction
from statistics import quantiles

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from tallywell.functions.text import normalized
from tallywell.operators.quantiles import summarize
from tallywell.sources.csv_files import export_csv, scan_csv
from tallywell.sources.event_log import with_properties

batch_settings = settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)


def fixed_size_lists(elements: st.SearchStrategy, size: int = 200) -> st.SearchStrategy:
    return st.lists(elements, min_size=size, max_size=size)


def concatenated_strings(fragments: list[str]) -> st.SearchStrategy:
    return st.lists(st.sampled_from(fragments), max_size=7).map("".join)


CSV_STRINGS = st.none() | concatenated_strings([*'"",\\\r\n \t#\x00\'aя🍕', "NULL"])
NAME_STRINGS = concatenated_strings([*"aZIёЁЙ7Ⅳ _-.\t\xa0🍕", "\u0301", "İ", "ẞ", "ǅ"])

JSON_MEMBERS = st.tuples(
    st.sampled_from(['"sku"', '"amount"', '"Sku"', '"\\u0073ku"']),
    st.sampled_from(
        ['"a"', '""', '"1"', "1", "-0.5", "1E3", "null", "[1]", '{"sku":"b"}', "01"]
    ),
).map(":".join)
JSON_STRINGS = st.tuples(
    st.sampled_from(["{", "{", "{", " {", "[{", ""]),
    st.lists(JSON_MEMBERS, max_size=3).map(",".join),
    st.sampled_from(["}", "}", "}", "}\n", "}]", "}}", ",}", "},{}", ""]),
).map("".join)


@batch_settings
@given(rows=fixed_size_lists(st.tuples(CSV_STRINGS, CSV_STRINGS)))
def test_csv_round_trip_preserves_rows(spark, table, tmp_path_factory, rows):
    df = table("a string, b string", rows).coalesce(1)
    export_dir = export_csv(df, str(tmp_path_factory.mktemp("csv")))
    assert scan_csv(spark, export_dir, df.schema).collect() == rows


@batch_settings
@given(names=fixed_size_lists(NAME_STRINGS))
def test_normalization_keeps_letters_and_numbers(table, names):
    def normalize_in_python(name: str) -> str:
        lowered = name.lower().replace("ё", "е")
        cleaned_chars = (
            char if unicodedata.category(char)[0] in "LN" else " " for char in lowered
        )
        return " ".join("".join(cleaned_chars).split())

    result_df = table("name string", zip(names)).select("name", normalized("name"))
    assert dict(result_df.collect()) == {
        name: normalize_in_python(name) for name in names
    }


@batch_settings
@given(texts=fixed_size_lists(JSON_STRINGS))
def test_json_properties_match_strict_parser(table, texts):
    def parse_in_python(text: str) -> tuple:
        try:
            parsed = json.loads(text, parse_int=float)
        except ValueError:
            parsed = None
        properties = parsed if isinstance(parsed, dict) else {}
        fields = ((properties.get("sku"), str), (properties.get("amount"), float))
        return tuple(
            value if isinstance(value, dtype) else None for value, dtype in fields
        )

    events_df = table("text string, props string", zip(texts, texts))
    result_df = with_properties(events_df, {"sku": "string", "amount": "double"})
    assert {row[0]: row[1:] for row in result_df.collect()} == {
        text: parse_in_python(text) for text in texts
    }


@batch_settings
@given(
    groups=fixed_size_lists(
        st.lists(st.floats(-1e100, 1e100), min_size=2, max_size=12), size=40
    )
)
def test_quartiles_match_exact_values(table, groups):
    rows = [(key, value) for key, values in enumerate(groups) for value in values]
    for row in summarize(table("key int, x double", rows), "x", ["key"]).collect():
        exact_quartiles = quantiles(map(Fraction, groups[row.key]), method="inclusive")
        expected = pytest.approx(
            [float(q) for q in exact_quartiles], rel=1e-12, abs=1e-300
        )
        assert (row.q1, row["median"], row.q3) == expected
