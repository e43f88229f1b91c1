"""Tests for normalizing and parsing user-entered text. The malformed inputs are synthetic."""

from datetime import date

import pytest

from tallywell.functions.parsing import (
    parse_as,
    parse_date,
    parse_flag,
    parse_int,
    parse_score,
)
from tallywell.functions.text import has_words, normalized
from tallywell.sources.event_log import with_properties


@pytest.fixture
def check(table):
    def assert_outputs(function, expected: dict):
        df = table("text string", [(text,) for text in expected])
        assert dict(df.select("text", function("text")).collect()) == expected

    return assert_outputs


NORMALIZATION_CASES = {
    "  ЁЛКА--1 ": "елка 1",
    "A_b\xa0c\td": "a b c d",
    "«Кафе» 🍕": "кафе",
    "e\u0301te": "e te",
    "Ⅳ ½ 中文": "ⅳ ½ 中文",
    "?!": "",
    "": "",
    None: None,
}


def test_normalizes_text(check):
    check(normalized, NORMALIZATION_CASES)


def test_normalization_is_idempotent(check):
    check(lambda text: normalized(normalized(text)), NORMALIZATION_CASES)


def test_has_words_is_true_when_normalized_text_is_nonempty(check):
    check(
        has_words,
        {text: norm != "" for text, norm in NORMALIZATION_CASES.items()} | {None: None},
    )


def test_aliases_replace_whole_words_only(check):
    expected = {
        "УЛ. Мира": "улица мира",
        "ул ул": "улица улица",
        "бул улей": "бул улей",
    }
    check(lambda text: normalized(text, {"ул": "улица"}), expected)


def test_rejects_alias_with_regex_metacharacters(spark):
    with pytest.raises(ValueError, match="alias"):
        normalized("text", {"у.": "улица"})


def test_parse_int(check):
    invalid = ["+4", "35.0", "1e2", "5\n", "\t5", "٣", "2147483648", "-", ""]
    check(
        parse_int,
        {"007": 7, "-2147483648": -(2**31), "0" * 30 + "1": 1} | dict.fromkeys(invalid),
    )


def test_parse_date(check):
    invalid = [
        "2023-02-29",
        "31.12.1899",
        "2020-1-5",
        "2019",
        "2020-01-05T",
        "5.1.2020",
        "00.01.2020",
    ]
    valid = {
        "2020-02-29": date(2020, 2, 29),
        "01.01.1900": date(1900, 1, 1),
        "9999-12-31": date.max,
    }
    check(parse_date, valid | dict.fromkeys(invalid))


def test_parse_flag(check):
    check(
        parse_flag,
        {"ДА": True, "1": True, "False": False, "нет": False, "y": None, None: None},
    )


def test_parse_score(check):
    invalid = ["tbd", "7.", ".5", "100", "7\n"]
    check(parse_score, {"7": 7.0, "10.25": 10.25} | dict.fromkeys(invalid))


def test_parse_as_uses_safe_cast_for_other_types(check):
    check(lambda text: parse_as(text, "double"), {"1e2": 100.0, "many": None})


def test_json_properties_require_single_valid_object_and_matching_types(table):
    all_null = (None, None)
    expected = {
        '{"sku":"a","amount":1.5}': ("a", 1.5),
        ' {"amount":-1E2,"sku":""} ': ("", -100.0),
        '{"s\\u006bu":"q\\n"}': ("q\n", None),
        '{"sku":"a","sku":"a","other":{"x":1,"x":2}}': ("a", None),
        '{"note":"' + "x" * 100_000 + '","amount":3}': (None, 3.0),
        '{"sku":1,"amount":"2"}': all_null,
        '{"SKU":"a","nested":{"sku":"b"}}': all_null,
        '{"sku":"a","amount":NaN}': all_null,
        '{"sku":"a"': all_null,
        '{"sku":"a"}]': all_null,
        '{"sku":"a"} junk': all_null,
        '{"sku":"a"},{"sku":"b"}': all_null,
        "{'sku':'a'}": all_null,
        '[{"sku":"a"}]': all_null,
        '"sku"': all_null,
        None: all_null,
    }
    events = table("text string, props string", [(text, text) for text in expected])
    parsed = with_properties(events, {"sku": "string", "amount": "double"}).collect()
    assert {row.text: (row.sku, row.amount) for row in parsed} == expected
