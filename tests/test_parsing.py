"""Tests for field and line parsing with ANSI mode on and off. Malformed inputs are synthetic."""

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform

from tests import brute_force
from tests.made_up import EDGE_CASE_NUMBERS
from tests.support import make_df
from tilth.functions.numbers import to_double, to_int, to_strict_int
from tilth.functions.sql import string_array_literal
from tilth.functions.text import split_fields, split_quoted_fields, unquote
from tilth.operators.cleaning import normalise_decimal_commas
from tilth.operators.parsing import explode_message_lines

few_examples = hypothesis_settings(
    max_examples=10, deadline=None, derandomize=True, database=None
)
REFERENCE_PARSERS = {
    to_double: brute_force.read_double,
    to_int: brute_force.read_int,
    to_strict_int: brute_force.read_strict_int,
}


def apply_column_function(spark, function, texts) -> list:
    df = make_df(spark, texts, text="string").select(function(col("text")))
    return [value for (value,) in df.collect()]


def fixed_size_lists(element_strategy):
    return st.lists(element_strategy, min_size=60, max_size=60)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_feed_and_file_number_formats(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    texts = ["12.7", "12,7", "1e2", " +42\r", "12 kg", None]
    assert apply_column_function(spark, to_double, texts) == [
        12.7,
        12.7,
        100.0,
        42.0,
        None,
        None,
    ]
    assert apply_column_function(spark, to_int, texts) == [
        12,
        None,
        None,
        42,
        None,
        None,
    ]
    assert apply_column_function(spark, to_strict_int, texts) == [
        None,
        None,
        None,
        42,
        None,
        None,
    ]
    for parser, reference in REFERENCE_PARSERS.items():
        assert apply_column_function(spark, parser, EDGE_CASE_NUMBERS) == list(
            map(reference, EDGE_CASE_NUMBERS)
        )


@few_examples
@given(fixed_size_lists(st.text("0123456789 +-.,eEdx", max_size=12)))
def test_number_parsers_match_python_reference(spark, texts):
    for parser, reference in REFERENCE_PARSERS.items():
        assert apply_column_function(spark, parser, texts) == list(
            map(reference, texts)
        )


@few_examples
@given(fixed_size_lists(st.text('a; "', min_size=1, max_size=12)))
def test_split_quoted_fields_matches_csv_module(spark, lines):
    def parse_fields(line):
        return transform(split_quoted_fields(line, ";"), unquote)

    assert apply_column_function(spark, parse_fields, lines) == list(
        map(brute_force.file_fields, lines)
    )


@few_examples
@given(fixed_size_lists(st.binary(max_size=8)))
def test_explode_message_lines_matches_python_decoding(spark, payloads):
    payloads = [*payloads, b"a\r\n\nb\n", None]
    lines = explode_message_lines(make_df(spark, payloads, value="binary")).collect()
    texts = [payload.decode(errors="replace") for payload in payloads[:-1]]
    assert lines == [line for text in texts for line in enumerate(text.split("\n"))]


@few_examples
@given(st.lists(st.text(), max_size=20))
def test_string_array_literal_round_trips_arbitrary_text(spark, texts):
    assert spark.range(1).selectExpr(string_array_literal(texts)).first()[0] == texts


def test_split_fields_treats_quotes_and_regex_characters_literally(spark):
    assert apply_column_function(
        spark, lambda line: split_fields(line, ","), ['a,"1,5",']
    ) == [["a", '"1', '5"', ""]]
    assert apply_column_function(
        spark, lambda line: split_fields(line, "|"), ["ab|c"]
    ) == [["ab", "c"]]


def test_normalises_commas_in_all_strings_but_casts_only_listed_columns(spark):
    values = [("1,5", "6,5", "bean, runner"), ("2", "acid", None)]
    df = make_df(spark, values, n="string", ph="string", label="string")
    normalised_df = normalise_decimal_commas(df, numeric=["ph"])
    assert normalised_df.collect() == [("1.5", 6.5, "bean. runner"), ("2", None, None)]
