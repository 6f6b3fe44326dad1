"""Edge-case tests for column expressions. The malformed JSON is synthetic."""

import math
from datetime import date

from pyspark.sql import functions as F

from callsheet.functions import file_names, json_values, vectors
from callsheet.functions.credits import crew_relation, decode_credits
from callsheet.functions.defaults import int32
from tests.support import make_df


def assert_maps_to_expected(spark, function, cases, value_type="string"):
    cases = list(cases.items() if isinstance(cases, dict) else cases)
    input_df = make_df(spark, [(value,) for value, _ in cases], f"value {value_type}")
    column = json_values.prepare_json_column(input_df, "value")
    results = [row[0] for row in input_df.select(function(column)).collect()]
    assert [(value, result) for (value, _), result in zip(cases, results)] == cases


def test_int32_returns_null_on_overflow(spark):
    cases = {2**31 - 1: 2**31 - 1, -(2**31): -(2**31), 2**31: None, None: None}
    assert_maps_to_expected(spark, int32, cases, "bigint")


def test_is_valid_json_requires_exactly_one_value(spark):
    valid = ["null", "12", ' {"a": [1]}\n', "[]", '{"a": 1, "a": 2}']
    invalid = [
        None,
        "",
        " ",
        "{} x",
        "{}{}",
        "[] ]",
        "1,2",
        "[1,]",
        "{'a': 1}",
        "NaN",
        '{"a": [1',
    ]
    cases = {**dict.fromkeys(valid, True), **dict.fromkeys(invalid, False)}
    assert_maps_to_expected(spark, json_values.is_valid_json, cases)


def test_json_types_are_not_coerced(spark):
    def extract_typed_values(text):
        value = json_values.decode(text, "variant")
        extractors = (
            json_values.json_integer,
            json_values.json_number,
            json_values.json_string,
        )
        return F.struct(*(extract(value) for extract in extractors))

    all_null = (None, None, None)
    cases = {"-7": (-7, -7.0, None), "7.0": (None, 7.0, None), "7e0": (None, 7.0, None)}
    cases |= {
        '"7"': (None, None, "7"),
        "true": all_null,
        "null": all_null,
        "[7]": all_null,
    }
    assert_maps_to_expected(
        spark, extract_typed_values, {**cases, str(2**64): (None, 2.0**64, None)}
    )


def test_decode_credits_preserves_billing_positions(spark):
    cases = {
        '{"cast": [3, {"id": 1, "character": "A"}], "crew": {}}': (
            [None, (1, "A")],
            None,
        ),
        "{}": (None, None),
        "[]": None,
    }
    assert_maps_to_expected(spark, decode_credits, cases)


def test_crew_relation_requires_exact_job_match(spark):
    cases = {"Director": "DIRECTED", "Screenplay": "WROTE", "Writer": "WROTE"}
    cases["Original Music Composer"] = "COMPOSED_MUSIC"
    assert_maps_to_expected(
        spark,
        crew_relation,
        cases | dict.fromkeys(["director", "Writer ", "Grip", None]),
    )


def test_parses_credits_file_names(spark):
    names = [
        "credits_7.json",
        "credits_007.json",
        "credits_-7.json",
        "credits_7.json.bak",
    ]
    assert_maps_to_expected(
        spark, file_names.credited_movie, zip(names, [7, None, -7, None])
    )
    assert_maps_to_expected(
        spark, file_names.credits_file_number, zip(names, [7, 7, None, None])
    )


def test_embedding_validation_error_precedence(spark):
    cases = [
        (None, "missing"),
        ([], "wrong_length"),
        ([None], "wrong_length"),
        ([None, math.nan], "null_element"),
        ([math.nan, 1.0], "not_finite"),
        ([-math.inf, 1.0], "not_finite"),
        ([0.0, -0.0], "zero"),
        ([0.0, -1e-30], None),
    ]
    assert_maps_to_expected(
        spark, lambda c: vectors.embedding_validation_error(c, 2), cases, "array<float>"
    )


def test_similarity_ignores_magnitude(spark):
    cases = [
        ([5.0, 0.0], 1.0),
        ([0.0, 2.0], 0.5),
        ([-1.0, 0.0], 0.0),
        ([0.0, 0.0], None),
    ]
    assert_maps_to_expected(
        spark, lambda c: vectors.similarity(c, F.lit([1.0, 0.0])), cases, "array<float>"
    )
