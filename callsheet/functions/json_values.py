"""Strict JSON decoding on top of Spark's variant type.

``from_json`` coerces types, partially parses truncated input and ignores trailing content.
Ingestion must distinguish all of these cases from valid data, so it decodes through variants.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsheet.functions.binding import evaluate_once

# Thresholds at which Spark's parser may reject valid JSON: text size in bytes, nesting depth, and
# number and key length in characters.
_TEXT_LIMIT = 2**22
_DEPTH_LIMIT = 1000
_NUMBER_LIMIT = 1000
_KEY_LIMIT = 50_000
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"?'


def prepare_json_column(df: DataFrame, column_name: str = "body") -> Column:
    """Enable duplicate JSON keys and return the named column for use with this module's decoders.

    JSON allows duplicate keys, and the last value is used. Spark supports this only through a
    config that must be set whenever ``df`` is evaluated, so it is enabled for the whole session.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.col(column_name)


def _exceeds_parser_limits(wrapped: Column, sentinel: Column) -> Column:
    """Check whether a parse failure may be due to a size limit rather than a syntax error."""
    without_strings = F.regexp_replace(wrapped, _JSON_STRING_PATTERN, "")

    def update_depth(depth: Column, bracket: Column) -> Column:
        delta = (
            F.when(depth > _DEPTH_LIMIT, 0)
            .when(bracket.isin("[", "{"), 1)
            .otherwise(-1)
        )
        return depth + delta

    brackets = F.regexp_extract_all(without_strings, F.lit(r"[\[\]{}]"), 0)
    strings = F.regexp_extract_all(wrapped, F.lit(rf"{_JSON_STRING_PATTERN}\s*+:?"), 0)
    return (
        F.when(F.octet_length(wrapped) < _NUMBER_LIMIT, False)
        .when(without_strings.rlike(f"[0-9.eE+-]{{{_NUMBER_LIMIT}}}"), True)
        .when(F.aggregate(brackets, F.lit(0), update_depth) > _DEPTH_LIMIT, True)
        .when(
            F.exists(
                strings, lambda key: key.endswith(":") & (F.length(key) > _KEY_LIMIT)
            ),
            True,
        )
        .when(F.octet_length(wrapped) < _TEXT_LIMIT, False)
        # get_json_object streams past the text without materializing it.
        .otherwise(F.get_json_object(wrapped, "$[1]") == sentinel.cast("string"))
    )


def _extract_if_valid_json(text: Column, extract: Callable[[Column], Column]) -> Column:
    """Parse ``[text, sentinel]`` and apply ``extract`` if the text is exactly one JSON value.

    The parser stops after the first complete value, so the text's hash is appended as a sentinel.
    Finding it as the second element proves there is no trailing content. Text that exceeds the
    parser's limits fails the job, since treating it as invalid would silently drop its records.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    error = F.concat(
        F.lit("This JSON text exceeds the parser's limits: "), text.substr(1, 80)
    )

    def validate_and_extract(pair: Column) -> Column:
        result = F.when(
            F.try_variant_get(pair, "$[1]", "bigint") == sentinel, extract(pair)
        )
        return result.when(
            pair.isNull() & _exceeds_parser_limits(wrapped, sentinel),
            F.raise_error(error),
        )

    return evaluate_once(F.try_parse_json(wrapped), validate_and_extract)


def is_valid_json(text: Column) -> Column:
    """Check whether the text is exactly one JSON value. Never returns null."""
    return _extract_if_valid_json(text, lambda _: F.lit(True)).isNotNull()


def decode(text: Column, schema: str) -> Column:
    """Decode the text using ``schema``, a DDL type of arrays and structs with variant leaves.

    Invalid JSON decodes to null, as does any value, at any depth, that does not match the schema.
    """
    return _extract_if_valid_json(
        text, lambda pair: F.try_variant_get(pair, "$[0]", schema)
    )


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one JSON object. Never returns null."""
    return decode(text, "struct<>").isNotNull()


def json_integer(value: Column) -> Column:
    """Cast the variant to bigint if it is a JSON integer; ``1.0`` and ``"1"`` return null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def json_number(value: Column) -> Column:
    """Cast the variant to double if it is a JSON number; otherwise return null."""
    is_number = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_number, value.try_cast("double"))


def json_string(value: Column) -> Column:
    """Cast the variant to string if it is a JSON string; otherwise return null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))
