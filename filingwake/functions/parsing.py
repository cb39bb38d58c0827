"""Strict parsers for untrusted text. Invalid input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    map_keys,
    map_values,
    regexp_replace,
    size,
    when,
    xxhash64,
)

from filingwake.functions.binding import bind_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text)


def plain_decimal(text: Column) -> Column:
    """Parse a double from digits with an optional minus sign and an optional fractional part."""
    return _null_unless_matches(text, r"-?[0-9]+(\.[0-9]+)?").try_cast("double")


def whole_number(text: Column) -> Column:
    """Parse a bigint from a digits-only string."""
    return _null_unless_matches(text, "[0-9]+").try_cast("bigint")


def parse_iso_date(text: Column) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    return _null_unless_matches(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}").try_cast(
        "date"
    )


def compact_date(text: Column) -> Column:
    """Parse a valid calendar date in strict yyyyMMdd format."""
    digits = _null_unless_matches(text, "(?!0000)[0-9]{8}")
    return regexp_replace(digits, "(....)(..)(..)", "$1-$2-$3").try_cast("date")


def parse_json_object(text: Column, object_type: str) -> Column:
    """Parse exactly one well-formed JSON object as the struct or map type `object_type`.

    On its own, `from_json` ignores content after the first value and returns partial results for malformed
    documents. Wrapping the text in an envelope exposes both cases as a malformed envelope. The envelope's two
    keys include a hash of the text, so the input can't close it early and be accepted as well-formed.
    """

    def parse_with_envelope(text: Column) -> Column:
        content_key, end_key = (
            concat(lit(prefix), xxhash64(text).cast("string"))
            for prefix in ("content", "end")
        )
        wrapped_json = concat(
            lit('{"envelope":{"'),
            content_key,
            lit('":['),
            text,
            lit('],"'),
            end_key,
            lit('":[]}}'),
        )

        def extract_single_value(parsed: Column) -> Column:
            values = get(map_values(parsed["envelope"]), 0)
            is_well_formed = parsed["broken"].isNull() & (
                map_keys(parsed["envelope"]) == array(content_key, end_key)
            )
            return when(is_well_formed & (size(values) == 1), get(values, 0))

        schema = f"envelope map<string, array<{object_type}>>, broken string"
        return bind_once(
            from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS), extract_single_value
        )

    return bind_once(text, parse_with_envelope)
