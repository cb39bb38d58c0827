"""Parse the market data vendor's JSON responses into typed rows.

Each response has a response_id, the requested ticker and the body as payload. An unusable response
produces one row with the reason in `failure`, so a job can report it and continue.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    arrays_overlap,
    coalesce,
    col,
    explode_outer,
    inline,
    isnotnull,
    isnull,
    lit,
    map_keys,
    regexp_replace,
    size,
    struct,
    transform_values,
    when,
)

from filingwake.functions.binding import bind_once
from filingwake.functions.parsing import (
    parse_iso_date,
    parse_json_object,
    plain_decimal,
    whole_number,
)
from filingwake.functions.text import zero_pad
from filingwake.session import ensure_min_partitions

# Vendor JSON field names and the columns they map to.
SERIES_FIELD = "Time Series (Daily)"
CANDLE_FIELDS = {
    "1. open": "open_price",
    "2. high": "high_price",
    "3. low": "low_price",
    "4. close": "close_price",
    "5. volume": "volume",
}
COMPANY_FIELDS = {
    "Symbol": "ticker",
    "AssetType": "asset_type",
    "Name": "company_name",
    "Description": "description",
    "CIK": "cik",
    "Exchange": "exchange_name",
    "Currency": "currency",
    "Country": "country",
    "Sector": "sector",
    "Industry": "industry",
    "Address": "address",
    "FiscalYearEnd": "fiscal_year_end",
}
MESSAGE_FIELDS = ("Information", "Error Message")
CIK_WIDTH = 10

_STRING_MAP_TYPE = "map<string, string>"
_CANDLE_TYPE = f"struct<{', '.join(f'`{field}`: string' for field in CANDLE_FIELDS)}>"
_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_UNQUOTED_CANDLE_NUMBER_PATTERN = (
    rf'("(?:{"|".join(map(re.escape, CANDLE_FIELDS))})"\s*:\s*)({_JSON_NUMBER_PATTERN})'
)


def parse_candle_series(responses: DataFrame) -> DataFrame:
    """Return one row per response: response_id, ticker, failure and `series`, a map from day to candle."""
    # Quote bare numbers to preserve their formatting: the parser would turn 0.0001 into 1.0E-4.
    payload = regexp_replace("payload", _UNQUOTED_CANDLE_NUMBER_PATTERN, '$1"$2"')
    # Strict parsing fails if a day's value is not an object; the lenient fallback gives that day a null candle.
    lenient = transform_values(
        _parse_series(payload, "variant"),
        lambda _, candle: candle.try_cast(_CANDLE_TYPE),
    )
    series = coalesce(_parse_series(payload, _CANDLE_TYPE), lenient)
    parsed = _with_pushdown_barrier(
        ensure_min_partitions(responses), series.alias("series")
    )
    return parsed.select(
        "response_id", "ticker", _failure_reason(isnull("series")), "series"
    )


def parse_candles(responses: DataFrame) -> DataFrame:
    """Return one row per candle or failed response. An invalid date, price or volume nulls only that column."""
    series = parse_candle_series(responses)
    exploded = series.where(isnotnull("failure") | (size("series") > 0)).select(
        "response_id",
        "ticker",
        "failure",
        explode_outer("series").alias("day", "candle"),
    )
    values = [
        (whole_number if name == "volume" else plain_decimal)(
            col("candle")[field]
        ).alias(name)
        for field, name in CANDLE_FIELDS.items()
    ]
    return exploded.select(
        "response_id",
        "ticker",
        parse_iso_date(col("day")).alias("quote_date"),
        *values,
        "failure",
    )


def parse_companies(responses: DataFrame) -> DataFrame:
    """Return one row per response: response_id, the twelve company columns, requested_ticker and failure.

    A response fails unless all twelve fields are present; their values may be null.
    """
    parsed = _with_pushdown_barrier(
        responses, parse_json_object(col("payload"), _STRING_MAP_TYPE).alias("members")
    )
    missing_fields = array_except(lit(list(COMPANY_FIELDS)), map_keys("members"))
    companies = parsed.select(
        "response_id",
        *[col("members")[field].alias(name) for field, name in COMPANY_FIELDS.items()],
        col("ticker").alias("requested_ticker"),
        _failure_reason(isnull("members") | (size(missing_fields) > 0)),
    )
    return companies.withColumn("cik", zero_pad(col("cik"), CIK_WIDTH))


def _parse_series(payload: Column, candle_type: str) -> Column:
    return parse_json_object(
        payload, f"struct<`{SERIES_FIELD}`: map<string, {candle_type}>>"
    )[SERIES_FIELD]


def _with_pushdown_barrier(responses: DataFrame, parsed: Column) -> DataFrame:
    """Add a column through a generator, so the optimizer can't duplicate its expression in pushed-down filters."""
    return responses.select("*", inline(array(struct(parsed))))


def _failure_reason(is_invalid: Column) -> Column:
    reason = bind_once(
        parse_json_object(col("payload"), _STRING_MAP_TYPE),
        lambda fields: when(isnull("payload"), "no_payload")
        .when(fields.isNull(), "not_json")
        .when(
            arrays_overlap(map_keys(fields), lit(list(MESSAGE_FIELDS))),
            "vendor_message",
        )
        .otherwise("incomplete"),
    )
    return when(is_invalid, reason).alias("failure")
