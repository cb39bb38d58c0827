"""Test vendor response parsing. All responses, including malformed ones, are synthetic."""

import json
from datetime import date

from filingwake.sources.vendor import (
    COMPANY_FIELDS,
    parse_candles,
    parse_candle_series,
    parse_companies,
)
from tests.support import assert_rows_equal, make_df


def make_responses_df(spark, payloads):
    return make_df(
        spark,
        "candle_responses",
        [(i, "A", None, payload) for i, payload in enumerate(payloads)],
    )


def series_payload(members):
    return '{"Time Series (Daily)": {' + members + "}}"


def test_accepts_only_well_formed_json_objects_with_time_series(spark):
    valid_payload = series_payload('"2024-01-02": {"4. close": "1"}')
    failure_reasons = {
        valid_payload: None,
        f" \n{valid_payload}\n": None,
        series_payload(""): None,
        '{"Information": "slow down", ' + valid_payload[1:]: None,
        None: "no_payload",
        "": "not_json",
        "null": "not_json",
        "<html></html>": "not_json",
        valid_payload[:-1]: "not_json",
        valid_payload + "}": "not_json",
        valid_payload + " trailing": "not_json",
        valid_payload + '],"x":[1': "not_json",
        valid_payload + '],"x":[': "not_json",
        valid_payload + '],"end":[]}}': "not_json",
        valid_payload + ']},"envelope":{"content":[' + valid_payload: "not_json",
        f"{valid_payload},{valid_payload}": "not_json",
        f"[{valid_payload}]": "not_json",
        json.dumps(valid_payload): "not_json",
        valid_payload.replace('"', "'"): "not_json",
        valid_payload.replace('"1"', "NaN"): "not_json",
        valid_payload.replace('"1"', "01"): "not_json",
        valid_payload.replace('"1"', '"1",'): "not_json",
        '{"Meta Data": {"a": tru}, ' + valid_payload[1:]: "not_json",
        '{"Error Message": null}': "vendor_message",
        '{"Meta Data": {"Information": "nested"}}': "incomplete",
        '{"Time Series (Daily)": "{}"}': "incomplete",
        '{"Time Series (Daily)": ""}': "incomplete",
        '{"Time Series (Daily)": []}': "incomplete",
        '{"Time Series (Daily)": null}': "incomplete",
        valid_payload.lower(): "incomplete",
        "{}": "incomplete",
    }
    parsed_df = parse_candle_series(make_responses_df(spark, failure_reasons)).select(
        "response_id", "failure"
    )
    assert_rows_equal(parsed_df, list(enumerate(failure_reasons.values())))


def test_invalid_value_becomes_null_without_affecting_other_columns(spark):
    members = r"""
        "2024-01-02": {"5. volume": 9223372036854775807, "4. close": 0.00001, "1. open": 12345678.50, "x": [1]},
        "2024-01-03": {"1. open": "-0.5", "4. close": "1,204.50", "5. volume": "9223372036854775808"},
        "2024-01-04": {"1. open": 1e3, "4. close": "NaN", "5. volume": 10.0},
        "2024-01-05": {"1. open": "1.", "4. close": "2\n", "5. volume": "007", "note": "\"1. open\": 3"},
        "2024-01-08": "{\"1. open\": \"3\"}",
        "2024-01-09": null,
        "2024-01-10": {"1. open": {"value": 1}, "4. close": true, "5. volume": "-1"},
        "2024-02-30": {"5. volume": "1"},
        "2024-1-2": {"5. volume": "2"},
        "2024-01-02 16:00": {"5. volume": "3"}"""
    assert_rows_equal(
        parse_candles(
            make_responses_df(spark, [series_payload(members), series_payload("")])
        ).select("quote_date", "open_price", "close_price", "volume"),
        [
            (date(2024, 1, 2), 12345678.5, 0.00001, 2**63 - 1),
            (date(2024, 1, 3), -0.5, None, None),
            (date(2024, 1, 5), None, None, 7),
            *[(date(2024, 1, day), None, None, None) for day in (4, 8, 9, 10)],
            *[(None, None, None, volume) for volume in (1, 2, 3)],
        ],
    )


def test_company_fields_may_be_null_but_not_missing(spark):
    complete_payload = dict.fromkeys(COMPANY_FIELDS, "x")
    payloads = [
        {**complete_payload, "CIK": 320193, "Name": ' a "b"\n\xe9 ', "Extra": {"a": 1}},
        {**complete_payload, "CIK": "None", "Name": None},
        {**complete_payload, "CIK": "123456789012", "Name": ""},
        {name.replace("CIK", "cik"): value for name, value in complete_payload.items()},
    ]
    assert_rows_equal(
        parse_companies(make_responses_df(spark, map(json.dumps, payloads))).select(
            "cik", "company_name", "failure"
        ),
        [
            ("0000320193", ' a "b"\n\xe9 ', None),
            ("000000None", None, None),
            ("123456789012", "", None),
            (None, "x", "incomplete"),
        ],
    )
