"""Synthetic vendor responses, company rows and filing files for the loader tests."""

import json
from datetime import UTC, date, datetime

from filingwake.sources.vendor import COMPANY_FIELDS


def january(day):
    return date(2024, 1, day)


def candle_response(response_id, ticker, closes):
    """Build a daily candle response from a mapping of January days to closing prices."""
    series = {
        f"2024-01-{day:02}": {"4. close": str(close)} for day, close in closes.items()
    }
    return response_id, ticker, None, json.dumps({"Time Series (Daily)": series})


def overview_response(response_id, ticker, **overrides):
    return (
        response_id,
        ticker,
        None,
        json.dumps(
            {**dict.fromkeys(COMPANY_FIELDS, "x"), "Symbol": ticker, **overrides}
        ),
    )


def quote_row(quote_id, ticker, day, close):
    return quote_id, ticker, january(day) if day else None, None, None, None, close


def company_row(ticker, cik):
    return ticker, "x", "x", "x", cik, *["x"] * 7


def filing_file(path, arrival_day, filing_day, form="10-K"):
    """Build a filing file row with the given arrival and filing days in January. The content ends with the path."""
    header = f"CONFORMED SUBMISSION TYPE: {form}\r\nFILED AS OF DATE: 202401{filing_day:02}\r\n"
    return (
        path,
        datetime(2024, 1, arrival_day, tzinfo=UTC),
        f"{header}CONFORMED PERIOD OF REPORT: 20240101\r\n{path}",
    )
