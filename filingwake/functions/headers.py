"""Parse the form type and dates from the header lines of a raw filing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    flatten,
    lit,
    split,
    split_part,
    struct,
    transform,
    try_element_at,
    when,
)

from filingwake.functions.binding import bind_once
from filingwake.functions.parsing import compact_date
from filingwake.functions.text import strip

# Header labels in order of precedence: a line containing several sets only the first field.
SUBMISSION_TYPE_LABEL = "CONFORMED SUBMISSION TYPE:"
FILING_DATE_LABEL = "FILED AS OF DATE:"
REPORT_PERIOD_LABEL = "CONFORMED PERIOD OF REPORT:"
_HEADER_LABELS = (SUBMISSION_TYPE_LABEL, FILING_DATE_LABEL, REPORT_PERIOD_LABEL)

_NON_LF_LINE_BREAKS = r"[\r\x0B\f\x1C-\x1E\x85\u2028\u2029]"


def filing_header(text: Column) -> Column:
    """Return a struct of report_type, publication_date and report_date, each null if missing or invalid.

    The entire text is scanned and the last matching line sets each field, so an exhibit's header overrides
    the cover page's. The value is the text between the line's first and second colon.
    """
    return bind_once(
        _extract_header_lines(text),
        lambda lines: struct(
            _last_header_value(lines, SUBMISSION_TYPE_LABEL).alias("report_type"),
            bind_once(_last_header_value(lines, FILING_DATE_LABEL), compact_date).alias(
                "publication_date"
            ),
            bind_once(
                _last_header_value(lines, REPORT_PERIOD_LABEL), compact_date
            ).alias("report_date"),
        ),
    )


def _extract_header_lines(text: Column) -> Column:
    """Split on LF first, which needs no regex, then split only the lines with a label on other line breaks."""
    candidates = F.filter(
        split(text, "\n"),
        lambda line: line.contains(":") & _match_header_label(line).isNotNull(),
    )
    return flatten(transform(candidates, lambda line: split(line, _NON_LF_LINE_BREAKS)))


def _match_header_label(line: Column) -> Column:
    return coalesce(*[when(line.contains(label), label) for label in _HEADER_LABELS])


def _last_header_value(lines: Column, label: str) -> Column:
    last_match = try_element_at(
        F.filter(lines, lambda line: _match_header_label(line) == label), lit(-1)
    )
    return strip(split_part(last_match, lit(":"), lit(2)))
