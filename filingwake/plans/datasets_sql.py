"""DuckDB SQL equivalents of the plans in `datasets`."""

from filingwake.functions.sections import MDA, SECTIONS
from filingwake.plans.prices_sql import (
    CLOSE_COLUMNS,
    FILING_COLUMNS,
    PRICED_FILINGS,
    STUDIED_FILINGS,
    TARGET_COLUMNS,
)
from filingwake.plans.text_sql import (
    lemmatize_words,
    section_text,
    strip_whitespace,
    word_count,
    tokenize_documents,
)

_SINGLE_LINE_CONTENT = strip_whitespace("replace(full_content, chr(10), ' ')")

FULL_TEXT_DATASET = f"""
SELECT {FILING_COLUMNS}, {_SINGLE_LINE_CONTENT} AS full_content, {CLOSE_COLUMNS}, {TARGET_COLUMNS} FROM ({STUDIED_FILINGS})"""

MDA_DATASET = f"""
SELECT {FILING_COLUMNS}, {CLOSE_COLUMNS}, {TARGET_COLUMNS}, {section_text(MDA)} AS mda FROM ({STUDIED_FILINGS})"""

TOKEN_DATASET = f"""
SELECT {FILING_COLUMNS}, coalesce(lemmas, []) AS tokens, coalesce(len(lemmas), 0)::INT AS full_content_length,
       {CLOSE_COLUMNS}, {TARGET_COLUMNS}
FROM ({PRICED_FILINGS}) LEFT JOIN (
    SELECT report_id, list(lemma ORDER BY place) AS lemmas
    FROM ({lemmatize_words(tokenize_documents("SELECT report_id, full_content FROM reports"))}) GROUP BY report_id) USING (report_id)"""

SECTION_DATASET = f"""
SELECT {FILING_COLUMNS},
       {", ".join(f"{section.name}, {word_count(section.name)} AS {section.name}_length" for section in SECTIONS)},
       {TARGET_COLUMNS}
FROM (SELECT *, {", ".join(f"{section_text(section)} AS {section.name}" for section in SECTIONS)}
      FROM ({PRICED_FILINGS}))"""
