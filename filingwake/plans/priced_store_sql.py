"""DuckDB SQL equivalents of the `priced_store` queries."""

from filingwake.plans.ingest_sql import ADDED_REPORTS, QUOTES_AFTER_LOAD, REPORT_KEY
from filingwake.plans.prices_sql import (
    CLOSE_COLUMNS,
    FILING_COLUMNS,
    TARGET_COLUMNS,
    with_closes_sql,
    with_targets_sql,
)
from filingwake.plans.words_sql import (
    CLASS_ONLY_WORDS,
    TOP_BIGRAM_BUCKETS,
    TOP_BIGRAMS,
    TOP_WORDS,
)

FILINGS_WITH_TARGETS = f"""
SELECT {FILING_COLUMNS}, full_content, {CLOSE_COLUMNS}, {TARGET_COLUMNS} FROM ({with_targets_sql(with_closes_sql())})"""

FILINGS_WITH_TARGETS_AFTER_LOADS = f"""
SELECT {REPORT_KEY}, file_path, full_content, {CLOSE_COLUMNS}, {TARGET_COLUMNS}
FROM ({with_targets_sql(with_closes_sql(f"(FROM reports UNION ALL BY NAME FROM ({ADDED_REPORTS}))", QUOTES_AFTER_LOAD))})"""

WORD_RANKINGS = " UNION ALL ".join(
    f"""SELECT report_type, target_3, '{name}' AS ranking, {item_col}::VARCHAR AS item, occurrences,
        {item_col}_rank AS item_rank FROM ({ranking_sql})"""
    for name, item_col, ranking_sql in [
        ("top_word", "word", TOP_WORDS),
        ("class_only_word", "word", CLASS_ONLY_WORDS),
        ("top_bigram", "bigram", TOP_BIGRAMS),
        ("bigram_bucket", "bucket", TOP_BIGRAM_BUCKETS),
    ]
)
