"""DDL schemas for every table the jobs read."""

SCHEMAS = {
    "daily_quotes": (
        "quote_id bigint, ticker string, quote_date date, open_price double, high_price double, "
        "low_price double, close_price double, volume bigint, loaded_at timestamp"
    ),
    "reports": (
        "report_id bigint, ticker string, report_type string, publication_date date, report_date date, "
        "full_content string"
    ),
    "companies": (
        "ticker string, asset_type string, company_name string, description string, cik string, "
        "exchange_name string, currency string, country string, sector string, industry string, "
        "address string, fiscal_year_end string"
    ),
    "candle_responses": "response_id bigint, ticker string, fetched_at timestamp, payload string",
    "overview_responses": "response_id bigint, ticker string, fetched_at timestamp, payload string",
    "filing_files": "file_path string, landed_at timestamp, file_text string",
    "watchlist": "ticker string, list_name string",
    "index_labels": "report_id bigint, target_1_index int, target_10_index int",
    "index_quotes": "index_quote_id bigint, index_name string, quote_date date, close_level double",
    "stop_words": "word string, list_name string",
    "noun_lexicon": "noun string, irregular_form string",
    "token_vectors": "token string, encoder string, embedding array<float>",
}
