"""DuckDB SQL equivalents of the `words` and `exploration` plans."""

from filingwake.plans.datasets_sql import SECTION_DATASET
from filingwake.plans.lengths_sql import (
    LENGTH_RANK_TEST,
    LENGTHS,
    two_tailed_p_value_sql,
)
from filingwake.plans.prices_sql import STUDIED_FILINGS
from filingwake.plans.text_sql import lemmatize_words, tokenize_documents

_CLASS_COLUMNS = "report_type, target_3"
_LEMMAS = lemmatize_words(
    tokenize_documents(
        f"SELECT report_id, {_CLASS_COLUMNS}, full_content FROM ({STUDIED_FILINGS})"
    )
)
_IS_WORD = "regexp_full_match(lemma, '[a-z]+')"
_BUCKET = "(('0x' || left(md5(bigram), 8))::BIGINT % 1048576)::INT"
_TOP_WORD_LIMIT = "if(report_type = '10-Q', 30, 25)"
_COMMON_WORD_LIMIT = "if(report_type = '10-Q', 500, 400)"

_NGRAMS = f"""
SELECT *, lemma || ' ' || lead(lemma) OVER text AS bigram,
       lemma || ' ' || lead(lemma) OVER text || ' ' || lead(lemma, 2) OVER text AS trigram
FROM ({_LEMMAS}) WINDOW text AS (PARTITION BY report_id ORDER BY place)"""


def _top_n_query(
    counts_sql: str, item_column: str, limit: str | int, by: str = _CLASS_COLUMNS
) -> str:
    return f"""
    SELECT {by}, {item_column}, occurrences,
           row_number() OVER (PARTITION BY {by} ORDER BY occurrences DESC, {item_column})::INT AS {item_column}_rank
    FROM ({counts_sql}) QUALIFY {item_column}_rank <= {limit}"""


CLASS_WORD_COUNTS = f"""
SELECT {_CLASS_COLUMNS}, lemma AS word, count(*) AS occurrences, count(DISTINCT report_id) AS filings
FROM ({_LEMMAS}) WHERE {_IS_WORD} GROUP BY {_CLASS_COLUMNS}, lemma"""

CLASS_BIGRAM_COUNTS = f"""
SELECT {_CLASS_COLUMNS}, bigram, count(*) AS occurrences FROM ({_NGRAMS}) WHERE bigram IS NOT NULL GROUP BY ALL"""

NGRAM_VOCABULARY = f"""
SELECT report_type, unnest([1, 2, 3]) AS ngram_size,
       unnest([count(lemma), count(bigram), count(trigram)]) AS occurrences,
       unnest([count(DISTINCT lemma), count(DISTINCT bigram), count(DISTINCT trigram)]) AS distinct_ngrams
FROM (SELECT DISTINCT report_type FROM ({STUDIED_FILINGS})) LEFT JOIN ({_NGRAMS}) USING (report_type)
GROUP BY report_type"""

TOP_WORDS = _top_n_query(CLASS_WORD_COUNTS, "word", _TOP_WORD_LIMIT)
TOP_BIGRAMS = _top_n_query(CLASS_BIGRAM_COUNTS, "bigram", 20)

CLASS_ONLY_WORDS = f"""
WITH lists AS ({_top_n_query(CLASS_WORD_COUNTS, "word", _COMMON_WORD_LIMIT)})
SELECT * FROM lists own ANTI JOIN lists other
    ON own.report_type = other.report_type AND own.word = other.word AND own.target_3 <> other.target_3"""

WORD_RANK_SHIFT = f"""
WITH places AS (
    SELECT *, row_number() OVER (PARTITION BY {_CLASS_COLUMNS} ORDER BY occurrences DESC, word) AS place
    FROM ({CLASS_WORD_COUNTS}))
SELECT report_type, word, coalesce(up.occurrences, 0) AS occurrences_up, up.place AS rank_up,
       coalesce(other.occurrences, 0) AS occurrences_not_up, other.place AS rank_not_up,
       other.place - up.place AS rank_shift
FROM (SELECT * FROM places WHERE target_3 = 1) up
FULL JOIN (SELECT * FROM places WHERE target_3 = 0) other USING (report_type, word)
WHERE up.place <= {_COMMON_WORD_LIMIT} OR other.place <= {_COMMON_WORD_LIMIT}"""

_SECTION_TEXTS = f"""
SELECT {_CLASS_COLUMNS}, unnest(['mda', 'risk_factors']) AS section_name, unnest([mda, risk_factors]) AS text
FROM ({SECTION_DATASET}) WHERE report_type IN ('10-Q', '10-K')"""

SECTION_TOP_WORDS = _top_n_query(
    f"""
    SELECT {_CLASS_COLUMNS}, section_name, lemma AS word, count(*) AS occurrences
    FROM ({lemmatize_words(tokenize_documents(_SECTION_TEXTS, "text"))}) WHERE {_IS_WORD} GROUP BY {_CLASS_COLUMNS}, section_name, lemma""",
    "word",
    _TOP_WORD_LIMIT,
    by="report_type, section_name, target_3",
)

TOP_BIGRAM_BUCKETS = _top_n_query(
    f"""
    SELECT {_CLASS_COLUMNS}, {_BUCKET} AS bucket, sum(occurrences)::BIGINT AS occurrences
    FROM ({CLASS_BIGRAM_COUNTS}) GROUP BY ALL""",
    "bucket",
    20,
)

HASHED_BIGRAM_VECTORS = f"""
SELECT *, signed_count / sqrt(sum(pow(signed_count, 2)) OVER (PARTITION BY report_id)) AS weight
FROM (SELECT report_id, {_BUCKET} AS bucket, sum(if(md5(bigram) < '8', 1, -1))::INT AS signed_count
      FROM ({_NGRAMS}) WHERE bigram IS NOT NULL GROUP BY ALL)
WHERE signed_count <> 0"""

SIGNED_BIGRAM_BUCKETS = f"""
SELECT {_CLASS_COLUMNS}, bucket, sum(weight) AS weight_sum,
       row_number() OVER (PARTITION BY {_CLASS_COLUMNS} ORDER BY round(abs(sum(weight)), 9) DESC, bucket)::INT AS bucket_rank
FROM ({HASHED_BIGRAM_VECTORS}) JOIN ({STUDIED_FILINGS}) USING (report_id)
GROUP BY {_CLASS_COLUMNS}, bucket QUALIFY bucket_rank <= 20"""

HEADLINE_FIGURES = f"""
SELECT figures.*, word AS top_word, bigram AS top_bigram, p_value AS length_p_value
FROM (SELECT {_CLASS_COLUMNS}, count(*) AS filings, avg(words) AS mean_length, median(words) AS median_length,
             count(*) FILTER (is_long) AS long_filings
      FROM ({LENGTHS}) GROUP BY ALL) figures
LEFT JOIN ({_top_n_query(CLASS_WORD_COUNTS, "word", 1)}) USING ({_CLASS_COLUMNS})
LEFT JOIN ({_top_n_query(CLASS_BIGRAM_COUNTS, "bigram", 1)}) USING ({_CLASS_COLUMNS})
LEFT JOIN ({LENGTH_RANK_TEST}) USING (report_type)"""

WORD_DIRECTION_TESTS = f"""
WITH sizes AS (
    SELECT report_type, count(*) FILTER (target_3 = 1) AS n1, count(*) FILTER (target_3 = 0) AS n0, count(*) AS n
    FROM ({STUDIED_FILINGS}) GROUP BY report_type HAVING n1 > 0 AND n0 > 0),
held AS (
    SELECT report_type, word, sum(filings * target_3)::BIGINT AS a, sum(filings * (1 - target_3))::BIGINT AS b
    FROM ({CLASS_WORD_COUNTS}) GROUP BY report_type, word HAVING sum(filings) >= 5),
tests AS MATERIALIZED (
    SELECT report_type, word, a AS filings_up, b AS filings_not_up, sign(a * n0 - b * n1)::INT AS direction,
           if(a + b = n, 0, n * (a * n0 - b * n1) ** 2 / (n0 * n1 * (a + b) * (n - a - b))) AS chi_square
    FROM held JOIN sizes USING (report_type)),
tails AS (SELECT chi_square, {two_tailed_p_value_sql("sqrt(chi_square)")} AS tail FROM (SELECT DISTINCT chi_square FROM tests)),
numbered AS (
    SELECT tests.*, if(tail < 1e-300, 0, tail) AS p_value, count(*) OVER (PARTITION BY report_type) AS m,
           row_number() OVER (PARTITION BY report_type ORDER BY tail) AS number
    FROM tests JOIN tails USING (chi_square))
SELECT * EXCLUDE (m, number), min(p_value * m / number) OVER (PARTITION BY report_type ORDER BY number DESC) AS q_value
FROM numbered"""
