"""DuckDB SQL equivalents of the `text` plans."""

from filingwake.functions.sections import MARKET_RISK, MDA, RISK_FACTORS, Section

_WHITESPACE_CHARS = r"\t-\r\x1c-\x1f\x85\p{Z}"


def strip_whitespace(text: str) -> str:
    """Build an expression that strips leading and trailing whitespace from `text`."""
    return f"regexp_replace({text}, '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g')"


def word_count(text: str) -> str:
    """Build an expression that counts the whitespace-delimited words in `text`."""
    return f"len(regexp_extract_all({text}, '[^{_WHITESPACE_CHARS}]+'))::INT"


def section_matches(section: Section) -> str:
    """Build an expression that lists a section's matches in full_content."""
    return f"regexp_extract_all(replace(full_content, chr(10), ' '), '(?is){section.opening}(.*?){section.closing}', 1)"


def section_text(section: Section) -> str:
    """Build an expression that concatenates a section's matches in full_content, or is null if there are none."""
    return f"list_aggregate({section_matches(section)}, 'string_agg', ' ')"


def tokenize_documents(documents: str, text: str = "full_content") -> str:
    """Build a query that explodes the text of the `documents` query into each cleaned `word` and its index, `place`."""
    return f"""
    SELECT * FROM (
        SELECT * EXCLUDE (words), unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (SELECT * EXCLUDE ({text}), regexp_extract_all(lower({text}), '[a-z0-9-]+') AS words FROM ({documents})))
    WHERE word NOT IN (SELECT word FROM stop_words WHERE list_name = 'prose')"""


def lemmatize_words(words_query: str) -> str:
    """Build a query that adds each word's `lemma` to `words_query`."""
    return f"""
    WITH seen AS MATERIALIZED ({words_query}),
    vocabulary AS (SELECT DISTINCT word FROM seen),
    candidates AS (
        SELECT word, word AS candidate FROM vocabulary
        UNION SELECT irregular_form, noun FROM noun_lexicon
        UNION SELECT word, left(word, length(word) - length(plural)) || singular
        FROM vocabulary JOIN (
            VALUES ('s', ''), ('ses', 's'), ('ves', 'f'), ('xes', 'x'), ('zes', 'z'), ('ches', 'ch'),
                   ('shes', 'sh'), ('men', 'man'), ('ies', 'y')) endings(plural, singular) ON ends_with(word, plural)
        WHERE NOT EXISTS (SELECT 1 FROM noun_lexicon WHERE irregular_form = word)),
    best AS (
        SELECT word, first(candidate ORDER BY length(candidate), candidate) AS noun
        FROM candidates WHERE candidate IN (SELECT noun FROM noun_lexicon) GROUP BY word)
    SELECT seen.*, coalesce(noun, word) AS lemma FROM seen LEFT JOIN best USING (word)"""


_REPORT_WORDS = tokenize_documents("SELECT report_id, full_content FROM reports")

CLEAN_FILING_TEXT = f"""
SELECT report_id, coalesce(joined, '') AS clean_text, coalesce(n, 0)::INT AS word_count,
       coalesce({word_count("full_content")}, 0) AS raw_word_count
FROM reports LEFT JOIN (
    SELECT report_id, string_agg(word, ' ' ORDER BY place) AS joined, count(*) AS n
    FROM ({_REPORT_WORDS}) GROUP BY report_id) USING (report_id)"""

NOUN_LEMMA_MAP = f"SELECT word, lemma, count(*) AS occurrences FROM ({lemmatize_words(_REPORT_WORDS)}) GROUP BY ALL"

LEARNED_LEMMA_MAP = f"""
WITH noun_lexicon AS (SELECT DISTINCT word AS noun, NULL::VARCHAR AS irregular_form FROM ({_REPORT_WORDS}))
{NOUN_LEMMA_MAP}"""


def _extract_section_query(section: Section) -> str:
    return f"""
    SELECT *, {word_count(section.name)} AS word_count FROM (
        SELECT report_id, {section_text(section)} AS {section.name},
               coalesce(len({section_matches(section)}), 0)::INT AS match_count
        FROM reports)"""


MDA_SECTION = _extract_section_query(MDA)
MARKET_RISK_SECTION = _extract_section_query(MARKET_RISK)
RISK_FACTORS_SECTION = _extract_section_query(RISK_FACTORS)
