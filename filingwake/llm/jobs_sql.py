"""Brute-force reference implementations of `jobs` in DuckDB SQL."""

_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


def _mark_repeated_units_sql(units_sql: str, width: int) -> str:
    """Build a query that explodes each document into one row per `unit` and flags those covered by a repeated window."""
    return f"""
    WITH units AS (
        SELECT doc_id, unnest(list) AS unit, generate_subscripts(list, 1) AS place
        FROM (SELECT doc_id, {units_sql} AS list FROM documents)),
    windows AS (
        SELECT *, if(count(*) OVER ahead = {width}, string_agg(unit, ' ') OVER ahead, NULL) AS spelled FROM units
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING)),
    judged AS (SELECT *, spelled IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY spelled) AS again FROM windows)
    SELECT doc_id, place, unit,
           bool_or(again) OVER (PARTITION BY doc_id ORDER BY place ROWS {width - 1} PRECEDING) AS gone
    FROM judged"""


def _connected_components_sql(edges_sql: str) -> str:
    """Build a query that maps each `node` to its component's `root`. Edges (a, b) must be given in both directions."""
    return f"""
    WITH RECURSIVE links AS MATERIALIZED ({edges_sql}),
    reached(node, other) AS (SELECT a, a FROM links UNION SELECT node, b FROM reached JOIN links ON a = other)
    SELECT node, min(other) AS root FROM reached GROUP BY node"""


REPEATED_BYTES = f"""
WITH marked AS (
    SELECT *, gone AND NOT lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens
    FROM ({_mark_repeated_units_sql("regexp_extract_all(hex(coalesce(text, '')), '..')", 50)}))
SELECT doc_id, count(unit) AS n_bytes, count(*) FILTER (gone) AS n_removed, count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(unit, '' ORDER BY place) FILTER (NOT gone), ''))) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""

REPEATED_WORDS = f"""
SELECT doc_id, count(unit) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(unit, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN ({_mark_repeated_units_sql(_WORDS_SQL.format("text"), 13)}) USING (doc_id) GROUP BY doc_id"""

_SHINGLE_EDGES_SQL = """
SELECT one.doc_id AS a, other.doc_id AS b FROM shingles one JOIN shingles other USING (shingle)
GROUP BY a, b, one.size, other.size HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))"""

DOCUMENT_DUPLICATES = f"""
WITH sets AS MATERIALIZED (
    SELECT doc_id, list_distinct([array_to_string(words[i + 1:i + 4], ' ')
                                  FOR i IN range(greatest(len(words) - 3, least(len(words), 1)))]) AS members
    FROM (SELECT doc_id, {_WORDS_SQL.format(_LOWERCASE_TEXT_SQL)} AS words FROM documents)),
shingles AS (SELECT doc_id, len(members) AS size, unnest(members) AS shingle FROM sets)
SELECT doc_id, len(members) AS n_shingles, coalesce(root, doc_id) AS component_id, doc_id = component_id AS kept
FROM sets LEFT JOIN ({_connected_components_sql(_SHINGLE_EDGES_SQL)}) ON node = doc_id"""

EMBEDDING_DUPLICATES = f"""
WITH usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
      AND list_bool_or([x <> 0 FOR x IN embedding])),
near AS MATERIALIZED (
    SELECT one.vec_id AS a, other.vec_id AS b FROM usable one JOIN usable other USING (label)
    WHERE a <> b AND list_cosine_similarity(one.vector, other.vector) >= 0.93)
SELECT vec_id, (SELECT count(*) FROM near WHERE a = vec_id) AS n_links,
       coalesce(root, vec_id) AS component_id, vec_id = component_id AS kept
FROM embeddings LEFT JOIN ({_connected_components_sql("FROM near")}) ON node = vec_id"""

_ALPHANUMERIC_WORDS_SQL = rf"regexp_extract_all(coalesce({_LOWERCASE_TEXT_SQL}, ''), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

CONTAMINATION = f"""
WITH RECURSIVE texts AS MATERIALIZED (SELECT doc_id, {_ALPHANUMERIC_WORDS_SQL} AS words FROM documents),
words AS MATERIALIZED (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS MATERIALIZED (
    SELECT item_id,
           unnest([words[i + 1:i + 10] FOR i IN range(greatest(len(words) - 9, least(len(words), 1)))]) AS phrase
    FROM (SELECT item_id, {_ALPHANUMERIC_WORDS_SQL} AS words FROM benchmark)),
phrases AS MATERIALIZED (SELECT phrase, row_number() OVER () AS number FROM windows GROUP BY phrase),
wanted AS MATERIALIZED (SELECT number, unnest(phrase) AS word, generate_subscripts(phrase, 1) AS step FROM phrases),
possible AS (
    SELECT doc_id, number
    FROM (SELECT DISTINCT doc_id, word FROM words) JOIN wanted USING (word) JOIN phrases USING (number)
    GROUP BY ALL HAVING count(*) = max(len(phrase))),
walks(doc_id, number, start, place, step) AS (
    SELECT doc_id, number, place, place, step FROM possible JOIN wanted USING (number) JOIN words USING (doc_id, word)
    WHERE step = 1
    UNION
    SELECT doc_id, number, start, words.place, wanted.step
    FROM walks JOIN wanted USING (number) JOIN words USING (doc_id, word)
    WHERE wanted.step = walks.step + 1 AND words.place BETWEEN walks.place + 1 AND start + walks.step + 2),
covered AS (
    SELECT doc_id, phrase, min(place) - start + 1 = len(phrase) AS exact, unnest(range(start, min(place) + 1)) AS place
    FROM walks JOIN phrases USING (number) WHERE step = len(phrase) GROUP BY doc_id, phrase, start),
hits AS (
    SELECT doc_id, count(DISTINCT place) FILTER (exact) AS hit, count(DISTINCT place) AS near,
           list_sort(list_distinct(list(item_id::VARCHAR) FILTER (exact))) AS items
    FROM covered JOIN windows USING (phrase) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit > 0 AS contaminated,
       coalesce(near, 0) AS n_near
FROM texts LEFT JOIN hits USING (doc_id)"""

SOURCE_DIVERGENCE = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS document, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents),
uses AS MATERIALIZED (SELECT document, lang, source, unnest(terms) AS term FROM texts),
kept AS (SELECT lang, term, count(*) AS n FROM uses GROUP BY ALL HAVING count(DISTINCT document) >= 3),
overall AS (SELECT lang, term, 1 + 1000000000::HUGEINT * (n + 1) // sum(n + 1) OVER (PARTITION BY lang) AS q FROM kept),
counts AS (
    SELECT lang, source, term, count(document) AS n
    FROM (SELECT DISTINCT lang, source FROM texts) JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term)
    GROUP BY ALL),
shares AS MATERIALIZED (
    SELECT *, 1 + 1000000000::HUGEINT * (n + 1) // sum(n + 1) OVER (PARTITION BY lang, source) AS p FROM counts),
sums AS (
    SELECT lang, source, item, sum((p - q) * (p - q) // q) AS total
    FROM shares JOIN (SELECT lang, source AS item, term, p AS q FROM shares) USING (lang, term) GROUP BY ALL),
valued AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(total, 0)::BIGINT AS value
    FROM (SELECT DISTINCT lang, source FROM texts) JOIN (SELECT DISTINCT lang, source AS item FROM texts) USING (lang)
    LEFT JOIN sums USING (lang, source, item) WHERE item <> source
    UNION ALL
    SELECT lang, source, 'term', term, ((p - q) * (p - q) // q)::BIGINT
    FROM shares JOIN overall USING (lang, term) WHERE n > 0 AND p > q)
SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM valued QUALIFY part = 'pair' OR rank <= 200"""

FILTER_INTERACTIONS = f"""
WITH RECURSIVE orders(filter_order) AS (
    SELECT '' UNION ALL
    SELECT filter_order || letter FROM orders JOIN unnest(['A', 'B', 'C', 'D', 'E']) letters(letter)
    ON NOT contains(filter_order, letter)),
texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body, {_WORDS_SQL.format("text")} AS words
    FROM documents),
judged AS (
    SELECT part, doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic,
           concat(if(len(words) < 200, 'A', ''), if(100 * list_unique(words) < 50 * len(words), 'B', ''),
                  if(100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body), 'C', ''),
                  if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
                  if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed
    FROM texts),
fates AS (
    SELECT *, contains(failed, filter_order[step]) AS fails,
           translate(failed, left(filter_order, step - 1), '') <> failed AS gone
    FROM judged, orders, range(1, 6) steps(step) WHERE length(filter_order) = 5)
SELECT part, filter_order, step::INT AS step, count(*) FILTER (NOT fails AND NOT gone) AS kept,
       count(*) FILTER (fails AND NOT gone) AS removed, count(*) FILTER (fails AND gone) AS redundant,
       count(*) FILTER (fails AND length(failed) = 1) AS unique_fails,
       count(*) FILTER (fails AND NOT gone AND good) AS good_lost,
       count(*) FILTER (fails AND NOT gone AND toxic) AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley
FROM fates GROUP BY part, filter_order, fates.step"""
