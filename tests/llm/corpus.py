"""Small synthetic corpora with edge cases, and pure Python reference implementations for the operators."""

import random
import re

import pyarrow as pa
from pyspark.sql.functions import lit

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "spans",
    "document",
    "start",
    "row_key",
    "salt",
    "fan",
    "rank",
    "slot",
    "group",
    "root",
    "kept",
    "count",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "\x00 a\xa0b \u2028 \x85c",
    "ÀÉ \U0001f600 漢字",
]
EDGE_CASE_TEXTS += ["a" * 3000, "ab " * 900]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def random_text(rng, n_words):
    """Generate a text of random words, some containing multi-byte characters."""
    syllables = [
        "ta",
        "ro",
        "Mi",
        "ke",
        "su",
        "né",
        "ß",
        "漢",
        "\U0001d400",
        "on",
        "il",
        "a",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(rng, text, n_edits):
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = random_text(rng, 1) + "x"
    return " ".join(words)


def corpus_with_duplicates(seed=0):
    """Return (id, text) rows in random id order with exact and near duplicates, shared passages, a long text and edge cases."""
    rng = random.Random(seed)
    originals = [random_text(rng, rng.randint(5, 200)) for _ in range(40)]
    passage = random_text(rng, 60)
    phrase = random_text(rng, 5)
    long_text = random_text(rng, 40_000)
    texts = [
        *originals,
        *rng.choices(originals, k=10),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[9000:30_000],
    ]
    texts += [
        apply_random_edits(rng, text, rng.randint(1, 6))
        for text in rng.choices(originals[:6], k=40)
    ]
    texts += [
        f"{random_text(rng, 9)}\n{passage[rng.randrange(99) :]}\t{random_text(rng, 4)}"
        for _ in range(40)
    ]
    texts += [
        f"{random_text(rng, 15)} {phrase} {random_text(rng, 15)}" for _ in range(40)
    ]
    texts += [f"{text} {text}" for text in (random_text(rng, 30), originals[7])] + [
        originals[8].replace(" ", "\n ")
    ]
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-500, 500), len(texts) - 2)]
    return list(zip(ids, texts, strict=True))


def documents(spark, rows, num_partitions=3):
    """Create a DataFrame from (doc_id, text) or (doc_id, text, source) rows."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=False)) for row in rows], schema
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def with_colliding_columns(df):
    return df.withColumns({name: lit(name) for name in COLLIDING_COLUMNS})


def assert_colliding_columns_preserved(result_df, input_df):
    assert result_df.dtypes == input_df.dtypes
    assert set(result_df.select(*COLLIDING_COLUMNS).distinct().collect()) == {
        COLLIDING_COLUMNS
    }


def duplicate_positions(sequences, width):
    """Map each id to the positions covered by windows that also occur in a sequence with a smaller id."""
    seen, positions_by_id = set(), {}
    for doc_id, sequence in sorted(sequences.items()):
        windows = [
            sequence[start : start + width]
            for start in range(len(sequence) - width + 1)
        ]
        starts = [start for start, window in enumerate(windows) if window in seen]
        positions_by_id[doc_id] = {
            pos for start in starts for pos in range(start, start + width)
        }
        seen.update(windows)
    return positions_by_id


def positions_to_spans(positions):
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(
            starts,
            sorted(pos + 1 for pos in positions if pos + 1 not in positions),
            strict=True,
        )
    )


def smallest_connected(nodes, edges):
    roots = {node: node for node in nodes}
    while pending_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in pending_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots
