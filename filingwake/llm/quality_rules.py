"""Quality filters: boilerplate detection by per-host line frequency, and per-document thresholds.

Lines are normalized before comparison: A-Z is lowercased, digits become 0 and whitespace is collapsed.
Identical texts on the same host count once, so a text is not rejected just because it is duplicated.

A null text has no words and is rejected, like an empty one. Rows with a null host are grouped as one host.
The verdict depends only on host and text, so rows with a null or duplicate ID are evaluated like any other.
Texts are never truncated, and empty input produces empty output.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from filingwake.llm import arrays
from filingwake.llm.spans import SPAN_LIST_TYPE, rewrite_texts, without_bytes
from filingwake.llm.staging import Workspace, stage, workspace
from filingwake.operators.skew import salted_join
from filingwake.session import apply_defaults

SYMBOLS = b"#*$%&|<>"
SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_LINES_TYPE = "array<struct<line long, start long, end long, line_words long>>"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for `judge_documents`.

    A line is boilerplate on a host if it appears in more than `max_line_documents` of the host's documents,
    or in at least `min_line_documents` that make up more than `max_line_percent` of them. A document that has
    lines removed is rejected if fewer than `min_words_left` words or under `min_percent_left` of its words remain.
    """

    max_line_documents: int = 20
    max_line_percent: int = 30
    min_line_documents: int = 5
    min_words_left: int = 10
    min_percent_left: int = 25
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30


DEFAULT_RULES = QualityRules()


def judge_documents(
    docs: DataFrame, host: str = "source", rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return quality signals and a verdict for each row of `docs`, without shuffling any text.

    - `n_words`, `word_chars` (code points in words) and `n_symbols`;
    - `n_dup_lines`: lines with at least one word that duplicate an earlier line of the text;
    - `n_repeat_words`: words covered by a window that occurs more than once in the text;
    - `base_failed`: the text is too short or too repetitive;
    - `boilerplate`, `n_words_left`: the byte spans of the lines to remove, and the word count outside them;
    - `kept`: the text passes the base checks and retains enough words after boilerplate removal.
    """
    return _compute_verdicts(docs, host, rules).drop("row_key")


def filter_documents(
    docs: DataFrame, host: str = "source", rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return the rows of `docs` that pass `rules`, with all columns and with boilerplate lines removed from `text`."""
    accepted = (
        _compute_verdicts(docs, host, rules)
        .where("kept")
        .select("row_key", col("boilerplate").alias("spans"))
    )
    keyed_docs = docs.select(_verdict_join_key(host), struct("*").alias("document"))
    return rewrite_texts(
        keyed_docs.join(accepted.dropDuplicates(["row_key"]).hint("merge"), "row_key"),
        without_bytes,
    )


def _verdict_join_key(host: str) -> Column:
    """Build a join key whose rows share a verdict. It includes the ID so heavily duplicated texts don't cause skew."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(0))
    return struct(
        doc_id.alias("id"), xxhash64(_host_key(host), "text").alias("content")
    ).alias("row_key")


def _host_key(host: str) -> Column:
    return xxhash64(host, isnull(host))


def _compute_verdicts(docs: DataFrame, host: str, rules: QualityRules) -> DataFrame:
    apply_defaults(docs.sparkSession)
    texts = docs.select(
        col("doc_id").cast("long"),
        _verdict_join_key(host),
        _host_key(host).alias("host"),
        col("text").cast("binary"),
    )
    signal_fields = ", ".join(f"{name} long" for name in SIGNALS)
    schema = f"doc_id long, row_key struct<id long, content long>, host long, {signal_fields}, lines {_LINES_TYPE}"
    with workspace(docs.sparkSession) as work:
        profiles = work.stage(
            texts.mapInArrow(
                partial(_profile_documents, window=rules.repeat_window), schema
            )
        )
        lines = profiles.select("row_key", "host", inline("lines"))
        hits = salted_join(
            lines,
            _find_boilerplate_lines(profiles, rules, work),
            ["host", "line"],
            "row_key",
        )
        hits_by_doc = hits.groupBy("row_key").agg(
            sort_array(collect_set(struct("start", "end", "line_words"))).alias("hits")
        )

        n_words = col("n_words")
        n_removed = aggregate(
            "hits", lit(0).cast("long"), lambda acc, hit: acc + hit.line_words
        )
        n_left = n_words - coalesce(n_removed, lit(0))
        spans = transform("hits", lambda hit: hit.dropFields("line_words"))
        base_failed = (n_words < rules.min_words) | (
            100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
        )
        too_few_left = (n_left < n_words) & (
            (n_left < rules.min_words_left)
            | (100 * n_left < rules.min_percent_left * n_words)
        )
        return stage(
            profiles.join(hits_by_doc, "row_key", "left").select(
                "row_key",
                "doc_id",
                *SIGNALS,
                base_failed.alias("base_failed"),
                (~base_failed & ~too_few_left).alias("kept"),
                n_left.alias("n_words_left"),
                coalesce(spans, array().cast(SPAN_LIST_TYPE)).alias("boilerplate"),
            )
        )


def _find_boilerplate_lines(
    profiles: DataFrame, rules: QualityRules, work: Workspace
) -> DataFrame:
    lines = profiles.select(
        "host", "row_key.content", explode(array_distinct("lines.line")).alias("line")
    )
    line_counts = lines.groupBy("host", "line").agg(
        count_distinct("content").alias("n")
    )
    candidates = work.stage(
        line_counts.where(
            col("n") >= min(rules.min_line_documents, rules.max_line_documents + 1)
        )
    )
    host_counts = profiles.groupBy("host").agg(
        count_distinct("row_key.content").alias("host_documents")
    )
    exceeds_count = col("n") > rules.max_line_documents
    exceeds_percent = 100 * col("n") > rules.max_line_percent * col("host_documents")
    return (
        salted_join(candidates, host_counts, ["host"], "line")
        .where(exceeds_count | exceeds_percent)
        .select("host", "line")
    )


def _profile_documents(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Replace each text with its quality signals and the hash, byte span and word count of each non-blank line."""
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    for batch in arrays.rebatch_by_size(batches, "text"):
        data, offsets = arrays.flatten(batch["text"])
        words = arrays.split_words(data, offsets)
        n_continuation_bytes = np.diff(
            np.searchsorted(np.flatnonzero(~arrays.utf8_start_mask(data)), offsets)
        )

        bounds = np.sort(
            np.concatenate([offsets, np.flatnonzero(data == ord("\n")) + 1])
        )
        line_words = np.diff(np.searchsorted(words.starts, bounds))
        starts, ends, line_words = (
            values[line_words > 0] for values in (bounds[:-1], bounds[1:], line_words)
        )
        line_offsets = np.searchsorted(starts, offsets)
        row = arrays.offsets_to_row_indices(line_offsets)
        codes = (
            arrays.slices(data, starts, ends - (data[ends - 1] == ord("\n")))
            .dictionary_encode()
            .indices
        )
        is_duplicate = pd.Index(row << 32 | codes.to_numpy()).duplicated()

        normalized = arrays.lower_ascii(data)
        normalized[data - np.uint8(ord("0")) < 10] = ord("0")
        hashes = arrays.sequence_hashes(
            words._replace(data=normalized).hashes(),
            arrays.lengths_to_offsets(line_words),
        )
        lines = pa.StructArray.from_arrays(
            [
                hashes.view(np.int64),
                starts - offsets[row],
                ends - offsets[row],
                line_words,
            ],
            ["line", "start", "end", "line_words"],
        )
        yield pa.record_batch(
            {
                **{name: batch[name] for name in ("doc_id", "row_key", "host")},
                "n_words": np.diff(words.offsets),
                "word_chars": arrays.row_sums(words.ends - words.starts, words.offsets)
                - n_continuation_bytes,
                "n_symbols": np.diff(
                    np.searchsorted(np.flatnonzero(is_symbol[data]), offsets)
                ),
                "n_dup_lines": arrays.row_sums(is_duplicate, line_offsets),
                "n_repeat_words": _count_repeated_words(words, window),
                "lines": arrays.list_array(lines, line_offsets),
            }
        )


def _count_repeated_words(words: arrays.Words, window: int) -> np.ndarray:
    starts, _ = arrays.window_starts(words.offsets, window)
    first_starts = starts[
        arrays.find_first_equal_windows(
            arrays.offsets_to_row_indices(words.offsets) << 32 | words.codes(),
            starts,
            window,
        )
    ]
    is_repeat = first_starts != starts
    starts = np.concatenate([first_starts[is_repeat], starts[is_repeat]])
    return arrays.row_sums(
        arrays.coverage_mask(len(words.starts), starts, starts + window), words.offsets
    )
