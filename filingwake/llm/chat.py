"""Format conversations as training text with a loss mask, using vectorized byte operations.

Turns are ordered by `turn`, nulls last, then by role and text; duplicate rows are kept. A null role or text is treated
as empty, and rows with a null `conv_id` form one conversation. Text is never truncated, and empty input produces empty output.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)

from filingwake.llm import arrays
from filingwake.llm.staging import stage
from filingwake.llm.terms import to_valid_text
from filingwake.operators.joins import attach, estimate_size_bytes
from filingwake.operators.ranking import rank_in_groups
from filingwake.scratch import checkpoint
from filingwake.session import apply_defaults

TURNS_PER_PART = 1024
PIECE_BYTES = 4 * 2**20

# A part is skewed if its row count exceeds this multiple of `turns_per_part`.
_MAX_OVERFILL_FACTOR = 2

_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_PIECE_KEY = ("conv_id", "part", "piece")
_FORMATTED_SCHEMA = "conv_id long, part long, piece long, n_turns long, text string, loss array<struct<start long, end long>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `turn_open`, role, `text_open`, text, `turn_close`.

    Roles and texts are escaped by doubling every backslash and inserting one after the first character
    of each marker. Content therefore cannot be mistaken for a marker, and the escaping is reversible.
    """

    turn_open: str = "<turn>"
    text_open: str = "<text>"
    turn_close: str = "</turn>"

    def __post_init__(self):
        first_chars = {marker[:1] for marker in self.markers}
        if any(
            len(marker) < 2 or "\\" in marker or first_chars & set(marker[1:])
            for marker in self.markers
        ) or any(
            marker.startswith(other) for marker, other in permutations(self.markers, 2)
        ):
            raise ValueError(
                "Markers need two characters or more, no backslash, and must not be able to overlap."
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        """The markers, in the order they appear in a turn."""
        return self.turn_open, self.text_open, self.turn_close

    def escape(self, contents: pa.Array) -> pa.Array:
        """Escape backslashes and markers in a column of roles or texts."""
        contents = pc.replace_substring(contents, "\\", "\\\\")
        for marker in self.markers:
            contents = pc.replace_substring(
                contents, marker, f"{marker[0]}\\{marker[1:]}"
            )
        return contents

    @staticmethod
    def unescape(content: str) -> str:
        """Reverse `escape` for a single value."""
        return _ESCAPE_PATTERN.sub(r"\1", content)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation into one (role, text) pair per turn."""
        turns = (
            turn.removeprefix(self.turn_open)
            for turn in formatted.split(self.turn_close)[:-1]
        )
        return [tuple(map(self.unescape, turn.split(self.text_open))) for turn in turns]


DEFAULT_TEMPLATE = ChatTemplate()


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
    piece_bytes: int = PIECE_BYTES,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` as training text.

    Returns `conv_id`, `part`, `piece`, `n_turns`, the formatted `text`, and `loss`: the code point spans
    of the texts of `loss_roles`. A typical conversation produces one row. A very long one is distributed
    across tasks in parts of `turns_per_part` turn numbers, and each part is split at turn boundaries into
    pieces of about `piece_bytes`. Concatenating `text` by `part` and `piece` gives the full conversation.
    """
    return format_renumbered_turns(
        renumber_skewed_turns(turns, turns_per_part),
        template,
        loss_roles,
        turns_per_part,
        piece_bytes,
    )


def renumber_skewed_turns(
    turns: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Renumber conversations whose null or duplicate turn numbers would skew a part, preserving turn order."""
    apply_defaults(turns.sparkSession)
    content_cols = [to_valid_text(col(name)).alias(name) for name in ("role", "text")]
    normalized_df = turns.select(
        *(col(name).cast("long") for name in ("conv_id", "turn")), *content_cols
    )
    keyed_df = normalized_df.withColumn("key", zeroifnull("conv_id"))
    part_counts = keyed_df.groupBy("key", _part_index(turns_per_part)).count()
    skewed_keys = checkpoint(
        part_counts.where(col("count") > _MAX_OVERFILL_FACTOR * turns_per_part)
        .select("key")
        .distinct()
    )
    if not (size_bytes := estimate_size_bytes(skewed_keys)):
        return normalized_df
    unskewed_df, skewed_df = (
        attach(keyed_df, skewed_keys, ["key"], how, size_bytes, ["turn", "text"])
        for how in ("left_anti", "left_semi")
    )
    # Add a unique tiebreaker so that the ranking can split even exact duplicate rows.
    skewed_df = stage(skewed_df.withColumn("copy", monotonically_increasing_id()))
    ranked_df = rank_in_groups(
        skewed_df, ["key"], [asc_nulls_last("turn"), "role", "text", "copy"], "place"
    )
    return unskewed_df.drop("key").union(
        ranked_df.select("conv_id", "place", "role", "text")
    )


def format_renumbered_turns(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
    piece_bytes: int = PIECE_BYTES,
) -> DataFrame:
    """Format the output of `renumber_skewed_turns`. See `format_conversations` for the output columns."""
    parts_df = turns.select(
        "conv_id", _part_index(turns_per_part).alias("part"), "turn", "role", "text"
    )
    sort_cols = [asc_nulls_last("turn"), "role", "text"]
    preceding_window = (
        Window.partitionBy("conv_id", "part")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    turn_bytes = (
        octet_length("role") + octet_length("text") + len("".join(template.markers))
    )
    pieces_df = parts_df.withColumn(
        "piece",
        floor(coalesce(F.sum(turn_bytes).over(preceding_window), lit(0)) / piece_bytes),
    )

    def format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in arrays.rebatch_by_size(batches, "text"):
            batch = pa.concat_batches([*pending, batch])
            # Buffer the last piece, since it may continue in the next batch.
            last_piece_start = _piece_offsets(batch)[-2]
            pending = [batch.slice(last_piece_start)]
            if last_piece_start:
                yield assemble_pieces(
                    batch.slice(0, last_piece_start), template, loss_roles
                )
        yield from (assemble_pieces(batch, template, loss_roles) for batch in pending)

    return pieces_df.sortWithinPartitions("conv_id", "part", *sort_cols).mapInArrow(
        format_batches, _FORMATTED_SCHEMA
    )


def split_by_length(
    turns: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> tuple[DataFrame, DataFrame]:
    """Split turns into conversations guaranteed to be formatted by a single task, and all others."""
    # Map a null `conv_id` to 0 to avoid null join keys; it ends up on the same side as conversation 0.
    keyed_df = turns.selectExpr(
        "conv_id", "turn", "role", "text", "nvl(cast(conv_id as long), 0) as key"
    )
    long_conv_keys = (
        keyed_df.where(_part_index(turns_per_part) != 0).select("key").distinct()
    )
    size_bytes = estimate_size_bytes(long_conv_keys)
    return tuple(
        attach(keyed_df, long_conv_keys, ["key"], how, size_bytes, ["turn"]).drop("key")
        for how in ("left_anti", "left_semi")
    )


def assemble_pieces(
    turns: pa.RecordBatch, template: ChatTemplate, loss_roles: Sequence[str]
) -> pa.RecordBatch:
    """Format complete pieces by computing each segment's offset and scattering its bytes into a single buffer."""
    roles, texts = (
        arrays.flatten(template.escape(turns[name])) for name in ("role", "text")
    )
    turn_open, text_open, turn_close = (
        arrays.flatten(pa.repeat(marker, len(turns))) for marker in template.markers
    )
    segments = [turn_open, roles, text_open, texts, turn_close]
    lengths = np.column_stack([np.diff(offsets) for _, offsets in segments])
    byte_offsets = arrays.lengths_to_offsets(lengths.ravel())
    starts = byte_offsets[:-1].reshape(lengths.shape)

    buffer = pa.allocate_buffer(byte_offsets[-1])
    output = np.frombuffer(buffer, np.uint8)
    for index, (data, _) in enumerate(segments):
        output[arrays.concat_ranges(starts[:, index], lengths[:, index])] = data

    piece_offsets = _piece_offsets(turns)
    char_offsets = arrays.lengths_to_offsets(
        arrays.row_sums(arrays.utf8_start_mask(output), byte_offsets)
    )[:-1].reshape(lengths.shape)
    turn_start, _, _, text_start, text_end = char_offsets.T
    piece_start = np.repeat(turn_start[piece_offsets[:-1]], np.diff(piece_offsets))
    has_loss = pc.is_in(turns["role"], pa.array(loss_roles, pa.string())).to_numpy(
        zero_copy_only=False
    )
    loss_spans = pa.StructArray.from_arrays(
        [text_start - piece_start, text_end - piece_start], ["start", "end"]
    ).filter(has_loss)
    return pa.record_batch(
        {
            **{name: turns[name].take(piece_offsets[:-1]) for name in _PIECE_KEY},
            "n_turns": np.diff(piece_offsets),
            "text": arrays.binary_array(
                buffer, byte_offsets[piece_offsets * len(segments)]
            ).cast(pa.string()),
            "loss": arrays.list_array(
                loss_spans, arrays.lengths_to_offsets(has_loss)[piece_offsets]
            ),
        }
    )


def _part_index(turns_per_part: int) -> Column:
    return coalesce(expr(f"cast(turn as long) div {turns_per_part}"), lit(2**63 - 1))


def _piece_offsets(turns: pa.RecordBatch) -> np.ndarray:
    has_id = turns["conv_id"].is_valid().to_numpy(zero_copy_only=False)
    return arrays.run_offsets(
        has_id, *(turns[name].fill_null(0).to_numpy() for name in _PIECE_KEY)
    )
