"""Tokenise texts into dictionary-encoded lowercase terms, for operators that ignore punctuation."""

from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    translate,
)

from filingwake.llm import arrays


class Terms(NamedTuple):
    """Dictionary-encoded terms. Text `t` has `spellings[codes[offsets[t]:offsets[t + 1]]]`; `spellings` is unique."""

    spellings: pa.StringArray
    codes: np.ndarray
    offsets: np.ndarray


class Alphabet(NamedTuple):
    """Defines a term as a maximal run of these ASCII `characters` and any non-ASCII ones, after lowercasing A-Z."""

    characters: str

    def split(self, text: Column) -> Column:
        """Split a text column into an array of terms."""
        lowercased = translate(to_valid_text(text), ascii_uppercase, ascii_lowercase)
        return regexp_extract_all(
            lowercased, lit(rf"[{self.characters}\P{{ASCII}}]++"), 0
        )

    def locate(self, data: np.ndarray, offsets: np.ndarray) -> arrays.Words:
        """Find the terms in flattened texts, preserving their byte positions."""
        allowed_bytes = self.characters.encode()
        translation_table = bytes(
            byte if byte in allowed_bytes or byte > 0x7F else ord(" ")
            for byte in bytes(range(256)).lower()
        )
        return arrays.split_words(
            np.frombuffer(data.tobytes().translate(translation_table), np.uint8),
            offsets,
        )

    def read(self, texts: pa.Array) -> Terms:
        """Tokenise a non-empty array of `to_valid_text` values, in batches that fit the CPU cache."""
        term_arrays, lengths = [], []
        for batch in arrays.rebatch_by_size([pa.record_batch({"text": texts})], "text"):
            words = self.locate(*arrays.flatten(batch["text"]))
            term_arrays.append(words.strings())
            lengths.append(np.diff(words.offsets))
        encoded = pa.concat_arrays(term_arrays).dictionary_encode()
        offsets = arrays.lengths_to_offsets(np.concatenate(lengths))
        return Terms(
            encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy(), offsets
        )


LETTERS = Alphabet(ascii_lowercase)
LETTERS_AND_DIGITS = Alphabet(ascii_lowercase + digits)


def to_valid_text(value: Column) -> Column:
    """Cast a value to string, replacing null with the empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(value.cast("string")), lit(""))
