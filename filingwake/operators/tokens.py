"""Dictionary-encoded tokens for one Arrow batch of documents.

Encoding a batch once means that stop words and lemmas are looked up per distinct word rather than per
occurrence, and that n-grams are counted as integers before being decoded to strings.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_WORD_BYTES = b"abcdefghijklmnopqrstuvwxyz0123456789-"
_PROSE_WORD = re.compile(r"\w\w+")
_SPACE = ord(" ")
_NORMALIZE_BYTE_TABLE = bytes(
    byte if byte in _WORD_BYTES else _SPACE for byte in bytes(range(256)).lower()
)

# The dotted capital I and the Kelvin sign are the only non-ASCII letters whose lowercase contains an ASCII letter.
_CHARS_WITH_ASCII_LOWERCASE = "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}\N{KELVIN SIGN}"


class Tokens(NamedTuple):
    """A batch of tokenized documents, encoded against the dictionary of unique `words`.

    The tokens of document `d` are `words[codes[offsets[d]:offsets[d + 1]]]`.
    """

    words: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_texts(cls, texts: pa.Array) -> "Tokens":
        """Lowercase each text and tokenize it into runs of a-z, 0-9 and hyphens. Null text yields no tokens."""
        data, text_offsets = _concat_texts(texts)
        for letter in _CHARS_WITH_ASCII_LOWERCASE:
            # Check for a single byte first, which is several times faster than searching for the full sequence.
            if letter.encode()[-1] in data and letter.encode() in data:
                texts = pc.replace_substring(texts, letter, letter.lower())
                data, text_offsets = _concat_texts(texts)
        data = data.translate(_NORMALIZE_BYTE_TABLE)
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(data, np.uint8) != _SPACE, prepend=False)
        )
        # The boundaries split the buffer into alternating tokens and separators. Marking every second
        # segment as null lets Arrow dictionary-encode the tokens without copying them.
        validity_bitmap = pa.py_buffer(b"\x55" * (len(boundaries) // 8 + 1))
        offsets_buffer = pa.py_buffer(np.append(boundaries, len(data)))
        segments = pa.Array.from_buffers(
            pa.large_string(),
            len(boundaries),
            [validity_bitmap, offsets_buffer, pa.py_buffer(data)],
        )
        encoded = segments.dictionary_encode()
        codes = np.frombuffer(encoded.indices.buffers()[1], np.int32, len(boundaries))[
            ::2
        ]
        return cls(
            encoded.dictionary.cast(pa.string()),
            codes,
            np.searchsorted(boundaries, text_offsets) // 2,
        )

    @classmethod
    def from_lists(cls, token_lists: pa.Array) -> "Tokens":
        """Encode pre-tokenized documents. A null list yields no tokens."""
        encoded = token_lists.flatten().fill_null("").dictionary_encode()
        offsets = _offsets([pc.list_value_length(token_lists).fill_null(0).to_numpy()])
        return cls(
            encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy(), offsets
        )

    @classmethod
    def from_prose(cls, texts: pa.Array) -> "Tokens":
        """Lowercase each text and tokenize it into runs of two or more Unicode letters, numbers or underscores."""
        token_lists = [
            _PROSE_WORD.findall((text.as_py() or "").lower()) for text in texts
        ]
        return cls.from_lists(pa.array(token_lists, pa.list_(pa.string())))

    @classmethod
    def concat(cls, batches: Sequence["Tokens"]) -> "Tokens":
        """Concatenate batches and unify their dictionaries."""
        encoded = pa.chunked_array(
            [
                pa.DictionaryArray.from_arrays(batch.codes, batch.words)
                for batch in batches
            ]
        )
        encoded = encoded.unify_dictionaries().combine_chunks()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            _offsets([np.diff(batch.offsets) for batch in batches]),
        )

    def between(self, start: int, end: int) -> "Tokens":
        """Return the documents from `start` (inclusive) to `end` (exclusive), sharing the same dictionary."""
        offsets = self.offsets[start : end + 1]
        return Tokens(
            self.words, self.codes[offsets[0] : offsets[-1]], offsets - offsets[0]
        )

    def replace(self, replacements: pa.Table) -> "Tokens":
        """Replace each `word` listed in `replacements` with its `token`, or drop it if `token` is null."""
        match_indices = pc.index_in(self.words, replacements["word"])
        tokens = (
            replacements["token"].combine_chunks().cast(pa.string()).take(match_indices)
        )
        encoded = pc.if_else(
            match_indices.is_valid(), tokens, self.words
        ).dictionary_encode()
        codes = encoded.indices.fill_null(-1).to_numpy().take(self.codes)
        valid_indices = np.flatnonzero(codes >= 0)
        return Tokens(
            encoded.dictionary,
            codes.take(valid_indices),
            np.searchsorted(valid_indices, self.offsets),
        )

    def lengths(self) -> pa.Array:
        """Return the token count of each document."""
        return pa.array(np.diff(self.offsets), pa.int32())

    def lists(self) -> pa.Array:
        """Decode each document into a list of tokens."""
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), self.words.take(self.codes)
        )

    def texts(self) -> pa.Array:
        """Return a struct of the space-joined tokens and the token count for each document."""
        return pa.StructArray.from_arrays(
            [pc.binary_join(self.lists(), " "), self.lengths()], ["text", "length"]
        )

    def ngrams(self, size: int) -> "Tokens":
        """Return each document's n-grams of length `size` as space-joined tokens."""
        words, codes = self.words, self.codes
        for shift in range(1, size):
            encoded = pa.array(
                codes[:-1].astype(np.int64) * len(self.words) + self.codes[shift:]
            ).dictionary_encode()
            prefix_codes, suffix_codes = np.divmod(
                encoded.dictionary.to_numpy(), len(self.words)
            )
            words = pc.binary_join_element_wise(
                words.take(prefix_codes), self.words.take(suffix_codes), " "
            )
            codes = encoded.indices.to_numpy()
        cross_doc_indices = (self.offsets[:, None] - np.arange(1, size)).ravel()
        codes = np.delete(
            codes,
            cross_doc_indices[
                (cross_doc_indices >= 0) & (cross_doc_indices < len(codes))
            ],
        )
        return Tokens(
            words, codes, _offsets([np.maximum(np.diff(self.offsets) - size + 1, 0)])
        )

    def tally(
        self, group_ids: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count word occurrences per group, returning arrays of (group ID, word code, count).

        `group_ids` assigns each document to a group. By default, each document is its own group.
        """
        group_ids = np.arange(len(self.offsets) - 1) if group_ids is None else group_ids
        flat_indices = (
            np.repeat(group_ids * len(self.words), np.diff(self.offsets)) + self.codes
        )
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        return *np.divmod(flat_indices, len(self.words)), counts

    def distinct(self) -> "Tokens":
        """Deduplicate the tokens within each document."""
        doc_indices, codes, _ = self.tally()
        return Tokens(
            self.words,
            codes,
            np.searchsorted(doc_indices, np.arange(len(self.offsets))),
        )


def _offsets(lengths: Sequence[np.ndarray]) -> np.ndarray:
    return np.cumsum(np.concatenate([[0], *lengths]))


def _concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate the texts with a space after each, returning the UTF-8 bytes and the texts' byte offsets."""
    padded_texts = pc.binary_join_element_wise(
        texts.cast(pa.string()), "", " ", null_handling="replace"
    )
    _, offsets_buffer, data = padded_texts.buffers()
    text_offsets = np.frombuffer(offsets_buffer, np.int32, len(padded_texts) + 1)
    return data[: text_offsets[-1]].to_pybytes(), text_offsets
