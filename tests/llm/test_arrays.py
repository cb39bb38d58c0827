import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from filingwake.llm import arrays
from tests.llm.corpus import lower_ascii, split_words

TEXTS = st.lists(
    st.none() | st.text(" \t\n\x0b\x0c\r\x00\x08\x0e\x1f@AZ[az\xa0é漢", max_size=30),
    max_size=6,
)


@given(TEXTS)
def test_split_words_matches_regex_reference(texts):
    data, offsets = arrays.flatten(pa.array(["skipped", *texts], pa.string())[1:])
    words = arrays.split_words(arrays.lower_ascii(data), offsets)
    actual = arrays.list_array(
        words.strings().cast(pa.string()), words.offsets
    ).to_pylist()
    assert actual == [split_words(lower_ascii(text)) for text in texts]
    strings = words.strings().to_pylist()
    assert (
        len(set(strings))
        == len(set(words.hashes()))
        == len(set(zip(strings, words.hashes(), strict=True)))
    )


@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 13))
def test_window_hashes_match_iff_windows_are_equal(codes, width):
    hashes = arrays.window_hashes(arrays.mix_bits(np.array(codes, np.uint64)), width)
    windows = [
        tuple(codes[start : start + width]) for start in range(len(codes) - width + 1)
    ]
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )


def test_hash_collisions_do_not_cause_false_window_matches(monkeypatch):
    monkeypatch.setattr(
        arrays, "window_hashes", lambda values, width: np.zeros(len(values), np.uint64)
    )
    first_occurrences = arrays.find_first_equal_windows(
        np.array([1, 2, 3, 1, 2, 3, 1, 1]), np.arange(7), 2
    )
    assert first_occurrences.tolist() == [0, 1, 2, 0, 1, 2, 6]


def test_rebatching_preserves_rows_and_limits_batch_size():
    texts = [None, "", "x" * 5000, *["y" * 100] * 50]
    batches = list(
        arrays.rebatch_by_size(pa.table({"text": texts}).to_batches(20), "text", 1000)
    )
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
    assert max(map(len, batches)) == 3
