"""Test that text segments reach their target partition intact, regardless of the number of shuffle hops."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from filingwake.llm import arrays, parcels
from filingwake.llm.parcels import (
    N_LANES,
    ParcelCodec,
    RoutedSegments,
    shuffle_parcels,
    plan_shuffle_hops,
)
from filingwake.llm.staging import select_text_bytes
from tests.llm.corpus import documents, random_text
from tests.support import assert_rows_equal


@given(st.integers(1, 10**8), st.integers(2, 2**14))
def test_hops_respect_max_fan_out(n_partitions, max_fan_out):
    widths = plan_shuffle_hops(n_partitions, max_fan_out)
    assert widths[-1] == 1 and (len(widths) == 1) == (n_partitions <= max_fan_out)
    assert all(
        before <= max_fan_out * after
        for before, after in zip([n_partitions, *widths], widths, strict=False)
    )


@pytest.mark.parametrize(
    "fan_out", [100, 10, 5], ids=["direct", "one relay", "two relays"]
)
def test_segments_reach_target_partition_exactly_once(spark, monkeypatch, fan_out):
    monkeypatch.setattr(parcels, "MAX_FAN_OUT", fan_out)
    rng, n_partitions = random.Random(3), 83
    rows = [(key, random_text(rng, 12)) for key in range(-200, 200)]
    texts = select_text_bytes(documents(spark, rows))
    codec = ParcelCodec(texts)

    def route_segments(batches):
        for batch in batches:
            (data, offsets), keys = (
                arrays.flatten(batch["text"]),
                batch["doc_id"].to_numpy(),
            )
            yield RoutedSegments(
                data,
                keys % n_partitions,
                keys % N_LANES,
                keys,
                2 * keys,
                offsets[:-1],
                np.diff(offsets),
            )

    def decode_segments(batches):
        for segments in map(codec.open, batches):
            text = arrays.slices(
                segments.data,
                segments.first_byte,
                segments.first_byte + segments.n_bytes,
            ).cast(pa.string())
            yield pa.record_batch(
                [segments.doc_id, segments.start, segments.lane, text, segments.part],
                list("abcde"),
            )

    result = shuffle_parcels(texts, route_segments, n_partitions, codec).mapInArrow(
        decode_segments, "a long, b long, c long, d string, e long"
    )
    expected = [
        (key, 2 * key, key % N_LANES, text, key % n_partitions, key % n_partitions)
        for key, text in rows
    ]
    assert_rows_equal(result.withColumn("task", spark_partition_id()), expected)


@pytest.mark.parametrize(
    "learned",
    [[], [None, ""], ["x"] * 3000, ["a" * 5000] * 9],
    ids=["no rows", "no text", "tiny texts", "one letter"],
)
def test_small_parcels_compress_best_with_dictionary_trained_on_similar_text(
    spark, learned
):
    rng = random.Random(4)
    data, offsets = arrays.flatten(pa.array([random_text(rng, 15) for _ in range(50)]))
    indices = np.arange(50)
    segments = RoutedSegments(
        data, indices, indices, indices, indices, offsets[:-1], np.diff(offsets)
    )
    compressed_sizes = []
    for training_texts in ([random_text(rng, 200) for _ in range(200)], learned):
        codec = ParcelCodec(
            select_text_bytes(documents(spark, list(enumerate(training_texts))))
        )
        packed = codec.pack(segments)
        assert codec.open(packed).data.tobytes() == data.tobytes()
        compressed_sizes.append(packed["body"].nbytes)
    assert compressed_sizes[0] < 0.9 * compressed_sizes[1]
