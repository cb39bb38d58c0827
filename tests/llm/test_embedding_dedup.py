import numpy as np
import pyarrow as pa

from filingwake.llm.embedding_dedup import (
    CellSettings,
    drop_near_duplicate_vectors,
    find_near_duplicate_vectors,
)
from tests.llm import corpus
from tests.support import assert_rows_equal


def make_embeddings_df(spark, rows):
    schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def vectors_at_cosine_similarity(rng, vectors, cosine):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(1, keepdims=True)
    return cosine * unit_vectors + (
        1 - cosine**2
    ) ** 0.5 * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def reference_duplicate_groups(vectors, labels):
    vectors = vectors.astype(np.float32).astype(np.float64)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    roots = corpus.smallest_connected(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, int(adjacency[vec_id].sum()), root, vec_id == root)
        for vec_id, root in roots.items()
    ]


def search(spark, vectors, labels, settings):
    rows = zip(range(len(labels)), vectors.tolist(), labels.tolist(), strict=True)
    return find_near_duplicate_vectors(make_embeddings_df(spark, rows), settings)


def test_blockwise_comparison_of_skewed_cell_matches_brute_force(spark, keys_are_hot):
    rng = np.random.default_rng(0)
    cluster = vectors_at_cosine_similarity(rng, np.ones((150, 16)), 0.955)
    vectors = np.vstack(
        [
            rng.normal(size=(200, 16)),
            cluster,
            cluster[:5].repeat(12, 0),
            3 * cluster[:9],
        ]
    )
    labels = rng.integers(0, 2, len(vectors))
    result_df = search(
        spark, vectors, labels, CellSettings(vectors_per_cell=40, block_size=16)
    )
    assert_rows_equal(result_df, reference_duplicate_groups(vectors, labels))


def test_recall_of_pairs_just_above_threshold(spark):
    rng = np.random.default_rng(1)
    originals = rng.normal(size=(1200, 64))
    above = vectors_at_cosine_similarity(rng, originals[:900], 0.931)
    below = vectors_at_cosine_similarity(rng, originals[900:], 0.929)
    vectors = np.vstack([originals, above, below])
    labels = np.zeros(len(vectors), int)
    actual = sorted(
        search(
            spark, vectors, labels, CellSettings(vectors_per_cell=8, sample_per_cell=2)
        ).collect()
    )
    n_found, n_expected = (
        np.array([row[1] for row in rows])
        for rows in (actual, reference_duplicate_groups(vectors, labels))
    )
    assert (n_found <= n_expected).all()
    assert n_found.sum() >= 0.97 * n_expected.sum() > 0


def test_invalid_and_incomparable_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    singletons = (
        [(vector, 1) for vector in invalid_vectors * 2]
        + [([1.0, 1.0], None)] * 2
        + [([1.0, 1.0], 2), ([1.0, 1.0, 0.0], 1)]
    )
    rows = [(100 + i, *row) for i, row in enumerate(singletons)] + [
        (None, [1.0, 1.0], 1)
    ]
    duplicates = [
        (1, [3e38, 3e38], 1),
        (2, [1e-44, 1e-44], 1),
        (3, [1.0, 1.0], 1),
        (3, [1.0, 1.0], 1),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows] + [
        (vec_id, 3, 1, vec_id == 1) for vec_id, _, _ in duplicates
    ]
    assert_rows_equal(
        find_near_duplicate_vectors(make_embeddings_df(spark, rows + duplicates)),
        expected,
    )


def test_deduplication_preserves_colliding_columns(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [9.0, 1.0], 1), (3, [0.0, 1.0], 1)]
    embeddings_df = corpus.with_colliding_columns(make_embeddings_df(spark, rows))
    result_df = drop_near_duplicate_vectors(embeddings_df)
    assert_rows_equal(result_df.select("vec_id"), [(1,), (3,)])
    corpus.assert_colliding_columns_preserved(result_df, embeddings_df)


def test_empty_input(spark):
    assert find_near_duplicate_vectors(make_embeddings_df(spark, [])).isEmpty()


def test_similarity_threshold_is_inclusive(spark):
    rows = [(1, [1.0, 0.0, 0.0, 0.0], 0), (2, [1.0, 1.0, 1.0, 1.0], 0)]
    for threshold, n_links in ((0.5, 1), (np.nextafter(0.5, 1), 0)):
        result_df = find_near_duplicate_vectors(
            make_embeddings_df(spark, rows), CellSettings(threshold)
        )
        assert_rows_equal(
            result_df.select("vec_id", "n_links"), [(1, n_links), (2, n_links)]
        )
