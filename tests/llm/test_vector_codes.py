"""Test product quantization codes against a brute-force Python reference that checks every centroid."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedsift.llm import queries, vector_codes
from feedsift.llm.vector_codes import (
    Codebooks,
    decode_vector,
    encode_vectors,
    fit_codebooks,
    nearest_entries,
)
from tests.building import table
from tests.comparing import assert_same_rows, records, collect_rows
from tests.llm.corpus import (
    INVALID_VECTORS,
    EMBEDDING_SCHEMA,
    quantize_vector,
    get_executed_plan,
    with_conflicting_columns,
)


def find_nearest_centroid(subvector, codebook):
    return min(
        (sum((a - b) ** 2 for a, b in zip(subvector, centroid)), index)
        for index, centroid in enumerate(codebook)
    )


def reference_codes(rows, parts=8, entries=16, n_iterations=6):
    """Return the fitted codebooks and an (id, label, code, error) tuple for each valid row."""
    valid_rows = [
        (id_, quantized, label)
        for id_, vector, label in rows
        if (quantized := quantize_vector(vector, 4096)) is not None
    ]
    valid_rows.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    sub_dim = -(-max(len(quantized) for _, quantized, _ in valid_rows) // parts)
    subspaces = [
        [
            (quantized + [0] * parts * sub_dim)[p * sub_dim :][:sub_dim]
            for _, quantized, _ in valid_rows
        ]
        for p in range(parts)
    ]
    codebooks = [subvectors[:entries] for subvectors in subspaces]
    for subvectors, codebook in zip(subspaces, codebooks):
        for _ in range(n_iterations):
            assignments = [
                find_nearest_centroid(subvector, codebook)[1]
                for subvector in subvectors
            ]
            for index in set(assignments):
                members = [
                    subvector
                    for subvector, cluster in zip(subvectors, assignments)
                    if cluster == index
                ]
                codebook[index] = [
                    sum(components) // len(members) for components in zip(*members)
                ]
    nearest_by_row = zip(
        *(
            [find_nearest_centroid(subvector, codebook) for subvector in subvectors]
            for subvectors, codebook in zip(subspaces, codebooks)
        )
    )
    codes = [
        (bytes(index for _, index in nearest), sum(distance for distance, _ in nearest))
        for nearest in nearest_by_row
    ]
    return codebooks, [
        (id_, label, *code) for (id_, _, label), code in zip(valid_rows, codes)
    ]


def test_report_matches_reference(spark, data_dir):
    codebooks, encoded_rows = reference_codes(
        [tuple(row.values()) for row in records(data_dir, "embeddings")]
    )
    digest = hashlib.sha256(
        ",".join(
            str(n) for codebook in codebooks for centroid in codebook for n in centroid
        ).encode()
    ).hexdigest()
    error_by_label = sum(
        (Counter({label: error}) for _, label, _, error in encoded_rows), Counter()
    )
    expected = [
        (id_, code.hex(), error, error_by_label[label], digest)
        for id_, label, code, error in encoded_rows
    ]
    assert_same_rows(queries.embedding_codes(spark, data_dir), expected)


@given(st.data(), st.integers(1, 5), st.sampled_from([1, 3, 2**28]))
def test_search_returns_first_nearest_centroid(data, dim, max_abs):
    points = st.lists(
        st.lists(st.integers(-max_abs, max_abs), min_size=dim, max_size=dim),
        min_size=1,
        max_size=12,
    )
    subvectors = data.draw(points)
    codebook = data.draw(points)
    indexes, distances = nearest_entries(np.array(subvectors), np.array(codebook))
    assert list(zip(distances, indexes)) == [
        find_nearest_centroid(subvector, codebook) for subvector in subvectors
    ]


def test_centroid_with_bound_equal_to_best_distance_is_not_pruned():
    assert nearest_entries(np.array([[0, 0]]), np.array([[1, 1], [1, -1]]))[0] == [0]


def test_prunes_centroids_with_distant_component_sums():
    codebook = np.arange(200)[:, None].repeat(4, axis=1)
    best_distances = np.array([3])
    candidates = vector_codes._iter_candidates_by_sum_gap(
        np.array([[70, 70, 71, 70]]), codebook, best_distances
    )
    assert [indexes.item() for _, indexes in candidates] == [70, 71]


@pytest.mark.parametrize("n_rows", [2, 60])
def test_handles_edge_case_rows_regardless_of_partitioning(spark, n_rows):
    rng = random.Random(n_rows)
    rows = [
        (n, [rng.choice((-0.3, 0.0, 0.3)) for _ in range(7)], n % 3 or None)
        for n in range(n_rows)
    ]
    rows += [
        rows[0],
        (None, [0.1] * 7, 1),
        (1, [-1e-9, 2.5], 1),
        (-5, [], 2),
        *((-9, v, 0) for v in INVALID_VECTORS),
    ]
    input_df = table(spark, EMBEDDING_SCHEMA, rows)
    expected_codebooks, expected = reference_codes(
        collect_rows(input_df), parts=3, entries=8
    )
    for n_partitions in (1, 7):
        embeddings = with_conflicting_columns(input_df.repartition(n_partitions))
        codebooks = fit_codebooks(embeddings, parts=3, entries=8)
        assert codebooks.entries.tolist() == expected_codebooks
        assert_same_rows(
            encode_vectors(embeddings, codebooks)["vec_id", "label", "code", "error"],
            expected,
        )
    assert "Exchange" not in get_executed_plan(encode_vectors(input_df, codebooks))


def test_decode_recovers_quantized_vectors_when_each_has_its_own_centroids(spark):
    vectors = np.random.default_rng(0).uniform(-1, 1, (10, 16)).astype(np.float32)
    embeddings = table(
        spark,
        EMBEDDING_SCHEMA,
        [(n, vector.tolist(), 0) for n, vector in enumerate(vectors)],
    )
    codebooks = fit_codebooks(embeddings)
    codes = encode_vectors(embeddings, codebooks).orderBy("vec_id")
    decoded_df = codes.select(
        decode_vector(F.col("code"), codebooks),
        decode_vector(F.lit(None).cast("binary"), codebooks),
        "error",
    )
    decoded, decoded_nulls, errors = zip(*collect_rows(decoded_df))
    assert (
        np.abs(np.array(decoded) - vectors).max() <= 0.5 / 4096
        and not any(errors)
        and not any(decoded_nulls)
    )


@pytest.mark.parametrize("vectors", [(), INVALID_VECTORS])
def test_returns_empty_without_valid_vectors(spark, vectors):
    embeddings = table(
        spark, EMBEDDING_SCHEMA, [(n, vector, 0) for n, vector in enumerate(vectors)]
    )
    assert encode_vectors(embeddings, fit_codebooks(embeddings)).collect() == []


def test_rejects_distances_that_overflow_int64(spark):
    with pytest.raises(ValueError, match="smaller scale"):
        fit_codebooks(table(spark, EMBEDDING_SCHEMA, [(1, [1e20] * 8, 0)]))


def test_codebooks_round_trip_and_corrupt_tables_are_rejected(spark, tmp_path):
    codebooks = Codebooks(
        np.random.default_rng(0).integers(-4096, 4096, (3, 5, 4)), 4096
    )
    codebooks.as_table(spark).repartition(3).write.parquet(str(tmp_path / "codebooks"))
    stored_df = spark.read.parquet(str(tmp_path / "codebooks"))
    loaded = Codebooks.from_table(stored_df)
    assert np.array_equal(loaded.entries, codebooks.entries) and loaded.scale == 4096
    for corrupt_df in (
        stored_df.filter("part != 1"),
        stored_df.union(stored_df),
        stored_df.filter("false"),
    ):
        with pytest.raises(ValueError, match="exactly once"):
            Codebooks.from_table(corrupt_df)
