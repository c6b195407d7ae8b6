"""Tests for the Jaccard join and embedding deduplication against a brute-force pairwise comparison."""

import itertools
import math
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hallwatch.llm import queries, queries_sql
from hallwatch.llm.arrays import text_bytes
from hallwatch.llm.embedding_dedup import cluster_similar_vectors
from hallwatch.llm.hyperplanes import Hashing
from hallwatch.llm.jaccard_join import cluster_similar_documents
from hallwatch.llm.links import SimilarityMeasure, verify_buckets
from hallwatch.llm.lsh_forest import LshForest
from tests.llm.support import documents, generate_text
from tests.support import assert_matches_sql, table, collect_sorted_tuples


def cluster_by_brute_force(items, is_similar):
    """Return ``(id, root, degree, is_root)`` per item, where the root is the smallest id in its connected component."""
    neighbors = {key: set() for key in items}
    for a, b in itertools.combinations(items, 2):
        if is_similar(items[a], items[b]):
            neighbors[a].add(b)
            neighbors[b].add(a)
    roots = {}
    for key in sorted(items):
        stack = [key]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = key
                stack.extend(neighbors[node])
    return [
        (key, roots[key], len(neighbors[key]), key == roots[key])
        for key in sorted(items)
    ]


def cluster_by_jaccard(texts, threshold=0.8):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        }

    def is_similar(a, b):
        intersection_size = len(a & b)
        return intersection_size / (len(a) + len(b) - intersection_size) >= threshold

    return cluster_by_brute_force(
        {doc_id: get_shingles(text) for doc_id, text in texts.items()}, is_similar
    )


def make_near_duplicate_texts():
    rng = random.Random(3)
    texts = [
        None,
        "",
        " \n",
        "one two",
        "One  TWO",
        "two one",
        "a a a a a a",
        "a a a a a a a a",
    ]
    for length, copies in [(8, 6), (13, 8), (30, 10), (44, 10), (150, 90), (25_000, 2)]:
        words = generate_text(length, length).split()
        for copy_index in range(copies):
            edited = (
                words[: len(words) - rng.randrange(3)]
                + generate_text(rng.randrange(3), copy_index).split()
            )
            for _ in range(rng.randrange(4) * (length > 40)):
                edited[rng.randrange(len(edited))] = f"edit{copy_index}"
            texts.append(" ".join(edited))
    chain_words = generate_text(200, "chain").split()
    texts += [" ".join(chain_words[start : start + 94]) for start in range(0, 100, 10)]
    texts += [
        *texts[40:45],
        *[texts[60]] * 20,
        *(generate_text(40, f"clean {i}") for i in range(30)),
    ]
    return dict(zip(rng.sample(range(-1000, 1000), len(texts)), texts))


@pytest.mark.parametrize(
    ("threshold", "chunk_rows"), [(0.8, 512), (0.8, 16), (0.5, 40)]
)
def test_jaccard_join_matches_brute_force(spark, threshold, chunk_rows):
    texts = make_near_duplicate_texts()
    docs_df = documents(
        spark,
        [*texts.items(), *list(texts.items())[:50], (None, "one two")],
        "id",
        "digest",
        "content",
    )
    result_df = cluster_similar_documents(
        docs_df, LshForest(threshold), chunk_rows=chunk_rows
    )
    assert collect_sorted_tuples(result_df) == cluster_by_jaccard(texts, threshold)


def test_sample_clusters_match_brute_force(spark, sample_dir):
    columns = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    expected = cluster_by_jaccard(dict(zip(columns["doc_id"], columns["text"])))
    assert (
        collect_sorted_tuples(queries.near_duplicate_classes(spark, sample_dir))
        == expected
    )


@pytest.mark.parametrize("recall", [0.999, 0.9999])
def test_lsh_forest_meets_target_recall_at_threshold(recall):
    forest, num_pairs = LshForest(recall=recall), 5000
    elements = np.random.default_rng(1).integers(
        2**64, size=(num_pairs, 50), dtype=np.uint64
    )

    def compute_labels(sets):
        signatures = text_bytes(
            forest.signatures(sets.ravel(), np.full(num_pairs, sets.shape[1]))
        )
        return np.frombuffer(b"".join(signatures), ">u2").reshape(
            num_pairs, forest.trees, -1
        )[:, :, 1:]

    is_equal = compute_labels(elements[:, :45]) == compute_labels(elements[:, 5:])
    match_lengths = np.logical_and.accumulate(is_equal, axis=2).sum(axis=2)
    assert is_equal.mean() == pytest.approx(0.8, abs=0.003)
    assert (match_lengths >= forest.prefix_lengths(0.8)).any(
        axis=1
    ).mean() >= recall - 3 * math.sqrt((1 - recall) / num_pairs)


def test_prefixes_are_shortened_only_as_far_as_needed():
    forest = LshForest()
    tiny, small, large = (
        sum(forest.prefix_lengths(forest.weakest_link(size))) for size in (2, 6, 500)
    )
    assert (
        forest.trees * forest.depth
        == tiny
        > small
        > large
        > sum(LshForest(recall=0.999999).prefix_lengths(0.8))
    )


def make_clustered_vectors():
    rng = np.random.default_rng(4)
    centers = rng.normal(size=(6, 24))
    cluster_specs = [(0.001, 150), (0.05, 60), (0.22, 60), (0.3, 30), (0, 20), (5, 200)]
    points = [
        x
        for center, (stddev, n) in zip(centers, cluster_specs)
        for x in rng.normal(center, stddev, (n, 24))
    ]
    points += [centers[0] + 0.3 * rng.normal(size=24) for _ in range(30)]
    points += [[math.cos(angle), math.sin(angle)] for angle in np.arange(0, 3, 0.3)] + [
        3 * centers[4],
        -centers[4],
    ]
    vectors = [np.array(point, np.float32).tolist() for point in points]
    vectors += [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]] * 2
    return dict(zip(rng.permutation(len(vectors)).tolist(), vectors))


@pytest.mark.parametrize("chunk_rows", [512, 32])
def test_vector_clusters_match_brute_force(spark, chunk_rows):
    def normalize(vector):
        x = np.array(vector or [0], float)
        return (
            x / np.linalg.norm(x) if np.isfinite(x).all() and x.any() else np.zeros(0)
        )

    vectors = make_clustered_vectors()
    rows = [*vectors.items(), *list(vectors.items())[:9], (None, vectors[0])]
    vectors_df = table(spark, "vec_id bigint, embedding array<float>", rows).selectExpr(
        "*", "1 AS id", "2 AS content"
    )
    result_df = cluster_similar_vectors(vectors_df, chunk_rows=chunk_rows).select(
        "vec_id", "component_id", "n_links", "kept"
    )
    unit_vectors = {vec_id: normalize(vector) for vec_id, vector in vectors.items()}
    assert collect_sorted_tuples(result_df) == cluster_by_brute_force(
        unit_vectors, lambda a, b: len(a) == len(b) and a @ b >= 0.95
    )


def test_embedding_components_match_sql(spark, tmp_path):
    vectors = make_clustered_vectors()
    embeddings = pa.table(
        {
            "vec_id": list(vectors),
            "embedding": pa.array(vectors.values(), pa.list_(pa.float32())),
        }
    )
    pq.write_table(embeddings, tmp_path / "embeddings.parquet")
    result_df = queries.embedding_components(spark, str(tmp_path))
    assert_matches_sql(result_df, tmp_path, queries_sql.COSINE_COMPONENTS)


@pytest.mark.parametrize("vectors", [0, 10**3, 10**6, 10**10])
def test_hashing_plan_maintains_recall_across_dataset_sizes(vectors):
    hashing = Hashing.planned(vectors, 0.95, 0.9999, seed=1)
    num_pairs = 3000
    bases = np.linalg.qr(np.random.default_rng(2).normal(size=(num_pairs, 64, 2)))[0]
    (keys, sketch), (other_keys, other_sketch) = (
        (
            np.array(keys.to_pylist()),
            np.frombuffer(b"".join(text_bytes(sketches)), np.uint8).reshape(
                num_pairs, -1
            ),
        )
        for cosine in (1, 0.95)
        for keys, sketches in [
            hashing.sign(pa.array(list(bases @ [cosine, math.sqrt(1 - cosine**2)])))
        ]
    )
    is_close = (
        np.bitwise_count(sketch ^ other_sketch).sum(axis=1) <= hashing.differences
    )
    assert ((keys == other_keys).any(axis=1) & is_close).mean() >= 0.999
    assert vectors / 2**hashing.bits <= 256


def test_counts_links_in_dense_cluster_without_comparing_all_pairs(spark):
    rows_compared = spark.sparkContext.accumulator(0)

    def compute_similarities(contents):
        rows_compared.add(len(contents))
        return -np.abs(contents.to_numpy()[:, None] - contents.to_numpy())

    items_df = spark.range(20_010).selectExpr(
        "id",
        "1L AS copies",
        "array(7L) AS buckets",
        "8 AS size",
        "if(id < 20000, id / 1e6, 10 * id) AS content",
    )
    result_df = verify_buckets(
        items_df, SimilarityMeasure(compute_similarities, -1, -0.5), chunk_rows=50
    )
    assert collect_sorted_tuples(result_df.groupBy("links", "root").count()) == [
        (19_999, 0, 20_000)
    ]
    assert rows_compared.value < 3 * 20_000


def test_empty_input_returns_no_rows(spark):
    assert cluster_similar_documents(documents(spark, [])).collect() == []
    assert (
        cluster_similar_vectors(
            table(spark, "vec_id bigint, embedding array<float>", [])
        ).collect()
        == []
    )
