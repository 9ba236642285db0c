"""Test weighted MinHash collision rates, and near-duplicate clusters against brute force."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.compare import collect_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text, words
from tramyard.llm import near_duplicates
from tramyard.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_classes,
)
from tramyard.llm.weighted_minhash import (
    ENTRY_DTYPE,
    compute_weighted_minhash,
    weighted_jaccard,
    compute_weighted_prefix,
)


def brute_force_clusters(texts: list[str]) -> list[tuple]:
    """Return each text's index and the smallest index in its connected component of similar texts."""
    term_freqs = {}
    for text in texts:
        tokens = re.findall(r"\w+", text.lower())
        term_freqs[text] = Counter(
            tuple(tokens[n : n + 5]) for n in range(max(len(tokens) - 4, 1))
        )
    doc_freqs = Counter(shingle for counts in term_freqs.values() for shingle in counts)
    idf = {
        shingle: math.log(1 + 1 / (n / len(term_freqs) + 0.05))
        for shingle, n in doc_freqs.items()
    }
    vectors = [
        {s: (1 + math.log(n)) * idf[s] for s, n in term_freqs[text].items()}
        for text in texts
    ]

    labels = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(vectors), 2):
        overlap = sum(
            min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
        )
        if overlap >= 0.8 * (sum(left.values()) + sum(right.values()) - overlap):
            low, high = sorted([labels[i], labels[j]])
            labels = [low if label == high else label for label in labels]
    return list(enumerate(labels))


def apply_random_edits(
    original: list[str], n_edits: int, rng: random.Random
) -> list[str]:
    edited = list(original)
    for position in rng.sample(range(len(edited)), n_edits):
        edited[position] = f"edit{rng.getrandbits(30)}"
    return edited


@pytest.mark.parametrize("noise", [0.0, 0.3, 2.0])
def test_minhash_collision_rate_approximates_weighted_jaccard(noise):
    rng = np.random.default_rng(1)
    left = np.zeros(300, ENTRY_DTYPE)
    left["feature"], left["weight"] = rng.integers(2**63, size=300), rng.gamma(
        1, 3, 300
    )
    right = left[30:].copy()
    right["weight"] *= np.exp(rng.normal(0, noise, len(right)))
    collision_rate = np.mean(
        compute_weighted_minhash(left, 4000) == compute_weighted_minhash(right, 4000)
    )
    assert collision_rate == pytest.approx(weighted_jaccard(left, right), abs=0.03)


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(
            n_bands=12, band_rows=1, block_bytes=20_000, tile_entries=4000
        ),
    ],
    ids=["defaults", "crowded buckets in small tiles"],
)
def test_clusters_match_brute_force(spark, similarity):
    rng, texts = random.Random(4), []
    for seed in range(8):
        variants = [words(seed, rng.randint(80, 300))]
        for _ in range(25):
            variants.append(
                apply_random_edits(rng.choice(variants), rng.randint(0, 7), rng)
            )
        texts += [
            f"{' '.join(variant)} {generate_text('footer', 15)}" for variant in variants
        ]
    rng.shuffle(texts)

    expected = brute_force_clusters(texts)
    assert 30 < len({label for _, label in expected}) < 150
    result_df = find_duplicate_classes(
        make_documents_df(spark, enumerate(texts)), similarity
    )
    assert collect_tuples(result_df, "doc_id", "class_id") == expected


def test_skewed_cluster_deduplicates_to_one_document(spark):
    rng = random.Random(5)
    original = words("hot", 200)
    texts = [" ".join(apply_random_edits(original, 1, rng)) for _ in range(400)]
    texts += [" ".join(original), *(generate_text(n, 20) for n in range(800))]
    deduplicated_df = drop_near_duplicates(make_documents_df(spark, enumerate(texts)))
    assert collect_tuples(deduplicated_df, "doc_id") == [
        (0,),
        *((n,) for n in range(401, 1201)),
    ]


def make_templated_text(doc_index: int, n_unique_words: int) -> str:
    return " ".join(
        [
            generate_text("form", 400),
            *(f"own{doc_index}x{n}" for n in range(n_unique_words)),
        ]
    )


def test_skips_pairwise_comparison_for_templated_texts_with_many_unique_words(
    spark, monkeypatch
):
    def fail_if_called(*_):
        raise AssertionError("A tile was compared")

    monkeypatch.setattr(near_duplicates, "_spanning_links", fail_if_called)
    texts = [make_templated_text(n, 14 + n % 5) for n in range(100)]
    result_df = find_duplicate_classes(make_documents_df(spark, enumerate(texts)))
    assert collect_tuples(result_df, "doc_id", "class_id") == brute_force_clusters(
        texts
    )


@pytest.mark.parametrize("fewest", [1, 8])
def test_pruning_templated_texts_preserves_clusters(spark, fewest):
    texts = [make_templated_text(n, fewest + n % 24) for n in range(72)]
    texts += [f"{text} signed" for text in texts[15:20]]
    expected = brute_force_clusters(texts)
    assert 5 < len({label for _, label in expected}) < 60
    result_df = find_duplicate_classes(make_documents_df(spark, enumerate(texts)))
    assert collect_tuples(result_df, "doc_id", "class_id") == expected


def test_clusters_edge_case_rows_by_text(spark):
    rows = [*EDGE_CASE_ROWS, (8, "ONE!"), (9, EDGE_CASE_ROWS[5][1] + " and a tail")]
    assert collect_tuples(find_duplicate_classes(make_documents_df(spark, rows))) == [
        (None, None, 1),
        (None, 1, 3),
        (-(2**63), -(2**63), 1),
        (1, 1, 3),
        (2, 1, 3),
        (3, 3, 1),
        (4, 4, 2),
        (5, 5, 2),
        (5, 5, 2),
        (6, 6, 1),
        (6, 6, 1),
        (8, 8, 2),
        (9, 4, 2),
        (2**63 - 1, 8, 2),
    ]


def make_catalogue_pages(n_pages: int) -> list[str]:
    """Generate pages from one four-field template; each field value recurs on a few other pages."""
    rng = random.Random(6)
    template = generate_text("catalogue", 200)
    field_values = (
        [rng.randrange(n_pages // 4) for _ in range(4)] for _ in range(n_pages)
    )
    return [
        " ".join(
            [
                template,
                *(
                    f"{generate_text(f'label{n}', 4)} a{n}x{v}"
                    for n, v in enumerate(values)
                ),
            ]
        )
        + f" {generate_text('closing', 4)}"
        for values in field_values
    ]


def test_similar_vectors_share_prefix_feature_within_novelty_bound():
    rng = np.random.default_rng(2)
    max_novelty = SimilarityConfig().most_novelty
    n_similar = 0
    for _ in range(2000):
        base_vector = np.zeros(20, ENTRY_DTYPE)
        base_vector["feature"], base_vector["weight"] = (
            np.arange(20),
            rng.gamma(1, 3, 20) + 0.01,
        )
        left, right = (base_vector[rng.random(20) < 0.9] for _ in range(2))
        right["weight"] *= rng.choice([1, 1.5], len(right), p=[0.9, 0.1])
        if weighted_jaccard(left, right) >= 0.8:
            a, b = (
                dict(zip(*compute_weighted_prefix(vector, max_novelty)))
                for vector in (left, right)
            )
            assert any(
                a[feature] + b[feature] <= max_novelty
                for feature in a.keys() & b.keys()
            )
            n_similar += 1
    assert n_similar > 500


def test_regrouping_oversized_buckets_by_rare_shingles_preserves_clusters(spark):
    texts = make_catalogue_pages(160)
    texts += [text.replace("a0x", "b0x") for text in texts[:30]]
    expected = brute_force_clusters(texts)
    assert 100 < len({label for _, label in expected}) <= 160
    result_df = find_duplicate_classes(
        make_documents_df(spark, enumerate(texts)), SimilarityConfig(tile_entries=4000)
    )
    assert collect_tuples(result_df, "doc_id", "class_id") == expected


def test_total_tile_rows_scale_linearly_with_templated_pages(spark, monkeypatch):
    original_spanning_links = near_duplicates._spanning_links
    n_tile_rows = spark.sparkContext.accumulator(0)

    def spy_spanning_links(tile, threshold):
        n_tile_rows.add(len(tile))
        return original_spanning_links(tile, threshold)

    monkeypatch.setattr(near_duplicates, "_spanning_links", spy_spanning_links)
    for n_pages in (200, 800):
        n_tile_rows.value, pages_df = 0, make_documents_df(
            spark, enumerate(make_catalogue_pages(n_pages))
        )
        assert (
            find_duplicate_classes(
                pages_df, SimilarityConfig(tile_entries=8000)
            ).count()
            == n_pages
        )
        assert 0 < n_tile_rows.value < 10 * n_pages
