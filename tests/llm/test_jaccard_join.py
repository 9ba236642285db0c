"""Test the prefix-tree Jaccard join against a brute-force all-pairs join on synthetic texts."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.compare import collect_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text, words
from tramyard.llm import jobs, shingles
from tramyard.llm.arrays import sizes_to_offsets
from tramyard.llm.jaccard_join import JaccardConfig, find_jaccard_components
from tramyard.llm.prefix_tree import PrefixTree, RankedSets, merge_similar

SMALL_TASK_LIMITS = {"block_bytes": 2000, "chunk_shingles": 400, "chunk_sets": 6}


def shingle_set(text: str | None, shingle_length: int) -> frozenset:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    n_shingles = max(len(tokens) - shingle_length + 1, bool(tokens))
    return frozenset(tuple(tokens[n : n + shingle_length]) for n in range(n_shingles))


def compute_component_labels(sets: list, percent: int) -> list[int]:
    labels = list(range(len(sets)))
    for i, j in combinations(range(len(sets)), 2):
        n_common = len(sets[i] & sets[j])
        if n_common and 100 * n_common >= percent * (
            len(sets[i]) + len(sets[j]) - n_common
        ):
            low, high = sorted([labels[i], labels[j]])
            labels = [low if label == high else label for label in labels]
    return labels


def brute_force_join(
    rows: list[tuple], percent: int = 80, shingle_length: int = 5
) -> Counter:
    sets = [shingle_set(row[1], shingle_length) for row in rows]
    labels = compute_component_labels(sets, percent)
    expected = Counter()
    for row, row_shingles, label in zip(rows, sets, labels):
        member_ids = [
            other[0] for other, other_label in zip(rows, labels) if other_label == label
        ]
        min_id = min(
            (doc_id for doc_id in member_ids if doc_id is not None), default=None
        )
        expected[row[0], len(row_shingles), min_id, len(member_ids)] += 1
    return expected


def generate_edited_copies(seed: int, n_words: int, n_copies: int) -> list[str]:
    """Generate a text and copies that each replace, delete or insert words in an earlier version."""
    rng = random.Random(seed)
    versions = [words(seed, n_words)]
    for _ in range(n_copies):
        copy = list(rng.choice(versions))
        for _ in range(rng.randint(0, 3)):
            position = rng.randrange(len(copy))
            new_words = words(rng.random(), rng.randint(0, 2))
            copy[position : position + rng.randint(0, 2)] = new_words
        versions.append(copy)
    return [" ".join(version) for version in versions]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.frozensets(st.integers(0, 9), min_size=1), min_size=1),
    st.integers(1, 100),
)
def test_prefix_tree_matches_brute_force(sets, percent):
    sizes = np.array([len(key_set) for key_set in sets])
    set_ids = np.arange(len(sets))
    keys = np.array([key for key_set in sets for key in key_set], np.uint64)
    ranked_sets = RankedSets(keys, sizes_to_offsets(sizes))

    labels = merge_similar(
        ranked_sets, PrefixTree(ranked_sets, set_ids), set_ids, sizes, set_ids, percent
    )

    assert [
        labels.tolist().index(label) for label in labels
    ] == compute_component_labels(sets, percent)


def test_counts_shared_prefix_once_and_prunes_subtrees_below_threshold(monkeypatch):
    similar_sets = [[*range(1000, 1100), n, n + 1] for n in range(50)]
    sets = [*similar_sets, list(range(1000, 1050))]
    sizes = np.array([len(key_set) for key_set in sets])
    ranked_sets = RankedSets(
        np.concatenate(sets).astype(np.uint64), sizes_to_offsets(sizes)
    )
    original_overlaps = ranked_sets.overlaps
    edges = []
    monkeypatch.setattr(
        ranked_sets,
        "overlaps",
        lambda *args: edges.append(args[1]) or original_overlaps(*args),
    )

    tree = PrefixTree(ranked_sets, np.arange(50))
    probe_ids = np.array([50])
    merge_similar(ranked_sets, tree, probe_ids, sizes, np.arange(51), 80)

    assert [len(edge) for edge in edges] == [100]


@pytest.mark.parametrize(("percent", "length"), [(80, 5), (90, 2)])
def test_matches_brute_force_with_small_task_limits(
    spark, monkeypatch, percent, length
):
    monkeypatch.setattr(shingles, "FAN_BITS", 2)
    texts = (
        generate_edited_copies(1, 60, 150)
        + generate_edited_copies(2, 25, 40)
        + generate_edited_copies(3, 200, 20)
    )
    texts += [
        f"{generate_text('form', 80)} {generate_text(n, n % 25)}" for n in range(50)
    ]
    rows = list(enumerate(texts))
    config = JaccardConfig(percent, length, **SMALL_TASK_LIMITS)

    actual = collect_tuples(
        find_jaccard_components(make_documents_df(spark, rows).repartition(3), config)
    )

    assert Counter(actual) == brute_force_join(rows, percent, length)
    assert 10 < len({row[2] for row in actual}) < 200


def test_handles_edge_cases_exact_threshold_and_column_name_collisions(spark):
    unique_words = [f"w{n}" for n in range(104)]
    rows = [
        *EDGE_CASE_ROWS,
        (10, " ".join(unique_words)),
        (11, " ".join(unique_words[:84])),
        (12, " ".join(unique_words[21:])),
        (13, "One\x0btwo\r\n"),
        (14, "one TWO"),
        (15, "one two\x00"),
        (16, "one two"),
        (17, "É x"),
        (18, "é x"),
        (19, ""),
        (20, f"{generate_text('long', 60_000)} more"),
    ]
    colliding_columns = dict.fromkeys(
        ["node", "size", "component", "n_shingles", "a.b"], lit("mine")
    )

    actual = collect_tuples(
        find_jaccard_components(
            make_documents_df(spark, rows).withColumns(colliding_columns)
        )
    )

    assert Counter(actual) == brute_force_join(rows)
    assert {row[0]: row[2] for row in actual if row[0] != row[2]} == {
        11: 10,
        14: 13,
        20: 4,
    }


def test_empty_input_returns_no_rows(spark):
    assert find_jaccard_components(make_documents_df(spark, [])).collect() == []


def test_similarity_components_match_brute_force_on_sample(spark, sample_dir):
    rows = collect_tuples(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    assert Counter(
        collect_tuples(jobs.similarity_components(spark, sample_dir))
    ) == brute_force_join(rows)
