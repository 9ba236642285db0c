"""Test maximal segments against brute force and the model on held-out texts. Insults are made up."""

import math
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import make_df
from tests.compare import collect_dicts, collect_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tramyard.llm import jobs
from tramyard.llm.arrays import sizes_to_offsets
from tramyard.llm.segments import ChanceLaw, find_maximal_segments
from tramyard.llm.toxicity import fit_toxicity, score_toxicity

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["zorgle", "blatherskite", "quaxx"]


def find_best_segments(scores: list[int], start: int, end: int) -> list[tuple]:
    """Find the highest-scoring segment (shortest on ties), then recurse on both sides of it."""
    candidates = [
        (-sum(scores[a:b]), b - a, a) for a, b in combinations(range(start, end + 1), 2)
    ]
    neg_score, length, best_start = min(candidates, default=(0, 0, 0))
    if neg_score >= 0:
        return []
    before = find_best_segments(scores, start, best_start)
    after = find_best_segments(scores, best_start + length, end)
    return [*before, (best_start, best_start + length - 1, -neg_score), *after]


def make_labelled_rows(n_rows: int = 300) -> list[tuple]:
    """Build `(doc_id, text, toxic)` rows; every fifth text has two insults in the middle."""
    rng = random.Random(7)
    insertions = [
        " ".join(rng.sample(INSULTS, 2 * (n % 5 == 0))) for n in range(n_rows)
    ]
    return [
        (n, f"{generate_text(n, 40)} {s} {generate_text(-n, 40)}", int(bool(s)))
        for n, s in enumerate(insertions)
    ]


def fit_model(spark, rows: list[tuple], **bounds: int):
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(doc_id, toxic) for doc_id, _, toxic in rows]
    )
    return fit_toxicity(
        make_documents_df(spark, [row[:2] for row in rows]), labels_df, **bounds
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_model(spark, make_labelled_rows())


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(st.integers(-4, 4), max_size=14), min_size=1, max_size=3))
def test_maximal_segments_match_brute_force(scores_per_text):
    scores = sum(scores_per_text, [])
    bounds = sizes_to_offsets(list(map(len, scores_per_text)))
    expected = [
        (text_index, *segment)
        for text_index in range(len(scores_per_text))
        for segment in find_best_segments(
            scores, bounds[text_index], bounds[text_index + 1]
        )
    ]
    assert (
        list(zip(*find_maximal_segments(np.array(scores, float), bounds))) == expected
    )


@pytest.mark.parametrize("n_words", [200, 5000])
def test_false_positive_rate_on_noise_is_low_at_any_length(n_words):
    scores = np.random.default_rng(n_words).normal(-1.5, 1, 400 * n_words)
    segments = find_maximal_segments(scores, np.arange(401) * n_words)
    surprisal = ChanceLaw.fit(segments.score, len(scores)).surprise(
        segments.score, n_words
    )
    assert len(set(segments.text[surprisal > -np.log(0.05)])) <= 0.08 * 400


def test_precision_and_recall_on_held_out_sample(spark, large_sample_dir):
    labels_df = spark.read.parquet(f"{large_sample_dir}/labels.parquet")
    rows = collect_dicts(
        jobs.toxicity_scores(spark, large_sample_dir).join(labels_df, "doc_id", "left")
    )
    assert len(rows) == 10_000
    for row in rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)

    pairs = [(row["toxic"], row["predicted"]) for row in rows if row["held_out"]]
    true_positives, false_negatives, false_positives = (
        pairs.count(pair) for pair in ((1, 1), (1, 0), (0, 1))
    )
    assert true_positives > 0.85 * (true_positives + false_negatives)
    assert true_positives > 0.9 * (true_positives + false_positives)


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    rows, results = make_labelled_rows(), []
    for flip in (0, 1):
        labels = [
            (n, y ^ (flip and zlib.crc32(b"%d" % n) % 5 == 0)) for n, _, y in rows
        ]
        make_df(spark, LABELS_SCHEMA, labels).write.parquet(
            f"{tmp_path}/{flip}/labels.parquet"
        )
        docs_df = make_documents_df(spark, [row[:2] for row in rows]).repartition(
            1 + flip
        )
        docs_df.write.parquet(f"{tmp_path}/{flip}/documents.parquet")
        results.append(
            collect_tuples(jobs.toxicity_scores(spark, f"{tmp_path}/{flip}"))
        )
    assert results[0] == results[1]


def test_finds_each_toxic_passage_in_long_text(spark, model):
    passages = ["Zorgle, quaxx", "blatherskites zorgle QUAXX"]
    text = f"🚋 {generate_text('a', 30_000)} {passages[0]} {generate_text('b', 30_000)} {passages[1]}!"
    [row] = collect_dicts(score_toxicity(make_documents_df(spark, [(1, text)]), model))
    assert row["predicted"] == 1
    assert [text[span["start"] : span["end"]] for span in row["passages"]] == passages


def test_edge_case_rows_are_non_toxic_and_empty_texts_score_lowest(spark, model):
    rows = collect_dicts(
        score_toxicity(make_documents_df(spark, EDGE_CASE_ROWS), model)
    )
    assert [(row["predicted"], row["passages"]) for row in rows] == [(0, [])] * len(
        EDGE_CASE_ROWS
    )
    assert {row["score"] for row in rows if not row["text"]} == {
        min(row["score"] for row in rows)
    }


def test_toxic_near_duplicates_do_not_bias_benign_words(spark):
    benign_text = generate_text("copied", 300)
    near_duplicate_rows = [
        (1000 + n, f"{benign_text} zorgle {n}", 1) for n in range(100)
    ]
    rows_with_nulls = [(None, "zorgle", 1), (2000, "zorgle", None), (2001, None, 0)]
    fitted_model = fit_model(
        spark, make_labelled_rows() + near_duplicate_rows + rows_with_nulls
    )
    docs_df = make_documents_df(spark, [(1, benign_text), (2, "zorgle quaxx")])
    assert collect_tuples(
        score_toxicity(docs_df, fitted_model), "doc_id", "predicted"
    ) == [(1, 0), (2, 1)]


def test_generalizes_to_unseen_insults_with_shared_stem(spark):
    variants = [" ".join(f"grumbl{suffix}{n}" for suffix in "xyz") for n in range(4)]
    rare_insult_rows = [
        (1000 + n, f"{generate_text(f'rare{n}', 80)} {variants[n]}", 1)
        for n in range(3)
    ]
    fitted_model = fit_model(spark, make_labelled_rows() + rare_insult_rows)
    docs_df = make_documents_df(
        spark,
        [
            (1, generate_text("new", 80)),
            (2, f"{generate_text('new', 80)} {variants[3]}"),
        ],
    )
    assert collect_tuples(
        score_toxicity(docs_df, fitted_model), "doc_id", "predicted"
    ) == [(1, 0), (2, 1)]


@pytest.mark.parametrize("bound", [{"max_examples": 20}, {"max_bytes": 9000}])
def test_training_sample_size_is_bounded(spark, bound):
    lexicon = fit_model(spark, make_labelled_rows(), **bound).lexicon
    assert 10 < (lexicon.n_harmless + lexicon.n_toxic).max() <= 20


def test_scores_match_reference_implementation(spark, model):
    def extract_terms(word: str) -> list[tuple]:
        return [(n_bytes, word.encode()[:n_bytes]) for n_bytes in (4, 5, 6, 7, 8, None)]

    rows = make_labelled_rows()
    counts_by_label = (Counter(), Counter())
    for _, text, toxic in rows:
        doc_term_counts = Counter(
            term for word in set(text.split()) for term in extract_terms(word)
        )
        counts_by_label[toxic].update(
            {term: min(count, 3) for term, count in doc_term_counts.items()}
        )
    term_counts = {
        term: count
        for term, count in (counts_by_label[0] + counts_by_label[1]).items()
        if count > 1
    }
    base_rate = (sum(counts_by_label[1][term] for term in term_counts) + 1) / (
        sum(term_counts.values()) + 2
    )

    def compute_log_odds(word: str) -> float:
        rate = base_rate
        for term in filter(term_counts.get, extract_terms(word)):
            n = term_counts[term]
            n_toxic = counts_by_label[1][term]
            p_own_rate = 0.001 / ((n + 1) * math.comb(n, n_toxic))
            p_stem_rate = 0.999 * rate**n_toxic * (1 - rate) ** (n - n_toxic)
            rate += (
                p_own_rate
                / (p_own_rate + p_stem_rate)
                * ((n_toxic + 1) / (n + 2) - rate)
            )
        return math.log(rate / (1 - rate) * (1 - base_rate) / base_rate)

    def compute_score(text: str) -> float:
        word_scores, (density, decay) = [
            compute_log_odds(word) - 0.1 for word in text.split()
        ], model.chance
        segments = find_best_segments(word_scores, 0, len(word_scores))
        e_values = [
            density * len(word_scores) * math.exp(-decay * score)
            for *_, score in segments
        ]
        surprisal = sum(-math.log(-math.expm1(-e_value)) for e_value in e_values)
        return 1 / (
            1 + math.exp(-model.intercept - model.slope * math.log1p(surprisal))
        )

    doc_rows = [row[:2] for row in rows[:15]] + [
        (900, "zorgles and a quaxxing"),
        (901, ""),
    ]
    actual = collect_tuples(
        score_toxicity(make_documents_df(spark, doc_rows), model), "doc_id", "score"
    )
    assert actual == [
        (doc_id, pytest.approx(compute_score(text), rel=1e-3))
        for doc_id, text in doc_rows
    ]
