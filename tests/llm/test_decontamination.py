"""Test the FM-index and the contamination report against a sliding-window reference."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import make_df
from tests.compare import collect_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tramyard.llm import jobs
from tramyard.llm.decontamination import find_contamination, replace_spans
from tramyard.llm.fm_index import FmIndex
from tramyard.llm.frames import read_table

BENCHMARK_SCHEMA = "item_id bigint, text string"


def split(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def overlaps(rows: list[tuple], items: list[tuple], window: int = 13) -> Counter:
    """Return each row's expected `doc_id`, `n_words`, `n_hit`, joined item ids and `contaminated`."""
    item_ids_by_ngram = defaultdict(set)
    results = Counter()
    for item_id, text in items:
        tokens = split(text)
        for start in range(max(len(tokens) - window + 1, bool(tokens))):
            item_ids_by_ngram[tokens[start : start + window]].add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text, *_ in rows:
        tokens = split(text)
        hit_positions = set()
        item_ids = set()
        for length in ngram_lengths:
            for start in range(len(tokens) - length + 1):
                if matched_ids := item_ids_by_ngram.get(tokens[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    item_ids |= matched_ids - {None}
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(tokens)
        results[
            doc_id,
            len(tokens),
            len(hit_positions),
            ",".join(sorted(map(str, item_ids))),
            contaminated,
        ] += 1
    return results


@settings(deadline=None)
@given(
    text=st.lists(st.integers(1, 3), min_size=1, max_size=200),
    phrase=st.lists(st.integers(1, 4), min_size=1, max_size=5),
    sample_rate=st.integers(1, 9),
)
def test_fm_index_locates_every_occurrence(text, phrase, sample_rate):
    index = FmIndex(np.array(text), sample_rate)
    [first_row], [n_rows] = index.search(
        np.array(phrase), np.array([0]), np.array([len(phrase)])
    )
    expected = [n for n in range(len(text)) if text[n : n + len(phrase)] == phrase]
    assert sorted(index.locate(np.arange(first_row, first_row + n_rows))) == expected


def test_contamination_report_matches_reference_on_sample(spark, sample_dir):
    rows = collect_tuples(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    items = collect_tuples(read_table(spark, sample_dir, "benchmark"))
    expected = [
        (
            *counts,
            ids.count(",") + bool(ids),
            hashlib.sha256(ids.encode()).hexdigest(),
            contaminated,
        )
        for *counts, ids, contaminated in overlaps(rows, items)
    ]
    assert any(contaminated for *_, contaminated in expected)
    assert (
        collect_tuples(jobs.contamination_report(spark, sample_dir).drop("spans"))
        == expected
    )


def test_handles_edge_cases_and_overlapping_windows_across_shards(spark):
    rng = random.Random(6)

    def make_random_text(n_words: int) -> str:
        return "".join(rng.choices(["a ", "B_", "é\n", "É, ", "7 "], k=n_words))

    rows = [*EDGE_CASE_ROWS, *((n, make_random_text(n)) for n in range(10, 90))]
    items = [(n, make_random_text(n)) for n in range(3, 14)]
    items += [
        (None, "ONE"),
        (1, None),
        (2, "?"),
        (20, "ein wort"),
        (20, "ein wort"),
        (3, "東京"),
    ]
    result_df = find_contamination(
        make_documents_df(spark, rows),
        make_df(spark, BENCHMARK_SCHEMA, items),
        window=4,
        shard_bytes=500,
    )
    columns = "doc_id", "n_words", "n_hit", "array_join(item_ids, ',')", "contaminated"
    assert Counter(collect_tuples(result_df, *columns)) == overlaps(
        rows, items, window=4
    )


def test_threshold_is_five_percent_and_windows_do_not_span_documents(spark):
    item_words = [f"q{n}" for n in range(13)]
    texts = [f"{generate_text(0, n)} {' '.join(item_words)}" for n in (247, 248)]
    docs_df = make_documents_df(
        spark, enumerate([*texts, " ".join(item_words[:6]), " ".join(item_words[6:])])
    )
    result_df = find_contamination(
        docs_df.coalesce(1),
        make_df(spark, BENCHMARK_SCHEMA, [(1, " ".join(item_words))]),
    )
    actual = [
        row[1:] for row in collect_tuples(result_df, "doc_id", "n_hit", "contaminated")
    ]
    assert actual == [(13, True), (13, False), (0, False), (0, False)]


def test_replaces_merged_spans_by_code_point_offset(spark):
    docs_df = make_documents_df(
        spark, [(1, "🚋 keep A b, c d! é c d"), (2, None), (3, "b c")]
    )
    contamination_df = find_contamination(
        docs_df, make_df(spark, BENCHMARK_SCHEMA, [(1, "a b c"), (2, "c d")])
    )
    actual = collect_tuples(
        replace_spans(contamination_df, "_"), "doc_id", "text", "n_chars"
    )
    assert actual == [(1, "🚋 keep _! é _", 13), (2, None, None), (3, "b c", 3)]
