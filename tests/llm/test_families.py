"""Test boilerplate removal, with and without near-duplicate clustering, against plain Python."""

import re
from collections import defaultdict
from hashlib import sha256

import pytest

from tests.compare import collect_tuples
from tramyard.llm.boilerplate import remove_boilerplate
from tramyard.llm.frames import read_table


def content(line: str) -> str:
    return line.strip(" \t\r")


def shingles(lines: list[str]) -> set[tuple]:
    words = re.findall(r"[^\W_]+", "\n".join(lines).lower())
    return {tuple(words[start : start + 3]) for start in range(len(words))}


class Holder:
    def __init__(self, text: str, frequent_lines: set[str]):
        lines = text.split("\n")
        frequent_shingles = shingles(
            [line for line in lines if content(line) in frequent_lines]
        )
        self.own = (
            shingles([line for line in lines if content(line) not in frequent_lines])
            - frequent_shingles
        )
        self.whole = self.own | frequent_shingles
        size = len(self.whole)
        self.rank = (
            len(frequent_shingles) / (size + 1),
            size,
            sha256(text.encode()).digest(),
        )

    def is_copy_of(self, other: "Holder") -> bool:
        similarity = len(self.whole & other.whole) / max(
            len(self.whole | other.whole), 1
        )
        unmatched_counts = len(self.own - other.whole), len(other.own - self.whole)
        n_own = len(self.own) + len(other.own)
        own_content_overlaps = 0 < n_own <= 3 * (n_own - sum(unmatched_counts))
        return (own_content_overlaps and 3 * similarity >= 1) or (
            similarity >= 0.75 and min(unmatched_counts) <= 3
        )


def count_families(docs: list[Holder]) -> int:
    representatives = []
    for doc in sorted(docs, key=lambda doc: doc.rank, reverse=True):
        if not any(map(doc.is_copy_of, representatives)):
            representatives.append(doc)
    return len(representatives)


@pytest.mark.parametrize("count_copies_once", [False, True])
def test_boilerplate_removal_matches_reference_on_sample(
    spark, sample_dir, count_copies_once
):
    docs_df = read_table(spark, sample_dir, "documents")
    rows = collect_tuples(docs_df, "doc_id", "text", "source")
    rows_by_line = defaultdict(list)
    for row in rows:
        for line in set(map(content, row[1].split("\n"))) - {""}:
            rows_by_line[line].append(row)
    boilerplate = frequent_lines = {
        line for line in rows_by_line if len({r[2] for r in rows_by_line[line]}) >= 4
    }
    if count_copies_once:
        docs_by_text = {text: Holder(text, frequent_lines) for _, text, _ in rows}
        docs_by_line = {
            line: {docs_by_text[row[1]] for row in rows_by_line[line]}
            for line in frequent_lines
        }
        boilerplate = {
            line for line in frequent_lines if count_families(docs_by_line[line]) >= 4
        }
        assert set() < boilerplate < frequent_lines

    cleaned_df = remove_boilerplate(docs_df, count_copies_once=count_copies_once)

    assert collect_tuples(cleaned_df, "doc_id", "text") == [
        (
            doc_id,
            "\n".join(
                line for line in text.split("\n") if content(line) not in boilerplate
            ),
        )
        for doc_id, text, _ in rows
    ]
