"""Distinguish lines shared by unrelated texts from lines repeated by copies, in pure Spark SQL.

The texts containing a line are greedily clustered into **families**, one per pass. The text with
the least content of its own, such as the original of a set of copies, becomes the representative
(`founder`), and every remaining copy of it joins its family. Each pass therefore compares each text
with a single representative, on their full shingle sets. A line spans many families if texts still
remain after a few passes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    arrays_zip,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    size,
    transform,
)

from tramyard.llm.frames import materialize
from tramyard.operators.basics import summarize_for_join

_SHINGLE_WORDS = 3

# Texts are copies if they reach this similarity both overall and in their own content. It is looser
# than a near-duplicate threshold, because a heavily edited copy still repeats the original's lines.
EDITED_COPY_THRESHOLD = 1 / 3

# Texts are also copies at this overall similarity, unless both have more unmatched shingles than a
# one-word edit produces. An article with an added comment is a copy, but two short pages with the
# same long notice are not.
NEAR_COPY_THRESHOLD = 0.75

_INTERSECTION_SQL = "(met_own_a + met_spread_a)"
_SIMILARITY_SQL = f"try_divide({_INTERSECTION_SQL}, own_a + spread_a + own_b + spread_b - {_INTERSECTION_SQL})"
_IS_COPY_SQL = f"""
    {_SIMILARITY_SQL} >= {EDITED_COPY_THRESHOLD}
        AND try_divide(met_own_a + met_own_b, own_a + own_b) >= {EDITED_COPY_THRESHOLD}
    OR {_SIMILARITY_SQL} >= {NEAR_COPY_THRESHOLD}
        AND least(own_a - met_own_a, own_b - met_own_b) <= {_SHINGLE_WORDS}"""


def find_multi_family_lines(texts: DataFrame, min_families: int) -> DataFrame:
    """Return the `line_hash` of each line that occurs in at least `min_families` families.

    Each row of `texts` has a `row_key`, a `node` shared by identical texts, the `line_hashes` of
    its frequent lines, the text of those lines in `spread`, and its remaining lines in `own`. Words
    are compared in lowercase, ignoring punctuation. Duplicate rows count once, a text without words
    matches only its exact duplicates, and empty input returns no rows.
    """
    tokenized = texts.withColumns({part: _words(part) for part in ("own", "spread")})
    shingled = tokenized.withColumns(
        {part: _hash_shingles(part) for part in ("own", "spread")}
    )
    shingle_sets = materialize(
        shingled.withColumn("own", array_except("own", "spread")), "shingle-sets"
    )
    rank_expr = (
        "struct(size(spread) / (size + 1) AS share, size, node, row_key) AS holder"
    )
    line_texts = shingle_sets.selectExpr(
        "*", "size(own) + size(spread) AS size"
    ).selectExpr("explode(line_hashes) AS line_hash", rank_expr)
    for _ in range(min_families - 1):
        line_texts = _drop_top_family(line_texts, shingle_sets)
    return line_texts.select("line_hash").distinct()


def _words(text_col: str) -> Column:
    return regexp_extract_all(
        lower(make_valid_utf8(text_col)), lit(r"[\p{L}\p{N}]+"), 0
    )


def _hash_shingles(words_col: str) -> Column:
    """Return the distinct shingle hashes. A shingle starts at every word, including the last."""
    shifted = (
        F.slice(words_col, start + 1, size(words_col))
        for start in range(_SHINGLE_WORDS)
    )
    return array_distinct(
        transform(arrays_zip(*shifted), lambda shingle: F.hash(shingle))
    )


def _drop_top_family(line_texts: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Remove each line's top-ranked text and its copies from `line_texts`."""
    representatives = summarize_for_join(
        line_texts, ["line_hash"], founder="max(holder)"
    )
    pairs = line_texts.join(representatives, "line_hash").filter(
        "holder.node <> founder.node"
    )
    pairs = pairs.selectExpr("*", "holder.row_key AS key_a", "founder.row_key AS key_b")
    size_cols = "holder.size, founder.size"
    candidate_pairs = pairs.filter(
        f"least({size_cols}) >= {EDITED_COPY_THRESHOLD} * greatest({size_cols})"
    )

    def select_side(side: str, df: DataFrame) -> DataFrame:
        return df.selectExpr(f"row_key AS key_{side}", f"struct(own, spread) AS {side}")

    representative_sets = shingle_sets.join(
        representatives.select("founder.row_key"), "row_key", "semi"
    )
    pair_shingles = (
        candidate_pairs.select("key_a", "key_b")
        .distinct()
        .join(select_side("a", shingle_sets), "key_a")
        .join(
            materialize(
                select_side("b", representative_sets).dropDuplicates(["key_b"]),
                "founders",
            ),
            "key_b",
        )
    )
    copies = materialize(_compute_overlaps(pair_shingles), "overlaps").filter(
        _IS_COPY_SQL
    )
    remaining = pairs.join(copies, ["key_a", "key_b"], "anti")
    return materialize(remaining.select(line_texts.columns), "holders")


def _compute_overlaps(pairs: DataFrame) -> DataFrame:
    """Compute the size of each part of texts `a` and `b`, and its overlap with the other text."""
    size_exprs = (
        f"size({side}.{part}) AS {part}_{side}"
        for side in "ab"
        for part in ("own", "spread")
    )
    overlap_exprs = (
        f"size(array_intersect({side}.{part}, {other}.own || {other}.spread)) AS met_{part}_{side}"
        for side, part, other in (
            ("a", "own", "b"),
            ("b", "own", "a"),
            ("a", "spread", "b"),
        )
    )
    return pairs.selectExpr("key_a", "key_b", *size_exprs, *overlap_exprs)
