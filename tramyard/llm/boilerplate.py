"""Remove boilerplate lines that occur on many sites, using only Spark SQL.

A line repeated within one site may be content; a line on many sites is a cookie notice, a licence
or a menu. Distinct sites per line are estimated with a HyperLogLog sketch, so even the most
frequent line costs one small sketch per task. Only lines near the threshold are counted exactly.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    btrim,
    col,
    get,
    isnotnull,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from tramyard.llm.families import find_multi_family_lines
from tramyard.llm.frames import (
    fingerprint,
    row_key,
    materialize,
    unpack_row,
    pack_row,
    with_text,
)
from tramyard.operators.basics import aggregate_by, summarize_for_join

# Estimates within this many standard errors of the threshold are verified with an exact count.
_MARGIN_STD_ERRORS = 6


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 4,
    site: Column | str = "source",
    sketch_bits: int = 10,
    count_as: str | None = "n_lines_removed",
    count_copies_once: bool = False,
) -> DataFrame:
    """Remove every line that occurs on at least `min_sites` sites from all texts.

    Returns every row of `docs`, including duplicates, with the cleaned `text` and, if `count_as` is
    set, a column of that name with the number of lines removed. Other columns are preserved. Texts
    are split on line feeds, and lines are compared after trimming spaces, tabs and carriage
    returns; blank lines are always kept. A null text stays null, and an all-boilerplate text
    becomes empty. A row with a null site does not affect the counts but is still cleaned. Ids may
    be null or duplicated, and empty input gives empty output.

    The lines of an article copied by many sites are all frequent too. With `count_copies_once`, a
    line must also occur in `min_sites` families (clusters of duplicate documents). Exact and near
    duplicates then keep the article and lose the same boilerplate, so document deduplication can
    keep one of them. Pages with a few unique words are not considered duplicates, however long
    their shared boilerplate is.
    """
    lines = materialize(explode_lines(docs, site), "lines")
    frequent_lines = materialize(
        find_frequent_lines(lines, min_sites, sketch_bits), "boilerplate"
    )
    boilerplate = lines.join(frequent_lines, "line_hash", "semi")
    if count_copies_once:
        boilerplate = _filter_by_family_count(
            docs, materialize(boilerplate, "widespread"), min_sites
        )
    has_boilerplate = isnotnull("cut")
    text = when(has_boilerplate, _join_remaining_lines()).otherwise(col("row.text"))
    count_col = (
        {count_as: when(has_boilerplate, size("cut")).otherwise(0).cast("long")}
        if count_as
        else {}
    )
    return with_text(
        unpack_row(_mark_lines_to_remove(docs, boilerplate), text=text, **count_col),
        col("text"),
    )


def explode_lines(docs: DataFrame, site: Column | str = "source") -> DataFrame:
    """Return one row per non-blank line, with `row_key`, `position`, `site_hash`, `line_hash`."""
    site_hash = when(isnotnull(site), xxhash64(site))
    trimmed_line = btrim("line", lit(" \t\r"))
    return (
        docs.select(row_key().alias("row_key"), site_hash.alias("site_hash"), "text")
        .select("*", posexplode(split("text", "\n")).alias("position", "line"))
        .filter(trimmed_line != "")
        .select(
            "row_key",
            "position",
            "site_hash",
            fingerprint(trimmed_line).alias("line_hash"),
        )
    )


def find_frequent_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int = 10
) -> DataFrame:
    """Return `line_hash`, `n_sites` and `is_exact` for each line on at least `min_sites` sites.

    A sketch has `2 ** sketch_bits` registers. With smaller sketches, more lines need exact counts.
    """
    if min_sites < 2:
        raise ValueError("min_sites must be at least 2")
    margin = math.ceil(
        min_sites * _MARGIN_STD_ERRORS * 1.04 / math.sqrt(1 << sketch_bits)
    )
    estimate_expr = f"hll_sketch_estimate(hll_sketch_agg(site_hash, {sketch_bits}))"
    approx_counts = aggregate_by(
        lines, ["line_hash"], n_sites=estimate_expr, n_seen="count(site_hash)"
    )
    candidates = approx_counts.filter(
        f"n_seen >= {min_sites} AND n_sites >= {min_sites - margin}"
    )
    estimates = materialize(candidates.drop("n_seen"), "spread")

    above_margin = col("n_sites") >= min_sites + margin
    borderline = lines.join(estimates.filter(~above_margin), "line_hash", "semi")
    exact_counts = aggregate_by(
        borderline, ["line_hash"], n_sites="count(DISTINCT site_hash)"
    )
    confirmed = exact_counts.filter(col("n_sites") >= min_sites).withColumn(
        "is_exact", lit(True)
    )
    return (
        estimates.filter(above_margin)
        .withColumn("is_exact", lit(False))
        .unionByName(confirmed)
    )


def _filter_by_family_count(
    docs: DataFrame, lines: DataFrame, min_families: int
) -> DataFrame:
    """Keep the rows of `lines` whose line occurs in at least `min_families` duplicate clusters."""
    matched_docs = _mark_lines_to_remove(
        docs, lines, line_hashes="collect_set(line_hash)"
    ).filter("cut IS NOT NULL")
    texts = matched_docs.select(
        "row_key",
        fingerprint(col("row.text")).alias("node"),
        "line_hashes",
        _join_lines_at(sort_array("cut")).alias("spread"),
        _join_remaining_lines().alias("own"),
    )
    multi_family_lines = materialize(
        find_multi_family_lines(texts, min_families), "across-families"
    )
    return lines.join(multi_family_lines, "line_hash", "semi")


def _mark_lines_to_remove(
    docs: DataFrame, lines: DataFrame, **extra_aggs: str
) -> DataFrame:
    """Return each `row` with its `row_key`, split `lines` and the positions to remove as `cut`."""
    removals = summarize_for_join(
        lines, ["row_key"], cut="collect_set(position)", **extra_aggs
    )
    return (
        docs.select(pack_row(), row_key().alias("row_key"))
        .join(materialize(removals, "cuts"), "row_key", "left")
        .withColumn("lines", split("row.text", "\n"))
    )


def _join_lines_at(positions: Column) -> Column:
    return array_join(
        transform(positions, lambda position: get("lines", position)), "\n"
    )


def _join_remaining_lines() -> Column:
    return _join_lines_at(array_except(sequence(lit(0), size("lines") - 1), "cut"))
