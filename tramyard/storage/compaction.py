"""Compact the small parts of a partition into a single part with files of a target size."""

from collections import Counter
from collections.abc import Callable, Collection
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tramyard.functions.fields import literal
from tramyard.locations import Location
from tramyard.operators.basics import aggregate_by
from tramyard.storage.table_set import ADOPTED, PART_NAME, Change, View, partition_value

TARGET_FILE_BYTES = 128 << 20


def find_parts_to_compact(parts: Collection[str], min_parts: int = 2) -> list[str]:
    """Return the parts of partitions with at least `min_parts` parts, ignoring adopted files."""
    managed_parts = [part for part in parts if part != ADOPTED]
    part_counts = Counter(map(partition_value, managed_parts))
    return [
        part
        for part in managed_parts
        if part_counts[partition_value(part)] >= min_parts
    ]


def rewrite(
    change: Change,
    table: str,
    parts: Collection[str],
    target_bytes: int = TARGET_FILE_BYTES,
    thin_out: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Rewrite the `parts` that exist in `table` as one part per partition.

    Each partition gets one file per full `target_bytes` of existing data, and at least one. Each
    file is written by its own task and sorted by the table's first column. `thin_out` may filter
    out rows, but must preserve the `part` column.
    """
    file_counts = _get_target_file_counts(change.base, table, parts, target_bytes)
    if not file_counts:
        return
    stored_df = change.base.read(table, parts)
    part_expr = f"substring_index({PART_NAME}, '=', -1) AS part"
    change.drop(table, parts)
    id_ranges = ", ".join(
        f"{literal(value)}, struct({end - n} AS first, {n} AS n)"
        for (value, n), end in zip(
            file_counts.items(), accumulate(file_counts.values())
        )
    )
    filtered_df = thin_out(stored_df.selectExpr("*", part_expr))
    id_range = f"map({id_ranges})[part]"
    file_id = expr(
        f"int({id_range}.first + pmod(xxhash64({', '.join(stored_df.columns)}), {id_range}.n))"
    )
    repartitioned_df = filtered_df.repartitionById(sum(file_counts.values()), file_id)
    change.write(
        table,
        repartitioned_df.sortWithinPartitions("part", stored_df.columns[0]),
        "compacted",
    )


def _get_target_file_counts(
    view: View, table: str, parts: Collection[str], target_bytes: int
) -> dict[str, int]:
    """Return the output file count per partition, keyed by its value as encoded in `PART_NAME`."""
    partition_bytes = Counter()
    for path in view.folders(table, parts):
        part_dir = Location(view.table_set.spark, path)
        partition_bytes[partition_value(part_dir.uri())] += part_dir.n_bytes()
    return {
        value: max(n_bytes // target_bytes, 1)
        for value, n_bytes in partition_bytes.items()
    }


def keep_rows(
    change: Change, table: str, keep: Callable[[DataFrame], DataFrame]
) -> int:
    """Delete the rows of `table` that the `keep` filter rejects, and return the number deleted.

    Only parts with both deleted and retained rows are rewritten. Adopted files are left untouched.
    """
    parts = [part for part in change.base.parts(table) if part != ADOPTED]
    if not parts:
        return 0
    df = change.base.read(table, parts).selectExpr("*", f"{PART_NAME} AS part")
    before_df = df.selectExpr("part", "false AS kept")
    after_df = keep(df).selectExpr("part", "true")
    count_exprs = {"n_kept": "count_if(kept)", "n_lost": "sum(IF(kept, -1, 1))"}
    affected_parts = (
        aggregate_by(before_df.union(after_df), ["part"], **count_exprs)
        .filter("n_lost > 0")
        .collect()
    )
    change.drop(table, (row.part for row in affected_parts))
    rewrite(
        change, table, [row.part for row in affected_parts if row.n_kept], thin_out=keep
    )
    return sum(row.n_lost for row in affected_parts)
