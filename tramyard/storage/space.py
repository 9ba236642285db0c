"""Find the unreferenced files of a table set and reclaim their space.

Replacement, expiration, deduplication and compaction all remove parts from a table but retain their
files for readers of earlier commits. Failed writes leave orphan files that were never committed.
"""

from datetime import UTC, datetime, timedelta
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from tramyard.functions.fields import literal
from tramyard.operators.basics import aggregate_by, summarize_for_join
from tramyard.session import materialize
from tramyard.sources.listing import list_tree
from tramyard.storage.table_set import WRITE_NAME, TableSet


class ReclaimResult(NamedTuple):
    """The number of bytes freed, and the unused directories `left` for external cleanup."""

    n_bytes: int
    left: DataFrame


def list_written_files(tables: TableSet) -> DataFrame:
    """List every existing file written by a change to `tables`, whether referenced or not.

    Each row has `table_name`, `path`, `n_bytes`, `modified_at`, the `write` directory, and `part`,
    the direct child of that directory that is or contains the file. Adopted files and unrelated
    files under the root are excluded.
    """
    root = literal(str(tables.root))
    path_pattern = rf"^/(?:{'|'.join(tables.schemas)})/{WRITE_NAME}/"
    return (
        list_tree(tables.root)
        .filter(f"place RLIKE r'{path_pattern}'")
        .selectExpr(
            "split_part(place, '/', 2) AS table_name",
            f"{root} || place AS path",
            "n_bytes",
            "modified_at",
            f"{root} || substring_index(place, '/', 3) AS write",
            f"{root} || substring_index(place, '/', 4) AS part",
        )
    )


def find_unused_dirs(
    tables: TableSet, grace_period: timedelta = timedelta()
) -> DataFrame:
    """Return each `folder`, with its `n_bytes`, not referenced or modified within `grace_period`.

    These are safe to delete provided that no reader or writer runs longer than the grace period.
    Finding them requires only the root path, so any later job can do it.
    """
    cutoff = datetime.now(UTC) - grace_period
    parts_df = aggregate_by(
        list_written_files(tables),
        ["write", "part"],
        n_bytes="sum(n_bytes)",
        touched="max(modified_at)",
    )
    referenced_df = _dirs_to_df(tables, "part", tables.folders_used_since(cutoff))
    flagged_df = materialize(
        parts_df.join(
            referenced_df.selectExpr("part", "true AS is_used"), "part", "left"
        )
    )
    writes_df = summarize_for_join(
        flagged_df, ["write"], n_used="count(is_used)", last="max(touched)"
    )
    inactive_writes_df = writes_df.filter(
        f"last <= TIMESTAMP_NTZ '{cutoff.replace(tzinfo=None)}'"
    )
    unused_df = flagged_df.filter("is_used IS NULL").join(inactive_writes_df, "write")
    deletable_df = unused_df.filter("n_used = 0 OR startswith(part, write || '/part=')")
    dir_expr = "IF(n_used = 0, write, part) AS folder"
    return aggregate_by(deletable_df, [dir_expr], n_bytes="sum(n_bytes)")


def reclaim_space(tables: TableSet, grace_period: timedelta) -> ReclaimResult:
    """Delete the directories from `find_unused_dirs` that this `tables` instance wrote.

    Tramyard never deletes files written by another run, so those directories are only returned.
    Nothing is committed and no referenced file is touched, so readers are unaffected even if this
    is interrupted.
    """
    unused_df = materialize(find_unused_dirs(tables, grace_period))
    owned_df = _dirs_to_df(tables, "folder", tables.own_folders.paths())
    dirs_to_delete = unused_df.join(owned_df, "folder", "semi").collect()
    for path, _ in dirs_to_delete:
        tables.own_folders.remove(path)
    return ReclaimResult(
        sum(n_bytes for _, n_bytes in dirs_to_delete),
        unused_df.join(owned_df, "folder", "anti"),
    )


def _dirs_to_df(tables: TableSet, column: str, dirs: set[str]) -> DataFrame:
    return tables.spark.createDataFrame(pa.table({column: pa.array(dirs, pa.string())}))
