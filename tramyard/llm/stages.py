"""Run pipeline stages with Parquet checkpoints so that a failed run can be resumed."""

import hashlib
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tramyard.llm.frames import read_table, materialize, materialize_to
from tramyard.locations import Location

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

_FINISHED_MARKER = "_finished"


def run_stages(
    spark: SparkSession,
    stages: Sequence[Stage],
    data_dir: str,
    side_tables: Sequence[str] = (),
    work_dir: str | None = None,
) -> DataFrame:
    """Run `stages` in order on the `documents` table in `data_dir`, checkpointing each to Parquet.

    Without `work_dir`, checkpoints last for the lifetime of the application. With it, they persist
    in `<work_dir>/<stage>-<digest>/` and a run resumes after the last completed stage. The digest
    covers the stage names so far and the files of `documents` and `side_tables`, so changed input
    never reuses stale checkpoints. Code changes require a new `work_dir`. Nothing in `work_dir` is
    ever deleted or overwritten, and output from failed attempts is never read.
    """
    docs = read_table(spark, data_dir, "documents")
    if work_dir is None:
        for name, stage in stages:
            docs = materialize(stage(spark, docs, data_dir), name)
        return docs

    input_dfs = [docs, *(read_table(spark, data_dir, table) for table in side_tables)]
    lineage_hash = hashlib.sha256(
        repr([_fingerprint_table(df) for df in input_dfs]).encode()
    )
    last_checkpoint, pending_stages = None, []
    for name, stage in stages:
        lineage_hash.update(f"/{name}".encode())
        stage_dir = (
            Location(spark, work_dir) / f"{name}-{lineage_hash.hexdigest()[:16]}"
        )
        pending_stages.append((stage, stage_dir))
        if (stage_dir / _FINISHED_MARKER).exists():
            last_checkpoint = stage_dir / (stage_dir / _FINISHED_MARKER).read_text()
            pending_stages = []

    docs = spark.read.parquet(str(last_checkpoint)) if last_checkpoint else docs
    for stage, stage_dir in pending_stages:
        attempt_id = uuid.uuid4().hex
        docs = materialize_to(stage(spark, docs, data_dir), str(stage_dir / attempt_id))
        (stage_dir / _FINISHED_MARKER).publish_text(attempt_id)
    return docs


def _fingerprint_table(df: DataFrame) -> int | None:
    """Hash the path, size and mtime of each non-empty file without reading any data columns."""
    hash_expr = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"
    return (
        df.selectExpr(f"{hash_expr} AS file")
        .distinct()
        .selectExpr("bit_xor(file)")
        .first()[0]
    )
