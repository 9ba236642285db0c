"""Spark session setup and helpers for shared scratch space, caching and concurrent actions."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tramyard.locations import Location

Action = Callable[[], object]

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle to the next stage.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep Arrow batches small: a decoded snapshot is several times the size of its payload.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_CACHED_PLAN_PARTITIONING_KEY = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
)
_CONF_LOCK = threading.RLock()


def get_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs also accept any other session."""
    settings = {**SESSION_DEFAULTS, **(conf or {})}
    return SparkSession.builder.appName("tramyard").config(map=settings).getOrCreate()


def create_local_session(
    cores: int, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local-mode session tuned for small datasets."""
    local_conf = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.buffer.pageSize": "2m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
    }
    return get_session({**local_conf, **(conf or {})})


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in a single process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir() or ""
    if configured_dir and not current_dir.startswith(
        f"{Location(spark, configured_dir).qualified()}/"
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tramyard-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty shared directory that exists for the lifetime of the application."""
    scratch_dir = (
        Location(spark, get_shared_dir(spark)) / f"{prefix}-{uuid.uuid4().hex}"
    )
    scratch_dir.make_temporary()
    return str(scratch_dir)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: str
) -> tuple[DataFrame, dict]:
    """Checkpoint `rows` and return it with the aggregate `metrics` observed in the same pass."""
    observation = Observation()
    metric_columns = (F.expr(expr).alias(name) for name, expr in metrics.items())
    checkpointed_df = materialize(rows.observe(observation, *metric_columns))
    return checkpointed_df, observation.get


def materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` to a new Parquet table at `path` and read it back.

    Use this instead of `materialize` in loops. A checkpoint inherits Spark's size estimate, which
    joins multiply on every iteration until computing it takes longer than the iteration itself.
    """
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply `settings` to the session and restore the previous values on exit."""
    with _CONF_LOCK:
        previous_conf = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in previous_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame, keep_partitioning: bool = False) -> Iterator[DataFrame]:
    """Cache `rows` within a `with` block, unless already cached. Lost partitions are recomputed.

    Unless `keep_partitioning` is set, a small batch is coalesced into a few partitions instead of
    using the session's full shuffle partition count.
    """
    if rows.is_cached:
        yield rows
        return
    with temporary_conf(
        rows.sparkSession, {_CACHED_PLAN_PARTITIONING_KEY: str(not keep_partitioning)}
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Sequence[Action], max_workers: int = 8
) -> list:
    """Run independent Spark actions concurrently, so that short jobs share the executors.

    Returns the results in input order. Errors are raised only after all running actions finish.
    """
    if max_workers == 1 or len(actions) < 2:
        return [action() for action in actions]
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
