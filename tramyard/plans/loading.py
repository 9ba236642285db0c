"""Jobs that ingest feed snapshots into the five feed tables."""

from pyspark.sql import DataFrame, SparkSession

from tramyard.derived.routines import summarize_sources
from tramyard.ingest import keys, validation
from tramyard.ingest.flatten import FlattenOptions
from tramyard.ingest.job import ingest, replay_archive
from tramyard.ingest.loader import Loader
from tramyard.ingest.maintenance import get_current_loads
from tramyard.ingest.settings import Settings
from tramyard.ingest.snapshots import group_by_load, decode_feeds
from tramyard.operators.basics import aggregate_by, union_all
from tramyard.plans.common import open_seeded_store
from tramyard.schemas import (
    ALERTS,
    ENTITY_SELECTORS,
    STOP_TIME_UPDATES,
    TRIP_UPDATES,
    VEHICLE_POSITIONS,
    FeedTable,
)
from tramyard.session import create_scratch_dir, materialize_to_parquet
from tramyard.sources.dataset import Dataset
from tramyard.storage.archive import FileArchive
from tramyard.storage.feed_store import (
    FeedStore,
    count_rows_by_table,
    with_table_row_counts,
)
from tramyard.streaming.ingestion import IngestStream
from tramyard.streaming.replay import StreamReplay


def ingest_replace_current(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite each source's rows with its latest valid load, and archive the files and logs.

    After the commit, a post-load routine summarizes the sources.
    Returns one row per source with the replacement load, if any, and per-table row counts.
    """
    dataset = Dataset(spark, data_dir)
    output_dir = output or create_scratch_dir(spark, "replace")
    store = open_seeded_store(spark, data_dir, f"{output_dir}/store")
    settings = Settings(
        create_tables=True,
        replace=True,
        routines=(summarize_sources,),
        file_archive=f"{output_dir}/files",
        log_archive=f"{output_dir}/logs",
    )
    ingest(store, settings, dataset["feed_files"], dataset["run_logs"])

    view = store.view()
    sources_df = union_all(
        dataset[name].select("source_id") for name in ("feed_files", "feed_loads")
    )
    new_loads_df = get_current_loads(view.read("feed_loads")).join(
        dataset["feed_loads"], "load_id", "anti"
    )
    source_loads_df = sources_df.distinct().join(new_loads_df, "source_id", "left")
    return with_table_row_counts(source_loads_df, view, "source_id")


def ingest_append_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append every valid load to the store, retaining all earlier loads.

    Returns one row per committed load with an `is_new` flag, per-table row counts and total delay.
    """
    dataset = Dataset(spark, data_dir)
    store = open_seeded_store(
        spark, data_dir, output or create_scratch_dir(spark, "append")
    )
    ingest(store, Settings(), dataset["feed_files"])

    view = store.view()
    existing_loads_df = dataset["feed_loads"].selectExpr("load_id", "true AS known")
    loads_df = view.read("feed_loads").join(existing_loads_df, "load_id", "left")
    flagged_df = loads_df.selectExpr("load_id", "source_id", "known IS NULL AS is_new")
    return with_table_row_counts(flagged_df, view, "load_id", summed=["arrival_delay"])


def ingest_once_restart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the available files and stop, then restart the stream to ingest the remaining files.

    Returns every committed load with its per-table row counts.
    """
    output_dir = output or create_scratch_dir(spark, "restart")
    store = FeedStore(spark, f"{output_dir}/store")
    settings = Settings(create_tables=True, file_archive=f"{output_dir}/files")
    replay = StreamReplay(
        [Dataset(spark, data_dir)["feed_files"]], ["load_id", "feed"], n_deliveries=2
    )
    replay.run(IngestStream(store, settings, create_scratch_dir(spark, "progress")))

    view = store.view()
    return with_table_row_counts(
        view.read("feed_loads").drop("loaded_at"), view, "load_id"
    )


def ingest_continuous(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Poll continuously for new files, so the tables always hold each source's latest load.

    The stream is restarted once during the run. Returns the final vehicle positions, each with
    its entity index in the source file.
    """
    output_dir = output or create_scratch_dir(spark, "continuous")
    store = FeedStore(spark, f"{output_dir}/store")
    settings = Settings(create_tables=True, replace=True, poll_seconds=0.1)
    replay = StreamReplay(
        [Dataset(spark, data_dir)["feed_files"]], ["load_id", "feed"], n_deliveries=3
    )
    job = IngestStream(store, settings, create_scratch_dir(spark, "progress"))
    before_restart, after_restart = (0, 1), (2,)
    for batch_ids in (before_restart, after_restart):
        query = job.keep_polling(*replay.streams)
        try:
            for batch_id in batch_ids:
                replay.deliver(batch_id)
                query.processAllAvailable()
        finally:
            query.stop()

    # Vehicle rows have no child rows, so surrogate keys are consecutive within a snapshot.
    positions_df = store.view().read("vehicle_positions")
    min_oids_df = aggregate_by(positions_df, ["load_id"], first_oid="min(oid)")
    return positions_df.join(min_oids_df, "load_id").selectExpr(
        "source_id",
        "int(oid - first_oid) AS entity_pos",
        "load_id",
        "vehicle_id",
        "trip_id",
        "route_id",
        "position_latitude",
        "position_longitude",
        "feed_time",
    )


def archive_replay(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive the feed files, then backfill a new store from the archive alone.

    Returns row and load counts per table, source and feed date.
    """
    output_dir = output or create_scratch_dir(spark, "backfill")
    settings = Settings(create_tables=True, file_archive=f"{output_dir}/files")
    FileArchive(spark, settings.file_archive).add(
        Dataset(spark, data_dir)["feed_files"]
    )
    store = FeedStore(spark, f"{output_dir}/store")
    replay_archive(store, settings)

    row_counts_df = count_rows_by_table(
        store.view(), ["source_id", "date(feed_time) AS feed_date", "load_id"]
    )
    return aggregate_by(
        row_counts_df,
        ["table_name", "source_id", "feed_date"],
        n_rows="sum(n_rows)",
        n_loads="count(*)",
    )


def ingest_drop_bad_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid rows and their child rows, and store the rest of each load.

    Returns kept and dropped row counts per load and table.
    """
    store = FeedStore(spark, output or create_scratch_dir(spark, "lenient"))
    settings = Settings(create_tables=True, drop_bad_rows=True)
    Loader(store, settings).load_messages(Dataset(spark, data_dir)["feed_messages"])

    view = store.view()
    dropped_df = view.read("dropped_rows").select("load_id", "table_name")
    return aggregate_by(
        union_all([count_rows_by_table(view, ["load_id"]), dropped_df]),
        ["load_id", "table_name"],
        n_kept="coalesce(sum(n_rows), 0)",
        n_dropped="count_if(n_rows IS NULL)",
    )


def load_trip_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one row per trip feed entity in the valid loads, with its index in the file."""
    return _load_table(spark, data_dir, output, TRIP_UPDATES, "source_id")


def load_stop_time_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one row per stop time update in the valid loads, with a trip update foreign key."""
    return _load_table(
        spark, data_dir, output, STOP_TIME_UPDATES, "child_pos AS stop_pos"
    )


def load_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None, language: str = "it"
) -> DataFrame:
    """Write one row per alert in the valid loads, with its first period and text in `language`."""
    return _load_table(
        spark, data_dir, output, ALERTS, "source_id", FlattenOptions(language)
    )


def load_entity_selectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one row per agency, route, stop or trip affected by an alert in the valid loads."""
    return _load_table(
        spark, data_dir, output, ENTITY_SELECTORS, "child_pos AS selector_pos"
    )


def load_vehicle_positions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one row per vehicle feed entity in the valid loads, with its index in the file."""
    return _load_table(spark, data_dir, output, VEHICLE_POSITIONS, "source_id")


def _load_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    table: FeedTable,
    origin: str,
    options: FlattenOptions = FlattenOptions(),
) -> DataFrame:
    """Load one feed table to Parquet in a single pass, with the lineage columns first."""
    files_df = Dataset(spark, data_dir)["feed_files"]
    output_dir = output or create_scratch_dir(spark, "load")
    keyed_df = group_by_load(files_df).join(
        keys.allocate_key_blocks(files_df), "load_id"
    )
    loads_df = decode_feeds(keyed_df, in_full=[table.feed])
    valid_df = validation.validate_loads(loads_df, options).filter("accepted")
    value_columns = [
        name for name in table.column_names if name not in ("load_id", "source_id")
    ]
    columns = ["load_id", "entity_pos", origin, *value_columns]
    table_df = keys.build_keyed_rows(valid_df, table, options).selectExpr(*columns)
    return materialize_to_parquet(table_df, f"{output_dir}/{table.name}")


def row_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values in the decoded snapshots that violate a column's type or width constraint."""
    return validation.find_violations(Dataset(spark, data_dir)["feed_messages"])


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the surrogate key and parent key of every row in the decoded snapshots."""
    return keys.compute_row_keys(Dataset(spark, data_dir)["feed_messages"])
