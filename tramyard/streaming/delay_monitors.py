"""Streaming jobs that monitor delays in decoded snapshots."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tramyard.analytics.arrivals import HAS_RUN_KEY, RUN_KEY
from tramyard.functions.times import from_epoch_seconds
from tramyard.operators.basics import (
    latest,
    aggregate_by,
    summarize_for_join,
    union_all,
)
from tramyard.operators.ordered import last_before, look_back, sum_before
from tramyard.session import cached
from tramyard.storage.merged_table import MergeOnReadTable
from tramyard.streaming.base import StreamJob, deduplicate_stream

_ARRIVAL_DELAYS = "array_compact(e.trip_update.stop_time_update.arrival.delay)"


class RouteDelayWindows(StreamJob):
    """Aggregates predicted arrival delay per route in 15-minute windows sliding every 5 minutes.

    By default there is no watermark, so late snapshots always count. Setting `lateness` to an
    interval such as '2 hours' adds a watermark that finalizes older windows and evicts their state.
    """

    _SCHEMA = (
        "window_start timestamp_ntz, route_id string, n_predictions bigint, n_late bigint, "
        "mean_delay double, max_delay int"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        late: int = 300,
        lateness: str | None = None,
    ):
        super().__init__(spark, folder)
        self.late = late
        self.lateness = lateness
        self.table = MergeOnReadTable(
            spark, self.table_folder, self._SCHEMA, self._newest
        )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        trip_expr = f"struct(coalesce(e.trip_update.trip.route_id, '') AS route_id, {_ARRIVAL_DELAYS} AS delays)"
        snapshots = messages.filter(
            f"feed = 'trip' AND header_time BETWEEN 1 AND {2**31 - 1}"
        )
        snapshots = snapshots.selectExpr(
            "load_id",
            "timestamp_seconds(header_time) AS event_time",
            f"transform(entity, e -> {trip_expr}) AS trips",
        )
        if self.lateness:
            snapshots = snapshots.withWatermark("event_time", self.lateness)
        delays = (
            deduplicate_stream(snapshots, ["load_id", "event_time"])
            .selectExpr("event_time", "inline(trips)")
            .selectExpr("event_time", "route_id", "explode(delays) AS delay")
        )
        windows = aggregate_by(
            delays,
            ["window(event_time, '15 minutes', '5 minutes')", "route_id"],
            n_predictions="count(*)",
            n_late=f"count_if(delay > {self.late})",
            mean_delay="avg(delay)",
            max_delay="max(delay)",
        )
        start_expr = from_epoch_seconds("unix_seconds(window.start)")
        updated_windows = windows.selectExpr(
            f"{start_expr} AS window_start", "* EXCEPT (window)"
        )
        # Merge retried batches too, because Spark commits state only when the batch is consumed.
        return updated_windows.writeStream.outputMode("update").foreachBatch(
            lambda batch, _: self.table.merge(batch)
        )

    @staticmethod
    def _newest(versions: DataFrame) -> DataFrame:
        """Return each window's latest version, ordered by `n_predictions`, which only increases."""
        metric_columns = ["n_predictions", "n_late", "mean_delay", "max_delay"]
        return latest(
            versions, ["window_start", "route_id"], ["n_predictions"], metric_columns
        )

    def read(self) -> DataFrame:
        return self.table.read()


def detect_late_run_alarms(
    readings: DataFrame, raise_threshold: int = 300, clear_threshold: int = 240
) -> DataFrame:
    """Detect alarms from each run's readings (`load_id`, `delay` and count `n`), in load order.

    An alarm opens at a delay of `raise_threshold` or more and clears at `clear_threshold` or less;
    this hysteresis prevents flapping. Readings that share the same next clearing reading contain at
    most one alarm, starting at the first to reach `raise_threshold`, so a group-by can find it.
    """
    with_lookahead = look_back(
        readings,
        RUN_KEY,
        ["~load_id"],
        cleared_load_id=last_before(f"IF(delay <= {clear_threshold}, load_id, NULL)"),
        n_later=sum_before("n"),
    ).fillna({"n_later": 0})
    high_delay_filter = f"FILTER (WHERE delay >= {raise_threshold})"
    candidate_alarms = aggregate_by(
        with_lookahead.filter(f"delay > {clear_threshold}"),
        [*RUN_KEY, "cleared_load_id"],
        opened_load_id=f"min(load_id) {high_delay_filter}",
        n_readings=f"max(n_later + n) {high_delay_filter} - min(n_later)",
        peak_delay="max(delay)",
    )
    return candidate_alarms.filter("opened_load_id IS NOT NULL")


class LateRunAlarms(StreamJob):
    """Maintains one alarm for each continuous period in which a run is late.

    Per-run state holds the last load and the open alarm, which is enough for in-order batches. An
    out-of-order snapshot can split or merge earlier alarms, so all readings are also stored,
    bucketed by service day, and the affected runs are recomputed from that history.
    """

    _RUN_SCHEMA = "source_id bigint, trip_id string, trip_start_date string"
    _ALARM = "opened_load_id bigint, cleared_load_id bigint, n_readings bigint, peak_delay int"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)

        def create_bucketed_table(
            path: str, columns_ddl: str, resolve: Callable, **options: int
        ) -> MergeOnReadTable:
            schema = f"{self._RUN_SCHEMA}, {columns_ddl}"
            return MergeOnReadTable(
                spark, path, schema, resolve, "trip_start_date", **options
            )

        self.readings = create_bucketed_table(
            f"{folder}/readings", "load_id bigint, delay int", _deduplicate_readings
        )
        alarm_ddl = f"{self._ALARM}, batch_id bigint, afresh_in bigint"
        self.alarms = create_bucketed_table(self.table_folder, alarm_ddl, self._newest)
        state_ddl = (
            "last_load_id bigint, open struct<load_id bigint, delay int, n bigint>"
        )
        self.runs = create_bucketed_table(
            f"{folder}/runs",
            f"{state_ddl}, batch_id bigint",
            _get_latest_state,
            compact_every=1,
        )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        trip_delays = (
            messages.filter("feed = 'trip'")
            .selectExpr("source_id", "load_id", "posexplode(entity) AS (entity_pos, e)")
            .selectExpr(
                "* EXCEPT (e)",
                "e.trip_update.trip.trip_id",
                "e.trip_update.trip.start_date AS trip_start_date",
                f"get({_ARRIVAL_DELAYS}, 0) AS delay",
            )
            .filter(f"{HAS_RUN_KEY} AND delay IS NOT NULL")
        )
        return trip_delays.writeStream.foreachBatch(self._update)

    def _update(self, trip_delays: DataFrame, batch_id: int) -> None:
        with cached(
            aggregate_by(
                trip_delays, [*RUN_KEY, "load_id"], delay="min_by(delay, entity_pos)"
            )
        ) as new_readings:
            self.readings.merge(new_readings, batch_id)
            load_ranges = aggregate_by(
                new_readings, RUN_KEY, first="min(load_id)", last="max(load_id)"
            )
            with_state = load_ranges.join(
                _get_latest_state(self.runs.versions(near=new_readings)),
                [*RUN_KEY],
                "left",
            )
            needs_recompute_expr = "(first <= last_load_id) IS TRUE AS is_afresh"
            with cached(
                with_state.drop("batch_id").selectExpr("*", needs_recompute_expr)
            ) as runs:
                self._advance(runs, new_readings, batch_id)

    def _advance(self, runs: DataFrame, new_readings: DataFrame, batch_id: int) -> None:
        """Merge alarms before run state, so that a retried batch starts from the same state."""
        out_of_order_runs = runs.filter("is_afresh")
        readings = new_readings
        if not out_of_order_runs.isEmpty():
            history = self.readings.versions(near=out_of_order_runs).join(
                out_of_order_runs, [*RUN_KEY], "semi"
            )
            readings = _deduplicate_readings(new_readings.unionByName(history))
        # Carry each open alarm forward as a single pre-aggregated reading at its peak delay.
        carried_forward = runs.filter("NOT is_afresh AND open IS NOT NULL").select(
            *RUN_KEY, "open.*"
        )
        detected_alarms = detect_late_run_alarms(
            union_all([readings.selectExpr("*", "1L AS n"), carried_forward])
        )

        batch_id_expr = f"{batch_id}L AS batch_id"
        with cached(detected_alarms) as alarms:
            recompute_batch_expr = f"IF(is_afresh, {batch_id}L, 0) AS afresh_in"
            self.alarms.merge(
                alarms.join(runs, [*RUN_KEY]).selectExpr(
                    "*", batch_id_expr, recompute_batch_expr
                ),
                batch_id,
            )
            summary_expr = "struct(opened_load_id AS load_id, peak_delay AS delay, n_readings AS n)"
            open_alarms = alarms.filter("cleared_load_id IS NULL").selectExpr(
                *RUN_KEY, f"{summary_expr} AS open"
            )
            last_loads = runs.selectExpr(
                *RUN_KEY, "greatest(last, last_load_id) AS last_load_id", batch_id_expr
            )
            self.runs.merge(last_loads.join(open_alarms, [*RUN_KEY], "left"), batch_id)

    @staticmethod
    def _newest(alarms: DataFrame) -> DataFrame:
        """Return the latest version of each alarm written since its run was last recomputed.

        A run that had alarms always retains at least one, so the batch of its last recomputation
        can be derived from the alarm versions.
        """
        last_recompute = summarize_for_join(alarms, RUN_KEY, afresh_in="max(afresh_in)")
        valid_versions = (
            alarms.drop("afresh_in")
            .join(last_recompute, [*RUN_KEY])
            .filter("batch_id >= afresh_in")
        )
        value_columns = [
            "cleared_load_id",
            "n_readings",
            "peak_delay",
            "batch_id",
            "afresh_in",
        ]
        return latest(
            valid_versions, [*RUN_KEY, "opened_load_id"], ["batch_id"], value_columns
        )

    def read(self) -> DataFrame:
        return self.alarms.read().drop("batch_id", "afresh_in")


def _deduplicate_readings(readings: DataFrame) -> DataFrame:
    return readings.distinct()


def _get_latest_state(versions: DataFrame) -> DataFrame:
    return latest(versions, RUN_KEY, ["batch_id"], ["last_load_id", "open", "batch_id"])
