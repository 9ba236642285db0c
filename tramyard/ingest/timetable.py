"""Load a static GTFS timetable into the reference tables for the real-time data.

An invalid record is quarantined with the first of these reasons that applies:

- `unreadable`: its number of values does not match the header;
- `missing:<column>` or `invalid:<column>`: a key is empty, or a value cannot be cast to its type;
- `repeated_key`: another record has the same key but different values, and sorts before it;
- `unknown_trip`, `unknown_route` or `unknown_stop`: it references a record that was not loaded.

Identical records are deduplicated. Ids are matched exactly, and strings are not trimmed.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from tramyard.locations import Location
from tramyard.operators.basics import aggregate_by, summarize_for_join, union_all
from tramyard.session import (
    run_concurrently,
    create_scratch_dir,
    materialize_to_parquet,
)
from tramyard.sources.text_tables import read_text_table
from tramyard.storage.timetable import Timetable


class _FileSpec(NamedTuple):
    """A file's column types, primary key (`key`) and required foreign keys (`references`)."""

    columns: dict[str, str]
    key: tuple[str, ...]
    references: tuple[str, ...] = ()


# The GTFS Schedule files and columns that the tables are built from.
_FILE_SPECS = {
    "routes": _FileSpec(
        {
            "route_id": "text",
            "agency_id": "text",
            "route_long_name": "text",
            "route_type": "int",
        },
        key=("route_id",),
    ),
    "stops": _FileSpec(
        {
            "stop_id": "text",
            "stop_name": "text",
            "stop_lat": "double",
            "stop_lon": "double",
        },
        key=("stop_id",),
    ),
    "trips": _FileSpec(
        {"trip_id": "text", "route_id": "text", "service_id": "text"},
        key=("trip_id",),
        references=("route_id",),
    ),
    "stop_times": _FileSpec(
        {
            "trip_id": "text",
            "stop_sequence": "bigint",
            "stop_id": "text",
            "arrival_time": "clock",
            "departure_time": "clock",
        },
        key=("trip_id", "stop_sequence"),
        references=("stop_id",),
    ),
}

_STOP_TIME_SECONDS = "coalesce(arrival_seconds, departure_seconds)"
_VALIDATION_COLUMNS = ("reason", "record")


def load_timetable(timetable: Timetable, folder: str) -> None:
    """Overwrite all tables of `timetable` from the `.txt` files in `folder`, in one commit.

    A missing file or key column raises `UnusableFileError` and leaves the timetable unchanged.
    """
    spark = timetable.spark
    source_dir = Location(timetable.spark, folder)
    raw_dfs = {
        name: read_text_table(
            source_dir / f"{name}.txt", [*spec.columns], spec.key + spec.references
        )
        for name, spec in _FILE_SPECS.items()
    }
    scratch = create_scratch_dir(spark, "timetable")
    jobs = [
        partial(
            _parse_and_validate, raw_dfs[name], _FILE_SPECS[name], f"{scratch}/{name}"
        )
        for name in _FILE_SPECS
    ]
    routes, stops, trips, stop_times = run_concurrently(spark, jobs)

    routes = routes.withColumnRenamed("route_long_name", "route_name")
    stop_times = _with_trip_offsets(
        _resolve_foreign_key(stop_times, trips, "trip_id", "route_id")
    )
    stop_times = _resolve_foreign_key(
        _resolve_foreign_key(stop_times, routes, "route_id"), stops, "stop_id"
    )
    validated = {
        "routes": routes,
        "stops": stops,
        "trips": _resolve_foreign_key(trips, routes, "route_id"),
        "stop_times": materialize_to_parquet(stop_times, f"{scratch}/judged"),
    }

    tables = {
        name: _filter_valid_records(records) for name, records in validated.items()
    }
    tables["route_stops"] = build_route_patterns(tables["stop_times"])
    tables["set_aside_records"] = union_all(
        records.filter("reason IS NOT NULL").selectExpr(
            f"'{name}.txt' AS file_name", *_VALIDATION_COLUMNS
        )
        for name, records in validated.items()
    )
    txn = timetable.begin(create=True)
    for name in tables:
        txn.drop(name, txn.base.parts(name))
    run_concurrently(
        spark, [partial(txn.append, name, df) for name, df in tables.items()]
    )
    txn.commit()


def build_route_patterns(stop_times: DataFrame) -> DataFrame:
    """Return the most common stop and its median offset for each route and stop sequence.

    If no trip has a time for a stop, its offset is interpolated from the surrounding timed stops.
    """
    stop_stats = aggregate_by(
        stop_times,
        ["route_id", "stop_sequence", "stop_id"],
        n_trips="count(*)",
        seconds="percentile_disc(0.5) WITHIN GROUP (ORDER BY offset_seconds)",
    )
    most_common = "min(struct(-n_trips, stop_id, seconds))"
    stops = aggregate_by(stop_stats, ["route_id", "stop_sequence"], usual=most_common)
    timed_stop = "IF(usual.seconds IS NULL, NULL, struct(stop_sequence, usual.seconds))"
    nearest = (
        f"last({timed_stop}, true) OVER (PARTITION BY route_id ORDER BY stop_sequence"
    )
    slope = "try_divide(next.seconds - last.seconds, next.stop_sequence - last.stop_sequence)"
    interpolated = f"last.seconds + (stop_sequence - last.stop_sequence) * {slope}"
    return stops.selectExpr(
        "*", f"{nearest}) AS last", f"{nearest} DESC) AS next"
    ).selectExpr(
        "route_id",
        "stop_sequence",
        "usual.stop_id",
        f"int(coalesce({interpolated}, last.seconds, 0)) AS offset_seconds",
    )


def _filter_valid_records(records: DataFrame) -> DataFrame:
    return records.filter("reason IS NULL")


def _cast_expr(column: str, dtype: str) -> str:
    if dtype == "clock":
        hours, minutes, seconds = (
            f"bigint(split_part({column}, ':', {n}))" for n in (1, 2, 3)
        )
        is_valid_time = rf"{column} RLIKE r'^ *[0-9]{{1,9}}:[0-5][0-9]:[0-5][0-9] *\z'"
        return f"IF({is_valid_time}, {hours} * 3600 + {minutes} * 60 + {seconds}, NULL)"
    return column if dtype == "text" else f"try_cast({column} AS {dtype})"


def _parse_and_validate(texts: DataFrame, file: _FileSpec, scratch: str) -> DataFrame:
    """Cast and deduplicate records, adding the raw `record` and any within-file error `reason`."""
    casts = {name: _cast_expr(name, dtype) for name, dtype in file.columns.items()}
    checks = {"unreadable": "unreadable IS NOT NULL"}
    checks |= {f"missing:{name}": f"{name} IS NULL" for name in file.key}
    for name, expr in casts.items():
        checks[f"invalid:{name}"] = f"{name} IS NOT NULL AND {expr} IS NULL"
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'" for reason, condition in checks.items()
    )
    typed = texts.selectExpr(
        *(f"{expr} AS {name}" for name, expr in casts.items()),
        f"CASE {when_clauses} END AS reason",
        f"coalesce(unreadable, to_json(struct({', '.join(casts)}))) AS record",
    )
    records = materialize_to_parquet(typed, scratch)

    row_struct = f"struct({', '.join(casts)})"
    deduped = aggregate_by(
        _filter_valid_records(records), [*casts], record="min(record)"
    )
    first_per_key = summarize_for_join(
        deduped, file.key, first_said=f"min({row_struct})"
    )
    conflict_reason = f"IF({row_struct} = first_said, NULL, 'repeated_key') AS reason"
    flagged = deduped.join(first_per_key, [*file.key]).selectExpr(
        *casts, conflict_reason, "record"
    )
    return flagged.unionByName(records.filter("reason IS NOT NULL"))


def _resolve_foreign_key(
    records: DataFrame, ref_df: DataFrame, key: str, *columns: str
) -> DataFrame:
    """Join `columns` from the valid rows of `ref_df` on `key`; give unmatched records a reason."""
    lookup_df = _filter_valid_records(ref_df).selectExpr(
        key, *columns, "true AS is_known"
    )
    unmatched_reason = f"IF(is_known, NULL, 'unknown_{key.removesuffix('_id')}')"
    return records.join(lookup_df, key, "left").selectExpr(
        "* EXCEPT (reason, is_known)", f"coalesce(reason, {unmatched_reason}) AS reason"
    )


def _with_trip_offsets(stop_times: DataFrame) -> DataFrame:
    """Add the seconds since the trip's start. Rows with an unknown stop can also set the start."""
    renames = {
        f"{event}_time": f"{event}_seconds" for event in ("arrival", "departure")
    }
    renamed = stop_times.withColumnsRenamed(renames)
    trip_starts = summarize_for_join(
        _filter_valid_records(renamed), ["trip_id"], start=f"min({_STOP_TIME_SECONDS})"
    )
    return renamed.join(trip_starts, "trip_id", "left").selectExpr(
        "* EXCEPT (start)", f"{_STOP_TIME_SECONDS} - start AS offset_seconds"
    )
