"""End-to-end CLI tests, from files in a landing directory to the store and reports."""

import os
import time
from datetime import UTC

import pytest

from tests.builders import NOON, files, table
from tests.compare import collect_tuples
from tramyard import cli
from tramyard.plans.catalog import JOBS
from tramyard.sources.database import embedded_database
from tramyard.sources.landing import read_landing, stream_landing, write_landing
from tramyard.storage.archive import AuditArchive, FileArchive, LogArchive
from tramyard.storage.feed_store import FeedStore


@pytest.fixture(autouse=True)
def use_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda: spark)


def test_scan_reads_only_complete_snapshot_files(spark, tmp_path):
    landing_dir, (snapshot, *_) = tmp_path / "città landing", files(7, source_id=-2)
    write_landing(table(spark, "feed_files", [snapshot] * 2), str(landing_dir))
    feed_dir = landing_dir / "source_id=-2/load_id=7/feed=trip"
    os.utime(feed_dir / "snapshot.pb", (0, NOON.replace(tzinfo=UTC).timestamp()))
    for ignored_path in (
        feed_dir / "next.pb.part",
        feed_dir / "notes.txt",
        landing_dir / "misplaced.pb",
    ):
        ignored_path.write_bytes(b"made up")

    scanned_df = read_landing(spark, str(landing_dir)).drop("path")

    assert collect_tuples(scanned_df) == [(7, -2, "trip", NOON, snapshot["content"])]
    stream_writer = (
        stream_landing(spark, str(landing_dir))
        .drop("path")
        .writeStream.format("memory")
    )
    stream_writer.trigger(availableNow=True).start(
        queryName="landed"
    ).awaitTermination()
    assert collect_tuples(spark.table("landed")) == collect_tuples(scanned_df)


def test_pending_lists_missing_feeds_of_incomplete_loads(spark, tmp_path, capsys):
    settings_path, landing_dir, store_dir = (
        f"{tmp_path}/{name}" for name in ("s.toml", "landing", "store")
    )
    (tmp_path / "s.toml").write_text("create_tables = true")
    write_landing(
        table(spark, "feed_files", files(4711)[:1] + files(4712)), landing_dir
    )
    cli.main(["ingest", settings_path, landing_dir, store_dir])

    cli.main(["pending", store_dir])

    output = capsys.readouterr().out
    assert (
        "4711" in output
        and "[alert:missing, vehicle:missing]" in output
        and "4712" not in output
    )


def test_late_arriving_load_is_committed_and_archived_once(spark, tmp_path):
    settings_path = tmp_path / "settings.toml"
    landing_dir = tmp_path / "landing"
    settings_path.write_text(
        f'create_tables = true\nfile_archive = "{tmp_path}/archive"'
    )
    for new_files in (files(9), files(1, source_id=2), []):
        write_landing(table(spark, "feed_files", new_files), str(landing_dir))
        for path in landing_dir.glob("source_id=2/**/*.pb"):
            os.utime(path, (0, time.time() - 30 * 86400))
        cli.main(["ingest", str(settings_path), str(landing_dir), f"{tmp_path}/store"])

    stored_df = FeedStore(spark, f"{tmp_path}/store").view().read("trip_updates")
    archived_df = FileArchive(spark, f"{tmp_path}/archive").read()
    assert collect_tuples(stored_df, "load_id") == [(1,), (9,)]
    assert collect_tuples(archived_df.groupBy("load_id").count()) == [(1, 3), (9, 3)]


def test_ingest_archives_logs_audits_pending_loads_and_moves_processed_files(
    spark, tmp_path
):
    settings_path = tmp_path / "settings.toml"
    source_dir = tmp_path / "landing/source_id=1"
    config_keys = "file_archive", "log_archive", "audit", "move_landed_to"
    config_lines = (f'{key} = "{tmp_path}/{key}"' for key in config_keys)
    settings_path.write_text("\n".join(["create_tables = true", *config_lines]))
    source_dir.mkdir(parents=True)
    (source_dir / "load_id=1.run.log").write_text("made-up log, già", encoding="utf-8")

    def ingest(new_files: list[dict]) -> list[tuple]:
        for file in new_files:
            name = f"load_id={file['load_id']}.feed={file['feed']}.pb"
            (source_dir / name).write_bytes(file["content"])
        cli.main(
            ["ingest", str(settings_path), str(source_dir.parent), f"{tmp_path}/store"]
        )
        audit_df = AuditArchive(spark, f"{tmp_path}/audit").read()
        return collect_tuples(audit_df.filter("load_id = 2"), "status", "feed")

    decoded = [("decoded", "alert"), ("decoded", "trip")]
    missing = [("missing", "vehicle")]
    assert ingest(files(1) + files(2)[:2]) == decoded + missing
    assert ingest(files(2)[2:]) == [*decoded, ("decoded", "vehicle"), *missing]

    logs_df = LogArchive(spark, f"{tmp_path}/log_archive").read()
    assert collect_tuples(logs_df, "load_id", "log_text") == [(1, "made-up log, già")]
    assert not list(source_dir.iterdir())
    assert len(list((tmp_path / "move_landed_to").rglob("load_id=*"))) == 7
    assert FeedStore(spark, f"{tmp_path}/store").view().read("feed_loads").count() == 2


def test_load_populates_database_without_store(spark, tmp_path, capsys):
    settings_path = tmp_path / "settings.toml"
    landing_dir = f"{tmp_path}/landing"
    write_landing(table(spark, "feed_files", files(1) + files(2)[:1]), landing_dir)
    with embedded_database(spark, "transit") as database:
        database_config = f'url = "{database.url}", schema = "transit", connections = 1'
        settings_path.write_text(
            f"create_tables = true\ndatabase = {{ {database_config} }}"
        )
        cli.main(["load", str(settings_path), landing_dir])
        assert capsys.readouterr().out.startswith(
            "1 loads committed, 1 rejected: 1 trip_updates"
        )
        cli.main(["loads", str(settings_path)])
        assert "completed" in capsys.readouterr().out


def test_run_writes_job_tables_to_output_directory(awkward_dir, tmp_path):
    cli.main(["run", "log_archive", awkward_dir, "--output", str(tmp_path)])
    assert (tmp_path / "year=2025").is_dir()
    with pytest.raises(SystemExit, match="no tables to keep"):
        cli.main(["run", "speed_grid", awkward_dir, "--output", str(tmp_path)])


def test_missing_table_exits_with_error_message(tmp_path):
    (tmp_path / "settings.toml").touch()
    with pytest.raises(SystemExit, match="lacks the tables"):
        cli.main(
            ["ingest", f"{tmp_path}/settings.toml", str(tmp_path), f"{tmp_path}/store"]
        )


def test_jobs_lists_every_job_with_description(capsys):
    cli.main(["jobs"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == JOBS.keys()
