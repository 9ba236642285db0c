"""Test that file writes are atomic when a task attempt fails, runs twice or is lost."""

import pytest

from tests.compare import collect_tuples
from tramyard.llm.files import list_files, open_file, published


def read_files(directory) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in directory.iterdir()}


def test_failed_attempt_cleans_up_and_preserves_existing_file(tmp_path):
    with published(tmp_path.as_uri(), "part") as sink:
        sink.write(b"whole")
    with pytest.raises(MemoryError), published(tmp_path.as_uri(), "part") as sink:
        sink.write(b"wh")
        raise MemoryError
    assert read_files(tmp_path) == {"part": b"whole"}


def test_concurrent_attempts_produce_one_complete_file(tmp_path):
    with published(tmp_path.as_uri(), "part") as slow_sink:
        slow_sink.write(b"wh")
        with published(tmp_path.as_uri(), "part") as fast_sink:
            fast_sink.write(b"whole")
        slow_sink.write(b"ole")
    assert read_files(tmp_path) == {"part": b"whole"}


def test_uncommitted_file_is_not_listed(spark, tmp_path):
    with published(tmp_path.as_uri(), "part") as stalled_sink:
        stalled_sink.write(b"wh")
        stalled_sink.flush()
        with published(tmp_path.as_uri(), "part") as retry_sink:
            retry_sink.write(b"whole")
        [(listed_path,)] = collect_tuples(list_files(spark, str(tmp_path)))
        with open_file(listed_path) as source:
            assert source.read() == b"whole"
