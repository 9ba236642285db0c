"""Tests for the protobuf decoder. All payloads are synthetic; some are deliberately malformed."""

import random

import pytest

from tests import wire
from tests.builders import files, make_df
from tests.compare import query_duckdb, collect_dicts
from tramyard.sources.protobuf import decode

# Feed header with version "1.0" and timestamp 100.
HEADER = bytes.fromhex("0a070a03312e301864")


def decode_payloads(
    spark, payloads: list[bytes | None], with_entities: bool = True
) -> list[dict]:
    df = make_df(spark, "n int, content binary", list(enumerate(payloads)))
    return sorted(collect_dicts(decode(df, with_entities)), key=lambda row: row["n"])


def drop_empty_fields(value):
    """Recursively remove null and empty-list fields from a decoded value."""
    if isinstance(value, dict):
        return {
            name: drop_empty_fields(item)
            for name, item in value.items()
            if item not in (None, [])
        }
    return (
        [drop_empty_fields(item) for item in value]
        if isinstance(value, list)
        else value
    )


def test_decodes_hand_encoded_payloads(spark):
    bodies = [
        "121b0a01311a160a080a0254312a025231120a08011202083c22025331",
        "121f0a01322a1a0a04080a10142a04120252313004380152080a060a044369616f",
        "12170a01332212120a0d00002842150000484142040a025631",
    ]
    rows = decode_payloads(
        spark, [HEADER, *(HEADER + bytes.fromhex(body) for body in bodies)]
    )

    assert {(row["feed_version"], row["header_time"]) for row in rows} == {("1.0", 100)}
    empty_entities, [trip], [alert], [vehicle] = (
        drop_empty_fields(row["entity"]) for row in rows
    )
    assert empty_entities == []
    assert trip["trip_update"] == {
        "trip": {"trip_id": "T1", "route_id": "R1"},
        "stop_time_update": [
            {"stop_sequence": 1, "stop_id": "S1", "arrival": {"delay": 60}}
        ],
    }
    assert alert["alert"] == {
        "active_period": [{"start": 10, "end": 20}],
        "informed_entity": [{"route_id": "R1"}],
        "cause": 4,
        "effect": 1,
        "header_text": {"translation": [{"text": "Ciao"}]},
    }
    assert vehicle["vehicle"] == {
        "position": {"latitude": 42.0, "longitude": 12.5},
        "vehicle": {"id": "V1"},
    }


@pytest.mark.parametrize("with_entities", [True, False])
def test_invalid_payload_does_not_affect_other_rows(spark, with_entities):
    invalid_utf8 = HEADER + bytes.fromhex("12030a01ff")
    payloads = [None, b"", HEADER[:-1], HEADER, invalid_utf8, b"<html>", b"\x00"]
    statuses = [
        row["status"] for row in decode_payloads(spark, payloads, with_entities)
    ]
    assert (
        statuses == ["missing"] * 2 + ["undecodable", "decoded"] + ["undecodable"] * 3
    )


def test_decodes_valid_non_canonical_encodings(spark):
    unknown_field_and_group = bytes.fromhex("7801" "a3010801a401")
    entity_before_header = bytes.fromhex("12030a0137") + HEADER
    split_header = bytes.fromhex("0a021805" "0a050a03322e30" "0a021809")
    padded_varint = bytes.fromhex("0a0418858000")
    payloads = [
        unknown_field_and_group,
        entity_before_header,
        split_header,
        padded_varint,
    ]

    rows = decode_payloads(spark, payloads)

    assert [
        (r["feed_version"], r["header_time"], drop_empty_fields(r["entity"]))
        for r in rows
    ] == [
        (None, None, []),
        ("1.0", 100, [{"id": "7"}]),
        ("2.0", 9, []),
        (None, 5, []),
    ]


def test_decodes_integer_boundary_values(spark):
    stop = {
        "stop_sequence": 2**32 - 1,
        "arrival": {"delay": -(2**31), "time": -(2**63)},
    }
    update = {"trip": {"schedule_relationship": 4}, "stop_time_update": [stop, {}]}
    message = {"header": {"time": 2**64 - 1}, "entity": [{"trip_update": update}, {}]}

    (row,) = decode_payloads(spark, [wire.encode(message)])

    assert row["header_time"] == 2**63 - 1
    assert drop_empty_fields(row["entity"]) == [
        {"trip_update": update | {"trip": {}}},
        {},
    ]


def test_decodes_snapshot_larger_than_slice_size(spark):
    entities = [{"id": str(n) * 100} for n in range(8000)]
    row_before, large_row, row_after = decode_payloads(
        spark, [HEADER, wire.encode({"entity": entities}), HEADER]
    )
    assert drop_empty_fields(large_row["entity"]) == entities
    assert row_before["entity"] == row_after["entity"] == []


def test_all_fields_match_reference_decoder(spark, data_dir):
    payloads = [
        row["content"]
        for row in query_duckdb(data_dir, "FROM feed_files")
        if row["content"]
    ]
    for payload, row in zip(payloads, decode_payloads(spark, payloads), strict=True):
        try:
            expected = wire.decode(payload).get("entity", [])
        except ValueError:
            expected = None
        assert drop_empty_fields(row["entity"]) == expected


def test_fuzzed_payloads_do_not_fail_job(spark):
    rng, payloads = random.Random(7), []
    for _ in range(3000):
        payload = bytearray(rng.choice(files(1))["content"])
        for _ in range(rng.randint(1, 3)):
            payload[rng.randrange(len(payload))] = rng.randrange(256)
        payloads.append(bytes(payload))

    full_rows = decode_payloads(spark, payloads)
    header_rows = decode_payloads(spark, payloads, with_entities=False)

    assert {row["status"] for row in full_rows} == {"decoded", "undecodable"}
    assert [
        {name: row[name] for name in header_rows[0]} for row in full_rows
    ] == header_rows
