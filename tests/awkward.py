"""Generator for a small synthetic dataset dominated by edge cases.

Values are sampled from small pools at the jobs' thresholds, so ties, nulls, empty strings and
boundary values occur in every combination. IDs are negative, very large or sparse; timestamps span
midnight and a daylight saving transition; positions lie near the pole and across the antimeridian.
"""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from pathlib import Path

from tests.builders import to_feed_file_row, to_epoch_seconds, write_dataset
from tramyard.feeds import FEEDS

_SOURCE_IDS = [1, 1, 1, -3, 2**40]
_ROUTE_IDS = ["R1", "R2", "R3"]
_STOP_IDS = ["S1", "S2", "S3", "S4", "S5", "S6", "s6", "È'\\7"]
_COORDINATES = [(43.2, 8.4), (-17.0, 179.9995), (89.9992, 40.0)]
_DELAYS = [0, -61, -60, 45, 240, 241, 299, 300, 301, 900, 3001, 10800, -10801, -(2**31)]


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.tables: dict[str, list[dict]] = defaultdict(list)
        self.oids: dict[str, int] = defaultdict(lambda: -400_000)
        self.load_id = -900_000
        self.fault_rate = 0.0
        self.clock = datetime(2025, 3, 2, 23, 50)

    def pick(self, *values):
        return self.random.choice(values)

    def mostly(self, default, *edge_cases, chance: float = 0.12):
        return self.pick(*edge_cases) if self.random.random() < chance else default

    def text(self, *values: str):
        return self.mostly(self.pick(*values), None, "")

    def some(self, factory, *counts: int) -> list:
        return [factory() for _ in range(self.pick(*counts))]

    def add(self, table: str, row: dict) -> int:
        self.oids[table] += self.mostly(1, 150_000)
        self.tables[table].append({"oid": self.oids[table], **row})
        return self.oids[table]

    def deliver(self, table: str, row: dict) -> None:
        self.tables[table] += [row] * self.mostly(1, 0, 2, 5, chance=0.15)

    def next_load(self) -> dict:
        self.load_id += self.pick(1, 1, 100, 70_000, 600_000)
        self.clock += timedelta(
            seconds=self.mostly(self.pick(0, 30, 30, 60), 31, 91, 300, 3000)
        )
        self.clock = self.clock.replace(microsecond=self.pick(0, 1, 999_999))
        return {"load_id": self.load_id, "source_id": self.pick(*_SOURCE_IDS)}

    def moment(self, *offsets: int) -> int:
        return to_epoch_seconds(self.clock) + self.pick(*offsets)

    def position(self, coordinate_index: int) -> tuple:
        lat, lon = _COORDINATES[coordinate_index]
        lat_offset = self.mostly(
            self.pick(0, 1e-4, 2e-4), 0.0013, 0.0019, 0.02, chance=0.25
        )
        point = (lat - lat_offset, (lon + self.pick(0, 0, 0, 1e-3) + 180) % 360 - 180)
        return self.mostly(
            point, (0.0, 0.0), (91.0, 8.0), (None, 8.0), (0.0, 8.0), (43.0, -181.0)
        )

    def timetable(self) -> None:
        for route_id, agency_id, route_type in zip(
            [*_ROUTE_IDS, "r1"], ["A", "B", None, "A"], [3, 0, 3, 4]
        ):
            route = {"route_id": route_id, "route_name": self.text("Line")}
            self.tables["routes"].append(
                route | {"agency_id": agency_id, "route_type": route_type}
            )
            for i, sequence in enumerate([1, 2, 3, 5, 300_000, 600_000]):
                stop = {"stop_sequence": sequence, "stop_id": self.pick(*_STOP_IDS)}
                self.tables["route_stops"].append(
                    route | stop | {"offset_seconds": 100 * i}
                )
        for i, stop_id in enumerate(_STOP_IDS):
            coordinates = dict(zip(("stop_lat", "stop_lon"), self.position(i % 3)))
            stop = {"stop_id": stop_id, "stop_name": self.text("Square")}
            self.tables["stops"].append(stop | coordinates)

    def run(self) -> dict:
        return {
            "trip_id": self.text(
                "T1", f"T{self.clock:%H%M}"[:4], f"U{self.clock:%H%M}"[:4], "t1"
            ),
            "route_id": self.mostly(self.text(*_ROUTE_IDS), " r1 ", "R9", "r2", "R1\t"),
            "trip_start_time": self.mostly(
                self.text("7:05:00", "25:10:00"),
                "07:60:00",
                "7:05",
                "7:05:00\n",
                "٧:05:00",
            ),
            "trip_start_date": self.mostly(
                self.text(f"{self.clock:%Y%m%d}"),
                "20250229",
                "2025-03-09",
                "20240229",
                chance=0.05,
            ),
        }

    def stored_load(self) -> None:
        load = self.next_load()
        counts = {
            feed_label: self.pick(0, 2, 4, 6)
            for feed_label in ("trip updates", "alerts", "vehicle")
        }
        self.deliver("run_logs", load | self.log(counts))
        if self.random.random() < 0.15:
            return
        self.tables["feed_loads"].append(load | {"loaded_at": self.clock})
        row_builders = self.trip_row, self.alert_row, self.vehicle_row
        for add_row, count in zip(row_builders, counts.values()):
            header_time = self.mostly(
                self.moment(0, 0, -30, -120, -121), 0, chance=0.05
            )
            snapshot = load | {
                "feed_time": datetime(1970, 1, 1) + timedelta(seconds=header_time)
            }
            for _ in range(count):
                add_row(snapshot)

    def log(self, counts: dict[str, int]) -> dict:
        invalid_timestamps = [
            "31/02/2025 10:00:00",
            "01/03/2025 24:00:00",
            "01/03/2025 10:00:60",
        ]
        lines = self.some(lambda: "no record yet", 0, 0, 1)
        for feed_label, count in counts.items():
            timestamp = self.mostly(
                f"{self.clock:%d/%m/%Y %H:%M:%S}", *invalid_timestamps
            )
            logged_count = self.mostly(count, "007", "9" * 18, "9" * 19)
            suffix = self.mostly("", "\r", "s", " ")
            lines.append(
                f"{timestamp} - INFO:Adding {logged_count} {feed_label}{suffix}"
            )
            noise_lines = [
                "",
                "  à: é",
                f"{timestamp} - info:x",
                f"{timestamp} - ERROR:",
                f"INFO:Adding 1 {feed_label}",
            ]
            lines += self.random.sample(noise_lines, self.pick(0, 0, 1, 2))
        text = self.mostly(
            "\n".join(lines) + self.pick("", "\n", "\n\n"), None, "", "\n"
        )
        return {"log_name": "same.log", "closed_at": self.clock, "log_text": text}

    def trip_row(self, snapshot: dict) -> None:
        status = self.mostly(
            "SCHEDULED", "CANCELED", "DELETED", "ADDED", None, chance=0.3
        )
        details = {
            "schedule_relationship": status,
            "vehicle_id": self.text("V0", "V1", "V4"),
        }
        trip_oid = self.add("trip_updates", snapshot | self.run() | details)
        for sequence in sorted(
            self.some(lambda: self.pick(1, 2, 3, 4, 5, 300_000), 0, 1, 2, 5)
        ):
            row = {
                "trip_update_id": trip_oid,
                "stop_sequence": self.mostly(sequence, 0, None, -1, 600_000),
                "stop_id": self.mostly(self.text(*_STOP_IDS), " s1", "X"),
            }
            for event in ("arrival", "departure"):
                event_time = self.moment(-60, 0, 1, 30) + 60 * min(sequence, 8)
                row[f"{event}_time"] = self.mostly(
                    event_time, 0, None, -5, event_time + 3600
                )
                row[f"{event}_delay"] = self.mostly(self.pick(*_DELAYS), None)
            self.add("stop_time_updates", row)

    def alert_row(self, snapshot: dict) -> None:
        entity_id = self.pick(1, 1, 2, self.random.randrange(-20, 60))
        start = to_epoch_seconds(self.clock) // 7200 * 7200 + 600 * (entity_id % 9)
        alert = {
            "id_entity": entity_id,
            "active_start": start,
            "active_end": (
                start + 600 * (entity_id % 7 - 1) if entity_id > 2 else start + 7200
            ),
            "cause": "STRIKE",
            "effect": "DETOUR",
            "url": "u",
            "header_text": "Sciopero 🚧",
            "description_text": "d",
        }
        for name, value in alert.items():
            edge_cases = (
                [None, 0] if isinstance(value, int) else [None, "", "NO_EFFECT"]
            )
            alert[name] = self.mostly(value, *edge_cases, chance=0.05)
        alert_oid = self.add("alerts", snapshot | alert)
        for _ in range(self.pick(0, 1, 2, 3)):
            fields = self.run() | {
                "agency_id": self.pick("A", "B"),
                "route_type": self.pick(3, 4),
                "stop_id": self.pick("R1", *_STOP_IDS),
                "trip_route_id": self.pick(*_ROUTE_IDS),
            }
            populated_fields = self.random.sample(
                [*fields, "route_id", "stop_id"], self.pick(0, 1, 1, 2, 3)
            )
            for name in fields.keys() - populated_fields:
                fields[name] = (
                    None if alert_oid % 2 else 0 if name == "route_type" else ""
                )
            self.add("entity_selectors", fields | {"alert_id": alert_oid})

    def vehicle_row(self, snapshot: dict) -> None:
        vehicle_index = self.random.randrange(6)
        row = dict(
            zip(
                ("position_latitude", "position_longitude"),
                self.position(vehicle_index % 3),
            )
        )
        row["vehicle_id"] = self.text(f"V{vehicle_index}")
        row["position_speed"] = self.pick(None, -1.0, 0.0, 7.5, 12.0, 40.0, 40.5)
        self.add("vehicle_positions", snapshot | self.run() | row)

    def fitting(self, max_length: int, *values: str):
        valid_value = self.mostly(self.text(*values), "🚋" * max_length, chance=0.05)
        return self.mostly(
            valid_value,
            "x" * (max_length + 1),
            " " * (max_length + 1),
            chance=self.fault_rate,
        )

    def small(self, value: int):
        valid_value = self.mostly(value, None, 0, 2**31 - 1)
        return self.mostly(valid_value, 2**31, chance=self.fault_rate)

    def descriptor(self) -> dict | None:
        status = self.mostly(
            self.pick(None, 0, 1, 3, 4, 7), 2, 5, 6, chance=self.fault_rate
        )
        trip = {
            "trip_id": self.fitting(100, "T1", "T2"),
            "route_id": self.fitting(10, *_ROUTE_IDS),
            "start_time": self.fitting(8, "25:00:00"),
            "start_date": self.fitting(10, "20250312"),
            "schedule_relationship": status,
        }
        return self.mostly(trip, None, chance=0.05)

    def sent_run(self) -> dict:
        vehicle = {
            "id": self.fitting(20, "V0", "V1", "V9"),
            "label": self.fitting(15, "Tram"),
            "license_plate": self.fitting(10, "Q1"),
        }
        return {"trip": self.descriptor(), "vehicle": self.mostly(vehicle, None)}

    def sent_stop(self) -> dict:
        stop = {
            "stop_sequence": self.small(3),
            "stop_id": self.fitting(10, *_STOP_IDS),
            "schedule_relationship": self.pick(None, 0, 1, 2, 3, 9),
        }
        for name in ("arrival", "departure"):
            event = {
                "delay": self.pick(None, *_DELAYS),
                "time": self.small(self.moment(60)),
            }
            stop[name] = self.mostly(
                event | {"uncertainty": self.pick(None, 0, 30)}, None
            )
        return stop

    def sent_texts(self, max_length: int) -> dict | None:
        def make_translation() -> dict:
            language = self.pick(None, "", "it", "it", "en", "IT", "it-IT")
            return {
                "text": self.fitting(max_length, "a", " b ", "c\nd"),
                "language": language,
            }

        return self.mostly(
            {"translation": self.some(make_translation, 0, 1, 2, 3)}, None
        )

    def sent_alert(self) -> dict:
        def make_period() -> dict:
            return {
                bound: self.small(self.moment(-30, 0, 30)) for bound in ("start", "end")
            }

        def make_selector() -> dict:
            return {
                "agency_id": self.fitting(15, "A"),
                "route_id": self.fitting(10, "R1"),
                "route_type": self.pick(None, 0, 3, -1),
                "stop_id": self.fitting(10, "S1"),
                "trip": self.descriptor(),
            }

        return {
            "active_period": self.mostly(
                self.some(make_period, 1, 3), [], chance=3 * self.fault_rate
            ),
            "informed_entity": self.some(make_selector, 0, 1, 3),
            "cause": self.pick(None, 0, 4, 12, 13),
            "effect": self.pick(None, 1, 11, 99),
            "url": self.sent_texts(300),
            "header_text": self.sent_texts(1000),
            "description_text": self.sent_texts(4000),
        }

    def entity(self, feed: str) -> dict:
        valid_id = self.pick("1", "1", "007", " +5 ", "-2147483648", "0" * 30 + "8")
        invalid_ids = [
            None,
            "",
            "1.5",
            "2147483648",
            "\t1",
            "1\n",
            "٣",
            "1e3",
            "+",
            "9" * 30,
        ]
        entity = {"id": self.mostly(valid_id, *invalid_ids, chance=5 * self.fault_rate)}
        entity_type = self.mostly(feed, None, *FEEDS, chance=0.05)
        if entity_type == "trip":
            stops = self.some(self.sent_stop, 0, 1, 3)
            entity["trip_update"] = self.sent_run() | {"stop_time_update": stops}
        if entity_type == "alert":
            entity["alert"] = self.sent_alert()
        if entity_type == "vehicle" or self.random.random() < 0.05:
            position = dict(zip(("latitude", "longitude"), self.position(0)))
            position |= {
                "bearing": self.pick(None, 0.0, -0.0, 0.1),
                "speed": self.pick(None, 3.3),
            }
            entity["vehicle"] = self.sent_run() | {
                "position": self.mostly(position, None)
            }
        return entity

    def sent_load(self) -> list[dict]:
        load, snapshots = self.next_load(), []
        load["source_id"] = self.mostly(load["source_id"], 77)
        self.fault_rate = self.pick(0, 0, 0.01, 0.05)
        for feed in FEEDS:
            entities = [self.entity(feed) for _ in range(self.pick(0, 1, 3, 5))]
            header_time = self.mostly(
                self.moment(0, -30, -90, -91, 5), None, 0, 86400, 253402300799
            )
            if entities:
                header_time = self.mostly(
                    header_time, 253402300800, 2**62, chance=4 * self.fault_rate
                )
            fetch_delay = timedelta(
                seconds=self.mostly(0, 60, 60.000001, 5400, chance=0.2)
            )
            version = self.mostly("1.0", None, "", "1.0 ", "2.0")
            header = {"feed": feed, "feed_version": version, "header_time": header_time}
            snapshots.append(
                load
                | header
                | {"fetched_at": self.clock + fetch_delay, "entity": entities}
            )
        return snapshots

    def file(self, message: dict) -> dict:
        row = to_feed_file_row(message)
        payload = row["content"]
        corrupt_payloads = [
            None,
            b"",
            payload[:-1],
            b"<html>",
            payload.replace(b"R1", b"R\xff"),
        ]
        content = self.mostly(
            payload + self.pick(b"", b"\x78\x01"), *corrupt_payloads, chance=0.05
        )
        path = self.pick("/a.d/Live Feed.v2.pb", "plain", "/a/.hidden", "/a/")
        return row | {"content": content, "path": path}


def write_edge_case_dataset(data_dir: Path, seed: int) -> str:
    generator = _EdgeCaseGenerator(seed)
    generator.timetable()
    for day, hour in ((2, 23), (5, 2), (9, 1), (12, 1)):
        generator.clock = datetime(2025, 3, day, hour, 50)
        for _ in range(60):
            generator.stored_load()
    generator.load_id += 2**45
    for table, to_row in (("feed_messages", dict), ("feed_files", generator.file)):
        generator.clock = datetime(
            2025, 3, 12 if table == "feed_messages" else 9, 1, 55
        )
        for _ in range(70):
            for message in generator.sent_load():
                generator.deliver(table, to_row(message))
    for rows in generator.tables.values():
        generator.random.shuffle(rows)
    return write_dataset(data_dir, **generator.tables)
