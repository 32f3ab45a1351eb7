"""Test data builders for charger traffic. All data, including corrupted text, is synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from plugtrace import schemas
from plugtrace.protocol import MEASURANDS

NOON = datetime(2026, 3, 30, 12, tzinfo=UTC)

EDGE_CASE_FILE_NAMES = [
    "a.txt",
    "10:00.txt",
    "_a.txt",
    ".a",
    "b.gz",
    "[c]*.txt",
    "d e+%20",
    "_ä" * 80,
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "smallint": pa.int16(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(rows, schema):
    """Build an Arrow table from dicts or tuples. Columns missing from a dict are null."""
    column_types = schemas.column_types(schema)
    rows = [
        row if isinstance(row, dict) else dict(zip(column_types, row)) for row in rows
    ]
    fields = [
        (name, _ARROW_TYPES[data_type]) for name, data_type in column_types.items()
    ]
    return pa.Table.from_pylist(rows, pa.schema(fields))


def make_dataframe(spark, rows, schema=schemas.RAW_EVENTS):
    return spark.createDataFrame(make_arrow_table(rows, schema))


def at(minutes):
    return NOON + timedelta(minutes=minutes)


class Log:
    """Build raw events one at a time, with ingest times given in minutes after ``NOON``."""

    def __init__(self):
        self.rows = []

    def add(
        self, minutes, action, payload, charger="c1", unique_id=None, msg_type=None
    ):
        self.rows.append(
            {
                "event_id": len(self.rows) + 1,
                "charger_id": charger,
                "msg_type": msg_type or (2 if action else 3),
                "unique_id": unique_id or f"m{len(self.rows) + 1}",
                "action": action,
                "payload": payload if isinstance(payload, str) else json.dumps(payload),
                "ingest_ts": at(minutes),
            }
        )
        return self.rows[-1]

    def again(self, row, minutes, **overrides):
        self.rows.append(
            row | {"event_id": len(self.rows) + 1, "ingest_ts": at(minutes)} | overrides
        )
        return self.rows[-1]

    def start(self, minutes, connector=1, transaction=None, charger="c1", time=None):
        payload = {
            "connectorId": connector,
            "timestamp": (time or at(minutes)).isoformat(),
        }
        row = self.add(minutes, "StartTransaction", payload, charger)
        if transaction is not None:
            self.add(
                minutes, None, {"transactionId": transaction}, charger, row["unique_id"]
            )
        return row

    def meter(self, minutes, connector=1, charger="c1", **measures):
        samples = [
            {"measurand": MEASURANDS[m], "value": str(v)} for m, v in measures.items()
        ]
        entry = {"timestamp": at(minutes).isoformat(), "sampledValue": samples}
        payload = {"connectorId": connector, "meterValue": [entry]}
        return self.add(minutes, "MeterValues", payload, charger)

    def stop(self, minutes, transaction, charger="c1", time=None):
        event_time = (time or at(minutes)).isoformat()
        payload = {
            "transactionId": transaction,
            "timestamp": event_time,
            "reason": "Local",
        }
        return self.add(minutes, "StopTransaction", payload, charger)

    def status(
        self,
        minutes,
        status,
        error_code="NoError",
        connector=1,
        charger="c1",
        time=None,
    ):
        event_time = (time or at(minutes)).isoformat()
        payload = {"connectorId": connector, "status": status, "errorCode": error_code}
        return self.add(
            minutes, "StatusNotification", payload | {"timestamp": event_time}, charger
        )

    def tick(self, minutes, charger="c1"):
        return self.add(
            minutes, None, {"currentTime": at(minutes).isoformat()}, charger
        )


class RandomTrafficGenerator:
    """Generate random traffic with low-cardinality IDs and times, so ties and collisions are common."""

    CHARGERS = ("hub", "hub", "hub", "c1", "C1", "süd 2", "", "\U0001f50c", "\uff5a")

    def __init__(self, seed):
        self.random = random.Random(seed)

    def mostly(self, default, *edge_cases):
        return (
            default if self.random.random() < 0.85 else self.random.choice(edge_cases)
        )

    def time(self, now):
        drift = timedelta(minutes=self.mostly(0, -15, -60, -61, -1500, 15, -50_000))
        event_time = now + drift + timedelta(microseconds=self.mostly(0, 1, 250_000))
        offset_iso = event_time.astimezone(
            timezone(timedelta(hours=-5, minutes=-30))
        ).isoformat()
        naive_iso = event_time.replace(tzinfo=None).isoformat()
        malformed = (
            "",
            None,
            7,
            "unset",
            naive_iso[:10],
            naive_iso.replace("T", " "),
            "2026-02-30T00:00:00Z",
        )
        return self.mostly(
            self.random.choice([naive_iso + "Z", offset_iso, naive_iso]), *malformed
        )

    def sample(self):
        value = self.random.randrange(-40, 4000) / self.random.choice([1, 10, 200])
        sample = {
            "measurand": self.mostly(
                self.random.choice([*MEASURANDS.values()][:2] * 3), None, 5
            ),
            "value": self.mostly(
                str(value), value, "1e2", "NaN", "1,5", "", None, True, "7d", [1]
            ),
            "context": self.mostly("Sample.Periodic", "Transaction.End", "", 3, None),
        }
        override = {
            "measurand": self.random.choice([*MEASURANDS.values(), "SoC", "SoC"])
        }
        return self.mostly(
            self.random.choice([sample, sample | override]), None, 4, {}, [sample]
        )

    def payload(self, action, now):
        choice = self.random.choice
        connector = {
            "connectorId": self.mostly(choice([1, 1, 2]), 0, 10, None, "1", 1.5, 2**63)
        }
        transaction = {
            "transactionId": self.mostly(choice([1, 2, 3]), 99, None, "2", [1])
        }
        timestamp = {"timestamp": self.time(now)}
        if action == "StartTransaction":
            return connector | timestamp | {"idTag": choice("ab")}
        if action == "StopTransaction":
            return (
                transaction
                | timestamp
                | {"reason": self.mostly("Local", "local", "", None, 5)}
            )
        if action == "StatusNotification":
            status = choice(
                ["Available", "Charging", "Faulted", "Unavailable", "faulted", "", None]
            )
            error_code = choice(
                ["NoError", "NoError", "GroundFailure", "OtherError", "noerror", "", 7]
            )
            status_fields = {
                "status": status,
                "errorCode": error_code,
                "currentTime": self.time(now),
            }
            return connector | timestamp | status_fields
        if action == "MeterValues":
            entries = [
                {
                    "timestamp": self.time(now),
                    "sampledValue": [self.sample() for _ in range(4)],
                }
                for _ in range(self.mostly(1, 0, 3))
            ]
            malformed_entries = self.mostly(
                [], [None], [{}], [3], [{"sampledValue": "none"}], [[]]
            )
            return (
                connector
                | self.mostly({}, timestamp)
                | {"meterValue": malformed_entries + entries}
            )
        return choice(
            [{}, {"currentTime": self.time(now)}, transaction, transaction, transaction]
        )

    def frames(self, count, start_time):
        """Return (ingest time, frame) pairs for calls, replies and duplicates of both."""
        actions = ["StartTransaction", "StopTransaction", "StatusNotification"] * 2
        actions += ["MeterValues"] * 5 + ["Heartbeat", "metervalues", None]
        now, frames = start_time, []
        while len(frames) < count:
            is_last_hour = len(frames) > count * 0.85
            gap_seconds = self.random.choice([0, 0, 1, 60, 61, 900, 3600])
            now += timedelta(seconds=gap_seconds % 100 if is_last_hour else gap_seconds)
            if frames and self.random.random() < 0.15:
                frame = self.random.choice(self.mostly(frames[-12:], frames))[1]
                frames.append((now, frame))
                continue
            action = self.random.choice(actions)
            charger = self.random.choice(self.CHARGERS)
            unique_id = str(self.random.randrange(5))
            payload = self.mostly(*[self.payload(action, now)] * 9, [], None, "done")
            frames.append((now, (charger, 2, unique_id, action, payload)))
            if self.random.random() < (0.9 if action == "StartTransaction" else 0.3):
                frames.append(
                    (
                        now,
                        (
                            charger,
                            self.mostly(3, 4),
                            unique_id,
                            None,
                            self.payload(None, now),
                        ),
                    )
                )
        return frames

    def spell(self, value):
        choice = self.random.choice
        separators = choice([(",", ":"), (", ", " : ")])
        flags = {
            "sort_keys": choice([True, False]),
            "ensure_ascii": choice([True, False]),
        }
        return json.dumps(value, separators=separators, **flags)

    def events(self, count):
        frames = self.frames(count, NOON)
        # Event IDs only approximate arrival order, and a few are far out of order.
        jitter = [
            n + self.mostly(self.random.uniform(-3, 3), 0, 0, -count / 2)
            for n in range(count)
        ]
        rows = []
        for rank, position in enumerate(sorted(range(count), key=jitter.__getitem__)):
            ingest_ts, (*envelope, payload) = frames[position]
            text = self.spell(payload)
            text = self.mostly(
                *[text] * 9, text + " x", text[:-1], text.replace("I", "\\u0049")
            )
            rows.append((2**33 + 3 * rank, *envelope, text, ingest_ts))
        self.random.shuffle(rows)
        return rows

    def greetings(self, events):
        """Generate BootNotification calls and Authorize call/reply pairs, using gaps in the event IDs."""
        choice, rows = self.random.choice, []
        for event_id, charger, _, unique_id, action, _, ingest_ts in events:
            if action == "StartTransaction" or self.random.random() < 0.05:
                call_ts = ingest_ts - timedelta(seconds=choice([0, 0, 5, 3600, 3601]))
                call_payload = {"idTag": self.mostly(choice("ab"), "A", "", 5, None)}
                status = self.mostly(
                    choice(["Accepted", "Blocked"]), "accepted", "", 5, None
                )
                reply_payload = {
                    "idTagInfo": self.mostly(
                        {"status": status}, status, [{"status": "x"}]
                    )
                }
                reply_ts = min(
                    ingest_ts, call_ts + timedelta(seconds=choice([0, 1, 60, 61]))
                )
                salt = {"count": event_id % 20}
                rows.append(
                    (
                        event_id - 1,
                        charger,
                        2,
                        unique_id,
                        "Authorize",
                        call_payload | salt,
                        call_ts,
                    )
                )
                rows.append(
                    (
                        event_id + 1,
                        charger,
                        3,
                        unique_id,
                        None,
                        reply_payload | salt,
                        reply_ts,
                    )
                )
            elif self.random.random() < 0.04:
                field_names = (
                    "chargePointVendor",
                    "chargePointModel",
                    "firmwareVersion",
                )
                boot_payload = {
                    name: self.mostly(choice("xX"), "", 1.5, None)
                    for name in field_names
                }
                rows.append(
                    (
                        event_id - 1,
                        charger,
                        2,
                        unique_id,
                        "BootNotification",
                        boot_payload,
                        ingest_ts,
                    )
                )
        return [(*row[:5], self.spell(row[5]), row[6]) for row in rows]

    def line(self, frame):
        charger, msg_type, unique_id, action, payload = frame
        type_fields = {2: [action], 3: [], 4: ["Code", 'went : "wrong" {']}[msg_type]
        items = [msg_type, self.mostly(unique_id, 7, None), *type_fields, payload]
        items = self.mostly(
            items, items[:-1], [*items, "spare"], ["2", *items[1:]], [5, *items], {}
        )
        line = f"{charger} : {self.spell(items)}"
        malformed = (
            line[: len(line) // 2],
            line + "]",
            line + line,
            line.replace('"', "'"),
            "",
            " \t",
        )
        return self.mostly(
            line, f"\u00a0 {line}\t\u3000", line.replace(" : ", ":", 1), *malformed
        )


def write_snapshot(folder, **tables):
    """Write the five snapshot tables as Parquet. Omitted tables are written empty."""
    for name in (
        "raw_events",
        "feed_lines",
        "drop_files",
        "drop_lines",
        "charger_sites",
    ):
        table = make_arrow_table(tables.get(name, []), getattr(schemas, name.upper()))
        pq.write_table(table, folder / f"{name}.parquet")
    return folder


def write_random_snapshot(folder, seed):
    generator = RandomTrafficGenerator(seed)
    events = generator.events(1500)
    max_ingest_ts = max(row[-1] for row in events)
    feed_lines = [
        (5 * n, ts, generator.line(f))
        for n, (ts, f) in enumerate(generator.frames(400, max_ingest_ts))
    ]
    file_names = ["ocpp-data-b [1]+%20*.txt", "ocpp-data-ä 10:00.txt"]
    file_names += ["OCPP-DATA-c.txt", "_d.txt", "e.txt.gz"]
    drop_lines = [
        (name, 2 * index + 1, generator.line(frame))
        for name in [*file_names, "unlisted.txt"]
        for index, (_, frame) in enumerate(generator.frames(80, NOON))
    ]
    drop_lines += [("ocpp-data-blank.txt", 1, ""), ("ocpp-data-junk.txt", 1, "junk")]
    generator.random.shuffle(drop_lines)
    file_names += ["ocpp-data-empty.txt", "ocpp-data-blank.txt", "ocpp-data-junk.txt"]
    return write_snapshot(
        folder,
        raw_events=events + generator.greetings(events),
        feed_lines=feed_lines,
        drop_files=[
            (name, max_ingest_ts + timedelta(hours=9 - n, microseconds=n))
            for n, name in enumerate(file_names)
        ],
        drop_lines=drop_lines,
        charger_sites=[
            ("hub", "north"),
            ("c1", "north"),
            ("C1", "south"),
            ("", None),
            ("x", "west"),
        ],
    )
