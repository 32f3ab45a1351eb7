"""Expected results of log file and feed ingestion."""

from fnmatch import fnmatchcase

from plugtrace.schemas import FRAME_COLUMNS
from tests.brute_force import basics
from tests.brute_force.basics import decode, sort_rows, select_columns, typed
from tests.brute_force.fleet import overview
from tests.brute_force.traffic import shape


def _get_accepted_lines(lines):
    decoded = [(line, decode(line["line_text"])) for line in lines]
    return [line | frame for line, frame in decoded if isinstance(frame, dict)]


def _get_rejected_lines(lines):
    decoded = [(line, decode(line["line_text"])) for line in lines]
    return [
        line | {"reason": reason} for line, reason in decoded if isinstance(reason, str)
    ]


def _matches_file_pattern(row):
    return fnmatchcase(row["file_name"], "ocpp-data-*.txt")


class IngestResults(basics.ParsedSnapshot):
    def log_files(self):
        """Yield each file in drop_files with its lines, using dropped_ts as their ingest_ts."""
        lines = sort_rows(self.table("drop_lines"), "line_no")
        for file in self.table("drop_files"):
            file_lines = [
                line for line in lines if line["file_name"] == file["file_name"]
            ]
            yield file, [
                line | {"ingest_ts": file["dropped_ts"]} for line in file_lines
            ]

    def decode_frames(self):
        return [
            select_columns(row, "feed_seq", *FRAME_COLUMNS)
            for row in _get_accepted_lines(self.table("feed_lines"))
        ]

    def rejected_lines(self):
        return _get_rejected_lines(self.table("drop_lines"))

    def stream_ingest(self):
        frames = _get_accepted_lines(self.table("feed_lines"))
        return [
            select_columns(
                row, "feed_seq", *FRAME_COLUMNS, ingest_ts=row["received_ts"]
            )
            for row in frames
        ]

    def load_log_files(self):
        return [
            select_columns(
                frame, "file_name", *FRAME_COLUMNS, "ingest_ts", frame_no=frame_no
            )
            for _, lines in self.log_files()
            for frame_no, frame in enumerate(_get_accepted_lines(lines), start=1)
        ]

    def stream_text_feed(self):
        frames = sort_rows(self.decode_frames(), "feed_seq")
        return [
            select_columns(row, *FRAME_COLUMNS, frame_no=frame_no)
            for frame_no, row in enumerate(frames, start=1)
        ]

    def concurrent_ingest(self):
        rows_by_writer = {f"feed-{n}": self.stream_ingest() for n in (1, 2, 3)}
        return [
            select_columns(
                row,
                *FRAME_COLUMNS,
                "ingest_ts",
                writer=writer,
                file_name=row.get("file_name"),
            )
            | {"source_seq": row.get("feed_seq", row.get("frame_no"))}
            for writer, rows in (
                rows_by_writer | {"loader": self.load_log_files()}
            ).items()
            for row in rows
        ]

    def log_profile(self):
        return [
            select_columns(
                file,
                "file_name",
                parsed=len(_get_accepted_lines(lines)),
                skipped=len(_get_rejected_lines(lines)),
            )
            | shape([typed(frame) for frame in _get_accepted_lines(lines)])
            for file, lines in self.log_files()
        ]

    def ingest_new_files(self):
        return [
            select_columns(
                row,
                "file_name",
                "skipped",
                ingested=row["parsed"],
                total=row["parsed"] + row["skipped"],
            )
            for row in filter(_matches_file_pattern, self.log_profile())
        ]

    def logs_to_fleet_ranking(self):
        new_frames = sort_rows(
            filter(_matches_file_pattern, self.load_log_files()),
            "file_name",
            "frame_no",
        )
        new_frames += sort_rows(self.stream_ingest(), "feed_seq")
        next_id = max(basics.non_null_values(self.events, "event_id"), default=0) + 1
        new_events = [
            typed(frame | {"event_id": event_id})
            for event_id, frame in enumerate(new_frames, start=next_id)
        ]
        return self.monthly_charger_ranking(self.events + new_events)

    def feed_to_live_overview(self):
        return overview(
            [typed(row | {"event_id": row["feed_seq"]}) for row in self.stream_ingest()]
        )
