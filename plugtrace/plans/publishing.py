"""Keep every published version of the daily charger statistics, for reproducing past reports."""

from datetime import date

from plugtrace.operators.revisions import extend_versions
from plugtrace.runtime import settle
from plugtrace.sources.marks import DurableRecord
from plugtrace.sources.tables import Table


def publish_daily_stats(
    archive: Table, history: Table, last_date: date | None = None
) -> None:
    """Publish each archived ingestion day up to ``last_date``, which defaults to the latest.

    The last published date may have been incomplete, so it is republished. Earlier publications
    are immutable: their late-arriving rows appear from that date onward. Only days with a new or
    closed version are rewritten, and an interrupted run is safe to retry.
    """
    checkpoint = DurableRecord(history.spark, f"{history.path}/_published")
    resume_date = date.fromisoformat(
        checkpoint.read().get("last_date", date.min.isoformat())
    )
    days = [
        day for day in archive.stored_partitions() if day <= (last_date or date.max)
    ]
    if not days or days[-1] < resume_date:
        return
    stored = history.read()
    versions = extend_versions(stored, archive.read(days), max(resume_date, days[0]))
    versions = settle(versions.select(*history.columns))
    keys = ["charger_id", "version_no"]
    history.upsert(versions.exceptAll(stored), keys, remove=stored.exceptAll(versions))
    checkpoint.write({"last_date": days[-1].isoformat()})
