"""Reference results for every report, computed row by row in plain Python with exact fractions."""

import pyarrow.parquet as pq

from tests.brute_force.fleet import FleetResults
from tests.brute_force.ingest import IngestResults
from tests.brute_force.operations import OperationResults
from tests.brute_force.streams import StreamResults
from tests.brute_force.timelines import TimelineResults
from tests.brute_force.traffic import TrafficResults


class ExpectedReports(
    FleetResults,
    IngestResults,
    OperationResults,
    StreamResults,
    TimelineResults,
    TrafficResults,
):
    """Expected results for the snapshot in ``folder``, with one method per report."""

    def __init__(self, folder):
        self.folder = str(folder)

    def table(self, name):
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
