"""Jobs that ingest subway ridership files and build yearly reports."""

from gleanhouse.jobs.report import JobReport, log_job_report
from gleanhouse.plans import ridership
from gleanhouse.schemas import SUBWAY_RIDES
from gleanhouse.sources.csv_files import read_numbered_csv
from gleanhouse.sources.scratch import scratch_scope
from gleanhouse.sources.store import TableStore, replace


@scratch_scope()
def load_rides(store: TableStore, csv_folder: str) -> JobReport:
    """Overwrite the ridership table from a folder of CSV files and return its rows."""
    raw_df = read_numbered_csv(store.spark, csv_folder, ridership.CSV_FIELDS)
    (rides_df,) = store.commit(
        replace(SUBWAY_RIDES, ridership.parse_ridership_records(raw_df))
    )
    return log_job_report("load_rides", rides_df, loaded=rides_df.count())


def report_year(store: TableStore, csv_folder: str, year: int, line: str) -> JobReport:
    """Load the files and report a line's yearly total and all lines' highest and lowest months."""
    rides_df, counts = load_rides(store, csv_folder)
    return JobReport(ridership.build_year_report(rides_df, year, line), counts)
