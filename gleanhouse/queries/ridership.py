"""Subway ridership queries: CSV ingestion and per-line totals, peaks, troughs and trends."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanhouse.functions.times import in_year
from gleanhouse.jobs.ridership import load_rides, report_year
from gleanhouse.plans import ridership
from gleanhouse.queries.dry_run import create_scratch_store
from gleanhouse.schemas import SUBWAY_CSV, SUBWAY_RIDES
from gleanhouse.sources.csv_files import write_csv_lines
from gleanhouse.sources.parquet import read_table
from gleanhouse.sources.scratch import create_scratch_folder

# Default year and subway line for the reports.
YEAR, LINE = 2018, "1호선"


def subway_year_total(
    spark: SparkSession, data_dir: str, year: int = YEAR, line: str = LINE
) -> DataFrame:
    """Return total boardings for the given line and year, as a number and as formatted text."""
    return ridership.compute_year_total(
        read_table(spark, data_dir, SUBWAY_RIDES), year, line
    )


SUBWAY_YEAR_TOTAL_SQL = """
SELECT sum(t_count)::BIGINT AS total, format('{:,}', total) AS total_text
FROM subway_rides WHERE t_type = '1호선' AND year(t_date) = 2018
"""


def subway_monthly_totals(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Aggregate record counts and boardings by line and month for the given year."""
    return ridership.compute_monthly_totals(
        read_table(spark, data_dir, SUBWAY_RIDES), year
    )


SUBWAY_MONTHLY_TOTALS_SQL = """
SELECT t_type, month(t_date)::INT AS month_no, count(*) AS records, sum(t_count)::BIGINT AS total
FROM subway_rides WHERE year(t_date) = 2018 GROUP BY ALL
"""


def subway_peak_month(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Return each line's highest-ridership month in the given year, including ties."""
    return ridership.find_peak_months(read_table(spark, data_dir, SUBWAY_RIDES), year)


SUBWAY_PEAK_MONTH_SQL = f"""
SELECT t_type, month_no, total, format('{{:,}}', total) AS total_text
FROM ({SUBWAY_MONTHLY_TOTALS_SQL})
QUALIFY total IS NOT DISTINCT FROM max(total) OVER (PARTITION BY t_type)
"""


def subway_peak_month_any_spelling(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Return each line's peak month, ignoring case, accents and trailing spaces in line names."""
    rides = read_table(spark, data_dir, SUBWAY_RIDES).where(
        in_year(F.col("t_date"), year)
    )
    return ridership.find_peak_months(ridership.merge_line_name_variants(rides), year)


SUBWAY_PEAK_MONTH_ANY_SPELLING_SQL = f"""
WITH subway_rides AS (
    SELECT min(t_type) OVER (PARTITION BY lower(strip_accents(rtrim(t_type, ' ')))) AS t_type,
           t_date, t_count
    FROM subway_rides WHERE year(t_date) = 2018
)
FROM ({SUBWAY_PEAK_MONTH_SQL})
"""


def subway_trough_month(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Return each line's lowest-ridership month in the given year, including ties."""
    return ridership.find_trough_months(read_table(spark, data_dir, SUBWAY_RIDES), year)


SUBWAY_TROUGH_MONTH_SQL = f"""
SELECT t_type, month_no, total, format('{{:,}}', total) AS total_text
FROM ({SUBWAY_MONTHLY_TOTALS_SQL})
QUALIFY total IS NOT DISTINCT FROM
    first(total) OVER (PARTITION BY t_type ORDER BY total NULLS FIRST)
"""


def subway_yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each line's yearly total, year-over-year growth and share of network ridership."""
    return ridership.compute_yearly_growth(read_table(spark, data_dir, SUBWAY_RIDES))


SUBWAY_YEARLY_GROWTH_SQL = """
WITH years AS (
    SELECT t_type, year(t_date)::INT AS year_no, sum(t_count)::BIGINT AS total
    FROM subway_rides WHERE t_date IS NOT NULL GROUP BY ALL
)
SELECT y.*, (y.total - p.total) / nullif(p.total, 0) AS growth,
       y.total / nullif(sum(y.total) OVER (PARTITION BY y.year_no), 0) AS share
FROM years y
LEFT JOIN years p ON p.t_type IS NOT DISTINCT FROM y.t_type AND p.year_no = y.year_no - 1
"""


def subway_seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each calendar month's seasonal index relative to the line's monthly average."""
    return ridership.compute_seasonal_profile(read_table(spark, data_dir, SUBWAY_RIDES))


SUBWAY_SEASONAL_PROFILE_SQL = """
WITH months AS (
    SELECT t_type, year(t_date) AS year_no, month(t_date)::INT AS month_no, sum(t_count) AS total
    FROM subway_rides WHERE t_date IS NOT NULL AND t_count IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT *, avg(total) OVER w AS usual, max(total) OVER w AS highest
    FROM months WINDOW w AS (PARTITION BY t_type, year_no)
)
SELECT t_type, month_no, count(*) AS year_count, avg(total / usual) AS season_index,
       count(*) FILTER (total = highest) AS peak_years
FROM compared WHERE usual <> 0 GROUP BY ALL
"""


def subway_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivery's CSV files and return the typed ridership table."""
    return load_rides(
        create_scratch_store(spark, data_dir), _restore_csv_delivery(spark, data_dir)
    ).rows


SUBWAY_CSV_LOAD_SQL = r"""
WITH split AS (
    SELECT row_number() OVER (ORDER BY file_name, line_no) AS seq_no,
           [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(',' || raw_line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
    FROM subway_csv WHERE line_no <> 1 AND raw_line <> ''
)
SELECT seq_no, nullif(fields[2], '') AS t_type,
       CASE WHEN regexp_full_match(fields[3], '\d{4}(0[1-9]|1[0-2])')
            THEN make_date(fields[3][:4]::INT, fields[3][5:]::INT, 1) END AS t_date,
       CASE WHEN regexp_full_match(fields[4], ' *[+-]?\d+ *')
            THEN TRY_CAST(fields[4] AS INT) END AS t_count
FROM split
"""


def subway_year_report(
    spark: SparkSession, data_dir: str, year: int = YEAR, line: str = LINE
) -> DataFrame:
    """Load the CSVs and report one line's yearly total and every line's peak and trough months."""
    store = create_scratch_store(spark, data_dir)
    return report_year(store, _restore_csv_delivery(spark, data_dir), year, line).rows


SUBWAY_YEAR_REPORT_SQL = f"""
WITH subway_rides AS ({SUBWAY_CSV_LOAD_SQL})
SELECT 'total' AS report, '1호선' AS t_type, NULL::INT AS month_no, total_text
FROM ({SUBWAY_YEAR_TOTAL_SQL})
UNION ALL SELECT 'peak', t_type, month_no, total_text FROM ({SUBWAY_PEAK_MONTH_SQL})
UNION ALL SELECT 'trough', t_type, month_no, total_text FROM ({SUBWAY_TROUGH_MONTH_SQL})
"""


def _restore_csv_delivery(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived delivery as CSV files and return the folder path."""
    folder = f"{create_scratch_folder(spark, 'ridership')}/csv"
    write_csv_lines(read_table(spark, data_dir, SUBWAY_CSV), folder)
    return folder
