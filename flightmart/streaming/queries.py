"""Entry points that run the streaming jobs on the archived reports in a data directory.

Each function replays all reports into a new warehouse in the shared directory, stopping and
restarting the stream once, and returns the job's result table.
"""

from pyspark.sql import DataFrame, SparkSession

from flightmart.schemas import AIRPORTS
from flightmart.sources.datasets import load_table, get_table_path
from flightmart.sources.warehouse import create_scratch_warehouse
from flightmart.streaming import delays, flights, models, monitor
from flightmart.streaming.runner import StreamJob, replay


def stream_ingest_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incoming records and append each distinct valid flight exactly once."""
    return _replay_job(spark, data_dir, flights.INGEST_JOB)


def stream_latest_flight_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest status of each flight as reports and corrections arrive."""
    return _replay_job(spark, data_dir, flights.LATEST_STATUS_JOB)


def stream_departure_arrival_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each departure report to the flight's closing report, or flag it as overdue."""
    return _replay_job(spark, data_dir, flights.DEPARTURE_MATCH_JOB)


def stream_top_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures and arrivals per airport, deduplicated by flight key."""
    return _replay_job(spark, data_dir, models.TOP_AIRPORTS, with_airports=True)


def stream_best_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the least-delayed airline at the five busiest airports, applying all corrections."""
    return _replay_job(spark, data_dir, models.BEST_AIRLINE_JOB, with_airports=True)


def stream_sliding_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate departure delays per airport over three-hour windows that slide hourly."""
    return _replay_job(spark, data_dir, delays.SLIDING_DELAY_JOB).drop("total_delay")


def stream_delay_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each airport's delayed departures into episodes."""
    return _replay_job(spark, data_dir, delays.DELAY_EPISODES_JOB)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redeliveries, invalid keys, unknown airports and negative measures by day and carrier."""
    return _replay_job(spark, data_dir, monitor.QUALITY_MONITOR_JOB, with_airports=True)


def _replay_job(
    spark: SparkSession, data_dir: str, job: StreamJob, with_airports: bool = False
) -> DataFrame:
    warehouse = create_scratch_warehouse(spark)
    if with_airports:
        warehouse.replace(AIRPORTS, load_table(spark, data_dir, "stored_airports"))
    return replay(job, get_table_path(data_dir, "flight_reports"), warehouse)
