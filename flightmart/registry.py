"""Registry of the queries and streaming jobs that can be run by name."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from flightmart.analytics import queries as analytics
from flightmart.incremental import queries as incremental
from flightmart.jobs import queries as jobs
from flightmart.learning import queries as learning
from flightmart.network import queries as network
from flightmart.quality import queries as quality
from flightmart.streaming import delays, flights, models, monitor
from flightmart.streaming import queries as streaming

# A query is a public function in a package's ``queries`` module. It takes a data directory.
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (jobs, quality, incremental, analytics, streaming, network, learning)
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# Streaming jobs, keyed by output table name.
STREAM_JOBS = {
    job.result.name: job
    for job in (
        flights.INGEST_JOB,
        flights.LATEST_STATUS_JOB,
        flights.DEPARTURE_MATCH_JOB,
        models.TOP_AIRPORTS,
        models.BEST_AIRLINE_JOB,
        delays.SLIDING_DELAY_JOB,
        delays.DELAY_EPISODES_JOB,
        monitor.QUALITY_MONITOR_JOB,
    )
}
