"""Run streaming jobs with exactly-once semantics across restarts."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flightmart.errors import PublishConflictError
from flightmart.schemas import REPORT_DDL, Table
from flightmart.sources.datasets import read_parquet
from flightmart.sources.files import escape_glob
from flightmart.sources.scratch import temporary_path
from flightmart.sources.warehouse import Release, Warehouse


@dataclass(frozen=True)
class StreamJob:
    """A result table and the functions that update it from the report stream.

    ``changes`` transforms the stream. ``apply`` merges one micro-batch into ``result`` and the
    ``helpers`` tables, which are then published atomically with the batch ID. If ``result`` is an
    append-only change log, ``current`` selects its current rows.
    """

    result: Table
    changes: Callable[[DataFrame], DataFrame]
    apply: Callable[[DataFrame, Release], None]
    helpers: tuple[Table, ...] = ()
    current: Callable[[DataFrame], DataFrame] | None = None

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return the job's result as of its last published micro-batch."""
        stored_df = warehouse.read(self.result)
        return self.current(stored_df) if self.current else stored_df


def start(
    job: StreamJob,
    input_dir: str,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    files_per_batch: int = 10_000,
    file_pattern: str = "*",
) -> StreamingQuery:
    """Start or resume ``job`` on the Parquet files in ``input_dir`` that match ``file_pattern``.

    The query polls for new files every ``trigger_interval``, such as ``"5 minutes"``. Without an
    interval, it processes the available files and terminates.
    """
    spark = warehouse.spark
    warehouse.create_tables(job.result, *job.helpers)
    # Raise maxFileAge: by default, Spark skips files over a week older than the newest file.
    reader = spark.readStream.schema(REPORT_DDL).options(
        maxFileAge="36500d",
        maxFilesPerTrigger=files_per_batch,
        pathGlobFilter=file_pattern,
        recursiveFileLookup=True,
    )
    return (
        job.changes(reader.parquet(input_dir))
        .writeStream.foreachBatch(
            lambda batch, batch_id: _publish(job, warehouse, batch, batch_id)
        )
        .option("checkpointLocation", f"{warehouse.root}/_streams/{job.result.name}")
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
        .start()
    )


def run_stream_jobs(
    jobs: Iterable[StreamJob],
    input_dir: str,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> None:
    """Run jobs that share a warehouse in a single process until all terminate or one fails."""
    with ExitStack() as stack:
        active_queries = []
        for job in jobs:
            active_queries.append(start(job, input_dir, warehouse, trigger_interval))
            stack.callback(active_queries[-1].stop)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]


def replay(job: StreamJob, archive: str, warehouse: Warehouse, **options) -> DataFrame:
    """Backfill a new streaming table from the reports in a Parquet ``archive`` and return it.

    The job first runs on a single file so that it fails fast, before the bulk of the data is read.
    It then resumes on the remaining files. ``options`` are passed to ``start``.
    """
    with _as_stream_source(warehouse.spark, archive) as input_dir:
        first_file = min(
            read_parquet(warehouse.spark, input_dir).inputFiles()
        ).rpartition("/")[2]
        for pattern in (escape_glob(unquote(first_file)), "*"):
            start(
                job, input_dir, warehouse, file_pattern=pattern, **options
            ).awaitTermination()
    return job.read(warehouse)


@contextmanager
def _as_stream_source(spark: SparkSession, archive: str) -> Iterator[str]:
    """Yield a directory to stream: a multi-file archive as is, or a single file split into parts."""
    reports_df = spark.read.schema(REPORT_DDL).parquet(archive)
    if len(reports_df.inputFiles()) > 1:
        yield archive
        return
    with temporary_path(spark) as input_dir:
        rows_per_file = reports_df.count() // spark.sparkContext.defaultParallelism + 1
        reports_df.write.option("maxRecordsPerFile", rows_per_file).parquet(input_dir)
        yield input_dir


def _publish(
    job: StreamJob, warehouse: Warehouse, batch: DataFrame, batch_id: int
) -> None:
    with temporary_path(
        warehouse.spark
    ) as staging_path, warehouse.release() as release:
        last_batch_id = release.properties(job.result).get("batch_id", -1)
        if batch_id not in (last_batch_id, last_batch_id + 1):
            raise PublishConflictError(
                f"{job.result.name} doesn't belong to this stream's checkpoint"
            )
        if batch_id > last_batch_id:
            batch.write.parquet(staging_path)
            job.apply(
                warehouse.spark.read.schema(batch.schema).parquet(staging_path), release
            )
            release.note(job.result, batch_id=batch_id)
