"""Exceptions for rejected input and failed jobs. These failures never modify a published table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from flightmart.schemas import Table


class FlightMartError(Exception):
    """Base class for all flightmart exceptions."""


class ConfigurationError(FlightMartError):
    """The Spark session is missing a required setting."""


class SourceError(FlightMartError):
    """An input is missing, unreadable or lacks required columns."""


class NoInputDataError(SourceError):
    """A source is readable, but it has no files or all of them were rejected."""


class PublishConflictError(FlightMartError):
    """Another job modified a table while this job was staging a write to it."""


class LoadFailedError(FlightMartError):
    """The rows in the target database don't match the rows that were written."""


class MalformedRecordsError(FlightMartError):
    """A strict load found malformed records; ``faults`` holds the count per error type."""

    def __init__(self, faults: Mapping[str, int]):
        super().__init__(f"delivery refused: {_format_counts(faults)}")
        self.faults = dict(faults)


class AuditFailedError(FlightMartError):
    """Staged tables violate a constraint. They aren't published; inspect them in ``tables``."""

    def __init__(
        self, violations: Mapping[str, int], tables: Mapping[Table, DataFrame]
    ):
        super().__init__(
            f"audit failed, nothing published: {_format_counts(violations)}"
        )
        self.violations = dict(violations)
        self.tables = dict(tables)


class ModelBuildError(FlightMartError):
    """Some models failed to build; they and their downstream models keep their previous tables."""

    def __init__(self, failed: Mapping[str, BaseException], skipped: Sequence[str]):
        reasons = "; ".join(f"{name} failed: {error}" for name, error in failed.items())
        super().__init__(f"{reasons}; dependants skipped: {sorted(skipped)}")
        self.failed = dict(failed)
        self.skipped = list(skipped)


def _format_counts(counts: Mapping[str, int]) -> str:
    return ", ".join(f"{name}={count}" for name, count in counts.items() if count)
