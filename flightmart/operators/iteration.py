"""Fixed-point iteration over DataFrames."""

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if

from flightmart.sources.scratch import (
    materialize,
    materialize_and_measure,
    temporary_path,
)


def iterate_until_converged(
    state: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``step`` repeatedly until ``changed`` is not true for any row of its result.

    There is no iteration limit. Each result is materialized to truncate lineage, so losing an
    executor costs at most one iteration. Each checkpoint is deleted once the next one is written.
    """
    with ExitStack() as previous_cleanup:
        while True:
            with ExitStack() as current_cleanup:
                path = current_cleanup.enter_context(temporary_path(state.sparkSession))
                state, metrics = materialize_and_measure(
                    step(state), path, n=count_if("changed")
                )
                previous_cleanup.close()
                previous_cleanup.push(current_cleanup.pop_all())
            if not metrics["n"]:
                return materialize(state.drop("changed"))
