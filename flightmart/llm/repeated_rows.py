"""Deduplicate input rows so that each document is processed only once."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from flightmart.operators.joins import broadcast_if_small
from flightmart.sources.scratch import Workspace

_TEXT_KEY = ["doc_id", "version"]


def deduplicate_texts(texts: DataFrame, work: Workspace) -> DataFrame:
    """Return one row per non-null ``doc_id`` and ``version``, shuffling only duplicated texts."""
    duplicate_keys = (
        texts.groupBy(*_TEXT_KEY).count().filter("count > 1").select(*_TEXT_KEY)
    )
    duplicate_keys, metrics = work.store_and_measure(duplicate_keys, n_keys=count("*"))
    if not metrics["n_keys"]:
        return texts
    duplicate_keys = broadcast_if_small(duplicate_keys)
    deduplicated = work.store(texts.join(duplicate_keys, _TEXT_KEY, "semi").distinct())
    return texts.join(duplicate_keys, _TEXT_KEY, "anti").unionByName(deduplicated)
