"""Tests that shards are balanced in every dimension and colocate identical texts when they fit."""

from collections import defaultdict
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length

from flightmart.llm.sharding import assign_shards, place_by_dot_product, write_shards
from tests.llm.corpus import create_df


def _generate_texts(count: int) -> list[str]:
    """Generate texts with varying word lengths, so balancing bytes doesn't also balance words."""
    rng = Random(7)
    return [
        f"{n} " + ("x" * rng.choice([1, 20]) + " ") * int(rng.lognormvariate(3, 1))
        for n in range(count)
    ]


def _group_by_shard(sharded_df) -> dict[int, list]:
    shards = defaultdict(list)
    for row in sharded_df.collect():
        shards[row.shard].append(row)
    for rows in shards.values():
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
    return shards


def _compute_imbalance(shards: dict[int, list]) -> float:
    demands = [
        [(row.size, row.n_tokens, 1) for row in rows] for rows in shards.values()
    ]
    loads = np.array([np.sum(rows, axis=0) for rows in demands])
    return np.max(np.ptp(loads, axis=0) / loads.mean(axis=0))


def test_placement_maximizes_dot_product_with_residual_capacity():
    residual = np.array([[0.6, 0.5, 0.2], [0.3, 0.5, 0.9]])
    demands = np.array([[0.0, 0.0, 0.1], [0.5, 0.1, 0.1], [0.1, 0.1, 0.7]])
    assert place_by_dot_product(demands, residual).tolist() == [1, 0, 1]
    assert residual == pytest.approx(np.array([[0.1, 0.4, 0.1], [0.2, 0.4, 0.1]]))


@pytest.mark.parametrize("groups_per_lane", [500, 20_000])
def test_shards_are_balanced_and_colocate_identical_texts(spark, groups_per_lane):
    texts = [
        *_generate_texts(6000),
        *["copied text here " * 15] * 400,
        *_generate_texts(300),
        None,
        "",
    ]
    docs = create_df(spark, enumerate(texts))
    shards = _group_by_shard(assign_shards(docs, 8, groups_per_lane=groups_per_lane))
    assert sorted(shards) == list(range(8)) and _compute_imbalance(shards) < 0.04
    assignments = {
        (row.text or "", shard) for shard, rows in shards.items() for row in rows
    }
    assert len(assignments) == len({text or "" for text in texts})


@pytest.mark.parametrize("hot", ["copied text here " * 15, None])
def test_oversized_group_is_split_across_shards(spark, hot):
    shards = _group_by_shard(
        assign_shards(
            create_df(spark, enumerate([*_generate_texts(4000), *[hot] * 2000])), 8
        )
    )
    assert _compute_imbalance(shards) < 0.05


def test_assignment_is_independent_of_partitioning_and_files_are_sorted_by_slot(
    spark, tmp_path
):
    docs = create_df(spark, list(enumerate(_generate_texts(300))) * 2)
    first, second = (
        assign_shards(df, 3, length("text")) for df in (docs, docs.repartition(5))
    )
    assert sorted(first.collect()) == sorted(second.collect())
    write_shards(first, str(tmp_path / "out"))
    for shard, rows in _group_by_shard(first).items():
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(rows)))
