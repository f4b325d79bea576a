"""Tests for the physical plan properties that determine how the jobs scale."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest

from flightmart.analytics import airports as airport_analyses
from flightmart.analytics.connections import missed_connections
from flightmart.analytics.rotations import delay_carryover
from flightmart.operators.joins import broadcast_if_small
from flightmart.plans import cleaning, models, totals
from flightmart.quality import keys
from flightmart.registry import QUERIES
from flightmart.sources.datasets import load_table, load_stored_tables
from tests.samples import day, create_raw_df, make_record

ANALYSIS_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.startswith(("flightmart.analytics", "flightmart.quality"))
]


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.001")


def get_plan(df, mode: str = "formatted") -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def count_plan_nodes(df, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}", get_plan(df), re.MULTILINE))


def get_scanned_columns(df) -> list[set[str]]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", get_plan(df))
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


def get_shuffle_keys(df) -> list[set[str]]:
    """Execute ``df`` and return the key columns of each hash shuffle in the final plan."""
    df.collect()
    final_plan = get_plan(df, "simple").partition("== Initial Plan ==")[0]
    shuffles = re.findall(r"- Exchange hashpartitioning\((.*)\)", final_plan)
    return [set(re.findall(r"(\w+)#", shuffle)) for shuffle in shuffles]


def make_uniform_records() -> list[dict]:
    """Build two connecting legs per day for 1,000 days, so there is no key skew."""
    return [
        make_record(
            number, origin, dest, fl_date=str(day(number)), crs_dep_time=dep_time
        )
        for number in range(1000)
        for origin, dest, dep_time in (("AAA", "BBB", "600"), ("BBB", "CCC", "700"))
    ]


def make_skewed_records() -> list[dict]:
    """Add skew to ``make_uniform_records`` with many versions of the first day's legs."""
    records = make_uniform_records()
    return records + [
        leg | {"dep_time": str(n)} for leg in records[:2] for n in range(250)
    ]


@pytest.mark.parametrize("name", ANALYSIS_QUERIES)
def test_analysis_queries_avoid_python_udfs_and_cross_joins(spark, data_dir, name):
    plan = get_plan(QUERIES[name](spark, data_dir))
    assert not re.search(
        "EvalPython|InPandas|InArrow|CartesianProduct|NestedLoopJoin", plan
    )


def test_cleaning_uses_one_pruned_scan_and_one_shuffle_after_partial_dedup(
    spark, data_dir
):
    cleaned_df = cleaning.clean_flights(load_table(spark, data_dir, "raw_flights"))
    assert [len(columns) for columns in get_scanned_columns(cleaned_df)] == [20]
    assert (
        count_plan_nodes(cleaned_df, "Exchange"),
        count_plan_nodes(cleaned_df, "HashAggregate"),
    ) == (1, 2)


@pytest.mark.parametrize(
    "plan",
    [cleaning.clean_flights, cleaning.incomplete_records, keys.repeated_flight_keys],
)
def test_wide_parsing_codegen_stays_below_jit_method_size_limit(spark, data_dir, plan):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    code = get_plan(plan(load_table(session, data_dir, "raw_flights")), "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000


def test_origin_and_destination_are_read_in_one_scan(spark, data_dir):
    dimension_df = cleaning.build_airport_dimension(
        load_table(spark, data_dir, "raw_flights")
    )
    assert [len(columns) for columns in get_scanned_columns(dimension_df)] == [8]
    traffic_df = models.compute_airport_traffic(
        load_table(spark, data_dir, "stored_flights")
    )
    assert get_scanned_columns(traffic_df) == [{"origin_airport_id", "dest_airport_id"}]


def test_best_airlines_scans_three_flight_columns_once(spark, data_dir):
    flights_df, airports_df = load_stored_tables(spark, data_dir)
    scans = get_scanned_columns(
        totals.get_best_airlines_at_hubs(
            totals.compute_delay_totals(flights_df), airports_df
        )
    )
    assert len(scans) == 2
    assert {"origin_airport_id", "op_unique_carrier", "dep_delay"} in scans


def test_filtering_and_labeling_flights_do_not_shuffle(spark, data_dir):
    flights_df, airports_df = load_stored_tables(spark, data_dir)
    traffic_df = airports_df.selectExpr("id AS airport", "length(city) AS flights_from")
    assert (
        count_plan_nodes(models.filter_hub_flights(flights_df, traffic_df), "Exchange")
        == 0
    )
    assert count_plan_nodes(models.label_late_flights(flights_df), "Exchange") == 0


def test_ranking_applies_partial_limit_before_shuffle(spark, data_dir):
    worst_delays_df = airport_analyses.worst_delays(
        load_table(spark, data_dir, "stored_flights")
    )
    assert "row_number(), 10, Partial" in get_plan(worst_delays_df)


def test_table_above_size_limit_is_not_broadcast(spark, data_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    flights_df, airports_df = load_stored_tables(session, data_dir)
    lookup_df = airports_df.withColumnRenamed("id", "origin_airport_id")
    for limit_bytes, expected_broadcasts in ((2**20, 1), (100, 0)):
        joined_df = flights_df.join(
            broadcast_if_small(lookup_df, limit_bytes), "origin_airport_id"
        )
        assert count_plan_nodes(joined_df, "BroadcastExchange") == expected_broadcasts


def test_flights_are_replicated_to_blocks_after_shuffle(spark):
    shuffle_keys = get_shuffle_keys(
        missed_connections(create_raw_df(spark, make_uniform_records()))
    )
    assert len(shuffle_keys) == 3
    assert not any("block" in key for key in shuffle_keys)


def test_skewed_span_is_preaggregated_then_shuffled_by_block(spark):
    shuffle_keys = get_shuffle_keys(
        missed_connections(create_raw_df(spark, make_skewed_records()))
    )
    assert {"span", "airport", "op_unique_carrier"} in shuffle_keys
    assert any("moment" in key for key in shuffle_keys)
    assert any("block" in key for key in shuffle_keys)


def test_leg_deduplication_and_inbound_lookup_share_one_shuffle(spark):
    assert get_shuffle_keys(
        delay_carryover(create_raw_df(spark, make_uniform_records()))
    ) == [
        {"op_unique_carrier"},
        {"fl_date", "op_unique_carrier", "op_carrier_fl_num"},
    ]


def test_skewed_rotation_is_preaggregated_then_shuffled_by_airport(spark):
    shuffle_keys = get_shuffle_keys(
        delay_carryover(create_raw_df(spark, make_skewed_records()))
    )
    assert {"fl_date", "op_unique_carrier", "op_carrier_fl_num"} in shuffle_keys
    assert any("_airport" in key for key in shuffle_keys)
