"""Tests for the JDBC export. The target is embedded Derby, so no database server is needed."""

from dataclasses import replace

import pytest

from flightmart.errors import ConfigurationError
from flightmart.sources.database import (
    Database,
    get_configured_database,
    get_configured_or_embedded_database,
)
from tests.samples import flight

VALID_FLIGHTS = [
    flight(1),
    flight(2, None, dep_delay=-5, distance=None),
    flight(2**40, "BBB", "AAA "),
]
INVALID_FLIGHTS = [flight(3, "BBB "), flight(4, dest="bbb", taxi_in=-1)]


def test_jdbc_connection_is_read_from_session_config(spark):
    session = spark.newSession()
    with pytest.raises(ConfigurationError):
        get_configured_database(session)
    # The URL and credentials are dummy test values.
    url = "jdbc:postgresql://db.invalid/mart"
    credentials = {"user": "loader", "password": "made-up"}
    for name, value in {
        "url": url,
        "schema": "cleaned",
        "connections": 40,
        **credentials,
    }.items():
        session.conf.set(f"spark.flightmart.jdbc.{name}", value)
    database = get_configured_or_embedded_database(session)
    assert database == Database(url, credentials, "cleaned", max_connections=40)
    assert "made-up" not in repr(database)
