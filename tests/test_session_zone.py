"""Results don't depend on the session's time zone."""

import pytest

from nodepulse import jobs
from tests.conftest import normalized


@pytest.mark.parametrize("name", ["interface_traffic_hourly", "interface_traffic_snapshot", "ticket_volume_hourly", "traffic_forecast"])
def test_same_rows_in_another_zone(spark, sf0001, name):
    def rows():
        return normalized(tuple(r) for r in getattr(jobs, name)(spark, sf0001).collect())

    here = rows()
    spark.conf.set("spark.sql.session.timeZone", "America/Mexico_City")
    try:
        assert rows() == here and here
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
