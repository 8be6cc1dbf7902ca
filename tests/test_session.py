"""The session the jobs are tuned for."""

from __future__ import annotations

from mediatag.session import STATE_STORE_PROVIDER, build_session


def test_session_settings_keep_a_launch_partition_count(spark):
    launched = spark.conf.get("spark.sql.shuffle.partitions")
    session = build_session("mediatag-tests")
    assert session.conf.get("spark.sql.session.timeZone") == "UTC"
    assert session.conf.get("spark.sql.adaptive.enabled") == "true"
    assert session.conf.get("spark.sql.streaming.stateStore.providerClass") == STATE_STORE_PROVIDER
    assert session.conf.get("spark.sql.shuffle.partitions") == launched
