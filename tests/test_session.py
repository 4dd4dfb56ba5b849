"""Settings that jobs give a session."""

from __future__ import annotations

from pricefeed.session import configure_session

TASK_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def test_shuffled_payloads_are_dealt_into_small_tasks(spark):
    session = spark.newSession()
    assert configure_session(session).conf.get(TASK_SIZE) == "16m"


def test_a_task_size_of_the_session_stays(spark):
    session = spark.newSession()
    session.conf.set(TASK_SIZE, "48m")
    assert configure_session(session).conf.get(TASK_SIZE) == "48m"
