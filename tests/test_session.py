"""Tests for the runtime behaviour of sessions created by ``build_session``."""

import time

import pytest
from py4j.protocol import Py4JJavaError


def test_python_worker_idle_timeout_fails_task(spark, configure):
    def stall(batches):
        time.sleep(60)
        yield from batches

    configure({"spark.sql.execution.pyspark.udf.idleTimeoutSeconds": "2"})
    # Spark reports the timeout only if the killed worker had read all its input. Otherwise it reports a connection reset.
    with pytest.raises(Py4JJavaError, match="idle timeout|Connection reset"):
        spark.range(1, numPartitions=1).mapInArrow(stall, "id long").collect()
