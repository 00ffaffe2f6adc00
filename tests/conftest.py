import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    from syncbridge.session import build_session
    spark = build_session(master="local[4]", app_name="syncbridge-tests", shuffle_partitions=8,
                          extra={"spark.sql.adaptive.coalescePartitions.enabled": "true",
                                 "spark.driver.memory": "4g"})
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield spark


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
