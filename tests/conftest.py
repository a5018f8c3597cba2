import os
import sys
from datetime import datetime

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from feedline.session import local_session


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=4, shuffle_partitions=4, app="feedline-tests")


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


def landing_rows(spark, lines, path="landing/test/2020/01/01/f-0.csv", arrived=datetime(2020, 1, 2, 3, 4, 5)):
    """A landing-table DataFrame holding ``lines`` as one delivery of one file."""
    rows, offset = [], 0
    for line in lines:
        rows.append((path, offset, line, arrived))
        offset += len((line or "").encode("utf-8")) + 1
    return spark.createDataFrame(rows, "path STRING, offset BIGINT, line STRING, arrived_at TIMESTAMP_NTZ")
