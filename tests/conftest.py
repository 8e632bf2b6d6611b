import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark():
    from feedcat.session import build_session

    session = build_session(
        "local[4]",
        app_name="feedcat-tests",
        **{"spark.sql.shuffle.partitions": "8", "spark.default.parallelism": "4"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_folder():
    from tests.helpers import scale_folder

    return scale_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_folder():
    from tests.helpers import data_root

    return os.path.join(data_root(), "odd")
