import os

import pytest

from evenmeans.session import build_session


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.sql.shuffle.partitions": "4", "spark.driver.memory": "3g"}
    session = build_session("local[8]", **conf)
    session.sparkContext.setLogLevel("OFF")
    return session


def _sample_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def data_dir():
    """Path to the smallest sample dataset."""
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_data_dir():
    """Path to a sample dataset whose large groups exceed the sample sizes."""
    return _sample_data_dir("sf0.01")


@pytest.fixture(autouse=True)
def nothing_stays_cached(request):
    """Assert that each test leaves the Spark cache empty, even after an expected error."""
    spark = (
        request.getfixturevalue("spark") if "spark" in request.fixturenames else None
    )
    yield
    if spark is not None:
        assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
