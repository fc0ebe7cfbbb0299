import os

import pytest

from spreadlens.session import build_session

TABLES = ("markets", "alert_rules", "route_alert_rules", "withdraw_fees", "official_rates", "responses", "messages", "prices")


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table sets."""
    return os.environ["TEST_DATA_DIR"]


def scale_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", app_name="spreadlens-tests", shuffle_partitions=4)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_root() -> str:
    return scale_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_root() -> str:
    return scale_dir("sf0.01")
