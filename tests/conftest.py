from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from starmart.session import build_session, shared_dir

    session = build_session("local[4]", "starmart-tests", shuffle_partitions=8)
    shared_dir(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    from compare import data_dir
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def sf01():
    from compare import data_dir
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    from compare import data_dir
    return data_dir("odd")
