"""The local Spark session that all tests share."""

from __future__ import annotations

import tempfile

import pytest

from tillroll.session import local_session


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=8, shuffle_partitions=8, checkpoint_root=tempfile.mkdtemp(prefix="tillroll-tests-"))
