"""A local session for the tests of text preparation."""

from __future__ import annotations

import pytest

from ledgerflow.session import local_session


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=4, shuffle_partitions=4, app_name="llm-tests")
