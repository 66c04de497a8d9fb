import os
import pytest

from basketry.session import local_session


@pytest.fixture(scope="session")
def spark():
    os.environ.setdefault("TZ", "UTC")
    # The checkpoint folder comes from the session's configuration; when none
    # is configured, local_session creates a fresh one.
    session = local_session(cores=8, shuffle_partitions=8)
    yield session
    session.stop()
