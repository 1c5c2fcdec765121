import os
import tempfile

import pytest

from ridestar.session import build_session, checkpoint_root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="ridestar-tests-")
    session = build_session(
        "local[*]", shuffle_partitions=8,
        extra={"spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")},
    )
    # The cluster's checkpoint folder if the session names one, else our own.
    checkpoint_root(session, fallback=os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sf0.001, sf0.01 and sf0.1 source folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="ridestar-run-")
