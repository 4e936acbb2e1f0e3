"""Fixtures that exercise the corpus operators' query plans for both small and large inputs."""

import pytest

from linemill.llm.corpus import BROADCAST_BYTES
from linemill.llm.parcels import BUCKET_BYTES, FAN_OUT
from linemill.settings import overridden
from tests.support import LARGE_SCALE_CONF

# Disable broadcasts, and force many buckets and a multi-stage shuffle.
HUGE_SCALE_CONF = LARGE_SCALE_CONF | {
    BROADCAST_BYTES: -1,
    BUCKET_BYTES: 2**15,
    FAN_OUT: 6,
}


@pytest.fixture(params=["small", "huge"])
def any_size(request, spark):
    """Run a test with both the small-input and large-input plans."""
    with overridden(spark, HUGE_SCALE_CONF if request.param == "huge" else {}):
        yield
