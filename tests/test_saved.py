"""Jobs that use a table several times build it once."""

import os

import pytest

from ridestar.plans import audits, dimensions


@pytest.mark.parametrize("job", [
    dimensions.rides_point_in_time,
    audits.dimension_version_stats
    ])
def test_the_topic_is_decoded_once(spark, data_dir, job):
    # Nothing of the topic is left to decode for what the job returns.
    read = job(spark, os.path.join(data_dir, "sf0.001")).inputFiles()
    assert read and not any("ride_stream" in path for path in read)
