"""Connected groups and contact rings of any length."""

from ridestar.operators.graph import connected_groups


def test_nodes_without_links_have_no_group(spark):
    links = spark.createDataFrame([(1, 1)], "a long, b long")
    assert connected_groups(links).count() == 0
