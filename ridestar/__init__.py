"""ridestar: ride-hailing analytics on Spark.

Bronze -> silver -> gold pipeline for ride data (historical export plus a
live topic), a star schema with a latest-state fact and history-keeping
dimensions, and the dashboard and operational datasets built on it.
"""
