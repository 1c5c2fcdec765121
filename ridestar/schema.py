"""Fixed record layouts shared by every layer.

A ride record has 43 nullable fields, identical for the historical export and
for the live topic payload. They are declared once here, in delivery order.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 43 ride fields in delivery order, with their declared types.
RIDE_FIELDS: list[tuple[str, T.DataType]] = [
    ("ride_id", T.StringType()),
    ("confirmation_number", T.StringType()),
    ("passenger_id", T.StringType()),
    ("driver_id", T.StringType()),
    ("vehicle_id", T.StringType()),
    ("pickup_location_id", T.StringType()),
    ("dropoff_location_id", T.StringType()),
    ("vehicle_type_id", T.IntegerType()),
    ("vehicle_make_id", T.IntegerType()),
    ("payment_method_id", T.IntegerType()),
    ("ride_status_id", T.IntegerType()),
    ("pickup_city_id", T.IntegerType()),
    ("dropoff_city_id", T.IntegerType()),
    ("cancellation_reason_id", T.IntegerType()),
    ("passenger_name", T.StringType()),
    ("passenger_email", T.StringType()),
    ("passenger_phone", T.StringType()),
    ("driver_name", T.StringType()),
    ("driver_rating", T.DoubleType()),
    ("driver_phone", T.StringType()),
    ("driver_license", T.StringType()),
    ("vehicle_model", T.StringType()),
    ("vehicle_color", T.StringType()),
    ("license_plate", T.StringType()),
    ("pickup_address", T.StringType()),
    ("pickup_latitude", T.DoubleType()),
    ("pickup_longitude", T.DoubleType()),
    ("dropoff_address", T.StringType()),
    ("dropoff_latitude", T.DoubleType()),
    ("dropoff_longitude", T.DoubleType()),
    ("distance_miles", T.DoubleType()),
    ("duration_minutes", T.IntegerType()),
    ("booking_timestamp", T.TimestampType()),
    ("pickup_timestamp", T.TimestampType()),
    ("dropoff_timestamp", T.TimestampType()),
    ("base_fare", T.DoubleType()),
    ("distance_fare", T.DoubleType()),
    ("time_fare", T.DoubleType()),
    ("surge_multiplier", T.DoubleType()),
    ("subtotal", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("total_fare", T.DoubleType()),
    ("rating", T.DoubleType()),
]

RIDE_COLUMNS: list[str] = [name for name, _ in RIDE_FIELDS]

RIDE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RIDE_FIELDS])

# Message envelope of the live topic, as a message-log reader returns it.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
    ]
)

# Provenance carried next to the ride fields from staging on. It fixes the
# arrival order: history before live, then broker time, partition, offset.
ARRIVAL_COLUMNS: list[str] = ["source", "kafka_timestamp", "partition", "offset"]

STAGING_COLUMNS: list[str] = RIDE_COLUMNS + ARRIVAL_COLUMNS

# Lookup files: table name -> (short name, id column, label column).
LOOKUPS: dict[str, tuple[str, str, str]] = {
    "map_cities": ("cities", "city_id", "city"),
    "map_ride_statuses": ("ride_statuses", "ride_status_id", "ride_status"),
    "map_cancellation_reasons": (
        "cancellation_reasons",
        "cancellation_reason_id",
        "cancellation_reason",
    ),
    "map_payment_methods": ("payment_methods", "payment_method_id", "payment_method"),
    "map_vehicle_makes": ("vehicle_makes", "vehicle_make_id", "vehicle_make"),
    "map_vehicle_types": ("vehicle_types", "vehicle_type_id", "vehicle_type"),
}

# Silver label columns: (ride key column, lookup table, label column in silver).
SILVER_LABELS: list[tuple[str, str, str]] = [
    ("ride_status_id", "map_ride_statuses", "ride_status"),
    ("cancellation_reason_id", "map_cancellation_reasons", "cancellation_reason"),
    ("payment_method_id", "map_payment_methods", "payment_method"),
    ("vehicle_make_id", "map_vehicle_makes", "vehicle_make"),
    ("vehicle_type_id", "map_vehicle_types", "vehicle_type"),
    ("pickup_city_id", "map_cities", "pickup_city_name"),
    ("dropoff_city_id", "map_cities", "dropoff_city_name"),
]

SILVER_COLUMNS: list[str] = STAGING_COLUMNS + [label for _, _, label in SILVER_LABELS]

# Gold fact columns in stored order.
FACT_COLUMNS: list[str] = [
    "ride_id", "confirmation_number", "passenger_id", "driver_id", "vehicle_id",
    "vehicle_type_id", "vehicle_make_id", "payment_method_id", "ride_status_id",
    "cancellation_reason_id", "pickup_city_id", "dropoff_city_id",
    "booking_date_key", "pickup_date_key",
    "ride_status_name", "payment_method_name", "cancellation_reason_name",
    "vehicle_type", "vehicle_make", "pickup_city_name", "dropoff_city_name",
    "booking_timestamp", "pickup_timestamp", "dropoff_timestamp",
    "booking_date", "booking_hour",
    "pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude",
    "distance_miles", "duration_minutes",
    "base_fare", "distance_fare", "time_fare", "subtotal", "tip_amount", "total_fare",
    "surge_multiplier", "rating", "driver_rating",
    "wait_minutes", "actual_ride_minutes", "fare_per_mile",
    "is_completed", "is_cancelled", "ride_event_ts",
]

# Silver columns the fact does not store but some reports read (zone codes).
FACT_EXTRA_COLUMNS: list[str] = ["pickup_location_id", "dropoff_location_id"]

# Ride states that reports ask for by id.
STATUS_REQUESTED, STATUS_ACCEPTED, STATUS_NO_DRIVER = 1, 2, 10

# History dimensions: key, tracked columns, untracked columns.
DRIVER_DIM = ("driver_id", ["driver_name", "driver_phone", "driver_license"], ["driver_rating"])
PASSENGER_DIM = ("passenger_id", ["passenger_name", "passenger_email", "passenger_phone"], [])
VEHICLE_DIM = (
    "vehicle_id",
    ["vehicle_type_id", "vehicle_type", "vehicle_make_id", "vehicle_make",
     "vehicle_model", "vehicle_color", "license_plate"],
    [],
)
