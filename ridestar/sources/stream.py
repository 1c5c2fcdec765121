"""The live ride topic: subscription options, stream readers and payload decoding.

In production the topic is read with Spark's Kafka source. The same message
envelope (key, value, topic, partition, offset, timestamp) can also be read
from Parquet files of captured messages, as a stream or as a batch, and every
job downstream treats both alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField

from ridestar.schema import RIDE_SCHEMA, TOPIC_SCHEMA
from ridestar.session import table_path

# Rate limit of one micro-batch, in messages.
MAX_MESSAGES_PER_BATCH = 10_000


def kafka_options(bootstrap_servers: str, topic: str, username: str | None = None,
                  password: str | None = None,
                  max_offsets_per_trigger: int = MAX_MESSAGES_PER_BATCH,
                  starting_offsets: str = "earliest", fail_on_data_loss: bool = True,
                  request_timeout_ms: int = 10_000,
                  session_timeout_ms: int = 10_000) -> dict[str, str]:
    """Options for ``readStream.format("kafka")`` on one topic.

    Starts at the earliest offset, fails when offsets were lost, caps each
    micro-batch and, given credentials, authenticates over SASL_SSL / PLAIN.
    """
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
        "maxOffsetsPerTrigger": str(max_offsets_per_trigger),
        "kafka.request.timeout.ms": str(request_timeout_ms),
        "kafka.session.timeout.ms": str(session_timeout_ms),
    }
    if username is not None:
        jaas = (
            "org.apache.kafka.common.security.plain.PlainLoginModule required "
            f'username="{username}" password="{password}";'
        )
        opts.update(
            {
                "kafka.security.protocol": "SASL_SSL",
                "kafka.sasl.mechanism": "PLAIN",
                "kafka.sasl.jaas.config": jaas,
            }
        )
    return opts


def topic_path(source_dir: str) -> str:
    """Location of the captured topic messages in a source folder."""
    return table_path(source_dir, "ride_stream")


def read_event_stream(spark: SparkSession, source: str | dict[str, str],
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to the topic as a streaming DataFrame of message envelopes.

    ``source`` is either Kafka options (see :func:`kafka_options`) or a path
    of captured messages in Parquet.
    """
    if isinstance(source, dict):
        return spark.readStream.format("kafka").options(**source).load()
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if source.endswith(".parquet"):
        # A single captured file: watch its folder for files of that name.
        folder, name = source.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def read_event_log(spark: SparkSession, path: str) -> DataFrame:
    """Read captured messages as a batch DataFrame of envelopes."""
    return spark.read.parquet(path).select(*[f.name for f in TOPIC_SCHEMA.fields])


# Payloads are plain JSON: double quotes only, no NaN as a number.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# An ISO-8601 time with a zone; seconds, and any number of their digits, may be missing.
ISO_TIME = r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)$"
# Fields that are numbers in JSON; the others, texts and times, are strings.
NUMBERS = [f.name for f in RIDE_SCHEMA.fields if isinstance(f.dataType, NumericType)]
STRINGS = [f.name for f in RIDE_SCHEMA.fields if f.name not in NUMBERS]
# Types under which a payload is read. Strings can be read as they are, so that numbers and objects in their place can be told apart.
NUMBER_TYPES = {name: RIDE_SCHEMA[name].dataType.simpleString() for name in NUMBERS}
AS_GIVEN = NUMBER_TYPES | dict.fromkeys(STRINGS, "variant")
AS_TEXT = NUMBER_TYPES | dict.fromkeys(STRINGS, "string")
# A line that a JSON value other than a string may have given when it was read as text.
NOT_QUOTED = r"(?m)^([\[{]|(-?\d+(\.\d+)?([eE][+-]?\d+)?|true|false)$)"


def payload_text(value: Column) -> Column:
    """The payload as text, NULL when it is not valid UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def payload_fields(value: Column, types: dict[str, str] = AS_GIVEN) -> Column:
    """The fields of a payload under ``types``, NULL unless it is one JSON object and nothing else.

    The text is read as the first of two elements of an array: anything after
    the object would break the array or make it longer.
    """
    listed = F.concat(F.lit("["), payload_text(value), F.lit(",{}]"))
    fields = ",".join(f"{name}:{kind}" for name, kind in types.items())
    parsed = F.from_json(listed, f"array<struct<{fields}>>", JSON_OPTIONS)
    return F.get(F.get(F.filter(F.array(parsed), lambda found: F.size(found) == 2), F.lit(0)), F.lit(0))


def typed(field: StructField, raw: Column) -> Column:
    """A payload field as its type; NULL if its JSON value is of another kind."""
    if isinstance(field.dataType, NumericType):
        return raw
    return typed_text(field, F.when(F.schema_of_variant(raw) == "STRING", F.try_variant_get(raw, "$", "string")))


def typed_text(field: StructField, text: Column) -> Column:
    """The string of a text or time field as its type."""
    if isinstance(field.dataType, StringType):
        return text
    # Spark reads no time without seconds.
    return F.when(text.rlike(ISO_TIME), F.regexp_replace(text, r"(T\d\d:\d\d)(Z|[+-])", "$1:00$2").try_cast("timestamp"))


def read_payloads(messages: DataFrame, *columns: Column | str) -> DataFrame:
    """Some columns of message envelopes with their payload's fields, read as text in ``_ride``.

    Only where a text looks like another JSON value is the payload read again
    as it was given, in ``_given``, since telling the kinds of all values apart
    takes longer than reading them as text.

    inline() of a one-element array is a generator: filters on the decoded
    fields stay above it, so each payload is parsed once, not once per
    filtered field.
    """
    read = messages.select(F.inline(F.array(F.struct(*columns, "value", payload_fields(F.col("value"), AS_TEXT).alias("_ride")))))
    doubtful = F.concat_ws("\n", *[F.col("_ride")[name] for name in STRINGS]).rlike(NOT_QUOTED)
    return read.select(F.inline(F.array(F.struct("*", F.when(doubtful, payload_fields(F.col("value"))).alias("_given")))))


def payload_field(field: StructField) -> Column:
    """A field of payloads read by :func:`read_payloads`, as its type; NULL if its JSON value is of another kind."""
    read, given = F.col("_ride")[field.name], F.col("_given")
    if isinstance(field.dataType, NumericType):
        return read
    return typed_text(field, F.when(given.isNull() | (F.schema_of_variant(given[field.name]) == "STRING"), read))


def decode_events(messages: DataFrame, keep_payload: bool = False) -> DataFrame:
    """Decode message envelopes into ride rows.

    ``event_key`` is the key as text; the value is parsed as one JSON object
    under the fixed ride schema. Unknown fields are ignored; a mistyped field
    becomes NULL on its own; a NULL, non-text, non-JSON or non-object payload
    leaves all 43 fields NULL. Message metadata is kept; the broker time is
    renamed ``kafka_timestamp``. With ``keep_payload`` the raw ``key`` and
    ``value`` follow, for audits of repeated deliveries.
    """
    kept = ["key", "value"] if keep_payload else []
    envelope = ["topic", "partition", "offset", F.col("timestamp").alias("kafka_timestamp")]
    return read_payloads(messages, F.col("key").cast("string").alias("event_key"), *envelope, *kept[:1]).select(
        "event_key", *[payload_field(f).alias(f.name) for f in RIDE_SCHEMA.fields], "topic", "partition", "offset", "kafka_timestamp", *kept)


# What is told about a payload that is not a usable ride.
PROBLEM_COLUMNS = ["problem", "bad_fields", "value_text"]


def checked_events(messages: DataFrame, also: list[str] | None = None) -> DataFrame:
    """Decode message envelopes as :func:`decode_events` does and classify their payloads, reading each once.

    Usable rides get a NULL problem. By priority: ``empty`` (NULL value),
    ``not_json`` (not UTF-8 or not a JSON object), ``bad_fields`` (a field
    present with a non-null value that does not decode to its type) and
    ``no_ride_id``. ``bad_fields`` lists the failing field names in ascending
    order; ``value_text`` is the payload as text, where there is a problem.
    ``also`` names columns of ``messages`` to keep.
    """
    fields = sorted(RIDE_SCHEMA.fields, key=lambda f: f.name)
    envelope = ["event_key", "topic", "partition", "offset", "kafka_timestamp"]
    # Numbers are read as text too: one that is there but has no value is of the wrong kind.
    numbers = payload_fields(F.col("value"), dict.fromkeys(NUMBERS, "string"))
    staged = read_payloads(messages, F.col("key").cast("string").alias("event_key"), *envelope[1:4], F.col("timestamp").alias("kafka_timestamp"),
                           numbers.alias("_numbers"), *(also or []))
    found = staged.select(
        *envelope, *(also or []), "value", *[payload_field(f).alias(f.name) for f in RIDE_SCHEMA.fields], F.col("_ride").isNotNull().alias("_object"),
        *[F.col("_numbers" if f.name in NUMBERS else "_ride")[f.name].isNotNull().alias(f"_given_{f.name}") for f in fields],
        F.col("_ride")["ride_id"].isNull().alias("_no_id"))
    failing = F.array_compact(F.array(*[F.when(F.col(f"_given_{f.name}") & F.col(f.name).isNull(), F.lit(f.name)) for f in fields]))
    problem = (
        F.when(F.col("value").isNull(), F.lit("empty"))
        .when(~F.col("_object"), F.lit("not_json"))
        .when(F.size("_failing") > 0, F.lit("bad_fields"))
        .when(F.col("_no_id"), F.lit("no_ride_id"))
    )
    return found.withColumn("_failing", failing).withColumn("problem", problem).select(
        "event_key", *[f.name for f in RIDE_SCHEMA.fields], "topic", "partition", "offset", "kafka_timestamp", "problem",
        F.when(F.col("problem") == "bad_fields", F.col("_failing"))
        .otherwise(F.array().cast("array<string>"))
        .alias("bad_fields"),
        F.when(F.col("problem").isNotNull(), F.make_valid_utf8(F.col("value").cast("string"))).alias("value_text"),
        *(also or []),
    )


def payload_problems(messages: DataFrame) -> DataFrame:
    """Place of each message and what is wrong with its payload, see :func:`checked_events`."""
    return checked_events(messages).select("topic", "partition", "offset", *PROBLEM_COLUMNS)
