"""Encode, decode and validate message envelopes, the seven-field JSON payloads published to the topic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.functions.columns import with_pushdown_barrier
from chatlens.functions.json_objects import extract_json_fields
from chatlens.functions.times import epoch_seconds, sent_seconds

# Envelope fields, in serialization order.
ENVELOPE_FIELDS = (
    "message",
    "user_full_name",
    "from_username",
    "date",
    "chat_title",
    "chat_name",
    "chat_id",
)
OK, NO_TEXT, EMPTY, MALFORMED = STATUSES = ("ok", "no_text", "empty", "malformed")
LAG_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}


def envelope_json() -> Column:
    """Serialize the envelope columns as a compact JSON object, omitting null fields."""
    return F.to_json(F.struct(*ENVELOPE_FIELDS), {"ignoreNullFields": "true"})


def record_key(prefix: str, id_column: str) -> Column:
    """Build a key such as ``update-17``. It is stable across resends, so consumers can deduplicate."""
    return F.concat(F.lit(f"{prefix}-"), F.col(id_column).cast("string"))


def encode(envelopes: DataFrame, topic: str, key: Column) -> DataFrame:
    """Serialize envelopes into ``topic, key, value`` records."""
    return envelopes.select(
        F.lit(topic).alias("topic"), key.alias("key"), envelope_json().alias("value")
    )


def cast_records_to_text(records: DataFrame, prefix: str, id_column: str) -> DataFrame:
    """Cast ``key`` and ``value`` to strings and prepend a column with the ID that ``record_key`` put in the key."""
    key = F.col("key").cast("string")
    source_id = F.substr(key, F.lit(len(prefix) + 2)).cast("bigint")
    return records.select(
        source_id.alias(id_column), "topic", key, F.col("value").cast("string")
    )


def decode(records: DataFrame) -> DataFrame:
    """Add each record's ``status`` and the envelope fields, which are null for invalid records."""
    parsed = extract_json_fields(
        F.try_validate_utf8(F.col("value").cast("string")), ENVELOPE_FIELDS
    )
    status = (
        F.when(F.coalesce(F.octet_length("value"), F.lit(0)) == 0, EMPTY)
        .when(F.col("envelope").isNull(), MALFORMED)
        .when(F.col("envelope.message").isNull(), NO_TEXT)
        .otherwise(OK)
    )
    decoded = records.withColumn("envelope", with_pushdown_barrier(parsed))
    return decoded.select(*records.columns, status.alias("status"), "envelope.*")


def is_valid_envelope() -> Column:
    """Return whether a decoded record contains an envelope, with or without text."""
    return F.col("status").isin(OK, NO_TEXT)


def get_invalid_records(decoded: DataFrame) -> DataFrame:
    """Return empty and malformed records with their ``reason`` and raw bytes, so they can be repaired."""
    return (
        decoded.filter(~is_valid_envelope())
        .drop(*ENVELOPE_FIELDS)
        .withColumnRenamed("status", "reason")
    )


def nullify_valid_record_bytes(decoded: DataFrame, *columns: str) -> DataFrame:
    """Set ``columns`` to null for valid records. Invalid records keep their raw bytes for repair."""
    return decoded.withColumns(
        {name: F.when(~is_valid_envelope(), F.col(name)) for name in columns}
    )


def validation_report(decoded: DataFrame) -> DataFrame:
    """Count records by status, envelopes lacking a chat ID or valid date, and missing offsets per topic partition."""
    first_offset = F.min("log_offset")
    last_offset = F.max("log_offset")
    return decoded.groupBy("topic", "log_partition").agg(
        F.count("*").alias("records"),
        *(
            F.count_if(F.col("status") == status).alias(f"{status}_records")
            for status in STATUSES
        ),
        F.count_if(is_valid_envelope() & F.col("chat_id").isNull()).alias(
            "without_chat"
        ),
        F.count_if(is_valid_envelope() & sent_seconds().isNull()).alias("bad_date"),
        first_offset.alias("first_offset"),
        last_offset.alias("last_offset"),
        (last_offset - first_offset + 1 - F.count("*")).alias("missing_offsets"),
    )


def delivery_lag(decoded: DataFrame, accuracy: int = 5_000) -> DataFrame:
    """Estimate send-to-log latency quantiles per topic and day, with relative rank error ``1/accuracy``."""
    lag_ms = (
        F.floor(epoch_seconds("log_time") * 1000).cast("bigint") - sent_seconds() * 1000
    )
    lags = decoded.select(
        "topic", F.col("log_time").cast("date").alias("log_day"), lag_ms.alias("lag")
    )
    quantiles = F.percentile_approx("lag", list(LAG_QUANTILES.values()), accuracy)
    return (
        lags.filter(F.col("lag").isNotNull())
        .groupBy("topic", "log_day")
        .agg(
            F.count("*").alias("records"),
            *(quantiles[i].alias(name) for i, name in enumerate(LAG_QUANTILES)),
            F.max("lag").alias("max_lag_ms"),
        )
    )
