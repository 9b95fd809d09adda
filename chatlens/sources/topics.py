"""Topics of keyed records, backed by Kafka or by a directory that emulates it.

Both implementations accept rows of ``topic, key, value`` and return rows of ``RECORD_COLUMNS``.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from chatlens.sources import files
from chatlens.sources.tables import SCHEMAS

MESSAGE_TOPIC = "chat-messages"
RECORD_COLUMNS = ("topic", "log_partition", "log_offset", "key", "value", "log_time")
KAFKA_SCHEME = "kafka://"
_RECORDS_PER_TASK = 500_000


def _cast_key_value_to_binary(records: DataFrame) -> DataFrame:
    return records.select(
        "topic", F.col("key").cast("binary"), F.col("value").cast("binary")
    )


def _to_utc_timestamp_ntz(timestamp_col: str) -> Column:
    since_epoch = F.unix_micros(timestamp_col) * F.expr("INTERVAL 1 MICROSECOND")
    return F.lit("1970-01-01").cast("timestamp_ntz") + since_epoch


def from_kafka_columns(kafka_records: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to ``RECORD_COLUMNS``."""
    return kafka_records.withColumns(
        {
            "log_partition": F.col("partition").cast("bigint"),
            "log_offset": F.col("offset"),
            "log_time": _to_utc_timestamp_ntz("timestamp"),
        }
    ).select(*RECORD_COLUMNS)


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka broker. Requires Spark's ``spark-sql-kafka-0-10`` package on the classpath.

    ``client_options`` are passed through as Kafka client properties, such as ``retries`` or ``sasl.mechanism``.
    """

    servers: str
    name: str = MESSAGE_TOPIC
    starting_offsets: str = "earliest"
    records_per_batch: int | None = None
    client_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def source_options(self) -> dict[str, str]:
        options = self._connection() | {
            "subscribe": self.name,
            "startingOffsets": self.starting_offsets,
            # Split a hot partition across multiple tasks.
            "maxRecordsPerPartition": str(_RECORDS_PER_TASK),
        }
        if self.records_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.records_per_batch)
        return options

    def sink_options(self) -> dict[str, str]:
        return {"kafka.compression.type": "gzip"} | self._connection()

    def subscribe(self, spark: SparkSession, output: str | None = None) -> DataFrame:
        """Read the topic as a stream. Spark itself saves the starting offsets in the checkpoint under ``output``."""
        return from_kafka_columns(
            spark.readStream.format("kafka").options(**self.source_options()).load()
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records still retained by the broker."""
        return from_kafka_columns(
            spark.read.format("kafka")
            .options(subscribe=self.name, **self._connection())
            .load()
        )

    def publish(self, records: DataFrame) -> None:
        _cast_key_value_to_binary(records).write.format("kafka").options(
            **self.sink_options()
        ).save()

    def publisher(self, records: DataFrame) -> DataStreamWriter:
        """Return an at-least-once streaming writer. A replayed batch may be written twice, with the same keys."""
        return (
            _cast_key_value_to_binary(records)
            .writeStream.format("kafka")
            .options(**self.sink_options())
        )

    def _connection(self) -> dict[str, str]:
        options = {"bootstrap.servers": self.servers, **self.client_options}
        return {f"kafka.{name}": str(value) for name, value in options.items()}


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a directory of Parquet files, which may also contain other topics.

    The files are either a dump of a broker's log or were published through this class. Published records use
    a hash of the file name as their partition and the row index as their offset. A directory supports either
    one streaming publisher or any number of batch publishers.
    """

    path: str
    name: str = MESSAGE_TOPIC
    files_per_batch: int | None = None
    from_latest: bool = False

    def subscribe(self, spark: SparkSession, output: str | None = None) -> DataFrame:
        """Read the topic as a stream, for a subscriber that checkpoints its progress under ``output``.

        With ``from_latest``, the first run saves the list of existing files, which are never read.
        Restarts use the saved state, regardless of ``from_latest``.
        """
        files.ensure_folder(spark, self.path)
        reader = spark.readStream.schema(SCHEMAS["topic_records"])
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        records = reader.parquet(self.path)
        if skipped_files := self._backlog(spark, output):
            # A filter on file names alone is pushed down to the file listing, before any file is opened.
            hex_names = ", ".join(
                f"'{name.encode().hex().upper()}'" for name in skipped_files
            )
            records = records.filter(f"hex(_metadata.file_name) NOT IN ({hex_names})")
        return self._own_records(records)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records published so far."""
        return self._own_records(
            spark.read.schema(SCHEMAS["topic_records"]).parquet(self.path)
        )

    def publish(self, records: DataFrame) -> None:
        _cast_key_value_to_binary(records).write.parquet(
            self.path, "append", partitionBy="topic", compression="gzip"
        )

    def publisher(self, records: DataFrame) -> DataStreamWriter:
        """Return a streaming writer. Spark's file sink commits each batch exactly once."""
        writer = (
            _cast_key_value_to_binary(records)
            .writeStream.format("parquet")
            .partitionBy("topic")
        )
        return writer.options(path=self.path, compression="gzip")

    def _backlog(self, spark: SparkSession, output: str | None) -> list[str]:
        if output is None:
            if self.from_latest:
                raise ValueError(
                    "Starting from the latest records needs an output folder to save that position in."
                )
            return []
        backlog_path = f"{output}/backlog.json"
        if (
            self.from_latest
            and not files.exists(spark, backlog_path)
            and not files.exists(spark, f"{output}/checkpoint")
        ):
            existing_files = (
                spark.read.schema(SCHEMAS["topic_records"])
                .parquet(self.path)
                .inputFiles()
            )
            files.write_text(
                spark,
                backlog_path,
                json.dumps([uri.rpartition("/")[2] for uri in existing_files]),
            )
        return (
            json.loads(files.read_text(spark, backlog_path))
            if files.exists(spark, backlog_path)
            else []
        )

    def _own_records(self, records: DataFrame) -> DataFrame:
        log_columns = {
            "log_partition": F.coalesce(
                "log_partition", F.xxhash64("_metadata.file_name")
            ),
            "log_offset": F.coalesce("log_offset", "_metadata.row_index"),
            "log_time": F.coalesce(
                "log_time", _to_utc_timestamp_ntz("_metadata.file_modification_time")
            ),
        }
        return (
            records.filter(F.col("topic") == self.name)
            .withColumns(log_columns)
            .select(*RECORD_COLUMNS)
        )


Topic = KafkaTopic | FolderTopic


def compute_batch_limit(broker: str, num_tasks: int) -> int:
    """Return the ``batch_limit`` that yields about ``num_tasks`` tasks per batch for this broker type."""
    return (
        num_tasks * _RECORDS_PER_TASK if broker.startswith(KAFKA_SCHEME) else num_tasks
    )


def open_topic(
    broker: str,
    name: str = MESSAGE_TOPIC,
    batch_limit: int | None = None,
    from_latest: bool = False,
    client_options: Mapping[str, str] | None = None,
) -> Topic:
    """Open the topic ``name`` at ``kafka://host:port[,host:port]`` or in a directory.

    ``batch_limit`` caps the batch size, in records for Kafka and in files for a directory. ``from_latest`` makes
    a new subscriber skip the backlog; a restarted one always resumes from its checkpoint. ``client_options``
    apply only to Kafka.
    """
    if broker.startswith(KAFKA_SCHEME):
        starting_offsets = "latest" if from_latest else "earliest"
        return KafkaTopic(
            broker.removeprefix(KAFKA_SCHEME),
            name,
            starting_offsets,
            batch_limit,
            client_options or {},
        )
    return FolderTopic(broker, name, batch_limit, from_latest)
