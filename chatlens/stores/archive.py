"""Tables of enriched messages, with backfill, rescoring and incremental merge logic."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chatlens.functions.columns import total
from chatlens.operators.enrichment import ENRICHED_FIELDS, Enricher
from chatlens.operators.envelopes import envelope_json
from chatlens.operators.sentiment import SentimentModel, margin_to_sentiment
from chatlens.operators.updates import extract_message_versions
from chatlens.stores.loads import AppendTable, KeyedTable
from chatlens.workspace import cached


def backfill(
    messages: DataFrame,
    enrich: Enricher,
    path: str,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Enrich the archive, or an inclusive date range of it, into a table partitioned by ``archive_day``.

    Uses dynamic partition overwrite, so only the days written are replaced. Returns the whole table after
    validating that its row count for the range matches the archive's. If the archive is also partitioned by
    ``archive_day``, partitions outside the range are pruned.
    """
    archived_at = F.col("archived_at")
    archive_day = F.col("archive_day")
    in_range = F.lit(True)
    if start_date:
        messages = messages.filter(
            archived_at >= F.lit(start_date).cast("timestamp_ntz")
        )
        in_range &= archive_day >= start_date
    if end_date:
        messages = messages.filter(
            archived_at < F.lit(end_date + timedelta(days=1)).cast("timestamp_ntz")
        )
        in_range &= archive_day <= end_date
    if "archive_day" in messages.columns:
        messages = messages.filter(in_range)

    enriched = enrich(messages).select(
        "archive_id", archived_at.cast("date").alias("archive_day"), *ENRICHED_FIELDS
    )
    # Rebalancing avoids small files while still splitting a day that is too large for one task.
    # Count rows after the shuffle, in the final stage, where task retries aren't double-counted.
    observed = enriched.hint("rebalance", "archive_day").observe(
        metrics := Observation(), F.count("*").alias("rows")
    )
    observed.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", partitionBy="archive_day"
    )

    table = (
        messages.sparkSession.read.schema(enriched.schema)
        .parquet(path)
        .select(enriched.columns)
    )
    rows_read = metrics.get.get("rows", 0)
    rows_written = table.filter(in_range).count()
    if rows_read != rows_written:
        raise RuntimeError(
            f"Read {rows_read:,} messages, but {path} holds {rows_written:,} for their range of days."
        )
    return table


class EnvelopeTable:
    """A deduplicated table with one enriched row per distinct envelope and its occurrence count."""

    SCHEMA = (
        "digest binary, first_archive_id bigint, copies bigint, last_archive_day date, text string,"
        " chat_id string, lang string, sentiment double"
    )

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, self.SCHEMA, ["digest"])

    def read(self) -> DataFrame:
        return self._table.read().drop("digest")

    def add(self, load_id: str | int, messages: DataFrame, enrich: Enricher) -> None:
        """Merge a load of archive rows, scoring only new envelopes. Skips loads that are already committed."""
        digest = F.unhex(F.sha2(envelope_json(), 256))
        envelopes = messages.groupBy(digest.alias("digest"), "message", "chat_id").agg(
            F.min("archive_id").alias("first_archive_id"),
            F.count("*").alias("copies"),
            F.max("archived_at").cast("date").alias("last_archive_day"),
        )
        self._table.merge(load_id, envelopes, partial(self._combine, enrich))

    @staticmethod
    def _combine(
        enrich: Enricher, existing: DataFrame, incoming: DataFrame
    ) -> DataFrame:
        joined = incoming.alias("new").join(existing.alias("old"), "digest", "left")
        merged = joined.select(
            "digest",
            "new.chat_id",
            F.least("new.first_archive_id", "old.first_archive_id").alias(
                "first_archive_id"
            ),
            (F.col("new.copies") + F.coalesce("old.copies", F.lit(0))).alias("copies"),
            F.greatest("new.last_archive_day", "old.last_archive_day").alias(
                "last_archive_day"
            ),
            F.struct("new.message", "old.lang", "old.sentiment").alias("kept"),
            # Null out the text of existing envelopes so that enrichment doesn't tokenize or score them again.
            F.when(F.col("old.copies").isNull(), F.col("new.message")).alias("message"),
        )
        return enrich(merged).withColumns(
            {
                "text": F.col("kept.message"),
                "lang": F.coalesce("kept.lang", "lang"),
                "sentiment": F.coalesce("kept.sentiment", "sentiment"),
            }
        )


class ScoredArchive:
    """Archived messages scored by one sentiment model, with a changelog of each model update."""

    def __init__(self, spark: SparkSession, path: str):
        self._editions = AppendTable(spark, f"{path}/messages")
        self._changes = AppendTable(spark, f"{path}/changes")

    @property
    def model_name(self) -> str:
        """The name of the model that scored the current rows, committed atomically with them."""
        return self._edition.split("-", 2)[2]

    def read(self) -> DataFrame:
        return self._latest().drop("old_sentiment")

    def create(self, messages: DataFrame, model: SentimentModel) -> None:
        if self._editions.loads:
            raise FileExistsError(
                f"{self._editions.path} already holds a scored archive."
            )
        unscored = messages.select(
            "archive_id",
            "chat_id",
            "message",
            F.lit(None).cast("double").alias("sentiment"),
        )
        self._write_edition(unscored, model)

    def update(self, model: SentimentModel) -> DataFrame:
        """Rescore all rows unless ``model`` is already current, and return the changes logged by this call."""
        if self._edition != self._edition_name(len(self._editions.loads), model):
            self._log_changes()
            self._write_edition(self.read(), model)
            self._editions.discard(self._editions.data_files(self._editions.loads[:-1]))
        return self._log_changes()

    @property
    def _edition(self) -> str:
        return self._editions.loads[-1].name

    @staticmethod
    def _edition_name(version: int, model: SentimentModel) -> str:
        return f"{version}-{model.fingerprint}-{model.name}"

    def _latest(self) -> DataFrame:
        return self._editions.read(self._edition)

    def _write_edition(self, df: DataFrame, model: SentimentModel) -> None:
        scored = df.withColumnRenamed("sentiment", "old_sentiment").withColumn(
            "margin", model.margin("message")
        )
        snapshot_id = self._edition_name(len(self._editions.loads) + 1, model)
        self._editions.append(
            snapshot_id, scored.withColumn("sentiment", margin_to_sentiment("margin"))
        )

    def _log_changes(self) -> DataFrame:
        """Log the latest snapshot's changes if not already logged, so an interrupted update can be resumed."""
        snapshot_id = self._edition
        changed = (
            self._latest()
            .filter(F.col("sentiment") != F.col("old_sentiment"))
            .withColumnsRenamed({"sentiment": "new_sentiment", "margin": "new_margin"})
            .select(
                "archive_id", "chat_id", "old_sentiment", "new_sentiment", "new_margin"
            )
        )
        if len(self._editions.loads) == 1 or self._changes.has(snapshot_id):
            return changed.limit(0)
        self._changes.append(snapshot_id, changed)
        return self._changes.read(snapshot_id)


class MessageTable:
    """The latest text and sentiment of each chat message. Handles versions that arrive out of order."""

    KEYS = ("chat_id", "message_id")
    SCHEMA = (
        "chat_id bigint, message_id bigint, latest struct<update_id: bigint, text: string, sentiment: double>,"
        " original struct<update_id: bigint, sentiment: double>, edits bigint"
    )

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, f"{path}/messages", self.SCHEMA, self.KEYS)
        schema = "chat_id bigint, message_id bigint, update_id bigint"
        self._edit_ids = KeyedTable(
            spark,
            f"{path}/edit_ids",
            schema,
            [*self.KEYS, "update_id"],
            bucket_by=self.KEYS,
        )

    def read(self) -> DataFrame:
        return self._table.read().select(
            *self.KEYS,
            F.col("latest.update_id").alias("last_update_id"),
            "latest.text",
            "latest.sentiment",
            "edits",
            F.col("original.sentiment").alias("original_sentiment"),
        )

    def apply(
        self, load_id: str | int, updates: DataFrame, model: SentimentModel
    ) -> None:
        """Merge a load of raw updates. Edits are deduplicated by update id across loads before being counted."""
        if self._table.has(load_id):
            return
        versions = extract_message_versions(updates)
        self._edit_ids.upsert(
            load_id,
            versions.filter("is_edit").select(*self.KEYS, "update_id").distinct(),
        )
        with cached(self._scored_ends(versions, model)) as incoming:
            edit_counts = self._edit_ids.matching(incoming).groupBy(*self.KEYS).count()
            merged = (
                incoming.unionByName(self._table.matching(incoming).drop("edits"))
                .unionByName(edit_counts, allowMissingColumns=True)
                .groupBy(*self.KEYS)
                .agg(
                    F.max("latest").alias("latest"),
                    F.min("original").alias("original"),
                    total("count").alias("edits"),
                )
            )
            self._table.upsert(load_id, merged)

    def _scored_ends(self, versions: DataFrame, model: SentimentModel) -> DataFrame:
        """Score each message's ``latest`` version and, if present in the load, its ``original`` version."""
        version = F.struct("update_id", "text")
        latest_and_original = versions.groupBy(*self.KEYS).agg(
            F.max(version).alias("latest"),
            F.min(F.when(~F.col("is_edit"), version)).alias("original"),
        )
        # Most messages are never edited, so avoid scoring the same text twice.
        is_edited = F.col("original.update_id") != F.col("latest.update_id")
        scored = latest_and_original.withColumns(
            {
                "now": model.sentiment("latest.text"),
                "then": model.sentiment(F.when(is_edited, F.col("original.text"))),
            }
        )
        original_sentiment = F.when(is_edited, F.col("then")).otherwise(F.col("now"))
        return scored.select(
            *self.KEYS,
            F.col("latest").withField("sentiment", F.col("now")).alias("latest"),
            F.col("original")
            .dropFields("text")
            .withField("sentiment", original_sentiment)
            .alias("original"),
        )
