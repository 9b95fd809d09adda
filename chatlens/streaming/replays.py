"""The streams, run over the stored tables of a data folder until they have caught up.

Each function takes ``(spark, data_dir)`` like a batch job and returns what its stream has stored. They
serve to reprocess history, and to rehearse restarts and model changes on real traffic. Their
``output`` must be a new folder.
"""

import threading
from collections.abc import Sequence

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatlens.operators import envelopes
from chatlens.operators.boosting import STANDARD_BOOSTING, Boosting
from chatlens.operators.enrichment import ENRICHED_FIELDS, Enricher
from chatlens.plans.shipped import (
    CURRENT_MODEL_NAME,
    PREVIOUS_MODEL_NAME,
    load_bundled_detector,
    load_bundled_enricher,
    load_bundled_model,
)
from chatlens.plans.training import train_on_corpus_lines
from chatlens.sources import files
from chatlens.sources.corpus_files import export_corpus
from chatlens.sources.deliveries import (
    Backlog,
    count_batches,
    split_into_loads,
    files_per_batch,
    stage_loads,
    stream_backlog,
    prepare_table_backlog,
)
from chatlens.sources.tables import read_repartitioned, read_table
from chatlens.sources.topics import (
    MESSAGE_TOPIC,
    FolderTopic,
    compute_batch_limit,
    open_topic,
)
from chatlens.stores.compaction import with_day_files
from chatlens.stores.registry import ModelRegistry
from chatlens.streaming import aggregates, ingest, retraining, scorer, service, sessions
from chatlens.streaming.resends import start_first_sends
from chatlens.streaming.running import running
from chatlens.workspace import Scratch, new_scratch_path

BATCHES = 2
BROKER_SETTING = "spark.chatlens.broker"
ROLLOVER_TIME = "2024-02-26 00:00:00"
# When a scorer that joins late first starts, stops and starts again, by UTC log time.
JOIN_STOP_RESTART = ("2024-02-12", "2024-02-26", "2024-03-04")
BATCH_INTERVAL = "250 milliseconds"
COMPACTED_BATCHES = 8
COMPACT_EVERY = 5


class RehearsedCrash(RuntimeError):
    """Ends a stream on purpose, between writing a batch and recording that progress."""


def ingest_updates_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Turn the raw updates into keyed JSON records, and return those as read back from the topic."""
    output = _require_unused_output(spark, output, "ingest")
    topic = FolderTopic(f"{output}/topic")
    landed = ingest.read_updates(
        spark, _land_updates(spark, data_dir, output), files_per_batch(spark)
    )
    ingest.start_ingest(landed, topic, output).awaitTermination()
    return envelopes.cast_records_to_text(
        topic.read(spark), ingest.UPDATE_ORIGIN, "update_id"
    )


def ingest_quarantine_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the ingest on raw update lines, check that it loses none, and count those set aside, by reason."""
    output = _require_unused_output(spark, output, "ingest")
    topic = FolderTopic(f"{output}/topic")
    landing = _landing_path(output)
    read_repartitioned(spark, data_dir, "update_lines").select("line").write.text(
        landing
    )
    ingest.start_ingest(
        ingest.read_updates(spark, landing, files_per_batch(spark)), topic, output
    ).awaitTermination()
    quarantine = FolderTopic(topic.path, topic.name + ingest.QUARANTINE_SUFFIX)
    lines = ingest.parse_updates(spark.read.text(landing))
    return ingest.quarantine_report(lines, topic.read(spark), quarantine.read(spark))


def score_stream_saved_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Label every usable record of the message topic with the shipped profiles and the current model."""
    return _score_topic(
        spark,
        data_dir,
        load_bundled_enricher(spark, data_dir),
        _require_unused_output(spark, output, "scorer"),
    )


def train_then_score_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    boosting: Boosting = STANDARD_BOOSTING,
) -> DataFrame:
    """Train a model at start-up, then label the topic with it from its earliest record on."""
    output = _require_unused_output(spark, output, "scorer")
    return _score_topic(
        spark, data_dir, _train_enricher(spark, data_dir, output, boosting), output
    )


def updates_to_enriched_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Send the raw updates through ingest, topic and scorer, and return the labelled messages."""
    output = _require_unused_output(spark, output, "service")
    landed = ingest.read_updates(
        spark, _land_updates(spark, data_dir, output), files_per_batch(spark)
    )
    service.drain_service(
        landed,
        _open_folder_topic(spark, f"{output}/topic"),
        load_bundled_enricher(spark, data_dir),
        output,
    )
    return service.read_labelled(spark, output)


def live_broker_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    boosting: Boosting = STANDARD_BOOSTING,
) -> DataFrame:
    """Train, run ingest and scorer side by side while the updates land, and stop once both have caught up.

    The broker is the one named in ``spark.chatlens.broker``, subscribed to from its latest offsets.
    Without that setting a new folder stands in for it. Both streams work off a burst of updates in bounded batches.
    """
    output = _require_unused_output(spark, output, "service")
    broker = spark.conf.get(BROKER_SETTING, f"{output}/topic")
    batch_files = files_per_batch(spark)
    topic = open_topic(
        broker, batch_limit=compute_batch_limit(broker, batch_files), from_latest=True
    )
    enrich = _train_enricher(spark, data_dir, output, boosting)
    landed = ingest.read_updates(spark, _landing_path(output), batch_files)
    with running(
        *service.start_service(landed, topic, enrich, output, scorer.show_batch)
    ) as catch_up:
        _land_updates(spark, data_dir, output)
        catch_up()
    return service.read_labelled(spark, output)


def score_stream_restart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rehearse a crash of the scorer, and return each labelled record with the run that wrote it.

    Run 1 finishes a third of the topic and fails after writing the next batch. The last third arrives
    while the scorer is down, and run 2 resumes from the saved progress.
    """
    output = _require_unused_output(spark, output, "scorer")
    enrich = load_bundled_enricher(spark, data_dir)
    topic = _open_folder_topic(spark, _landing_path(output))
    completed, interrupted, remaining = split_into_loads(
        read_repartitioned(spark, data_dir, "topic_records"), "log_time", 3
    )
    armed = threading.Event()

    def start_run(run_no: int, **options) -> StreamingQuery:
        def label(batch: DataFrame) -> DataFrame:
            return enrich(batch).withColumn("run_no", F.lit(run_no))

        return scorer.start_scorer(topic.subscribe(spark), label, output, **options)

    def crash_when_armed(_: DataFrame, batch_id: int) -> None:
        if armed.is_set():
            raise RehearsedCrash(f"Stopping on purpose after writing batch {batch_id}.")

    completed.write.parquet(topic.path, "append")
    try:
        with running(start_run(1, on_batch=crash_when_armed, follow=True)) as catch_up:
            catch_up()
            armed.set()
            interrupted.write.parquet(topic.path, "append")
            catch_up()
    except StreamingQueryException as failure:
        if RehearsedCrash.__name__ not in str(failure):
            raise
    remaining.write.parquet(topic.path, "append")
    start_run(2).awaitTermination()
    labelled = scorer.messages_table(spark, output).read()
    return labelled.select(
        *scorer.POSITION, "text", "chat_id", "lang", "sentiment", "run_no"
    )


def score_stream_from_latest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    times: Sequence[str] = JOIN_STOP_RESTART,
) -> DataFrame:
    """Join the topic at its latest offsets, stop, restart, and return each labelled record with its run.

    ``times`` decide only when records arrive. The backlog is never scored, and what arrives while the scorer is
    down is scored by run 2.
    """
    output = _require_unused_output(spark, output, "scorer")
    enrich = load_bundled_enricher(spark, data_dir)
    records = read_repartitioned(spark, data_dir, "topic_records")
    topic = FolderTopic(
        _landing_path(output), MESSAGE_TOPIC, files_per_batch(spark), from_latest=True
    )
    period = sum(
        (F.col("log_time") >= F.lit(time).cast("timestamp_ntz")).cast("int")
        for time in times
    )
    backlog, first_run, downtime, second_run = (
        records.filter(period == number) for number in range(4)
    )

    def run(run_no: int, waiting: DataFrame, arriving: DataFrame) -> None:
        def label(batch: DataFrame) -> DataFrame:
            return enrich(batch).withColumn("run_no", F.lit(run_no))

        waiting.write.parquet(topic.path, "append")
        stream = scorer.start_scorer(
            topic.subscribe(spark, output), label, output, follow=BATCH_INTERVAL
        )
        with running(stream) as catch_up:
            arriving.write.parquet(topic.path, "append")
            catch_up()

    run(1, backlog, first_run)
    run(2, downtime, second_run)
    schema = (
        "log_partition bigint, log_offset bigint, text string, chat_id string, lang string, sentiment double,"
        " run_no int"
    )
    return scorer.messages_table(spark, output, schema).read()


def compact_scored_output(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the topic in many batches, merging the output's files by day on the way and once more at the end."""
    output = _require_unused_output(spark, output, "scorer")
    records = _read_topic_stream(spark, data_dir, COMPACTED_BATCHES)
    enrich = load_bundled_enricher(spark, data_dir)
    scorer.start_scorer(
        records, enrich, output, compact_every=COMPACT_EVERY
    ).awaitTermination()
    tables = scorer.ScorerOutput(spark, output)
    tables.compact()
    labelled = with_day_files(tables.messages)
    return labelled.select(
        *scorer.POSITION, "log_day", "text", "chat_id", "lang", "sentiment", "day_files"
    )


def stream_model_rollover(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rollover_time: str = ROLLOVER_TIME,
) -> DataFrame:
    """Score the topic with the previous model up to a UTC log time, then resume with the current one."""
    output = _require_unused_output(spark, output, "scorer")
    records = read_repartitioned(spark, data_dir, "topic_records")
    topic = _open_folder_topic(spark, _landing_path(output))
    earlier = F.col("log_time") < F.lit(rollover_time).cast("timestamp_ntz")
    for model_name, arriving in (
        (PREVIOUS_MODEL_NAME, earlier),
        (CURRENT_MODEL_NAME, ~earlier),
    ):
        records.filter(arriving).write.parquet(topic.path, "append")
        enrich = Enricher(load_bundled_model(spark, data_dir, model_name))
        scorer.start_scorer(topic.subscribe(spark), enrich, output).awaitTermination()
    return (
        scorer.messages_table(spark, output)
        .read()
        .select(*scorer.POSITION, "model_name", "sentiment")
    )


def stream_retrain_while_serving(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    boosting: Boosting = STANDARD_BOOSTING,
) -> DataFrame:
    """Serve a model of the corpus's first half, and retrain on all of it while the scorer keeps running.

    The topic's first half is scored during the retraining, and its second half by whichever model
    validated better. Every row names its model.
    """
    output = _require_unused_output(spark, output, "retraining")
    corpus_path, registry_path, served = (
        f"{output}/{part}" for part in ("corpus", "models", "scorer")
    )
    topic = _open_folder_topic(spark, _landing_path(output))
    early_lines, late_lines = split_into_loads(
        read_repartitioned(spark, data_dir, "corpus_lines"), "line_id", 2
    )
    early_records, late_records = split_into_loads(
        read_repartitioned(spark, data_dir, "topic_records"), "log_time", 2
    )

    def retrain_with(lines: DataFrame) -> None:
        export_corpus(lines, corpus_path)
        retraining.start_retraining(
            spark, corpus_path, registry_path, f"{output}/trainer", boosting
        ).awaitTermination()

    retrain_with(early_lines)
    label = retraining.latest_model_labeller(
        ModelRegistry(spark, registry_path), load_bundled_detector(spark, data_dir)
    )
    early_records.write.parquet(topic.path, "append")
    with running(
        scorer.start_scorer(topic.subscribe(spark), label, served, follow=True)
    ) as catch_up:
        retrain_with(late_lines)
        late_records.write.parquet(topic.path, "append")
        catch_up()
    labelled = scorer.messages_table(spark, served).read()
    return labelled.select(
        *scorer.POSITION, "text", "chat_id", "lang", "sentiment", "model_name"
    )


def stream_decode_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the topic into decoded envelopes and a quarantine, and return the quarantined bytes."""
    output = _require_unused_output(spark, output, "decoder")
    scorer.start_scorer(
        _read_topic_stream(spark, data_dir), lambda decoded: decoded, output
    ).awaitTermination()
    quarantined = scorer.quarantine_table(spark, output).read()
    logged = (
        read_table(spark, data_dir, "topic_records")
        .filter(F.col("topic") == MESSAGE_TOPIC)
        .count()
    )
    stored = scorer.messages_table(spark, output).read().count() + quarantined.count()
    if stored != logged:
        raise RuntimeError(
            f"The topic has {logged:,} records, but {output} holds {stored:,}."
        )
    return quarantined.select(
        *scorer.POSITION, "reason", F.hex("value").alias("value_hex")
    )


def stream_drop_resends(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each key's first record only. The topic arrives in log order, with a restart in between."""
    output = _require_unused_output(spark, output, "scorer")
    enrich = Enricher(load_bundled_model(spark, data_dir))
    topic = FolderTopic(_landing_path(output))
    # The files of a load are in no order, so each load must be exactly one batch.
    loads = max(BATCHES, count_batches(spark, data_dir, "topic_records"))
    with Scratch(spark, "loads") as scratch:
        for load in stage_loads(
            read_repartitioned(spark, data_dir, "topic_records"),
            "log_time",
            loads,
            scratch.folder(),
        ):
            load.write.parquet(topic.path, "append")
            start_first_sends(topic.subscribe(spark), enrich, output).awaitTermination()
    return (
        scorer.messages_table(spark, output)
        .read()
        .select(*scorer.POSITION, "chat_id", "text", "sentiment")
    )


def stream_hourly_sentiment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Messages and their sentiment per hour of sending and language, without those over a day late."""
    output = _require_unused_output(spark, output, "hourly")
    records = _read_topic_stream(spark, data_dir)
    aggregates.start_hourly_counts(
        records, load_bundled_enricher(spark, data_dir), output
    ).awaitTermination()
    return aggregates.hourly_table(spark, output).read()


def stream_negative_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """The sliding hours in which a chat was mostly negative."""
    output = _require_unused_output(spark, output, "alerts")
    messages = _read_archive_stream(spark, data_dir)
    aggregates.start_negative_alerts(
        messages, load_bundled_model(spark, data_dir), output
    ).awaitTermination()
    return aggregates.alerts_table(spark, output).read()


def stream_chat_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Each chat's conversations, and the mood in which they began and ended."""
    output = _require_unused_output(spark, output, "sessions")
    messages = _read_archive_stream(spark, data_dir)
    sessions.start_sessions(
        messages, load_bundled_model(spark, data_dir), output
    ).awaitTermination()
    return sessions.read_sessions(spark, output)


def stream_chat_scoreboard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Each chat's running totals and latest title, kept across a stop and a restart."""
    output = _require_unused_output(spark, output, "scoreboard")
    model = load_bundled_model(spark, data_dir)
    backlog = Backlog(_landing_path(output), files_per_batch(spark))
    *before_stop, after_stop = split_into_loads(
        read_repartitioned(spark, data_dir, "chat_messages"), "archived_at", 3
    )
    messages = stream_backlog(spark, "chat_messages", backlog)
    with running(
        aggregates.start_scoreboard(messages, model, output, follow=True)
    ) as catch_up:
        for load in before_stop:
            load.write.parquet(backlog.path, "append")
            catch_up()
    after_stop.write.parquet(backlog.path, "append")
    aggregates.start_scoreboard(messages, model, output).awaitTermination()
    return aggregates.scoreboard_table(spark, output).read()


def _require_unused_output(
    spark: SparkSession, output: str | None, purpose: str
) -> str:
    """A replay delivers its table as new files, so a second one on the same output would double every row."""
    if output and files.matching(spark, f"{output}/*"):
        raise FileExistsError(f"{output} is not empty; a replay needs a new folder.")
    return output or new_scratch_path(spark, purpose)


def _open_folder_topic(spark: SparkSession, path: str) -> FolderTopic:
    return FolderTopic(path, MESSAGE_TOPIC, files_per_batch(spark))


def _landing_path(output: str) -> str:
    return f"{output}/landing"


def _land_updates(spark: SparkSession, data_dir: str, output: str) -> str:
    read_repartitioned(spark, data_dir, "chat_updates").write.json(
        _landing_path(output), "append"
    )
    return _landing_path(output)


def _read_topic_stream(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    backlog = prepare_table_backlog(spark, data_dir, "topic_records", batches)
    return FolderTopic(backlog.path, MESSAGE_TOPIC, backlog.files_per_batch).subscribe(
        spark
    )


def _read_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_backlog(
        spark,
        "chat_messages",
        prepare_table_backlog(spark, data_dir, "chat_messages", BATCHES),
    )


def _train_enricher(
    spark: SparkSession, data_dir: str, output: str, boosting: Boosting
) -> Enricher:
    training = train_on_corpus_lines(spark, data_dir, f"{output}/training", boosting)
    training.accuracy.show()
    return Enricher(training.model, load_bundled_detector(spark, data_dir))


def _score_topic(
    spark: SparkSession, data_dir: str, enrich: Enricher, output: str
) -> DataFrame:
    scorer.start_scorer(
        _read_topic_stream(spark, data_dir), enrich, output, scorer.show_batch
    ).awaitTermination()
    return (
        scorer.messages_table(spark, output)
        .read()
        .select(*scorer.POSITION, *ENRICHED_FIELDS)
    )
