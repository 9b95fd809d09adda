"""The ``chatlens`` command. Each option can also be set as ``CHATLENS_<OPTION>`` in the environment."""

import argparse
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chatlens import jobs
from chatlens.functions.text import HASH_WIDTH, LABEL_WORDS, Featurizer
from chatlens.operators.boosting import STANDARD_BOOSTING, Boosting, NotEnoughExamples
from chatlens.operators.enrichment import Enricher
from chatlens.operators.language import LanguageDetector
from chatlens.operators.profiles import build_profiles
from chatlens.operators.sentiment import SentimentModel
from chatlens.plans.records import publish_archive
from chatlens.plans.training import train_model
from chatlens.session import get_session
from chatlens.sources import files
from chatlens.sources.deliveries import Backlog, stream_backlog
from chatlens.sources.models import (
    ModelNotFound,
    import_mllib_model,
    load_model,
    save_model,
)
from chatlens.sources.profile_files import load_detector, write_profiles
from chatlens.sources.tables import SCHEMAS
from chatlens.sources.topics import MESSAGE_TOPIC, Topic, open_topic
from chatlens.stores import archive
from chatlens.stores.compaction import FILE_BYTES
from chatlens.stores.registry import ModelRegistry
from chatlens.streaming import aggregates, ingest, retraining, scorer, service, sessions
from chatlens.streaming.repair import repair_gaps
from chatlens.streaming.resends import start_first_sends
from chatlens.streaming.running import BatchHandler, FollowMode, running
from chatlens.workspace import new_scratch_path

Arguments = argparse.Namespace

CHAT_MONITORS = {
    "alerts": aggregates.start_negative_alerts,
    "scoreboard": aggregates.start_scoreboard,
    "sessions": sessions.start_sessions,
}

STORED_TABLES = {
    "labelled": scorer.messages_table,
    "quarantine": scorer.quarantine_table,
    "hours": aggregates.hourly_table,
    "set-aside": aggregates.set_aside_table,
    "alerts": aggregates.alerts_table,
    "scoreboard": aggregates.scoreboard_table,
    "sessions": sessions.sessions_table,
    "decisions": retraining.decisions_table,
    "envelopes": archive.EnvelopeTable,
    "edited": archive.MessageTable,
}

OPTIONS = {
    "data": {"help": "folder of the service's Parquet tables"},
    "save": {
        "help": "write the result to this new Parquet folder instead of printing it"
    },
    "output": {"help": "folder for the tables and, for a stream, its saved progress"},
    "corpus": {"help": "labelled JSON Lines file or folder"},
    "report": {"help": "new folder for the accuracy, the sample and the quarantine"},
    "model": {"help": "folder or table of saved trees"},
    "model-name": {"help": "the model's name, needed if the table holds several"},
    "mllib-model": {"help": "folder of a saved GradientBoostedTreesModel"},
    "registry": {"help": "folder of promoted models"},
    "profiles": {
        "help": "folder of language profile files, or a .parquet table of them"
    },
    "samples": {"help": "Parquet table of language-tagged texts"},
    "archive": {"help": "Parquet table of archived messages"},
    "updates": {
        "help": "chat updates: a folder of JSON Lines for a stream, a Parquet table for a load"
    },
    "broker": {"help": "kafka://host:port, or a folder that stands in for a broker"},
    "topic": {"help": "topic name", "default": MESSAGE_TOPIC},
    "load-id": {"help": "name of this load; a load that the table has is skipped"},
    "first-day": {"help": "first UTC day, as YYYY-MM-DD", "type": date.fromisoformat},
    "last-day": {"help": "last UTC day, inclusive", "type": date.fromisoformat},
    "trees": {
        "help": "number of trees",
        "type": int,
        "default": STANDARD_BOOSTING.trees,
    },
    "depth": {
        "help": "most splits on a path",
        "type": int,
        "default": STANDARD_BOOSTING.depth,
    },
    "width": {"help": "number of hash buckets", "type": int, "default": HASH_WIDTH},
    "label-words": {
        "help": "comma-separated words to delete from texts",
        "default": ",".join(LABEL_WORDS),
    },
    "batch-limit": {
        "help": "most records (Kafka) or files (folder) per batch",
        "type": int,
    },
    "follow": {
        "help": "run until stopped instead of until caught up",
        "action": "store_true",
    },
    "interval": {
        "help": "time between batches, such as '10 seconds'; implies --follow"
    },
    "client-options": {
        "help": 'Kafka client settings as JSON, such as {"retries": 2}',
        "type": json.loads,
    },
    "compact-every": {
        "help": "merge the output's small files after this many batches",
        "type": int,
    },
    "file-bytes": {
        "help": "size below which files are merged",
        "type": int,
        "default": FILE_BYTES,
    },
    "from-latest": {
        "help": "skip the topic's backlog on the first start",
        "action": "store_true",
    },
    "drop-repeats": {
        "help": "handle each update id or record key only once",
        "action": "store_true",
    },
    "quiet": {"help": "don't print the labelled batches", "action": "store_true"},
}


def run(spark: SparkSession, args: Arguments) -> None:
    """Run a job on a data directory; the 'jobs' command lists the available jobs."""
    job = jobs.catalogue()[args.job]
    if args.output and "output" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{args.job} writes no files of its own; use --save for its result."
        )
    _save_or_show(
        (
            job(spark, args.data, output=args.output)
            if args.output
            else job(spark, args.data)
        ),
        args,
    )


def read(spark: SparkSession, args: Arguments) -> None:
    """Print or save the current rows of a table in another command's output directory."""
    if not files.exists(spark, args.output):
        raise SystemExit(f"{args.output} doesn't exist.")
    _save_or_show(STORED_TABLES[args.table](spark, args.output).read(), args)


def train(spark: SparkSession, args: Arguments) -> None:
    """Train and save a sentiment model, and print its accuracy."""
    name = args.model_name or "trained"
    training = train_model(
        spark,
        args.corpus,
        args.model,
        args.report,
        name,
        _build_boosting_config(args),
        _show_previews,
    )
    training.sample.show(100, truncate=False)
    training.accuracy.show()


def import_model(spark: SparkSession, args: Arguments) -> None:
    """Convert boosted trees saved by Spark's RDD-based MLlib into a model directory."""
    model = import_mllib_model(
        spark, args.mllib_model, args.model_name or "imported", _build_featurizer(args)
    )
    save_model(spark, model, args.model)


def retrain(spark: SparkSession, args: Arguments) -> None:
    """Retrain as corpus files arrive, and promote each model that improves the validation score."""
    _await_any_termination(
        retraining.start_retraining(
            spark,
            args.corpus,
            args.registry,
            args.output,
            _build_boosting_config(args),
            _get_trigger_mode(args),
        )
    )


def ingest_updates(spark: SparkSession, args: Arguments) -> None:
    """Publish chat updates from the landing directory as keyed JSON records."""
    updates = ingest.read_updates(spark, args.updates, args.batch_limit)
    _await_any_termination(
        ingest.start_ingest(
            updates,
            _open_full_topic(args),
            args.output,
            args.drop_repeats,
            _get_trigger_mode(args),
        )
    )


def score(spark: SparkSession, args: Arguments) -> None:
    """Label a topic's records with a saved model, the latest registered model, or one trained at start-up."""
    labeller = _build_labeller(spark, args)
    start_query = start_first_sends if args.drop_repeats else scorer.start_scorer
    records = _open_stream_topic(args).subscribe(spark, args.output)
    _await_any_termination(
        start_query(
            records,
            labeller,
            args.output,
            _get_console_handler(args),
            _get_trigger_mode(args),
            args.compact_every,
        )
    )


def compact(spark: SparkSession, args: Arguments) -> None:
    """Compact a stopped scorer's small output files by day, and print the files that can now be deleted."""
    tables = scorer.ScorerOutput(spark, args.output)
    tables.compact(args.file_bytes)
    for file in (
        *tables.messages.replaced_files(),
        *tables.quarantine.replaced_files(),
    ):
        print(file.path)


def repair(spark: SparkSession, args: Arguments) -> None:
    """Label the topic records missing from a scorer's output, and print the repaired gaps."""
    _save_or_show(
        repair_gaps(
            _open_full_topic(args).read(spark),
            _build_enricher(spark, args),
            args.output,
        ),
        args,
    )


def serve(spark: SparkSession, args: Arguments) -> None:
    """Run the ingestion and scoring streams together."""
    updates = ingest.read_updates(spark, args.updates, args.batch_limit)
    service_args = (
        updates,
        _open_stream_topic(args),
        _build_labeller(spark, args),
        args.output,
        _get_console_handler(args),
    )
    if _get_trigger_mode(args):
        _await_any_termination(
            *service.start_service(*service_args, args.interval, args.compact_every)
        )
    else:
        service.drain_service(*service_args, args.compact_every)


def count_hours(spark: SparkSession, args: Arguments) -> None:
    """Maintain a table of a topic's message counts and sentiment per hour and language."""
    records = _open_stream_topic(args).subscribe(spark, args.output)
    _await_any_termination(
        aggregates.start_hourly_counts(
            records,
            _build_enricher(spark, args),
            args.output,
            follow=_get_trigger_mode(args),
        )
    )


def monitor(spark: SparkSession, args: Arguments) -> None:
    """Stream from the archive directory and maintain a table of alerts, running totals or sessions per chat."""
    messages = stream_backlog(
        spark, "chat_messages", Backlog(args.archive, args.batch_limit)
    )
    _await_any_termination(
        CHAT_MONITORS[args.table](
            messages, _model(spark, args), args.output, follow=_get_trigger_mode(args)
        )
    )


def backfill(spark: SparkSession, args: Arguments) -> None:
    """Label the archive, optionally within a date range, and write a table partitioned by day."""
    archive.backfill(
        _read_archive(spark, args),
        _build_enricher(spark, args),
        args.output,
        args.first_day,
        args.last_day,
    )


def merge_archive(spark: SparkSession, args: Arguments) -> None:
    """Merge a batch of archived messages into a deduplicated table of labelled envelopes."""
    archive.EnvelopeTable(spark, args.output).add(
        args.load_id, _read_archive(spark, args), _build_enricher(spark, args)
    )


def apply_edits(spark: SparkSession, args: Arguments) -> None:
    """Upsert a batch of chat updates into a table of each message's latest text and sentiment."""
    updates = spark.read.schema(SCHEMAS["chat_updates"]).parquet(args.updates)
    archive.MessageTable(spark, args.output).apply(
        args.load_id, updates, _model(spark, args)
    )


def republish(spark: SparkSession, args: Arguments) -> None:
    """Republish archived messages to a topic."""
    publish_archive(_read_archive(spark, args), _open_full_topic(args))


def make_profiles(spark: SparkSession, args: Arguments) -> None:
    """Build one language profile file per language of a tagged corpus."""
    samples = spark.read.schema(SCHEMAS["language_samples"]).parquet(args.samples)
    write_profiles(build_profiles(samples), args.output)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="chatlens", description=__doc__.replace("``", "")
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("jobs", help="List the jobs that 'run' knows.")

    def add_command(
        name: str, action: Callable, required: str, optional: str = ""
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for option in (*required.split(), *optional.split()):
            _add_option(subparser, option, option in required.split())
        return subparser

    boosting_options = "trees depth width label-words"
    stream_options = "topic client-options batch-limit follow interval"
    scoring_options = f"model model-name registry corpus {stream_options} from-latest compact-every quiet {boosting_options}"
    add_command("run", run, "data", "output save").add_argument(
        "job", choices=jobs.catalogue(), metavar="job"
    )
    add_command("read", read, "output", "save").add_argument(
        "table", choices=STORED_TABLES
    )
    add_command("train", train, "corpus model", f"model-name report {boosting_options}")
    add_command(
        "import-model",
        import_model,
        "mllib-model model",
        "model-name width label-words",
    )
    add_command(
        "retrain",
        retrain,
        "corpus registry output",
        f"follow interval {boosting_options}",
    )
    add_command(
        "ingest",
        ingest_updates,
        "updates broker output",
        f"{stream_options} drop-repeats",
    )
    add_command(
        "score", score, "broker profiles output", f"{scoring_options} drop-repeats"
    )
    add_command("serve", serve, "updates broker profiles output", scoring_options)
    add_command("compact", compact, "output", "file-bytes")
    add_command(
        "repair",
        repair,
        "broker model profiles output",
        "model-name topic client-options save",
    )
    add_command(
        "count-hours",
        count_hours,
        "broker model profiles output",
        f"model-name {stream_options} from-latest",
    )
    monitor_parser = add_command(
        "monitor",
        monitor,
        "archive model output",
        "model-name batch-limit follow interval",
    )
    monitor_parser.add_argument("table", choices=CHAT_MONITORS)
    add_command(
        "backfill",
        backfill,
        "archive model profiles output",
        "model-name first-day last-day",
    )
    add_command(
        "merge-archive",
        merge_archive,
        "archive load-id model profiles output",
        "model-name",
    )
    add_command(
        "apply-edits", apply_edits, "updates load-id model output", "model-name"
    )
    add_command("republish", republish, "archive broker", "topic client-options")
    add_command("build-profiles", make_profiles, "samples output")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in jobs.catalogue().items():
            print(f"{name}: {job.__doc__.splitlines()[0].replace('``', '')}")
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger("chatlens").setLevel(logging.INFO)
    try:
        args.action(get_session(f"chatlens {args.command}"), args)
    except (NotEnoughExamples, FileExistsError, ModelNotFound) as exc:
        raise SystemExit(str(exc)) from None


def _add_option(parser: argparse.ArgumentParser, name: str, required: bool) -> None:
    settings = dict(OPTIONS[name])
    if env_value := os.environ.get(f"CHATLENS_{name.upper().replace('-', '_')}"):
        settings["default"] = (
            env_value.lower() in ("1", "true", "yes")
            if "action" in settings
            else env_value
        )
    parser.add_argument(f"--{name}", required=required and not env_value, **settings)


def _save_or_show(df: DataFrame, args: Arguments) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show()


def _build_featurizer(args: Arguments) -> Featurizer:
    return Featurizer(
        args.width, tuple(word for word in args.label_words.lower().split(",") if word)
    )


def _build_boosting_config(args: Arguments) -> Boosting:
    return Boosting(
        trees=args.trees, depth=args.depth, features=_build_featurizer(args)
    )


def _open_stream_topic(args: Arguments) -> Topic:
    return open_topic(
        args.broker, args.topic, args.batch_limit, args.from_latest, args.client_options
    )


def _open_full_topic(args: Arguments) -> Topic:
    return open_topic(args.broker, args.topic, client_options=args.client_options)


def _get_trigger_mode(args: Arguments) -> FollowMode:
    return args.interval or args.follow


def _show_previews(previews: DataFrame) -> None:
    previews.orderBy("kind", "post_id").show(truncate=100)


def _read_archive(spark: SparkSession, args: Arguments) -> DataFrame:
    return spark.read.schema(SCHEMAS["chat_messages"]).parquet(args.archive)


def _model(spark: SparkSession, args: Arguments) -> SentimentModel:
    return load_model(spark, args.model, args.model_name)


def _load_language_detector(spark: SparkSession, args: Arguments) -> LanguageDetector:
    return load_detector(spark, args.profiles)


def _build_enricher(spark: SparkSession, args: Arguments) -> Enricher:
    return Enricher(_model(spark, args), _load_language_detector(spark, args))


def _build_labeller(spark: SparkSession, args: Arguments) -> scorer.Labeller:
    if sum(map(bool, (args.model, args.registry, args.corpus))) != 1:
        raise SystemExit("Give exactly one of --model, --registry and --corpus.")
    if args.model:
        return _build_enricher(spark, args)
    detector = _load_language_detector(spark, args)
    if args.registry:
        return retraining.latest_model_labeller(
            ModelRegistry(spark, args.registry), detector
        )
    model_path = new_scratch_path(spark, "model")
    training = train_model(
        spark,
        args.corpus,
        model_path,
        boosting=_build_boosting_config(args),
        on_previews=_show_previews,
    )
    training.accuracy.show()
    return Enricher(training.model, detector)


def _get_console_handler(args: Arguments) -> BatchHandler | None:
    return None if args.quiet else scorer.show_batch


def _await_any_termination(*queries: StreamingQuery) -> None:
    """Block until any query terminates, raising its error if it failed, and then stop all the queries."""
    with running(*queries):
        while not any(query.awaitTermination(timeout=1) for query in queries):
            pass
