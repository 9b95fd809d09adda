"""End-to-end CLI tests. The posts and chat messages written here are synthetic."""

import json
import re
from pathlib import Path

import pytest

from chatlens import cli, jobs
from chatlens.sources.tables import table_path
from chatlens.stores.loads import AppendTable
from chatlens.stores.registry import ModelRegistry
from chatlens.streaming import service
from tests import made_up
from tests.support import data_folder, to_sorted_rows

CORPUS = (
    '{"message": "good", "isPositive": true}\n{"message": "bad", "isPositive": false}\n'
    * 20
)


def run(command, **options):
    cli.main(
        [
            *command.split(),
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def sample_table_path(name):
    return table_path(data_folder("sf0.001"), name)


@pytest.fixture
def shipped(monkeypatch):
    """Point the CLI environment variables at the bundled model, profiles and sample archive."""
    monkeypatch.setenv("CHATLENS_MODEL", sample_table_path("model_trees"))
    monkeypatch.setenv("CHATLENS_MODEL_NAME", "current")
    monkeypatch.setenv("CHATLENS_PROFILES", sample_table_path("language_profiles"))
    monkeypatch.setenv("CHATLENS_ARCHIVE", sample_table_path("chat_messages"))


def test_train_build_profiles_and_serve(spark, tmp_path, capsys):
    corpus, model, samples, profiles, updates = (
        tmp_path / name for name in "corpus model samples profiles in".split()
    )
    corpus.write_text(CORPUS)
    made_up.make_table_with_ids(
        spark, "language_samples", [("en", "good day"), ("uk", "день")]
    ).write.parquet(str(samples))
    updates.mkdir()
    (updates / "1.json").write_text(
        json.dumps({"update_id": 1, "message": made_up.make_chat_message("Good day")})
    )

    run("train", corpus=corpus, model=model, trees=1, width=64)
    stdout = capsys.readouterr().out
    assert (
        "split_error" in stdout
        and stdout.count("tokens|") == stdout.count("features|") == 5
    )
    run("build-profiles", samples=samples, output=profiles)
    (updates / "2.json").write_text(json.dumps({"update_id": 2}))
    paths = {
        "updates": updates,
        "broker": tmp_path / "topic",
        "model": model,
        "profiles": profiles,
    }
    run("serve --from-latest", output=tmp_path, batch_limit=1, **paths)
    assert (
        len(
            list(
                Path(service.ingest_output_path(str(tmp_path))).glob(
                    "checkpoint/commits/[0-9]"
                )
            )
        )
        == 2
    )
    assert "Good day" in capsys.readouterr().out
    assert to_sorted_rows(
        service.read_labelled(spark, str(tmp_path)).select("lang", "sentiment")
    ) == [("en", 1.0)]


def test_cli_maintains_stored_tables(spark, tmp_path, shipped):
    for _ in range(2):
        run("merge-archive", load_id="monday", output=tmp_path / "envelopes")
    assert [
        load.name for load in AppendTable(spark, str(tmp_path / "envelopes")).loads
    ] == ["monday"]
    made_up.table(
        spark, "chat_messages", [made_up.make_archive_row(1, "a")]
    ).write.parquet(str(tmp_path / "archive"))
    run("monitor scoreboard", archive=tmp_path / "archive", output=tmp_path / "board")
    run("read scoreboard", output=tmp_path / "board", save=tmp_path / "copy")
    assert spark.read.parquet(str(tmp_path / "copy")).first().messages == 1


def test_count_hours_apply_edits_and_retrain(spark, tmp_path, shipped, capsys):
    records = [made_up.record(1, {"message": "123", "date": made_up.START_SECONDS})]
    made_up.table(spark, "topic_records", records).write.parquet(
        str(tmp_path / "topic")
    )
    run("count-hours", broker=tmp_path / "topic", output=tmp_path / "hourly")
    run("read hours", output=tmp_path / "hourly")
    assert f"|{made_up.START_SECONDS}|unknown|" in capsys.readouterr().out

    run(
        "apply-edits",
        updates=sample_table_path("chat_updates"),
        load_id=1,
        output=tmp_path / "edits",
    )
    run("read edited", output=tmp_path / "edits")
    assert "only showing top 20 rows" in capsys.readouterr().out

    (tmp_path / "corpus").mkdir()
    (tmp_path / "corpus/1.json").write_text(CORPUS)
    run(
        "retrain",
        corpus=tmp_path / "corpus",
        registry=tmp_path / "models",
        output=tmp_path / "trainer",
        trees=1,
    )
    assert len(ModelRegistry(spark, str(tmp_path / "models")).latest().trees) == 1


def test_jobs_are_listed_and_run_by_name(spark, tmp_path, capsys):
    run("jobs")
    assert "class_counts: The sizes of the corpus" in capsys.readouterr().out
    run("run class_counts", data=data_folder("sf0.001"), save=tmp_path / "counts")
    assert spark.read.parquet(str(tmp_path / "counts")).count() == 1


def test_every_job_is_documented():
    documented_jobs = re.findall(
        r"^- \*\*`(\w+)`",
        (Path(__file__).parents[1] / "docs/jobs.md").read_text(),
        re.MULTILINE,
    )
    assert documented_jobs == list(jobs.catalogue())


def test_invalid_options_exit_with_error_message(spark, tmp_path, shipped):
    with pytest.raises(SystemExit, match="exactly one of"):
        run("score", broker=tmp_path, output=tmp_path, corpus=tmp_path)
    with pytest.raises(SystemExit, match="use --save"):
        run("run class_counts", data=tmp_path, output=tmp_path)
