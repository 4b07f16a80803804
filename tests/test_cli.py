"""Tests for the CLI, run in the shared test SparkSession."""

from __future__ import annotations

import json
import os
import signal
from pathlib import Path

import pytest

from skytally import cli
from skytally.catalog import JOBS, QUERIES
from skytally.plans.ingestion.jobs import Ingestion
from skytally.schemas import POLL_SCHEMA
from skytally.storage.tables import open_observation_table
from tests.building import (
    time_at,
    write_data_dir,
    write_landing_file,
    observation,
    poll,
    make_record,
    collect_sorted_tuples,
)


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)


@pytest.fixture
def ingestion_options(tmp_path) -> list[str]:
    polls_path = write_landing_file(
        tmp_path / "polls",
        [poll(1, make_record()), poll(2, None, status=404)],
        POLL_SCHEMA,
    )
    return [
        "--polls-path",
        polls_path,
        "--table-path",
        str(tmp_path / "table"),
        "--lake-root",
        str(tmp_path / "lake"),
    ]


def test_every_command_prints_help(capsys):
    parser = cli.build_parser()
    for command in [*([name] for name in JOBS), *(["query", name] for name in QUERIES)]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*command, "--help"])
        assert command[-1] in capsys.readouterr().out


def test_docs_list_every_job_and_query():
    root = Path(__file__).parent.parent
    for doc_path, names in (("README.md", JOBS), ("docs/queries.md", QUERIES)):
        text = (root / doc_path).read_text(encoding="utf-8")
        assert [name for name in names if f"`{name}`" not in text] == []


def test_job_prints_report(ingestion_options, tmp_path, capsys):
    cli.main(["ingest", *ingestion_options, "--hourly-folders"])
    assert json.loads(capsys.readouterr().out) == {
        "upserted": 1,
        "modified": 0,
        "ops": 1,
        "rejected": 1,
        "n_files": 1,
    }
    assert (tmp_path / "table" / "dt_hour=2025-04-05T00").exists()


def test_query_parses_typed_options_and_writes_output(spark, tmp_path):
    input_dir = write_data_dir(tmp_path / "data", observation_lake=[observation(1)])
    output_path = str(tmp_path / "known")
    options = [
        "--first-midnight",
        "2025-04-06",
        "--midnights",
        "2",
        "--output",
        output_path,
    ]
    cli.main(["query", "observations_as_of", "--data-dir", input_dir, *options])
    assert collect_sorted_tuples(spark.read.parquet(output_path), "as_of") == [
        (time_at(24),),
        (time_at(48),),
    ]


@pytest.mark.parametrize("by", ["signal", "file"])
def test_stream_commits_current_batch_before_shutdown(
    spark, ingestion_options, tmp_path, monkeypatch, by
):
    original_apply = Ingestion.apply
    stop_file = tmp_path / "stop"

    def request_stop_then_apply(*args):
        if by == "signal":
            os.kill(os.getpid(), signal.SIGTERM)
        else:
            stop_file.touch()
        return original_apply(*args)

    monkeypatch.setattr(Ingestion, "apply", request_stop_then_apply)
    stream_options = [
        "--checkpoint",
        str(tmp_path / "checkpoint"),
        "--stop-file",
        str(stop_file),
    ]
    cli.main(["stream-ingest", *ingestion_options, *stream_options])

    assert not spark.streams.active
    assert (tmp_path / "checkpoint" / "commits" / "0").exists()
    assert collect_sorted_tuples(
        open_observation_table(spark, str(tmp_path / "table")).read(), "seq"
    ) == [(1,)]
