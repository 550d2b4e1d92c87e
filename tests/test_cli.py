"""Tests for the command-line interface."""

from datetime import date

import pytest

from gridmorrow import cli
from tests.samples import AUTUMN, collect_column, instants, line, readings


def test_help_lists_all_query_commands(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.discover_queries())


def test_commands_share_a_store(spark, inputs, store_dir, tmp_path):
    input_dir = inputs(
        raw_load=readings(AUTUMN)[:2], load_feed=[line(instants(AUTUMN)[1], "7")]
    )
    common_args = ["--inputs", input_dir, "--store", store_dir]
    cli.main(["ingest_load_window", *common_args])
    cli.main(["compact", *common_args, "raw_load"])
    cli.main(["hourly_load", *common_args, "--output", f"{tmp_path}/hourly"])
    assert collect_column(
        spark.read.parquet(f"{tmp_path}/hourly"), "actual_load_mw"
    ) == [100.0, 7.0]
