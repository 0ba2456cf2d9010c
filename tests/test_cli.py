"""Tests for the command-line interface."""

import shutil

import pytest

from loanloom.cli import JOB_FUNCTIONS, main
from loanloom.queries import datasets_sql, deliveries_sql, streams_sql
from loanloom.sources.stored import read_table
from tests.support import assert_same_rows, run_duckdb_sql

pytestmark = pytest.mark.usefixtures("spark")


def run_cli(job, **options):
    return main(
        [
            job,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


@pytest.mark.parametrize("job", JOB_FUNCTIONS, ids=lambda job: job.__name__)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([job.__name__.replace("_", "-"), "--help"])
    assert job.__doc__.split()[0] in capsys.readouterr().out


def test_deliveries_option_accepts_name_path_pairs(spark, odd_dir, folder):
    delivery_args = []
    for name in ("loan_history", "applicant_history"):
        delivery_args += ["--deliveries", name, f"{odd_dir}/{name}.parquet"]
    assert main(["union-deliveries", *delivery_args, "--output", folder("out")]) == 0
    assert_same_rows(
        read_table(spark, folder("out")),
        run_duckdb_sql(odd_dir, deliveries_sql.COMBINED_DELIVERIES),
    )


def test_streaming_job_processes_available_data_and_exits(spark, odd_dir, tmp_path):
    inbox = tmp_path / "inbox"
    output = str(tmp_path / "out")
    inbox.mkdir()
    schema = spark.read.parquet(
        shutil.copy(f"{odd_dir}/loan_feed.parquet", inbox)
    ).schema.toDDL()
    assert (
        run_cli(
            "stream-feed-quality",
            inbox=inbox,
            schema=schema,
            output=output,
            max_bytes=9,
        )
        == 0
    )
    assert_same_rows(
        read_table(spark, output),
        run_duckdb_sql(odd_dir, streams_sql.FEED_DAILY_QUALITY),
    )


def test_correlation_matrix_respects_size_limit(spark, small_dir, folder, capsys):
    options = {"shards": f"{small_dir}/loan_history.parquet", "output": folder("out")}
    assert run_cli("find-redundant-features", size_limit=10, **options) == 1
    assert "limit" in capsys.readouterr().err
    assert run_cli("find-redundant-features", size_limit=5_000, **options) == 0
    assert_same_rows(
        read_table(spark, folder("out")),
        run_duckdb_sql(small_dir, datasets_sql.CORRELATED_SHARES),
    )


def test_invalid_input_prints_error_without_traceback(odd_dir, folder, capsys):
    history_path = f"{odd_dir}/loan_history.parquet"
    assert (
        run_cli(
            "save-vocabulary",
            shards=history_path,
            output=folder("out"),
            layout='{"key": "client"}',
        )
        == 1
    )
    assert "lacks required columns: client" in capsys.readouterr().err
    assert run_cli("narrow-table", table=folder("missing"), output=folder("out")) == 1
    assert "Path does not exist" in capsys.readouterr().err
