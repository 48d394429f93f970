from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException

from emberwick import cli
from emberwick.workspace import (
    RollingTable,
    run_in_parallel,
    write_output_tables,
    collect_if_small,
    get_workspace_root,
    store,
)
from tests.support import assert_rows, read_parquet_rows


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    stored_df = store(spark.range(3))
    assert_rows(stored_df, [(0,), (1,), (2,)])
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in stored_df.inputFiles()
    )


def test_rolling_table_deletes_only_its_previous_version(spark):
    source_df = store(spark.range(3))
    rolling_table = RollingTable()
    v1_df = rolling_table.store(source_df)
    v2_df = rolling_table.store(v1_df.selectExpr("id + 1"))
    assert_rows(v2_df, [(1,), (2,), (3,)])
    files_exist = [
        Path(urlparse(df.inputFiles()[0]).path).exists()
        for df in (source_df, v1_df, v2_df)
    ]
    assert files_exist == [True, False, True]


def test_workspace_requires_checkpoint_dir_on_cluster():
    fake_yarn_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_workspace_root(fake_yarn_session)


def test_write_output_tables_does_not_overwrite_existing_table(spark, out_dir):
    write_output_tables(out_dir, numbers=spark.range(2))
    with pytest.raises(AnalysisException):
        write_output_tables(out_dir, numbers=spark.range(5))
    assert len(read_parquet_rows(out_dir, "numbers")) == 2


def test_collect_if_small_respects_row_limit(spark):
    assert len(collect_if_small(spark.range(3), 3)) == 3
    assert collect_if_small(spark.range(4), 3) is None


def test_run_in_parallel_preserves_input_order(spark):
    assert run_in_parallel(
        spark, lambda num_rows: spark.range(num_rows).count(), [30, 1, 7]
    ) == [30, 1, 7]


def test_cli_writes_result_and_reports(spark, small_dir, out_dir):
    cli.main(["holdout_split", small_dir, out_dir])
    assert {path.name for path in Path(out_dir).iterdir()} == {
        "result",
        "train",
        "test",
    }


def test_cli_overrides_job_arguments_and_rejects_unknown_ones(
    spark, small_dir, out_dir
):
    cli.main(
        ["loan_approval_network", small_dir, out_dir, "--set", 'schedule={"epochs": 2}']
    )
    assert {row["epoch"] for row in read_parquet_rows(out_dir, "history")} == {1, 2}
    with pytest.raises(SystemExit, match="no argument colour"):
        cli.main(["holdout_split", small_dir, out_dir, "--set", "colour=red"])


def test_cli_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        job_name in help_text for job_name in [*cli.batch_jobs(), "update_invoices"]
    )
