"""Tests for the CLI. The product, customer and order inputs are synthetic."""

from __future__ import annotations

from collections.abc import Callable

import pytest

from tests.comparing import assert_matches_spec
from tests.workbooks import build_workbook
from tillworks.cli import main
from tillworks.commands import REFRESHES, STREAMS
from tillworks.queries import QUERIES
from tillworks.tables import LAYER_TABLES


@pytest.fixture
def tillworks(warehouse, capsys) -> Callable[..., str]:
    """Run a command against the test warehouse, check its exit status and return its stdout."""

    def run(command: str, *args: object, status: int = 0) -> str:
        argv = [
            command,
            warehouse.root,
            *map(str, args),
            "--schema-prefix",
            warehouse.schema_prefix,
        ]
        assert main(argv) == status
        return capsys.readouterr().out

    return run


@pytest.fixture(scope="module")
def tiny(archive) -> str:
    return archive(
        raw_products=[{"product_id": "P-1"}],
        raw_customers=[{"customer_id": "C-1", "customer_name": "Ann Lee"}],
        raw_orders=[{"row_id": 1, "order_date": "1/1/2022"}],
        order_files=[{"file_id": 1, "content": "{}"}],
    )


def test_builds_each_layer_from_source_files_to_report(tillworks, tmp_path):
    (tmp_path / "p.csv").write_text("id,category\nP-1,Garden\n")
    (tmp_path / "c.xlsx").write_bytes(
        build_workbook({"Worksheet": [["Id", "Name"], ["C-1", "Ann L3ee"]]})
    )
    (tmp_path / "o.json").write_text(
        '[{"Product ID": "P-1", "Customer ID": "C-1", "Profit": 1.005}]'
    )
    path_args = [
        "--products",
        tmp_path / "p.csv",
        "--customers",
        tmp_path / "c.xlsx",
        "--orders",
        tmp_path / "o.json",
    ]

    tillworks("init")
    output = (
        tillworks("bronze", *path_args, "--landed-at", "2025-03-01")
        + tillworks("silver")
        + tillworks("gold")
    )
    assert output.splitlines() == [f"{table}: succeeded" for table in LAYER_TABLES]
    assert "|NULL|Garden          |1.01        |" in tillworks(
        "report", "year_category"
    )


def test_failures_set_the_exit_status(tillworks, tmp_path, caplog):
    tillworks("silver", status=1)
    assert "silver.products does not exist" in caplog.text
    assert "gold.profit_agg: failed: skipped" in tillworks(
        "run", "--landing", tmp_path, status=1
    )
    with pytest.raises(SystemExit):
        tillworks("run", "--orders", tmp_path)


@pytest.mark.parametrize(
    ("command", "table"),
    [
        *(("refresh", table) for table in REFRESHES),
        *(("stream", table) for table in STREAMS),
    ],
    ids=str,
)
def test_refresh_and_stream_populate_target_table(
    tillworks, warehouse, tiny, command, table
):
    assert tillworks(command, table, "--archive", tiny) == f"{table}: succeeded\n"
    assert warehouse.read(table).count() == 1


def test_sql_reads_updated_incremental_tables_with_new_schema_prefix(
    tillworks, warehouse, tiny, capsys
):
    assert tillworks("update", "--archive", tiny).count("succeeded") == 4
    prefix = f"new_{warehouse.schema_prefix}"
    statement = f"SELECT line_count, order_date FROM {prefix}gold.running_profit, {prefix}silver.order_lines"
    assert main(["sql", warehouse.root, statement, "--schema-prefix", prefix]) == 0
    assert "|1         |2022-01-01|" in capsys.readouterr().out


def test_compaction_leaves_earlier_writes_unreferenced(tillworks, tiny):
    tillworks("refresh", "silver.order_lines", "--archive", tiny)
    unused_before = set(tillworks("unused").splitlines())
    tillworks("compact", "silver.order_lines")
    assert unused_before < set(tillworks("unused").splitlines())
    assert "2022-01-01" in tillworks("show", "silver.order_lines")


def test_query_writes_full_result_and_never_overwrites(spark, awkward, tmp_path):
    argv = [
        "query",
        "order_totals",
        "--archive",
        awkward,
        "--output",
        f"{tmp_path}/result",
    ]
    assert main(argv) == 0
    with pytest.raises(Exception, match="already exists"):
        main(argv)
    assert_matches_spec(
        spark.read.parquet(f"{tmp_path}/result"), "order_totals", awkward
    )


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    output = capsys.readouterr().out
    assert all(f"  {name}: " in output for name in QUERIES)
