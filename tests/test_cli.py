from functools import partial

import pytest

from tallyhouse import cli
from tallyhouse.plans import backup
from tallyhouse.sources.documents import write_documents
from tests.support import make_source_rows, order, source


@pytest.fixture
def command(spark, tmp_path, monkeypatch, capsys):
    """Provide a CLI runner that uses the test session and one temporary warehouse, and returns (exit code, output)."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_command(*args: str) -> tuple[int, str]:
        exit_code = cli.main([*args, "--warehouse", str(tmp_path / "warehouse")])
        return exit_code, "".join(capsys.readouterr())

    return run_command


def test_land_load_and_query(spark, command, tmp_path):
    orders = make_source_rows(
        *(order(order_id=f"ORD-{number}") for number in range(1, 51))
    )
    write_documents(source(spark, orders), tmp_path / "orders")
    assert command("land", "--source", str(tmp_path / "orders")) == (
        0,
        "50 documents written\n",
    )
    exit_code, output = command("run", "--database", "shop", "--collection", "sales")
    assert (
        exit_code == 0
        and "success: extracted_count=50, silver_accepted_count=50" in output
    )
    assert (
        "|50 "
        in command(
            "sql", "SELECT count(*) FROM fact_sales JOIN dim_date USING (date_key)"
        )[1]
    )

    trace_path = str(tmp_path / "trace")
    command(
        "query", "lineage_trace_order", "--set", "order_id=ORD-7", "--save", trace_path
    )
    assert spark.read.parquet(trace_path).first().bronze_id == 7
    assert command("resume") == command("back-out") == (0, "")
    assert (
        "|shop.sales"
        in command(
            "sql", "SELECT source_database || '.' || source_collection FROM batch_runs"
        )[1]
    )
    assert command("checks", "--latest")[1].count("|passed|") == 15


def test_failed_batch_returns_nonzero_exit_code(spark, command, tmp_path):
    write_documents(
        source(spark, make_source_rows(order(), order())), tmp_path / "orders", "json"
    )
    exit_code, output = command(
        "run", "--source", str(tmp_path / "orders"), "--format", "json"
    )
    assert (
        exit_code == 1
        and "gold_loaded_count=2" in output
        and "Data quality checks failed" in output
    )


def test_direct_load_and_maintenance_commands(spark, command, tmp_path, monkeypatch):
    orders_path = str(tmp_path / "orders")
    write_documents(
        source(spark, make_source_rows(order(), order(order_id="ORD-SCALE-1"), "[]")),
        orders_path,
    )
    assert command("land", "--source", orders_path) == (0, "2 documents written\n")
    assert command("load-direct") == (0, "job 1: records_processed=2, error_count=0\n")
    for args in (
        ["refresh-summary"],
        ["purge-orders"],
        ["replay"],
        ["compact", "daily_sales"],
    ):
        assert command(*args)[0] == 0
    assert (
        "|20260301|1 " in command("sql", "SELECT date_key, orders FROM daily_sales")[1]
    )
    assert "/fact_sales/" in command("unused-folders")[1]
    assert command("back-up", "--to", str(tmp_path / "backup"))[0] == 0

    table_overrides = {"fact_sales": spark.range(0)}
    monkeypatch.setattr(
        backup,
        "copy_warehouse",
        partial(backup.copy_warehouse, changed=table_overrides),
    )
    exit_code, output = command("back-up", "--to", str(tmp_path / "faulty"))
    assert exit_code == 1 and "fact_sales: 0 of 1 rows, DIFFERENT" in output


def test_stream_reads_json_lines(spark, command, tmp_path):
    write_documents(
        source(spark, make_source_rows(order(quantity_in_stock=41))),
        tmp_path / "orders",
        "json",
    )
    command(
        "stream",
        "stock-levels",
        "--source",
        str(tmp_path / "orders"),
        "--format",
        "json",
    )
    assert "|41 " in command("sql", "SELECT quantity_in_stock FROM live_stock")[1]


def test_rejects_unknown_query_parameter(command):
    with pytest.raises(SystemExit, match="no parameter colour"):
        command("query", "sales_cube", "--set", "colour=red")
