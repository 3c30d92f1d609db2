"""End-to-end tests of pipeline runs through the library and the CLI."""

from datetime import date

from tallyhouse.cli import main
from tallyhouse.models.relations import DAILY_SALES, ENRICHED_LINES
from tallyhouse.sources.raw_table import RawTable
from tests.support import HEADER, to_multiset, make_csv_record


def test_stream_command_processes_available_data_and_exits(warehouse, tmp_path, capsys):
    warehouse_args = ["--warehouse", warehouse.root, "--namespace", warehouse.namespace]
    (tmp_path / "sales.csv").write_text(f"{HEADER}\n{make_csv_record()}")
    assert main(["stream", "ingest", str(tmp_path), *warehouse_args]) == 0
    assert RawTable(warehouse).read().count() == 1
    assert main(["unused", *warehouse_args]) == 0
    assert capsys.readouterr().out == ""
    assert main(["describe", *warehouse_args]) == 0
    assert "The write that appended the line" in capsys.readouterr().out
    assert main(["report", *warehouse_args]) == 1


def test_late_line_outside_lookback_fails_run_until_full_refresh(
    warehouse, tmp_path, capsys
):
    def run_cli(*args, today):
        return main(
            [
                *args,
                "--warehouse",
                warehouse.root,
                "--namespace",
                warehouse.namespace,
                "--today",
                today,
            ]
        )

    csv_path = tmp_path / "sales.csv"
    assert run_cli("check", today="2024-03-06") == 1
    assert run_cli("ingest", str(csv_path), today="2024-03-06") == 1

    csv_path.write_text(f"{HEADER}\n{make_csv_record(order_ts='2024-03-05')}")
    assert run_cli("run", str(csv_path), today="2024-03-06") == 0
    csv_path.write_text(f"{HEADER}\n{make_csv_record(order_ts='2024-03-01')}")
    assert run_cli("run", str(csv_path), today="2024-03-07") == 1
    assert to_multiset(
        warehouse.table(DAILY_SALES).read().select("sales_date")
    ) == to_multiset([(date(2024, 3, 5),)])

    assert run_cli("build", "--full-refresh", today="2024-03-07") == 0
    assert run_cli("check", today="2024-03-07") == 0
    capsys.readouterr()
    assert run_cli("report", today="2024-03-07") == 0
    assert "2024-03-01" in capsys.readouterr().out


def test_refusals_command_lists_all_rejected_batches(warehouse, tmp_path, capsys):
    warehouse_args = ["--warehouse", warehouse.root, "--namespace", warehouse.namespace]
    for i in range(25):
        (tmp_path / f"{i}.csv").write_text(HEADER.replace("country", "land"))
    assert main(["ingest", str(tmp_path), "--batch-per", "file", *warehouse_args]) == 1
    assert main(["refusals", *warehouse_args]) == 0
    assert capsys.readouterr().out.count("no column country") == 25
