from datetime import UTC, date, datetime

import pyarrow.parquet as pq
import pytest

from tenantry import cli
from tenantry.growth.editions import Edition
from tenantry.sources.tables import Table
from tests.comparing import assert_rows
from tests.warehouses import as_arrow, write_warehouse


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_report_accepts_parameters_and_saves_output(spark, messy, output, capsys):
    run_args = ["--first-run", "2019-03-01", "--last-run", "2019-03-02"]
    cli.main(["trailing_sales_replay", "--source", messy, *run_args, "--save", output])
    assert sorted(row.run_date for row in Table(spark, output).read().collect()) == [
        date(2019, 3, 1),
        date(2019, 3, 2),
    ]
    assert "2019-03-02" in capsys.readouterr().out


def test_stream_processes_available_data_and_exits(messy, tmp_path, output, capsys):
    timestamp = datetime(2019, 5, 2)
    (tmp_path / "desk_transactions").mkdir()
    transactions = as_arrow(
        "desk_transactions",
        [(1, timestamp, "a", "A", "tokyo", "Move In", None, 77, timestamp)],
    )
    pq.write_table(transactions, tmp_path / "desk_transactions" / "first.parquet")
    cli.main(
        [
            "stream_sales_vs_goal",
            "--source",
            messy,
            "--arrivals",
            str(tmp_path),
            "--output",
            output,
        ]
    )
    assert "Japan|2019-05-01|77|" in capsys.readouterr().out.replace(" ", "")


def test_job_requires_output_and_defaults_run_at_to_now():
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["regional_growth_refresh", "--source", "in"])
    start_time = datetime.now(UTC)
    options = cli.build_parser().parse_args(
        ["regional_growth_refresh", "--source", "in", "--output", "out"]
    )
    assert options.run_at >= start_time


def test_growth_job_applies_cli_flags(spark, tmp_path, output):
    may = datetime(2019, 5, 1)
    june = datetime(2019, 6, 1)
    source = write_warehouse(
        tmp_path / "source",
        dim_location=[("venture", "India", True)],
        snapshot_desks=[(month.date(), "venture", "r", 1) for month in (may, june)],
        desk_transactions=[
            (month.month, month, "a", "A", "venture", "Move In", None, 5, may)
            for month in (may, june)
        ],
    )
    flags = [
        "--excluded-regions",
        "--joint-ventures",
        "--zone",
        "Asia/Tokyo",
        "--window-months",
        "1",
    ]
    flags += [
        "--filler-region",
        "Moon",
        "--filler-months",
        "2019-01-01",
        "--run-at",
        "2019-05-31T20:00",
    ]
    cli.main(
        [
            "regional_growth_refresh",
            "--source",
            source,
            "--output",
            output,
            "--show",
            "0",
            *flags,
        ]
    )
    growth_df = (
        Table(spark, f"{output}/regional_growth")
        .read()
        .selectExpr("month(report_month)", "region", "new_sales")
    )
    assert_rows(
        growth_df,
        [
            (5, "India", 5.0),
            (6, "India", 5.0),
            (5, "(All)", None),
            (6, "(All)", 5.0),
            (1, "Moon", None),
        ],
    )


def test_editions_are_parsed_from_json():
    edition_json = '{"name": "board", "filler_months": ["2019-01-01"]}'
    args = [
        "growth_editions_refresh",
        "--source",
        "in",
        "--output",
        "out",
        "--editions",
        edition_json,
    ]
    assert cli.build_parser().parse_args(args).editions == [
        Edition("board", filler_months=[date(2019, 1, 1)])
    ]
