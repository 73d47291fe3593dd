from __future__ import annotations

import shlex

import pytest

from adledger.cli import main
from adledger.plans.rebuild import PUBLISHED_LEDGER
from adledger.registry import all_queries
from adledger.sources.schemas import LEDGER
from adledger.streaming.visits import VISITS
from tests.rows import (
    actual,
    mapping_update,
    gam_event,
    ledger_row,
    mapping_row,
    record,
    values,
)


@pytest.fixture
def run(spark, target):
    return lambda command: main(
        [*shlex.split(command), "--warehouse", target.root], spark
    )


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )


def test_sql_and_named_query_results_are_printed_or_saved(
    spark, run, sources_of, target, capsys
):
    sources_arg = (
        f"--sources {sources_of(ledger_history=[ledger_row(advertiser='Acme')]).root}"
    )
    run(
        f"sql {sources_arg} --text 'SELECT advertiser FROM ledger_history WHERE event_date = :day' --value day=2024-01-15"
    )
    assert "Acme" in capsys.readouterr().out

    run(
        f"query ledger_bound_query {sources_arg} --value to_date=2024-01-31 --save-as totals"
    )
    assert values(spark.read.parquet(target.path("totals.parquet")), "advertiser") == [
        "Acme"
    ]
    with pytest.raises(SystemExit, match="takes these values: from_date"):
        run(f"query ledger_bound_query {sources_arg} --value day=2024-01-31")


def test_loads_tables_and_appends_query_result_to_ledger(run, sources_of, target):
    run(
        f"load ledger_history ad_events --sources {sources_of(ledger_history=[ledger_row()]).root}"
    )
    query = "SELECT event_date + 1 AS event_date, event, organization_id FROM ledger_history"
    run(f"sql --text '{query}' --save-as ledger_history --mode append")
    assert [day.day for day in target.table(LEDGER).partition_dates()] == [15, 16]
    assert values(target.read(LEDGER), "revenue", "event_count") == [(0, 0), (1, 1)]


def test_execute_sql_file_writes_to_ledger(run, target, tmp_path, capsys):
    sql_file = tmp_path / "insert.sql"
    sql_file.write_text(
        "INSERT INTO ledger_history (event_date, event, organization_id) SELECT :day, 'e', id FROM range(2)"
    )
    run(f"execute --file {sql_file} --table ledger_history --value day=2024-01-15")
    assert "2 rows written" in capsys.readouterr().out
    assert values(target.read(LEDGER), "organization_id") == ["0", "1"]


def test_quality_gate_returns_exit_code_one_for_failing_date(run, sources_of):
    sources_arg = f"--sources {sources_of(ad_events=[gam_event(cpm=-1)]).root}"
    assert run(f"gate {sources_arg} --date 2024-01-15") == 1
    assert run(f"gate {sources_arg} --date 2024-01-14") == 0
