from __future__ import annotations

import csv
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from adledger.plans import export, queries
from adledger.plans.corrections import Delete, Sql, Update, apply_corrections
from adledger.sources import statements
from adledger.sources.frames import ConstraintError
from adledger.sources.results import TableExistsError, write_result
from adledger.sources.schemas import LEDGER
from tests.compare import row_counts
from tests.rows import EVENT_DATE, create_df, ledger_row, payment, values

# Synthetic names that attempt to break out of a SQL string literal or a CSV field.
SQL_INJECTION_PAYLOADS = [
    "x' OR '1'='1",
    "x\\",
    "x\\' OR 1=1 --",
    "a'; SELECT 1; /*",
    ":from_date",
    "${spark.app.name}",
]
CSV_EDGE_CASES = [
    "a,b",
    'say "hi"',
    '""',
    " pad ",
    "two\nlines",
    "cr\r\nlf",
    "lone\rreturn",
    "back\\slash\\",
    "null",
]


@pytest.mark.parametrize("name", SQL_INJECTION_PAYLOADS)
def test_bound_parameters_prevent_sql_injection(spark, sources_of, name):
    sources = sources_of(
        ledger_history=[
            ledger_row(advertiser=advertiser) for advertiser in (name, "kept")
        ]
    )
    totals_df = queries.ledger_bound_query(
        spark,
        sources.root,
        from_date=EVENT_DATE,
        to_date=EVENT_DATE,
        skip_advertiser=name,
    )
    assert values(totals_df, "advertiser") == ["kept"]


def test_queries_run_from_text_path_or_uri(spark, sources_of, tmp_path):
    sources_of(ledger_history=[ledger_row()]).register_views()
    sql_path = tmp_path / "count.sql"
    sql_path.write_text(
        "SELECT count(*) + :extra FROM ledger_history WHERE event != 'é'",
        encoding="utf-8",
    )
    assert (
        statements.query(
            spark, sql_path.read_text(encoding="utf-8"), {"extra": 1}
        ).first()[0]
        == 2
    )
    assert statements.query_file(spark, sql_path, {"extra": 2}).first()[0] == 3
    assert statements.query_file(spark, sql_path.as_uri(), {"extra": 3}).first()[0] == 4


def test_missing_files_and_unbound_parameters_raise(spark, tmp_path):
    for path in (tmp_path / "absent.sql", (tmp_path / "absent.sql").as_uri()):
        with pytest.raises(FileNotFoundError):
            statements.query_file(spark, path)
    with pytest.raises(FileNotFoundError):
        statements.execute_file(spark, tmp_path / "absent.sql", table="any")
    with pytest.raises(AnalysisException, match="UNBOUND_SQL_PARAMETER"):
        statements.query(spark, "SELECT :given, :missing", {"given": 1})


def test_execute_returns_written_row_count(spark):
    create_sql = "CREATE TABLE IF NOT EXISTS counted (n BIGINT) USING parquet"
    insert_sql = "INSERT INTO counted SELECT id FROM range(10) WHERE id < :n"
    script = [
        (create_sql, {}),
        (insert_sql, {"n": 3}),
        (create_sql, {}),
        (insert_sql, {"n": 2}),
    ]
    script += [
        (insert_sql.replace("INTO", "OVERWRITE"), {"n": num_rows})
        for num_rows in (5, 2)
    ]
    assert [
        statements.execute(spark, sql, params, table="counted")
        for sql, params in script
    ] == [0, 3, 0, 2, 5, 2]


@pytest.mark.parametrize("name", [" ".join(SQL_INJECTION_PAYLOADS), "x\\"])
def test_parameterized_writes_rename_and_reload_one_portal(spark, sources_of, name):
    def make_syndication_row(day: str, portal: str | None) -> dict:
        return ledger_row(
            event_date=day, rounded_hour=None, event="syndication", advertiser=portal
        )

    sources = sources_of(
        ledger_history=[
            make_syndication_row("2023-12-01", "portal"),
            make_syndication_row("2024-01-15", "portal"),
            make_syndication_row("2024-01-15", None),
        ],
        syndication_revenue=[
            payment(),
            payment(),
            payment(partner_name="other"),
            payment(transaction_date="2024-01-17"),
        ],
    )
    ledger_df = queries.ledger_bound_writes(
        spark, sources.root, portal="portal", new_name=name
    )
    assert values(ledger_df, "advertiser", "revenue") == [
        (None, 1),
        (name, 1),
        (name, 3),
        (name, 3),
    ]


def test_failed_write_leaves_ledger_unchanged(spark, target):
    ledger = target.store(LEDGER, create_df(spark, LEDGER, [ledger_row()]))
    insert_sql = "/* note */ insert into Ledger_History (event_date, event, organization_id) VALUES (:day, 'e', :owner)"
    with pytest.raises(ConstraintError, match="organization_id"):
        statements.execute(
            spark, insert_sql, {"day": EVENT_DATE, "owner": None}, table=ledger
        )
    with pytest.raises(ValueError, match="expected INSERT INTO ledger_history"):
        statements.execute(spark, "INSERT INTO other SELECT 1", table=ledger)
    for correction in (
        Delete("event = :missing", {"given": 1}),
        Update("true", {"event": Sql(":missing")}),
    ):
        with pytest.raises(AnalysisException, match="UNBOUND_SQL_PARAMETER"):
            apply_corrections(target, [correction])
    assert (
        statements.execute(
            spark, insert_sql, {"day": EVENT_DATE, "owner": "new"}, table=ledger
        )
        == 1
    )
    assert values(ledger.read(), "organization_id", "revenue") == [
        ("new", 0),
        ("org", 1),
    ]


def test_write_result_supports_any_schema_in_fail_append_and_replace_modes(
    spark, target
):
    df = spark.sql("SELECT 1 AS `sum(a.b)`, array('x') AS tags")
    table = write_result(target, "result", df.filter("false"), "fail")
    assert table.read().count() == 0
    with pytest.raises(TableExistsError):
        write_result(target, "result", df, "fail")
    write_result(target, "result", df.union(df), "append")
    write_result(target, "result", table.read().limit(1), "replace")
    assert table.read().collect() == df.collect()
    with pytest.raises(ValueError, match="has the columns"):
        write_result(target, "result", df.drop("tags"), "append")
    with pytest.raises(ValueError, match="not a table name"):
        write_result(target, "../result", df, "replace")


def test_monthly_statements_round_trip_through_csv(spark, target):
    texts = [
        *CSV_EDGE_CASES,
        *SQL_INJECTION_PAYLOADS,
        "#note",
        "\N{BYTE ORDER MARK}mark",
        "日本 \U0001f600",
        "\t",
        "",
    ]
    amounts = ["0", "-0.000000001", "1234567890123456789.123456789"]
    rows = [
        ledger_row(
            organization_id=text, event=text, advertiser=text, revenue=amounts[i % 3]
        )
        for i, text in enumerate(texts)
    ]
    ledger_df = create_df(spark, LEDGER, rows)
    assert row_counts(export.export_statements(ledger_df, target)) == row_counts(
        export.monthly_statements(ledger_df)
    )


def test_export_overwrites_previous_export_with_standard_csv(spark, target):
    export.export_statements(
        create_df(spark, LEDGER, [ledger_row(event_date="2023-12-31")]), target
    )
    export.export_statements(
        create_df(spark, LEDGER, [ledger_row(advertiser='A, "B"', revenue="1e-9")]),
        target,
    )
    (csv_path,) = Path(target.path(export.STATEMENTS_FOLDER)).rglob("*.csv")
    assert csv_path.parent.name == "statement_month=2024-01"
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        assert list(csv.reader(csv_file)) == [
            ["organization_id", "event", "advertiser", "revenue", "event_count"],
            ["org", "served", 'A, "B"', "0.000000001", "1"],
        ]
