"""End-to-end CLI tests of an environment's lifecycle, checked against hand-calculated results.

All customer and payment data in the input files is synthetic.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import SparkSession

from tellerlake import cli
from tellerlake.jobs import JOBS
from tellerlake.plans.feeds import BRANCHES, FEEDS
from tellerlake.session import run_concurrently
from tellerlake.sources.extract import YEAR_END
from tellerlake.sources.tables import AppendTable
from tellerlake.warehouse.layout import LAYERS, Warehouse
from tellerlake.warehouse.run import Run
from tests.building import get_physical_plan, collect_tuples

ACCOUNT_HEADER = (
    "account_id,customer_id,branch_id,account_type,account_status,opening_date"
)
TRANSACTION_HEADER = (
    "transaction_id,account_id,transaction_type,transaction_channel,transaction_status,"
    "amount,transaction_date,transaction_timestamp"
)

FIRST_BATCH_FILES = {
    "customers": """customer_id,first_name,last_name,email,phone,date_of_birth
C1," aSHA ",o'NEIL," Asha@Example.TEST ",5550100123,1990-05-01
C2,bo,li,b@example.test,12,01/02/1990
" C3",cy,wu,cy@example.test,,1900-01-01
C6,,ma,not-an-email,,1990-01-01
C8,hu,so,hu@example.test,,2024-08-01""",
    "branches": """branch_id,branch_name,branch_type,opening_date
B1," main STREET ",Metro,2024-05-31
B4,lower case,metro,2020-01-01""",
    "accounts": f"""{ACCOUNT_HEADER},closing_date
" A1 "," C1",B1,savings,ACTIVE,2024-01-01,
A2,C2,B1,Current,Closed,2023-01-01,2023-01-31
A3,C2,B1,Salary,Dormant,2022-01-01,
A4,C3,B1,Savings,Active,2024-01-01,
A6,C1,B4,Savings,Active,2024-01-01,
A9,C9,B1,Savings,Active,2024-01-01,
A12,C1,B1,,Active,2024-01-01,""",
    "transactions": f"""{TRANSACTION_HEADER}
T1,A1,deposit,ATM,completed,100,2024-01-07,2024-01-07 09:30:00
" T1 ",A1,deposit,ATM,completed,999,2024-01-07,2024-01-07 09:30:00
T4,A2,Transfer,Internet Banking,Reversed,60,2024-02-10,2024-02-10 23:59:59
,A2,Fee,Branch,Completed,30,2024-03-01,2024-03-01 12:00:00
T6,A9,Deposit,ATM,Completed,1,2024-03-02,2024-03-02
T7,A9,Deposit,ATM,Completed,2,2024-04-02,2024-04-02
T9,A1,Deposit,atm,Completed,1,2024-01-01,2024-01-01""",
}

# Source column names that could collide with join columns or a job's temporary columns.
COLLIDING_COLUMNS = (
    "old_reason,_place,key_bucket,_salt,_route,is_unreleased,tellerlake_place"
)
INHERITED_COLUMNS = "branch_id,customer_id,account_type"

SECOND_BATCH_FILES = {
    "customers": f"""segment,email,last_name,first_name,customer_id,{COLLIDING_COLUMNS}
Retail,changed@example.test,Neil,Asha,C1
Retail,ma@example.test,Ma,Al,C6
Premier,late@example.test,Late,Lee,C9,1,2,3,4,5,6,7""",
    "transactions": f"""{TRANSACTION_HEADER},{COLLIDING_COLUMNS},{INHERITED_COLUMNS}
T2,A1,Payment,Mobile,Failed,40,2023-01-15,2023-01-15 10:00:00,1,2,3,4,5,6,7,x,y,z
T9,A1,Deposit,ATM,Completed,1,2024-01-01,2024-01-01""",
}


class PipelineScenario:
    """Runs pipeline steps lazily and in order, caching the published tables after each step."""

    def __init__(self, spark: SparkSession, base_dir: Path):
        self.spark = spark
        self.folder = base_dir
        self.place = ["--env", "story", "--storage", str(base_dir / "lake")]
        self._steps = self._commands()
        self._seen: dict[str, dict[str, list[dict]]] = {}

    def after(self, step: str, table: str, *columns: str) -> list:
        rows = [
            tuple(row[name] for name in columns)
            for row in self.tables_after(step)[table]
        ]
        return sorted(
            rows if len(columns) > 1 else [value for (value,) in rows], key=str
        )

    def tables_after(self, step: str) -> dict[str, list[dict]]:
        while step not in self._seen:
            completed_step = next(self._steps)
            self._seen[completed_step] = self._published()
        return self._seen[step]

    def _commands(self) -> Iterator[str]:
        def run_cli(*args: str) -> None:
            cli.main([*args, *self.place], self.spark)

        def run_pipeline(now: str) -> None:
            run_cli("run", "--landing", str(self.folder / "in"), "--now", now)

        self._land("1.csv", FIRST_BATCH_FILES)
        run_pipeline("2024-07-01")
        yield "first run"
        self._forget_catalog()
        self._land("2.csv", SECOND_BATCH_FILES)
        run_pipeline("2025-01-01")
        yield "second run"
        run_pipeline("2025-01-02")
        yield "idle run"
        run_cli("monitor", "flows", "--output", str(self.folder / "flows before"))
        run_cli("reload", "2024-03-01", "2024-03-31", "--now", "2025-01-03")
        run_cli("monitor", "flows", "--output", str(self.folder / "flows"))
        yield "reload"
        failing_rewrite = patch.object(
            AppendTable, "rewrite", side_effect=OSError("stopped midway")
        )
        with failing_rewrite, pytest.raises(OSError, match="stopped midway"):
            run_cli("release", "--now", "2025-01-04")
        for _ in range(2):
            run_cli("release", "--now", "2025-01-04")
        run_pipeline("2025-01-04")
        yield "release"
        run_cli("refresh", "--now", "2025-01-05", "--group", "DATA ENGINEER")
        run_pipeline("2025-01-06")
        yield "refresh"

    def _land(self, file_name: str, files: dict[str, str]) -> None:
        for feed, content in files.items():
            (self.folder / "in" / feed).mkdir(parents=True, exist_ok=True)
            (self.folder / "in" / feed / file_name).write_text(content)

    def _forget_catalog(self) -> None:
        """Drop the catalog entries to simulate a new application without a metastore."""
        for layer in LAYERS:
            for table in self.spark.sql(f"SHOW TABLES IN story_{layer}").collect():
                self.spark.sql(f"DROP TABLE story_{layer}.{table.tableName}")

    def _published(self) -> dict[str, list[dict]]:
        warehouse = Warehouse(self.spark, "story", str(self.folder / "lake"))
        names = [
            table.name
            for table in (*warehouse.main_tables(), *map(warehouse.undecided, FEEDS))
        ]
        tables = run_concurrently(
            self.spark, [self.spark.table(name).toArrow for name in names]
        )
        return {
            name.partition(".")[2]: sorted(table.to_pylist(), key=str)
            for name, table in zip(names, tables)
        }


@pytest.fixture(scope="module")
def story(spark, tmp_path_factory) -> PipelineScenario:
    return PipelineScenario(spark, tmp_path_factory.mktemp("story"))


def test_first_run_builds_dimensions(story):
    assert story.after(
        "first run", "gold_dim_customer", "full_name", "email", "phone"
    ) == [
        ("Asha O'neil", "as***@example.test", "******0123"),
        ("Bo Li", "b@***@example.test", "******12"),
        ("Cy Wu", "cy***@example.test", None),
    ]
    columns = ("account_id", "account_age_days", "is_active")
    ages = story.after("first run", "gold_dim_account", *columns)
    assert ages == [("A1", 182, True), ("A2", 30, False), ("A3", None, False)]


def test_quarantined_and_undecided_records_go_to_separate_tables(story):
    columns = ("account_id", "quarantine_reason")
    assert story.after("first run", "silver_accounts_quarantine", *columns) == [
        ("A4", "Customer ID not found in customers table"),
        ("A6", "Branch ID not found in branches table"),
        ("A9", "Customer ID not found in customers table"),
    ]
    assert story.after("first run", "silver_accounts_undecided", "account_id") == [
        "A12"
    ]


def test_silver_tables_exclude_lineage_and_flag_columns(story):
    for feed in FEEDS:
        first_row = story.tables_after("first run")[f"silver_{feed.name}"][0]
        assert set(first_row) == set(feed.columns) - {"updated_at"}


def test_transaction_with_null_id_is_summed_but_not_counted(story):
    tables = story.tables_after("first run")
    assert list(tables["kpi_total_transaction_value"][0].values()) == [130, 65, 100, 30]
    assert tables["kpi_total_transaction_count"] == [
        {"total_successful_transaction": 1}
    ]


def test_later_batch_does_not_update_existing_or_release_quarantined_records(story):
    customers = story.after(
        "second run", "silver_customers", "customer_id", "email", "segment"
    )
    assert customers == [
        (" C3", "cy@example.test", None),
        ("C1", "asha@example.test", None),
        ("C2", "b@example.test", None),
        ("C9", "late@example.test", "Premier"),
    ]
    assert "segment" not in story.tables_after("second run")["gold_dim_customer"][0]
    assert "A9" in story.after("second run", "silver_accounts_quarantine", "account_id")
    assert story.after("second run", "gold_dim_branch", "days_since_opening") == [31]


def test_added_columns_keep_their_values_despite_name_collisions(story):
    added_columns = f"{COLLIDING_COLUMNS}_2".split(",")
    for step in ("second run", "reload", "release", "refresh"):
        for table in ("silver_customers", "silver_transactions"):
            assert tuple("1234567") in story.after(step, table, *added_columns)
        columns = ("transaction_id", *INHERITED_COLUMNS.split(","))
        assert ("T2", "x", "y", "z") in story.after(
            step, "silver_transactions", *columns
        )
        fact_rows = story.after(step, "gold_fact_transactions", *columns)
        assert ("T2", "B1", "C1", "Savings") in fact_rows


def test_kpis_include_late_arriving_transactions(story):
    columns = ("transaction_month", "total_transaction", "total_transaction_value")
    monthly_totals = story.after("second run", "kpi_transaction_by_month", *columns)
    assert monthly_totals == [(1, 2, 140), (2, 1, 60), (3, 0, 30)]
    columns = ("account_id", "total_inflow", "total_outflow", "total_transfer")
    flows = story.after("second run", "kpi_account_outflow_inflow", *columns)
    assert flows == [("A1", 100, 40, 0), ("A2", 0, 30, 60)]


def test_run_without_new_files_is_noop(story):
    assert story.tables_after("idle run") == story.tables_after("second run")


def get_transaction_load_dates(scenario, step: str) -> dict:
    loads = scenario.after(
        step, "gold_fact_transactions", "transaction_id", "fact_loaded_at"
    )
    assert len(loads) == len(dict(loads))
    return {transaction_id: f"{loaded_at:%m-%d}" for transaction_id, loaded_at in loads}


def test_reload_only_affects_requested_date_range(story):
    unchanged = {"T1": "07-01", "T2": "01-01", "T4": "07-01"}
    assert get_transaction_load_dates(story, "reload") == unchanged | {
        None: "01-03",
        "T6": "01-03",
    }


def test_flow_monitor_matches_kpi_after_reload(story, spark):
    columns = ("account_id", "total_inflow", "total_outflow", "total_transfer")
    kpi_rows = story.after("reload", "kpi_account_outflow_inflow", *columns)
    assert (
        collect_tuples(spark.read.parquet(str(story.folder / "flows")), *columns)
        == kpi_rows
    )
    assert ("A9", 1, 0, 0) in kpi_rows


def test_release_cascades_to_child_records_without_duplicating_reloaded_rows(story):
    assert get_transaction_load_dates(story, "release") == get_transaction_load_dates(
        story, "reload"
    ) | {"T7": "01-04"}
    assert story.after(
        "release", "silver_transactions_quarantine", "transaction_id"
    ) == ["T9"]
    assert story.after("release", "silver_customers_quarantine", "customer_id") == [
        "C6"
    ]
    assert story.after("release", "gold_dim_account", "account_id") == [
        "A1",
        "A2",
        "A3",
        "A9",
    ]
    assert story.after("release", "gold_dim_customer", "customer_id").count("C8") == 1


def test_full_refresh_rebuilds_tables_as_of_refresh_time(story):
    assert get_transaction_load_dates(story, "refresh") == dict.fromkeys(
        get_transaction_load_dates(story, "release"), "01-05"
    )
    assert story.after("refresh", "gold_dim_branch", "days_since_opening") == [219]
    assert "asha@example.test" in story.after("refresh", "gold_dim_customer", "email")
    for feed in FEEDS:
        table = f"silver_{feed.name}"
        assert (
            story.tables_after("refresh")[table] == story.tables_after("release")[table]
        )


def test_fact_query_prunes_date_partitions(story, spark):
    story.tables_after("refresh")
    fact_table = "story_gold.gold_fact_transactions"
    day_df = spark.sql(
        f"SELECT * FROM {fact_table} WHERE transaction_date = '2024-01-07'"
    )
    assert "InMemoryFileIndex(1 paths)" in get_physical_plan(day_df)
    columns = ("transaction_date", "transaction_day_of_week", "transaction_hour")
    assert collect_tuples(day_df, *columns) == [(date(2024, 1, 7), 1, 9)]


def test_reports_and_monitors_read_warehouse_tables(story, spark, tmp_path):
    story.tables_after("refresh")
    warehouse_path = str(story.folder / "lake/story")
    output_args = ["--output", f"{tmp_path}/report"]
    cli.main(
        ["job", "feed_reconciliation", "--data", warehouse_path, *output_args], spark
    )
    assert ("transactions", 9, 2, 6, 1, 0) in collect_tuples(
        spark.read.parquet(f"{tmp_path}/report")
    )
    files = JOBS["monthly_kpi_by_currency"](spark, warehouse_path).inputFiles()
    assert files and all("gold_fact_transactions" in file for file in files)
    cli.main(["monitor", "flows", *story.place, "--output", f"{tmp_path}/flows"], spark)
    flows = collect_tuples(
        spark.read.parquet(f"{tmp_path}/flows"), "account_id", "total_inflow"
    )
    assert flows == [("A1", 100), ("A2", 0), ("A9", 3)]


def test_erased_customer_is_purged_from_data_files_and_not_reingested(spark, tmp_path):
    payment_fields = "Fee,ATM,Completed,5,2023-01-05,2023-01-05"
    files = {
        "customers": "customer_id,first_name,last_name,email\n"
        "C1,Gone,Away,gone@example.test\nC2,Still,Here,here@example.test",
        "branches": "branch_id,branch_type\nB1,Metro",
        "accounts": f"""{ACCOUNT_HEADER},closing_date
A1, C1,B1,Savings,Closed,2020-01-01,2023-12-31
A2,C1,B1,,Closed,2020-01-01,2021-01-01
A3,C2,B1,Savings,Closed,2020-01-01,2024-01-01""",
        "transactions": f"{TRANSACTION_HEADER}\nT1, A1,{payment_fields}\nT2,A2,{payment_fields}\nT3,A3,{payment_fields}",
    }
    for feed, content in files.items():
        (tmp_path / "in" / feed).mkdir(parents=True)
        (tmp_path / "in" / feed / "1.csv").write_text(content)
    env_args = ["--env", "erasing", "--storage", str(tmp_path / "lake")]
    run_args = ["run", "--landing", str(tmp_path / "in"), *env_args]
    erase_args = ["erase", "2024-01-01", *env_args]

    cli.main(run_args, spark)
    with patch.object(AppendTable, "rewrite", side_effect=OSError), pytest.raises(
        OSError
    ):
        cli.main(erase_args, spark)
    for args in (erase_args, run_args):
        cli.main(args, spark)
        data_files = [
            file for file in tmp_path.rglob("*.parquet") if "seen_" not in str(file)
        ]
        values = "".join(
            str(pq.ParquetFile(file).read().to_pylist()) for file in data_files
        )
        assert "here@" in values and not re.search("gone|C1|A1|A2|T1|T2", values)
    assert collect_tuples(
        spark.table("erasing_gold.gold_fact_transactions"), "transaction_id"
    ) == [("T3",)]
    assert collect_tuples(
        spark.table("erasing_gold.gold_dim_customer"), "customer_id"
    ) == [("C2",)]
    assert collect_tuples(spark.table("erasing_gold.kpi_account_outflow_inflow")) == [
        ("A3", 0, 5, 0)
    ]


def test_first_run_without_files_publishes_empty_tables(spark, tmp_path, capsys):
    env_args = ["--env", "bare", "--storage", str(tmp_path / "it's a lake")]
    cli.main(["run", *env_args, "--landing", str(tmp_path / "in")], spark)
    assert collect_tuples(spark.table("bare_gold.kpi_total_transaction_value")) == [
        (None,) * 4
    ]
    assert spark.table("bare_gold.gold_fact_transactions").isEmpty()
    cli.main(
        ["sql", "SELECT * FROM bare_gold.kpi_total_transaction_count", *env_args], spark
    )
    assert " 0|" in capsys.readouterr().out


def test_unparseable_value_raises_in_strict_mode_and_becomes_null_otherwise(
    spark, tmp_path
):
    (tmp_path / "in/branches").mkdir(parents=True)
    (tmp_path / "in/branches/1.csv").write_text(
        "branch_id,branch_type,opening_date\nB1,Metro,May"
    )
    run = Run(Warehouse(spark, "strict", str(tmp_path)), YEAR_END)
    run.ingest(str(tmp_path / "in"), [BRANCHES])
    bronze_stream = run.warehouse.bronze(BRANCHES).stream()

    with pytest.raises(SparkRuntimeException, match="Unreadable opening_date: May"):
        replace(run, strict=True).load_silver(BRANCHES, bronze_stream)
    run.load_silver(BRANCHES, bronze_stream)
    branches_df = run.warehouse.clean(BRANCHES).read()
    assert collect_tuples(branches_df, "branch_id", "opening_date") == [("B1", None)]


def test_jobs_command_lists_every_job_with_description(capsys):
    cli.main(["jobs"])
    assert len(capsys.readouterr().out.splitlines()) == len(JOBS)
    assert all(job.__doc__ for job in JOBS.values())
