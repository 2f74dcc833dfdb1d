"""End-to-end tests of the warehouse lifecycle, using the CLI wherever a command exists."""

import csv
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from firmwatch import rules
from firmwatch.cli import main
from firmwatch.jobs import monthly, queries
from firmwatch.jobs.exports import read_export
from firmwatch.jobs.gate import DeliveryValidationError
from firmwatch.jobs.histories import summarize_histories, quarantine_table_name
from firmwatch.jobs.marks import METADATA_TABLE
from firmwatch.jobs.repairs import dropped_rows_table_name
from firmwatch.jobs.staging import staging_table_name, profile_staging_tables
from firmwatch.plans.registers import ALL_HISTORIES, LICENSE_HISTORY, TRIGGER_HISTORY
from firmwatch.sources.schemas import CLIENT_COUNTS, CURATORS, REPORT, SOURCE_TABLES
from firmwatch.sources.sheets import REJECTED_ROWS_TABLE, VERDICT_COUNTS_TABLE
from firmwatch.sources.source import LoadLog
from firmwatch.sources.text_files import text_delivery
from firmwatch.sql_specs import sql_spec
from firmwatch.storage.warehouse import Warehouse
from tests.helpers import bag
from tests.parity import assert_matches_sql
from tests.sample_sources import LOADS, write_source, write_table

FEBRUARY, MARCH, APRIL = (datetime(2022, month, 15) for month in (2, 3, 4))
BROKERAGE_ACTIVITY = next(iter(rules.ACTIVITIES))

# Synthetic data for a single firm.
FIRST_FILES = {
    "company_snapshots": ["1,10,Фирма,,ООО"],
    "license_snapshots": ["5,1,PT_BR"],
    "curator_snapshots": ["10,Куратор,Север,"],
    "line_snapshots": [f"100,{rules.TOTAL_LINE}"],
    "form_snapshots": ["1,0", "2,0"],
    "own_funds": [
        "1,1,100,1000,2021-12-31 00:00:00",
        "1,2,100,500,2022-01-31 00:00:00",
    ],
    "client_counts": [f"10,{BROKERAGE_ACTIVITY},2,2022-01-31 00:00:00"],
}
SECOND_FILES = {
    **FIRST_FILES,
    "curator_snapshots": [],
    "form_snapshots": ["1,0", "2,1", "3,0"],
    "own_funds": [*FIRST_FILES["own_funds"], "1,3,100,990,2022-01-31 00:00:00"],
}


def write_files(folder: Path, files: dict[str, list[str]]) -> Path:
    folder.mkdir()
    for table in SOURCE_TABLES:
        lines = [",".join(table.columns), *files.get(table.name, [])]
        (folder / f"{table.name}.csv").write_text("\n".join(lines), encoding="utf-8")
    return folder


def run_command(name, *args, **options):
    flags = (
        f"--{option.replace('_', '-')}={value}" for option, value in options.items()
    )
    main([name, *args, *flags])


def test_two_csv_deliveries_with_fix_and_rollback(spark, warehouse, tmp_path):
    def collect_report():
        columns = (
            "trg_name",
            "trg_nowvalue",
            "trig",
            "department",
            "trg_dep",
            "update_date",
        )
        return sorted(bag(warehouse.published().read(REPORT.name), *columns))

    first_dir = write_files(tmp_path / "first", FIRST_FILES)
    run_command(
        "bootstrap", warehouse=warehouse.root, text_files=first_dir, run_ts=FEBRUARY
    )
    first_report = [
        (rules.BROKERAGE.name, 2, 0, "Север", "-", FEBRUARY),
        (rules.FUNDS.name, 500, 1, "Север", rules.REFERRAL_OFFICE, FEBRUARY),
    ]
    assert collect_report() == first_report

    second_dir = write_files(tmp_path / "second", SECOND_FILES)
    fixes_path = tmp_path / "fixes.parquet"
    fix = (
        "client_counts",
        "update",
        10,
        BROKERAGE_ACTIVITY,
        datetime(2022, 1, 31),
        None,
        Decimal(4),
        MARCH,
    )
    write_table(fixes_path, "staging_fixes", [(1, *fix)])
    run_command(
        "run",
        warehouse=warehouse.root,
        text_files=second_dir,
        run_ts=MARCH,
        fixes=fixes_path,
    )
    # The curator was deleted in March, so the assignment is still valid as of January.
    assert collect_report() == [
        (rules.BROKERAGE.name, 4, 1, "Север", "-", MARCH),
        (rules.FUNDS.name, 990, 0, "Север", rules.REFERRAL_OFFICE, MARCH),
    ]
    assert sorted(bag(summarize_histories(warehouse.published(), ALL_HISTORIES))) == [
        ("company_history", 1, 1, 0, FEBRUARY),
        ("curator_history", 2, 0, 1, MARCH),
        ("license_history", 1, 1, 0, FEBRUARY),
        ("line_history", 1, 1, 0, FEBRUARY),
        ("trigger_history", 4, 2, 0, MARCH),
    ]
    staged_counts = set(
        bag(profile_staging_tables(warehouse.published()), "source", "row_count")
    )
    assert staged_counts == {
        (table.name, len(SECOND_FILES.get(table.name, []))) for table in SOURCE_TABLES
    }

    for run_ts, triggered_indicator in {
        FEBRUARY: rules.FUNDS,
        MARCH: rules.BROKERAGE,
    }.items():
        output_dir = tmp_path / triggered_indicator.suffix
        run_command(
            "query",
            "trigger_rollup",
            warehouse=warehouse.root,
            as_of=run_ts,
            output=output_dir,
        )
        details_df = spark.read.parquet(str(output_dir)).filter(
            "level = 0 AND trigger_count = 1"
        )
        assert bag(details_df, "trg_name") == {(triggered_indicator.name,): 1}

    with pytest.raises(ValueError, match="already set up"):
        run_command(
            "bootstrap", warehouse=warehouse.root, text_files=first_dir, run_ts=FEBRUARY
        )
    with pytest.raises(ValueError, match="roll it back"):
        run_command(
            "run",
            warehouse=warehouse.root,
            text_files=first_dir,
            run_ts=datetime(2022, 3, 1),
        )

    run_command("roll-back", warehouse=warehouse.root, run_ts=FEBRUARY)
    assert collect_report() == first_report
    export_dir = tmp_path / "exported"
    run_command(
        "table",
        staging_table_name(CURATORS),
        warehouse=warehouse.root,
        output=export_dir,
    )
    assert bag(spark.read.parquet(str(export_dir)), "inn", "update_date") == {
        (10, FEBRUARY): 1
    }


def test_announced_stopped_and_resumed_runs_produce_full_history(
    spark, warehouse, messy_dir, tmp_path
):
    source_dir = tmp_path / "source"
    source_dir.mkdir()
    for table_path in Path(messy_dir).iterdir():
        (source_dir / table_path.name).hardlink_to(table_path)

    run_command("announce", source=source_dir, run_ts=LOADS[1])
    run_command("watch", source=source_dir, warehouse=warehouse.root)
    initial = warehouse.published()
    assert monthly.get_finished_runs(initial) == initial.runs == list(LOADS[:2])

    stopped = monthly.run_month(
        LoadLog(spark, str(source_dir)),
        warehouse,
        LOADS[2],
        stop_after=monthly.Step.REGISTERS,
    )
    assert stopped.content == initial.content
    missing_source = LoadLog(spark, str(tmp_path / "nowhere"))
    resumed = monthly.run_month(missing_source, warehouse, LOADS[2])
    assert (
        monthly.run_month(missing_source, warehouse, LOADS[2]).number == resumed.number
    )

    for load_ts in LOADS[2:]:
        run_command("announce", source=source_dir, run_ts=load_ts)
    run_command("watch", source=source_dir, warehouse=warehouse.root)
    published = warehouse.published()
    history_df = published.read("trigger_history").drop("load_ts")
    assert_matches_sql(history_df, sql_spec("trigger_history"), messy_dir)
    assert_matches_sql(
        monthly.standing_alerts(published), sql_spec("standing_alerts"), messy_dir
    )
    assert set(bag(published.read(REPORT.name), "update_date")) == {(LOADS[-1],)}


def test_spreadsheet_run_quarantines_malformed_rows(spark, warehouse, tmp_path):
    # The last form is corrupted on purpose.
    files = {**FIRST_FILES, "form_snapshots": ["1,0", "2.0,0", "2,0", "#REF!,0"]}
    lines = (
        (sheet, line) for sheet, sheet_lines in files.items() for line in sheet_lines
    )
    rows = [
        (row_id, sheet, 2, line.split(","))
        for row_id, (sheet, line) in enumerate(lines)
    ]
    sheet_rows_path = tmp_path / "sheet_rows.parquet"
    write_table(sheet_rows_path, "sheet_rows", rows)

    run_command(
        "bootstrap",
        warehouse=warehouse.root,
        sheet_rows=sheet_rows_path,
        run_ts=FEBRUARY,
    )
    published = warehouse.published()
    assert bag(monthly.standing_alerts(published), "trg_num") == {
        ("ТР_10_2022_1_РСС",): 1
    }
    assert bag(published.read(REJECTED_ROWS_TABLE), "verdict", "bad_position") == {
        ("bad_cell", 1): 1
    }
    counts_df = published.read(VERDICT_COUNTS_TABLE).filter("sheet = 'form_snapshots'")
    assert sorted(bag(counts_df, "verdict", "row_count")) == [
        ("bad_cell", 1),
        ("ok", 3),
    ]


def test_restart_without_resume_stages_corrected_delivery(spark, warehouse, tmp_path):
    def run_delivery(folder, files, **options):
        delivery = text_delivery(
            spark, str(write_files(tmp_path / folder, files)), FEBRUARY
        )
        return monthly.run_month(delivery, warehouse, FEBRUARY, **options)

    run_delivery("wrong", FIRST_FILES, stop_after=monthly.Step.STAGING)
    published = run_delivery("corrected", SECOND_FILES, resume=False)
    assert set(bag(published.read(REPORT.name), "trg_nowvalue")) == {(2,), (990,)}


JANUARY_END = datetime(2022, 1, 31)
FEBRUARY_END = datetime(2022, 2, 28)
MARCH_END = datetime(2022, 3, 31)


@pytest.fixture(scope="module")
def three_months(tmp_path_factory):
    """Write a synthetic broker that reports twice in March, plus client count and curator fixes."""
    runs = FEBRUARY, MARCH, APRIL
    tables = {
        "company_snapshots": [(1, 10, "Фирма", None, None, run) for run in runs],
        "license_snapshots": [(5, 1, "PT_BR", run) for run in runs],
        "curator_snapshots": [(10, "Первый", "Север", None, run) for run in runs],
        "client_counts": [
            (10, BROKERAGE_ACTIVITY, Decimal(20), JANUARY_END, FEBRUARY),
            (10, BROKERAGE_ACTIVITY, Decimal(21), FEBRUARY_END, MARCH),
            (10, BROKERAGE_ACTIVITY, Decimal(22), MARCH_END, APRIL),
            (10, BROKERAGE_ACTIVITY, Decimal(23), datetime(2022, 3, 30), APRIL),
        ],
        "staging_fixes": [
            (
                1,
                "client_counts",
                "update",
                10,
                BROKERAGE_ACTIVITY,
                FEBRUARY_END,
                None,
                Decimal(99),
                MARCH,
            ),
            (2, "curator_snapshots", "update", 10, None, None, "Второй", None, MARCH),
        ],
    }
    return write_source(tmp_path_factory.mktemp("three_months"), tables)


def test_fixes_apply_to_one_run_and_unchanged_partitions_are_not_rewritten(
    spark, warehouse, three_months
):
    fixes_path = f"{three_months}/staging_fixes.parquet"
    run_command(
        "catch-up",
        source=three_months,
        warehouse=warehouse.root,
        fixes=fixes_path,
        fixes_run=MARCH,
    )
    first, corrected, last = map(warehouse.published, (FEBRUARY, MARCH, APRIL))

    staging_table = staging_table_name(CLIENT_COUNTS)
    assert sorted(bag(corrected.read(staging_table), "clients")) == [(20,), (99,)]
    assert bag(last.read(staging_table)) == bag(
        LoadLog(spark, three_months).rows(CLIENT_COUNTS)
    )
    curators = sorted(bag(last.read("curator_history"), "load_ts", "curator"))
    assert curators == [(FEBRUARY, "Первый"), (MARCH, "Второй"), (APRIL, "Первый")]
    history_df = last.read(TRIGGER_HISTORY.name)
    assert sorted(bag(history_df, "effective_from", "dates", "trg_nowvalue")) == [
        (FEBRUARY, JANUARY_END, 20),
        (MARCH, FEBRUARY_END, 99),
        (APRIL, FEBRUARY_END, 21),
    ]
    assert bag(queries.catch_up_with_fixes(spark, three_months)) == bag(
        history_df.drop("load_ts")
    )

    quarantined_df = last.read(quarantine_table_name(TRIGGER_HISTORY))
    assert bag(quarantined_df, "trg_num", "problem") == {
        ("ТР_10_2022_3_КБО", "conflict"): 2
    }
    first_parts, corrected_parts, last_parts = (
        version.parts(TRIGGER_HISTORY.name) for version in (first, corrected, last)
    )
    assert first_parts["open-2022-01"] == last_parts["open-2022-01"]
    assert corrected_parts["open-2022-02"] != last_parts["open-2022-02"]


def test_stored_watermarks_match_latest_load(spark, warehouse, messy_dir, monkeypatch):
    monkeypatch.setattr(Warehouse, "scratch", lambda spark: warehouse)
    watermarks_df = (
        queries.load_marks(spark, messy_dir).groupBy("source").agg({"mark": "max"})
    )
    expected = {
        (source.replace("snapshots", "history"), watermark)
        for source, watermark in bag(watermarks_df)
    }
    assert (
        len(expected) == 4
        and set(bag(warehouse.published().read(METADATA_TABLE))) == expected
    )


def test_run_with_quality_gate_and_sorted_exports(spark, warehouse, tmp_path):
    complete_files = FIRST_FILES | {
        "required_funds": ["1,2,3,600,2022-01-31 00:00:00"],
        "categorization": ["10,Малые,2021-01-01 00:00:00"],
        "credit_org_snapshots": ["77"],
    }
    first_dir = write_files(tmp_path / "first", complete_files)
    run_command(
        "bootstrap",
        warehouse=warehouse.root,
        text_files=first_dir,
        run_ts=FEBRUARY,
        gate="1/5",
    )
    assert bag(warehouse.published().read("gate/verdicts"), "released") == {(True,): 10}

    paths_before = set(Path(warehouse.root).rglob("*"))
    incomplete_files = complete_files | {
        "form_snapshots": ["1,0"],
        "categorization": [],
    }
    second_dir = write_files(tmp_path / "second", incomplete_files)
    with pytest.raises(
        DeliveryValidationError,
        match="^categorization is missing, form_snapshots is shrunk$",
    ):
        run_command(
            "run",
            warehouse=warehouse.root,
            text_files=second_dir,
            run_ts=MARCH,
            gate="0.2",
        )
    run_command(
        "gate",
        warehouse=warehouse.root,
        text_files=second_dir,
        run_ts=MARCH,
        output=tmp_path,
    )
    assert bag(spark.read.parquet(f"{tmp_path}/gate/lost_keys")) == {
        ("form_snapshots", 2): 1
    }
    assert set(Path(warehouse.root).rglob("*")) == paths_before

    sorted_names = [rules.BROKERAGE.name, rules.BELOW_MINIMUM.name, rules.FUNDS.name]
    for _ in range(2):
        run_command("export", warehouse=warehouse.root, exports=tmp_path / "exports")
    exported_df = read_export(spark, str(tmp_path / "exports"))
    assert sorted(bag(exported_df, "row_no", "trg_name").elements()) == list(
        enumerate(sorted_names, 1)
    )

    export_options = {
        "order_by": "trg_name,inn",
        "output": tmp_path / "sorted",
        "format": "csv",
    }
    run_command("table", REPORT.name, warehouse=warehouse.root, **export_options)
    csv_texts = (
        file.read_text("utf-8")
        for file in sorted(export_options["output"].glob("*.csv"))
    )
    rows = [row for text in csv_texts for row in csv.DictReader(text.splitlines())]
    assert [row["trg_name"] for row in rows] == sorted_names


def test_legacy_history_repair_is_idempotent(warehouse, tmp_path):
    # License 5 changes type and is then absent from three loads.
    licenses = [(5, 1, "PT_BR", LOADS[0]), (5, 1, "PT_DP", LOADS[1])]
    licenses += [(6, 1, "PT_BR", load_ts) for load_ts in LOADS]
    source_dir = write_source(tmp_path / "source", {"license_snapshots": licenses})
    target_options = {"warehouse": warehouse.root, "history": LICENSE_HISTORY.name}
    run_command(
        "merge", source=source_dir, delete_scope="all_versions", **target_options
    )
    assert (
        warehouse.published().read(LICENSE_HISTORY.name).filter("lic_id = 5").count()
        == 16
    )

    for _ in range(2):
        run_command("repair", **target_options)
        published = warehouse.published()
        deleted_license_df = published.read(LICENSE_HISTORY.name).filter("lic_id = 5")
        assert sorted(
            bag(deleted_license_df, "load_ts", "lic_type", "is_deleted").elements()
        ) == [
            (LOADS[0], "PT_BR", 0),
            (LOADS[1], "PT_DP", 0),
            (LOADS[2], "PT_DP", 1),
        ]
        assert published.read(dropped_rows_table_name(LICENSE_HISTORY)).count() == 13
