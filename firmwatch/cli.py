"""Keep a supervisory warehouse, or run one query over it or over a source folder."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from fractions import Fraction
from pathlib import Path
from typing import get_args

from pyspark.sql import DataFrame

from firmwatch.catalog import QUERIES, run_warehouse_query
from firmwatch.jobs import monthly
from firmwatch.jobs.exports import export_report
from firmwatch.jobs.gate import DEFAULT_GATE_THRESHOLD, validate_delivery
from firmwatch.jobs.histories import (
    summarize_histories,
    update_history_watermarks,
    merge_snapshots,
)
from firmwatch.jobs.repairs import repair_history
from firmwatch.jobs.staging import StagedSource
from firmwatch.operators.history import DeleteScope
from firmwatch.plans.registers import ALL_HISTORIES, REGISTER_HISTORIES
from firmwatch.rules import STANDARD_RULES, Rules
from firmwatch.session import build_session
from firmwatch.sources.fixes import read_fixes
from firmwatch.sources.schemas import COMPANIES, REPORT
from firmwatch.sources.sheets import SheetDelivery, read_sheet_rows
from firmwatch.sources.source import LoadLog, Source
from firmwatch.sources.text_files import CSV_OPTIONS, text_delivery
from firmwatch.storage.warehouse import Edition, Warehouse
from firmwatch.streaming.deliveries import announce_delivery, start_delivery_stream

_REGISTER_HISTORIES_BY_NAME = {history.name: history for history in REGISTER_HISTORIES}


def _open_warehouse(given: Namespace) -> Warehouse:
    return Warehouse(build_session(), given.warehouse)


def _open_source(given: Namespace) -> Source:
    spark = build_session()
    if given.text_files:
        return text_delivery(spark, given.text_files, given.run_ts, given.delimiter)
    if given.sheet_rows:
        return SheetDelivery(read_sheet_rows(spark, given.sheet_rows), given.run_ts)
    return LoadLog(spark, given.source)


def _load_fixes(given: Namespace, run_ts: datetime | None) -> monthly.FixesByRun:
    if given.fixes and run_ts is None:
        raise ValueError("--fixes needs --fixes-run, the run that they belong to")
    return {run_ts: read_fixes(build_session(), given.fixes)} if given.fixes else {}


def _run_delivery_job(job: Callable[..., Edition], given: Namespace) -> None:
    job(
        _open_source(given),
        _open_warehouse(given),
        given.run_ts,
        given.rules,
        fixes=_load_fixes(given, given.run_ts).get(given.run_ts),
        gate=given.gate,
        resume=not given.start_over,
    )


def _output_result(result: DataFrame, given: Namespace) -> None:
    if given.order_by:
        result = result.orderBy(*given.order_by.split(","))
    if given.output:
        options = CSV_OPTIONS if given.format == "csv" else {}
        result.write.format(given.format).options(**options).save(given.output)
    else:
        result.show(truncate=False)


def bootstrap(given: Namespace) -> None:
    """Set up a warehouse from the first delivery."""
    _run_delivery_job(monthly.bootstrap, given)


def run(given: Namespace) -> None:
    """Apply one monthly delivery, or resume it if it was stopped."""
    _run_delivery_job(monthly.run_month, given)


def gate(given: Namespace) -> None:
    """Judge a delivery without applying it; the output has the keys that it would delete."""
    known = StagedSource(_open_warehouse(given).published())
    judgement = validate_delivery(_open_source(given), given.run_ts, known, given.gate)
    judgement.verdicts.orderBy("sheet").show(truncate=False)
    if given.output:
        for name, rows in judgement.tables.items():
            rows.write.parquet(f"{given.output}/{name}")


def catch_up(given: Namespace) -> None:
    """Apply every delivery of a source folder that the warehouse lacks."""
    source = LoadLog(build_session(), given.source)
    fixes = _load_fixes(given, given.fixes_run)
    if fixes and given.fixes_run not in source.loads(COMPANIES):
        raise ValueError(
            f"{given.source} has no delivery of {given.fixes_run} to correct"
        )
    monthly.catch_up(source, _open_warehouse(given), rules=given.rules, fixes=fixes)


def announce(given: Namespace) -> None:
    """Declare a delivery complete, for `watch` to pick up."""
    announce_delivery(build_session(), given.source, given.run_ts)


def watch(given: Namespace) -> None:
    """Apply deliveries as they are announced."""
    warehouse = _open_warehouse(given)
    fixes = _load_fixes(given, given.fixes_run)
    start_delivery_stream(
        given.source, warehouse, given.rules, given.every, fixes
    ).awaitTermination()


def merge(given: Namespace) -> None:
    """Merge the snapshots of a source folder into one register's history, without making a run."""
    draft = _open_warehouse(given).draft()
    history = _REGISTER_HISTORIES_BY_NAME[given.history]
    source = LoadLog(draft.spark, given.source)
    snapshots = source.rows(history.table)
    loads = source.loads(history.table)
    merge_snapshots(draft, history, snapshots, loads, given.delete_scope)
    update_history_watermarks(draft, [history])
    draft.publish()


def repair(given: Namespace) -> None:
    """Mend a register's history that was kept under the older deletion rule."""
    repair_history(_open_warehouse(given), _REGISTER_HISTORIES_BY_NAME[given.history])


def roll_back(given: Namespace) -> None:
    """Withdraw everything published after a run."""
    _open_warehouse(given).roll_back(given.run_ts)


def status(given: Namespace) -> None:
    """Show the runs, the tables and the state of the histories."""
    edition = _open_warehouse(given).published()
    print("runs:", *monthly.get_finished_runs(edition), sep="\n  ")
    print("tables:", *edition.tables, sep="\n  ")
    summarize_histories(edition, ALL_HISTORIES).show(truncate=False)


def table(given: Namespace) -> None:
    """Show or export a published table."""
    _output_result(
        _open_warehouse(given).published(given.as_of).read(given.name), given
    )


def export(given: Namespace) -> None:
    """Hand out the report as ordered text, as the next export in a folder."""
    print(
        export_report(
            _open_warehouse(given).published(given.as_of).read(REPORT.name),
            given.exports,
        )
    )


def unused(given: Namespace) -> None:
    """List the data folders that only older editions need."""
    for folder in _open_warehouse(given).unused_folders(given.keep):
        print(folder)


def query(given: Namespace) -> None:
    """Show or export a query over a source folder or a warehouse."""
    if given.warehouse:
        _output_result(
            run_warehouse_query(given.name, _open_warehouse(given), given.as_of), given
        )
    elif given.as_of:
        raise ValueError("--as-of needs --warehouse")
    else:
        _output_result(QUERIES[given.name](build_session(), given.source), given)


def queries(given: Namespace) -> None:
    """List the queries."""
    for name, function in sorted(QUERIES.items()):
        print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")


def _read_rules(path: str) -> Rules:
    return Rules.from_json(Path(path).read_text(encoding="utf-8"))


_OPTIONS = {
    "--warehouse": {"required": True, "help": "folder of the published tables"},
    "--source": {"required": True, "help": "folder with the ten tables as Parquet"},
    "--run-ts": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "time of the load",
    },
    "--rules": {
        "type": _read_rules,
        "default": STANDARD_RULES,
        "help": "JSON file of rules",
    },
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "read what this earlier run published",
    },
    "--fixes": {"help": "Parquet table of manual corrections"},
    "--fixes-run": {
        "type": datetime.fromisoformat,
        "help": "the run that the fixes belong to",
    },
    "--start-over": {"action": "store_true", "help": "do not resume a stopped run"},
    "--every": {
        "help": "keep running and look for deliveries this often, as in '5 minutes'"
    },
    "--history": {"required": True, "choices": sorted(_REGISTER_HISTORIES_BY_NAME)},
    "--delete-scope": {"default": "open", "choices": get_args(DeleteScope)},
    "--exports": {"required": True, "help": "folder of the numbered exports"},
    "--keep": {"type": int, "default": 12, "help": "editions that must stay readable"},
    "--output": {"help": "new folder to write to, instead of showing the first rows"},
    "--order-by": {"help": "columns to sort by, separated by commas"},
    "--format": {"default": "parquet", "choices": ["parquet", "csv", "json", "orc"]},
}


def _add_delivery_options(parser: ArgumentParser) -> None:
    formats = parser.add_mutually_exclusive_group(required=True)
    formats.add_argument("--source", help=_OPTIONS["--source"]["help"])
    formats.add_argument(
        "--text-files", help="folder with the ten files as delimited text"
    )
    formats.add_argument("--sheet-rows", help="Parquet table of raw spreadsheet rows")
    parser.add_argument("--delimiter", default=",", help="delimiter of the text files")
    parser.add_argument(
        "--gate", type=Fraction, help="hold it back beyond this share of losses"
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="firmwatch", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add(action: Callable[[Namespace], None], *options: str) -> ArgumentParser:
        command = commands.add_parser(
            action.__name__.replace("_", "-"), help=action.__doc__
        )
        command.set_defaults(action=action)
        for option in options:
            command.add_argument(option, **_OPTIONS[option])
        return command

    delivered = "--warehouse", "--run-ts"
    for action in (bootstrap, run):
        _add_delivery_options(
            add(action, *delivered, "--rules", "--fixes", "--start-over")
        )
    judging = add(gate, *delivered, "--output")
    _add_delivery_options(judging)
    judging.set_defaults(gate=DEFAULT_GATE_THRESHOLD)
    add(catch_up, "--source", "--warehouse", "--rules", "--fixes", "--fixes-run")
    add(announce, "--source", "--run-ts")
    add(
        watch, "--source", "--warehouse", "--rules", "--every", "--fixes", "--fixes-run"
    )
    add(merge, "--source", "--warehouse", "--history", "--delete-scope")
    add(repair, "--warehouse", "--history")
    add(roll_back, "--warehouse", "--run-ts")
    add(status, "--warehouse")
    add(
        table, "--warehouse", "--as-of", "--output", "--format", "--order-by"
    ).add_argument("name")
    add(export, "--warehouse", "--as-of", "--exports")
    add(unused, "--warehouse", "--keep")
    one_query = add(query, "--as-of", "--output", "--format", "--order-by")
    origins = one_query.add_mutually_exclusive_group(required=True)
    for option in ("--source", "--warehouse"):
        origins.add_argument(option, help=_OPTIONS[option]["help"])
    one_query.add_argument("name", choices=sorted(QUERIES), metavar="name")
    add(queries)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    given = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("firmwatch").setLevel(logging.INFO)
    given.action(given)
