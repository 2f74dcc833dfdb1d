"""Small source folders for tests. All firms, people and figures are made up."""

import calendar
from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from firmwatch import rules
from firmwatch.insights.suppliers import SHIPMENT_SCHEMA
from firmwatch.sources.schemas import (
    FIXES_SCHEMA,
    FORM_REPLACEMENTS,
    SHEET_ROWS_SCHEMA,
    SOURCE_TABLES,
)

Tables = dict[str, list[tuple]]

SCHEMAS = {
    **{
        table.name: table.loaded_schema for table in (*SOURCE_TABLES, FORM_REPLACEMENTS)
    },
    "staging_fixes": FIXES_SCHEMA,
    "sheet_rows": SHEET_ROWS_SCHEMA,
    "lineitem": SHIPMENT_SCHEMA,
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "array<string>": pa.list_(pa.string()),
    "decimal(24,6)": pa.decimal128(24, 6),
    "timestamp_ntz": pa.timestamp("us"),
}

# The first load falls in the hour that daylight saving skips in New York.
LOADS = (
    datetime(2022, 3, 13, 2, 30),
    datetime(2022, 5, 31),
    datetime(2022, 7, 15, 9, 0, 1),
    datetime(2022, 10, 1),
    datetime(2022, 11, 30),
)
MONTH_ENDS = [
    datetime(year, month, calendar.monthrange(year, month)[1])
    for year, months in ((2021, range(9, 13)), (2022, range(1, 13)))
    for month in months
]
_EDGE_CASE_DATES = (
    None,
    datetime(202, 1, 31),
    datetime(1900, 12, 30, 23, 59, 59, 999999),
    datetime(1969, 12, 31, 23, 59, 59, 500000),
    datetime(2999, 12, 31),
    datetime(3022, 1, 31),
    *LOADS,
    *(load_ts - timedelta(microseconds=1) for load_ts in LOADS),
)
_TIME_OFFSETS = [timedelta(hours=hours) for hours in (-96, -72, -24, 10, 24, 0.0001)]
_EDGE_CASE_AMOUNTS = (
    None,
    "0",
    "-5",
    "0.004",
    "0.005",
    "0.000001",
    "10",
    "350000000",
    "1E+16",
)
_FIRM_IDS = range(1, 25)


def write_table(path: Path, table_name: str, rows: Sequence[tuple]) -> None:
    """Write the rows of a source table as one Parquet file."""
    columns = (column.split() for column in SCHEMAS[table_name].split(", "))
    schema = pa.schema(
        (column, _ARROW_TYPES[data_type]) for column, data_type in columns
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_source(source_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write a source folder; the tables that are not given are empty."""
    for table_name in SCHEMAS:
        write_table(
            source_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(source_dir)


class _DirtyDataGenerator(Random):
    """Random data generator that mixes edge cases into mostly valid values."""

    def mostly(self, default, *alternatives, odds: float = 0.1):
        return self.choice(alternatives) if self.random() < odds else default

    def inn(self, firm_id: int) -> int:
        return 30_000_000_000 + self.mostly(firm_id, *_FIRM_IDS)

    def date(self, due_date: datetime) -> datetime | None:
        return self.mostly(
            due_date + self.mostly(timedelta(), *_TIME_OFFSETS),
            *_EDGE_CASE_DATES,
            odds=0.06,
        )

    def amount(self, base_amount: float, decimal_places: int) -> Decimal | None:
        default = f"{base_amount * self.lognormvariate(0, 0.2):.{decimal_places}f}"
        text = self.mostly(default, *_EDGE_CASE_AMOUNTS, odds=0.06)
        return text and Decimal(text)

    def arrival(self, due_date: datetime) -> datetime:
        expected_load_ts = min(
            (load_ts for load_ts in LOADS if load_ts > due_date), default=LOADS[-1]
        )
        return self.mostly(
            expected_load_ts, *LOADS, expected_load_ts + timedelta(days=3), odds=0.2
        )

    def snapshots(
        self, keys: Sequence[int], generate_fields, load_times: Sequence[datetime]
    ) -> list[tuple]:
        """Generate snapshots with updates, deletes, reinserts, duplicates, conflicts and null keys."""
        rows = []
        for key in keys:
            fields = generate_fields(key)
            for load_ts in load_times:
                fields = self.mostly(fields, generate_fields(key), odds=0.2)
                row = (key, *fields, load_ts)
                conflicting_row = (key, *generate_fields(key), load_ts)
                rows += self.mostly(
                    [row], [], [], [row, row], [row, conflicting_row], odds=0.15
                )
                rows += self.mostly([], [(None, *fields, load_ts)], odds=0.03)
        return rows


def _generate_registers(rng: _DirtyDataGenerator) -> Tables:
    def generate_company(firm_id: int) -> tuple:
        name = rng.mostly(f"Фирма {firm_id}", None, "", "ФИРМА", "Ф" * 51, odds=0.3)
        inn = None if firm_id == _FIRM_IDS[-1] else rng.inn(firm_id)
        return inn, name, rng.choice([None, "", 'ул. "А",\n1', "ул. Б\\"]), "ООО"

    def generate_license(lic_id: int) -> tuple:
        holder_id = rng.mostly(
            _FIRM_IDS[lic_id % len(_FIRM_IDS)], None, 99, *_FIRM_IDS, odds=0.3
        )
        if holder_id in _FIRM_IDS[-4:]:
            return holder_id, rules.DEALER_LICENSE
        return holder_id, rng.mostly(
            rng.choice(rules.SUPERVISED_LICENSES), None, "", "PT_BR "
        )

    def generate_curator(inn: int) -> tuple:
        departments = [None, "", rules.HEAD_OFFICE, "Север", "север"]
        return rng.choice([None, "", "А", "Б"]), *rng.choices(departments, k=2)

    def generate_line_name(line_id: int) -> tuple:
        line_name = rules.TOTAL_LINE if line_id < 3 else f"Строка {line_id}"
        return (
            rng.mostly(line_name, "", f"{line_name} ", odds=0 if line_id == 1 else 0.4),
        )

    inns = [30_000_000_000 + firm_id for firm_id in _FIRM_IDS]
    # Load times can differ per table: some start late, skip a load or have an extra final load.
    late_load_ts = LOADS[-1] + timedelta(days=2)
    return {
        "company_snapshots": rng.snapshots(_FIRM_IDS, generate_company, LOADS),
        "license_snapshots": rng.snapshots(
            range(40), generate_license, (*LOADS, late_load_ts)
        ),
        "curator_snapshots": rng.snapshots(inns[2:], generate_curator, LOADS[1:]),
        "line_snapshots": rng.snapshots(
            range(1, 8), generate_line_name, (datetime(2022, 1, 1), *LOADS[2:])
        ),
        "credit_org_snapshots": rng.snapshots(inns[15:], lambda inn: (), LOADS[1:4]),
    }


def _generate_facts(rng: _DirtyDataGenerator) -> Tables:
    tables, form_ids = defaultdict(list), []

    def append_rows(table: str, due_date: datetime, *values) -> None:
        for _ in range(rng.mostly(1, 0, 2)):
            row = (rng.mostly(value, None, odds=0.01) for value in values)
            tables[table].append((*row, rng.arrival(due_date)))

    for firm_id in (*_FIRM_IDS, 98):
        funds = 10 ** rng.uniform(7, 10)
        clients = 10 ** rng.uniform(0, 5.2)
        for due_date in MONTH_ENDS:
            funds *= rng.mostly(1, 0.7, odds=0.3)
            for _ in range(rng.mostly(1, 0, 2, odds=0.2)):
                form_ids.append(form_id := len(form_ids))
                report_date = rng.date(due_date)
                for line_id in (rng.mostly(1, 2), 4, 5, 6, rng.choice([7, 8])):
                    append_rows(
                        "own_funds",
                        due_date,
                        firm_id,
                        form_id,
                        line_id,
                        rng.amount(funds, 3),
                        report_date,
                    )
                append_rows(
                    "required_funds",
                    due_date,
                    firm_id,
                    form_id,
                    3,
                    rng.amount(funds * 0.8, 2),
                    report_date,
                )
            for activity in rng.choices([*rules.ACTIVITIES] * 5 + ["", "другое"], k=5):
                count = rng.amount(clients, 0)
                append_rows(
                    "client_counts",
                    due_date,
                    rng.inn(firm_id),
                    activity,
                    count,
                    rng.date(due_date),
                )
            for _ in range(rng.mostly(0, 1, 1, 2, odds=0.3)):
                category = rng.choice([rules.LARGE, rules.SMALL, "Средние", "", None])
                append_rows(
                    "categorization",
                    due_date,
                    rng.inn(firm_id),
                    category,
                    rng.date(due_date),
                )
    tables["form_snapshots"] = rng.snapshots(
        form_ids[3:],
        lambda form_id: (rng.mostly(0, 1, None),),
        (*LOADS[:2], *LOADS[3:]),
    )
    return tables


def _generate_fixes(
    rng: _DirtyDataGenerator, client_counts: Sequence[tuple]
) -> list[tuple]:
    target_rows = rng.sample(client_counts, 25)
    fixes = []
    for fix_id in range(80):
        inn, activity, _, report_date, _ = rng.choice(target_rows)
        target_table = rng.choice(
            ["client_counts", "client_counts", "curator_snapshots", "other"]
        )
        operation = rng.mostly("update", "delete", "Update", odds=0.3)
        created_at = LOADS[-1] + timedelta(seconds=rng.randrange(4) / 2)
        values = rng.choice([None, "", "В"]), rng.amount(500, 0)
        fixes.append(
            (
                fix_id,
                target_table,
                operation,
                inn,
                activity,
                report_date,
                *values,
                created_at,
            )
        )
    return fixes


# Raw spreadsheet cell values. All but the first few of each type are deliberately malformed.
_SAMPLE_CELLS = {
    "bigint": [
        "7",
        "-7.0",
        "007",
        "9" * 18,
        "9" * 19,
        "7.00",
        "+7",
        "7\n",
        "٧",
        "1e3",
        " 7",
    ],
    "decimal(24,6)": [
        "1.5",
        "-0.0000005",
        "9" * 17 + ".9999995",
        "1.",
        ".5",
        "1,5",
        "9" * 18,
    ],
    "string": ["текст", " ", "NaN", "null"],
    "timestamp_ntz": [
        *("2022-03-13 02:30:00", "0001-01-01 00:00:00.99999999", "2024-02-29 23:59:59"),
        *("2023-02-29 00:00:00", "0000-01-01 00:00:00", "2022-01-31 24:00:00"),
        *(
            "2022-01-31 23:59:60",
            "2022-01-31",
            "2022-01-31T00:00:00",
            "2022-01-31 00:00:00.",
        ),
    ],
}


def _generate_sheet_rows(rng: _DirtyDataGenerator) -> list[tuple]:
    rows = []
    for table in SOURCE_TABLES:
        for row_no in range(1, 120):
            samples_per_field = (
                _SAMPLE_CELLS[field.data_type] for field in table.fields
            )
            cells = [
                rng.mostly(
                    rng.choice(samples[:3]), None, "", "nan", "NaT", *samples, odds=0.4
                )
                for samples in samples_per_field
            ]
            sheet = rng.mostly(table.name, table.name.upper(), odds=0.02)
            rows.append(
                (len(rows), sheet, row_no, rng.mostly(cells, None, [], [*cells, None]))
            )
    return rows


def _generate_shipments(rng: _DirtyDataGenerator) -> list[tuple]:
    edge_case_prices = (
        None,
        float("nan"),
        float("inf"),
        1e12,
        999999999999.999,
        1.005,
        -2.675,
        0.0,
    )
    return [
        (
            rng.mostly(supplier_id, None),
            rng.mostly(10 ** rng.uniform(4, 7), *edge_case_prices),
            ship_date,
        )
        for supplier_id in range(6)
        for ship_date in map(rng.date, rng.choices(MONTH_ENDS, k=40))
    ]


def _generate_replacements(rng: _DirtyDataGenerator) -> list[tuple]:
    return [
        (
            form_id,
            rng.mostly(form_id - 1, None, form_id, form_id + 1, odds=0.3),
            rng.choice(LOADS),
        )
        for form_id in rng.choices(range(450), k=150)
    ]


def generate_messy_tables(seed: int) -> Tables:
    """Generate all source tables for 24 firms, with the data quality issues a delivery may have."""
    rng = _DirtyDataGenerator(seed)
    tables = {**_generate_registers(rng), **_generate_facts(rng)}
    return {
        **tables,
        "staging_fixes": _generate_fixes(rng, tables["client_counts"]),
        "sheet_rows": _generate_sheet_rows(rng),
        "lineitem": _generate_shipments(rng),
        "form_replacements": _generate_replacements(rng),
    }
