"""Explicit table schemas. Nothing is inferred, and file columns are mapped by position."""

from dataclasses import dataclass
from typing import NamedTuple

from firmwatch.functions.numbers import AMOUNT, RATIO, REPORTED_AMOUNT

NUMBER = "bigint"
TEXT = "string"
TIME = "timestamp_ntz"


class Field(NamedTuple):
    """A column definition. ``longest`` is the expected maximum length of a string column."""

    name: str
    data_type: str
    longest: int | None = None


@dataclass(frozen=True)
class Table:
    """A source table definition. Snapshots are replaced on every load; others are append-only."""

    name: str
    fields: tuple[Field, ...]
    is_snapshot: bool = False

    @property
    def columns(self) -> list[str]:
        """The column names, in file order."""
        return [field.name for field in self.fields]

    @property
    def key(self) -> str:
        """The name of the entity key, which is always the first column."""
        return self.fields[0].name

    def field(self, name: str) -> Field:
        """Return the field with the given name."""
        return self.fields[self.columns.index(name)]

    @property
    def schema(self) -> str:
        """The file schema as a DDL string."""
        return ", ".join(f"{field.name} {field.data_type}" for field in self.fields)

    @property
    def loaded_schema(self) -> str:
        """The file schema plus the ``load_ts`` column, as a DDL string."""
        return f"{self.schema}, load_ts {TIME}"


_FORM_LINE = (
    Field("id", NUMBER),
    Field("form_id", NUMBER),
    Field("line_id", NUMBER),
    Field("value", AMOUNT),
    Field("dates", TIME),
)
OWN_FUNDS = Table("own_funds", _FORM_LINE)
REQUIRED_FUNDS = Table("required_funds", _FORM_LINE)
CLIENT_COUNTS = Table(
    "client_counts",
    (
        Field("inn", NUMBER),
        Field("bo_du_dep", TEXT, 100),
        Field("clients", AMOUNT),
        Field("dates", TIME),
    ),
)
RATINGS = Table(
    "categorization",
    (Field("inn", NUMBER), Field("category", TEXT, 50), Field("dates", TIME)),
)
COMPANIES = Table(
    "company_snapshots",
    (
        Field("id", NUMBER),
        Field("inn", NUMBER),
        Field("name", TEXT, 50),
        Field("address", TEXT, 500),
        Field("type", TEXT, 50),
    ),
    is_snapshot=True,
)
LICENSES = Table(
    "license_snapshots",
    (Field("lic_id", NUMBER), Field("id", NUMBER), Field("lic_type", TEXT, 100)),
    is_snapshot=True,
)
CURATORS = Table(
    "curator_snapshots",
    (
        Field("inn", NUMBER),
        Field("curator", TEXT, 1000),
        Field("department", TEXT, 500),
        Field("other_dep", TEXT, 500),
    ),
    is_snapshot=True,
)
LINES = Table(
    "line_snapshots",
    (Field("line_id", NUMBER), Field("line_name", TEXT, 3000)),
    is_snapshot=True,
)
FORMS = Table(
    "form_snapshots",
    (Field("form_id", NUMBER), Field("version", NUMBER)),
    is_snapshot=True,
)
CREDIT_ORGS = Table("credit_org_snapshots", (Field("inn", NUMBER),), is_snapshot=True)

REGISTERS = (COMPANIES, LICENSES, CURATORS, LINES)
SOURCE_TABLES = (
    OWN_FUNDS,
    REQUIRED_FUNDS,
    CLIENT_COUNTS,
    RATINGS,
    *REGISTERS,
    FORMS,
    CREDIT_ORGS,
)

# Maps each refiled form to the form it replaces. Not part of a delivery.
FORM_REPLACEMENTS = Table(
    "form_replacements", (Field("form_id", NUMBER), Field("replaced_form_id", NUMBER))
)

# The report is also a snapshot: each run produces it in full.
REPORT = Table(
    "trigger_report",
    (
        Field("trg_num", TEXT),
        Field("dates", TIME),
        Field("period", TEXT),
        Field("trg_dep", TEXT),
        Field("department", TEXT),
        Field("curator", TEXT),
        Field("views", TEXT),
        Field("inn", NUMBER),
        Field("name", TEXT),
        Field("sign", TEXT),
        Field("category", TEXT),
        Field("trg_name", TEXT),
        Field("ed_izm", TEXT),
        Field("trg_wasvalue", REPORTED_AMOUNT),
        Field("trg_nowvalue", REPORTED_AMOUNT),
        Field("abs_ch", REPORTED_AMOUNT),
        Field("otn_ch", RATIO),
        Field("diapazon", TEXT),
        Field("trig", "int"),
    ),
    is_snapshot=True,
)

FIXES_SCHEMA = (
    f"fix_id bigint, target string, kind string, inn bigint, bo_du_dep string, dates {TIME}, "
    f"curator string, clients {AMOUNT}, made_at {TIME}"
)
SHEET_ROWS_SCHEMA = "row_id bigint, sheet string, row_no bigint, cells array<string>"
