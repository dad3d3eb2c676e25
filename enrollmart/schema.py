"""Column roles and warehouse table specifications.

The cleaning and modeling operators are generic: they take column names as
arguments.  This module is the one place that says which enrollment column
plays which role, and which types, lengths and required columns the
warehouse declares.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

# Spellings that spreadsheet exports and CSV readers treat as "no value".
# Matched exactly, case included.
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Label used for a missing text value, and the date and key that mean "no such date".
TEXT_SENTINEL = "sin definir"
DATE_SENTINEL = _dt.date(3999, 12, 31)
DATE_KEY_SENTINEL = 39991231
INT_SENTINEL = -1
DECIMAL_SENTINEL = 0.0

ORDER_COL = "src_row"
FILE_COL = "source_file"
STUDENT_COL = "student_id"
SEMESTER_COL = "semester"

# The 24 data columns of one spreadsheet line, in sheet order.
DATA_COLUMNS = (
    "student_id", "id_type", "name", "phone", "address", "city", "gender",
    "birth_date", "age", "stratum", "occupation", "funding", "program",
    "shift", "reason", "semester", "fee", "gpa", "failed_courses",
    "in_arrears", "studies_start", "dropout_date", "term_start", "term_end",
)
INT_COLUMNS = ("age", "stratum", "semester")
DOUBLE_COLUMNS = ("fee", "gpa")
DATE_COLUMNS = ("birth_date", "studies_start", "dropout_date", "term_start", "term_end")
# Attributes of a person that do not change between semesters; filled from history.
STATIC_COLUMNS = ("name", "phone", "address", "city", "gender", "birth_date", "id_type")
# Text columns cleaned by normalize_text (address has its own rule).
LABEL_COLUMNS = (
    "student_id", "id_type", "name", "phone", "city", "gender", "occupation",
    "funding", "program", "shift", "reason", "failed_courses", "in_arrears",
)
ADDRESS_COL = "address"
TEXT_COLUMNS = LABEL_COLUMNS[:4] + (ADDRESS_COL,) + LABEL_COLUMNS[4:]
# The twelve columns whose distinct combinations are student versions.
PROFILE_COLUMNS = (
    "student_id", "id_type", "name", "phone", "address", "age", "gender",
    "stratum", "city", "occupation", "funding", "birth_date",
)

# Plausible ages, inclusive.
AGE_LOW, AGE_HIGH = 14, 60
# Projected dropout loss: remaining terms up to this one, each priced this much above the last.
LOSS_HORIZON = 10
LOSS_RATE = (21, 20)  # 1.05 as an exact fraction

# Lookup dimensions: (dimension, source column, table, key column, label column).
LOOKUPS = (
    ("gender", "gender", "dim_gender", "gender_key", "name"),
    ("stratum", "stratum", "dim_stratum", "stratum_key", "description"),
    ("city", "city", "dim_city", "city_key", "name"),
    ("occupation", "occupation", "dim_occupation", "occupation_key", "description"),
    ("funding", "funding", "dim_funding", "funding_key", "name"),
    ("shift", "shift", "dim_shift", "shift_key", "kind"),
    ("reason", "reason", "dim_reason", "reason_key", "kind"),
    ("program", "program", "dim_program", "program_key", "name"),
)
STUDENT_LOOKUPS = ("gender", "stratum", "city", "occupation", "funding")
FACT_LOOKUPS = ("program", "reason", "shift")


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    data_type: str          # Spark SQL type name
    required: bool = False  # NOT NULL
    max_length: int | None = None  # VARCHAR(n), in characters
    references: str | None = None  # referenced table
    default: str | None = None     # value when a delivery lacks the column
    serial: bool = False           # numbered when a delivery lacks the column


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[ColumnSpec, ...] = field(default_factory=tuple)

    @property
    def key(self) -> str:
        return self.columns[0].name

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")


def _audit(active_first: bool = False) -> tuple[ColumnSpec, ...]:
    cols = (
        ColumnSpec("created_key", "int", True),
        ColumnSpec("updated_key", "int", True),
        ColumnSpec("active", "boolean", True),
    )
    return (cols[2], cols[0], cols[1]) if active_first else cols


def _lookup_spec(table: str, key: str, label: str, length: int) -> TableSpec:
    return TableSpec(table, (ColumnSpec(key, "bigint", True), ColumnSpec(label, "string", True, length)))


LABEL_LENGTHS = {
    "dim_gender": 50, "dim_stratum": 50, "dim_city": 100, "dim_occupation": 100,
    "dim_funding": 100, "dim_shift": 50, "dim_reason": 100, "dim_program": 150,
}

LOOKUP_SPECS = tuple(
    _lookup_spec(table, key, label, LABEL_LENGTHS[table]) for _, _, table, key, label in LOOKUPS
)

DATE_SPEC = TableSpec("dim_date", (
    ColumnSpec("date_key", "int", True),
    ColumnSpec("year", "int", True),
    ColumnSpec("month", "int", True),
    ColumnSpec("day", "int", True),
))

TERM_SPEC = TableSpec("dim_term", (
    ColumnSpec("term_key", "bigint", True),
    ColumnSpec("semester", "int", True),
    ColumnSpec("fee", "decimal(12,2)", True),
) + _audit(active_first=True))

STUDENT_SPEC = TableSpec("dim_student", (
    ColumnSpec("student_key", "bigint", True),
    ColumnSpec("id_type", "string", False, 50),
    ColumnSpec("id_number", "string", True, 100),
    ColumnSpec("name", "string", False, 150),
    ColumnSpec("phone", "string", False, 50),
    ColumnSpec("address", "string", False, 200),
    ColumnSpec("age", "int"),
    ColumnSpec("gender_key", "bigint", references="dim_gender"),
    ColumnSpec("stratum_key", "bigint", references="dim_stratum"),
    ColumnSpec("city_key", "bigint", references="dim_city"),
    ColumnSpec("occupation_key", "bigint", references="dim_occupation"),
    ColumnSpec("funding_key", "bigint", references="dim_funding"),
    ColumnSpec("birth_date_key", "int", references="dim_date"),
) + _audit())

FACT_SPEC = TableSpec("fact_enrollment", (
    ColumnSpec("fact_key", "bigint", True, serial=True),
    ColumnSpec("student_key", "bigint", references="dim_student"),
    ColumnSpec("program_key", "bigint", references="dim_program"),
    ColumnSpec("term_key", "bigint", references="dim_term"),
    ColumnSpec("reason_key", "bigint", references="dim_reason"),
    ColumnSpec("shift_key", "bigint", references="dim_shift"),
    ColumnSpec("studies_start_key", "int", references="dim_date"),
    ColumnSpec("dropout_date_key", "int", references="dim_date"),
    ColumnSpec("term_start_key", "int", references="dim_date"),
    ColumnSpec("term_end_key", "int", references="dim_date"),
    ColumnSpec("gpa", "decimal(3,1)"),
    ColumnSpec("failed_courses", "string", False, 50),
    ColumnSpec("dropout_loss", "decimal(12,2)", default="0.00"),
    ColumnSpec("debt", "decimal(12,2)", default="0.00"),
) + _audit())

# Tables in load order: every table comes after the tables it references.
WAREHOUSE_SPECS = LOOKUP_SPECS + (DATE_SPEC, TERM_SPEC, STUDENT_SPEC, FACT_SPEC)
SPECS = {spec.name: spec for spec in WAREHOUSE_SPECS}
STAR_TABLES = tuple(spec.name for spec in WAREHOUSE_SPECS)
# The star as delivered, without a date table.
GIVEN_STAR_TABLES = tuple(t for t in STAR_TABLES if t != "dim_date")


def date_key_of(day: _dt.date) -> int:
    return day.year * 10000 + day.month * 100 + day.day
