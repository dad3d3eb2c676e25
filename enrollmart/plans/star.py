"""Building the star: the standardized table to eight lookups, dates, terms, students and the fact.

Each table is built when it is first asked for, from the tables it depends
on, so a job that needs the lookups never computes the fact::

    lookups ── dim_gender ... dim_program      terms ── dim_term
       └──┬── dim_student ── versions            │
          └────────────── facts ─────────────────┘

The fact carries no text but the student id and the failed courses: labels
become keys, and a student's profile becomes two hashes, before anything is
sorted or shuffled.
"""

from __future__ import annotations

import datetime as _dt
import threading
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import money
from ..operators import cleaning, dimensions, measures, registry, versions, windows
from ..session import CONCURRENT_WRITES, ensure_checkpoint_dir, scratch_dir
from ..schema import (
    DATE_COLUMNS,
    DATE_SENTINEL,
    FACT_LOOKUPS,
    LOOKUPS,
    LOSS_HORIZON,
    LOSS_RATE,
    ORDER_COL,
    PROFILE_COLUMNS,
    SEMESTER_COL,
    STAR_TABLES,
    STUDENT_COL,
    STUDENT_LOOKUPS,
    date_key_of,
)
from .standardize import RAW_ID_COL, SEMESTER_MISSING_COL

DEFAULT_PROCESS_DATE = _dt.date(2024, 1, 1)
TERM_ORDER = (RAW_ID_COL, SEMESTER_MISSING_COL, SEMESTER_COL, ORDER_COL)
FACT_ORDER = (STUDENT_COL, SEMESTER_COL, ORDER_COL)
# Tables that hold the keys given so far. A later run that gets them keeps those keys.
REGISTRY = ("lookups", "terms", "versions")
FACT_KEYS = ("student_key", "program_key", "term_key", "reason_key", "shift_key")


class Star(Mapping[str, DataFrame]):
    """The warehouse tables of one standardized table, by name, each built on first use.

    Besides the twelve tables there are 'lookups' (dimension, label_key,
    label), 'terms' with fees as doubles, 'versions' (student profiles with
    their current flag and audit keys), 'fact_rows' (the fact with its
    src_row) and 'overflow'. ``known`` holds the registry tables of an earlier
    run, whose keys then stay as they are.
    """

    def __init__(
        self,
        std: DataFrame,
        process_date: _dt.date = DEFAULT_PROCESS_DATE,
        hot_rows: int = windows.HOT_ROWS,
        chunk_rows: int = windows.CHUNK_ROWS,
        known: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.std, self.process_date, self.known = std, process_date, known or {}
        self.hot_rows, self.chunk_rows = hot_rows, chunk_rows
        self.root = scratch_dir(std.sparkSession, "star")
        self._builders = {
            "lookups": self._lookups, "terms": self._terms, "versions": self._versions, "facts": self._facts,
            "fact_rows": lambda: fact_rows(self["facts"]), "overflow": lambda: decimal_overflow(self["facts"]),
            "fact_enrollment": lambda: self["fact_rows"].drop(ORDER_COL),
            "dim_date": self._dates, "dim_term": self._dim_term, "dim_student": self._dim_student,
        } | {table: lambda args=(name, key, label): dimensions.lookup_table(self["lookups"], *args) for name, _, table, key, label in LOOKUPS}
        self._built: dict[str, DataFrame] = {}
        self._locks = {name: threading.RLock() for name in self._builders}

    def __getitem__(self, name: str) -> DataFrame:
        with self._locks[name]:
            if name not in self._built:
                self._built[name] = self._builders[name]()
            return self._built[name]

    def __iter__(self):
        return iter(self._builders)

    def __len__(self) -> int:
        return len(self._builders)

    def built(self) -> set[str]:
        """The tables computed so far."""
        return set(self._built)

    def tables(self) -> dict[str, DataFrame]:
        """The twelve warehouse tables, those that do not depend on each other built side by side."""
        with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
            return dict(zip(STAR_TABLES, pool.map(self.__getitem__, STAR_TABLES)))

    def _written(self, name: str, df: DataFrame) -> DataFrame:
        """``df`` written once, so that nothing that reads it computes it again."""
        df.write.parquet(f"{self.root}/{name}")
        return df.sparkSession.read.parquet(f"{self.root}/{name}")

    def _keys(self, df: DataFrame, names: tuple[str, ...]) -> DataFrame:
        """Add the lookup keys of the given label columns."""
        chosen = {name: (table, key, label) for name, _, table, key, label in LOOKUPS if name in names}
        return dimensions.resolve_label_keys(
            df, {name: self[table] for name, (table, _, _) in chosen.items()}, {name: (key, name, label) for name, (_, key, label) in chosen.items()}
        )

    @cached_property
    def _hot_students(self) -> DataFrame:
        """Ids with very many rows, such as a placeholder."""
        ensure_checkpoint_dir(self.std.sparkSession)
        return windows.hot_groups(self.std, [STUDENT_COL], self.hot_rows).checkpoint(eager=True)

    def _lookups(self) -> DataFrame:
        found = dimensions.lookup_dimensions(self.std, dimensions.lookup_specs())
        if "lookups" in self.known:
            found = registry.merge_labels(self.known["lookups"], found)
        return self._written("lookups", found)

    def _dates(self) -> DataFrame:
        return self._written("dim_date", dimensions.date_dimension(self.std))

    def _terms(self) -> DataFrame:
        found = dimensions.term_dimension(self.std, SEMESTER_COL, "fee", TERM_ORDER)
        if "terms" in self.known:
            found = registry.merge_rows(self.known["terms"], found, [SEMESTER_COL, "fee"], "term_key")
        return self._written("terms", found)

    def _dim_term(self) -> DataFrame:
        return dimensions.term_table(self["terms"], self.process_date)

    def _versions(self) -> DataFrame:
        flagged = versions.student_versions(
            self.std, PROFILE_COLUMNS, STUDENT_COL, SEMESTER_COL, ORDER_COL, self._hot_students, self.chunk_rows
        )
        if "versions" in self.known:
            flagged = self._written("delivered_versions", flagged)
            merged = registry.merge_versions(self.known["versions"], flagged, PROFILE_COLUMNS, STUDENT_COL, date_key_of(self.process_date))
            return self._written("versions", merged)
        return self._written("versions", dimensions.audit_columns(flagged, self.process_date, None))

    def _dim_student(self) -> DataFrame:
        keyed = self._keys(self["versions"], STUDENT_LOOKUPS)
        return keyed.select(
            "student_key", "id_type", F.col(STUDENT_COL).alias("id_number"), "name", "phone", "address", "age",
            "gender_key", "stratum_key", "city_key", "occupation_key", "funding_key",
            dimensions.date_key(F.col("birth_date")).alias("birth_date_key"),
            "created_key", "updated_key", "active",
        )

    def _facts(self) -> DataFrame:
        """Keys and measures of every standardized row, numbered; money still as doubles."""
        dropped = F.col("dropout_date") != F.lit(DATE_SENTINEL)
        loss = measures.projected_loss_double("fee", SEMESTER_COL, dropped, LOSS_HORIZON, LOSS_RATE)
        flagged = cleaning.parse_boolean(self._keys(self.std, FACT_LOOKUPS), ["in_arrears"])
        dates = [dimensions.date_key(F.col(c)).alias(f"{c}_key") for c in DATE_COLUMNS if c != "birth_date"]
        narrow = flagged.select(
            *FACT_ORDER, "fee", "gpa", "failed_courses", F.col("in_arrears").alias("_arrears"), loss.alias("_loss"),
            "program_key", "reason_key", "shift_key", *dates, registry.identity(PROFILE_COLUMNS).alias("_profile"),
        )
        history = self["versions"].select("student_key", registry.identity(PROFILE_COLUMNS).alias("_profile"))
        terms = self["terms"].select("term_key", F.col(SEMESTER_COL).alias("_semester"), F.col("fee").alias("_fee"))
        resolved = narrow.join(history, "_profile", "left").drop("_profile")
        resolved = dimensions.join_lookup(
            resolved, terms, (resolved[SEMESTER_COL] == terms["_semester"]) & (resolved["fee"] == terms["_fee"])
        ).drop("_semester", "_fee")
        # One shuffle brings each student's rows together in the order that numbers the facts.
        student, *order = FACT_ORDER
        chunked = windows.in_chunks(
            dimensions.unknown_key_fill(resolved, FACT_KEYS), student, order, chunk_rows=self.chunk_rows, hot=self._hot_students
        )
        dealt = windows.deal_chunks(chunked, student, order, self.std.count())
        debt = windows.reset_running_sum(dealt, student, order, F.col("fee"), F.col("_arrears"), "_debt", number="fact_key")
        rounded = debt.withColumn("_debt", money.round_cents(F.col("_debt"))).drop("_arrears", *windows.chunk_keys(student, order)[1:])
        return dimensions.audit_columns(rounded, self.process_date, F.lit(True))


def _stored() -> dict[str, tuple[Column, Column]]:
    """Each numeric measure as computed and as stored, which is null when its type cannot hold it."""
    return {
        "gpa": (F.col("gpa"), F.col("gpa").try_cast("decimal(3,1)")),
        "dropout_loss": (F.col("_loss"), money.to_money(F.col("_loss"))),
        "debt": (F.col("_debt"), money.to_money(F.col("_debt"))),
        "fee": (F.col("fee"), money.to_money(F.col("fee"))),
    }


def fact_rows(facts: DataFrame) -> DataFrame:
    """Fact rows with their src_row; values that overflow their decimal type are null."""
    stored = _stored()
    return facts.select(
        "fact_key", ORDER_COL, "student_key", "program_key", "term_key", "reason_key", "shift_key",
        "studies_start_key", "dropout_date_key", "term_start_key", "term_end_key",
        stored["gpa"][1].alias("gpa"), "failed_courses", stored["dropout_loss"][1].alias("dropout_loss"), stored["debt"][1].alias("debt"),
        "created_key", "updated_key", "active",
    )


def decimal_overflow(facts: DataFrame) -> DataFrame:
    """(fact_key, src_row, column_name, value) for GPA and money values too large for their type."""
    cells = F.array(
        *[
            F.when(value.isNotNull() & kept.isNull(), F.struct(F.lit(name).alias("column_name"), value.alias("value")))
            for name, (value, kept) in _stored().items()
        ]
    )
    return (
        facts.select("fact_key", ORDER_COL, F.explode(cells).alias("v"))
        .where(F.col("v").isNotNull())
        .select("fact_key", ORDER_COL, "v.column_name", "v.value")
    )
