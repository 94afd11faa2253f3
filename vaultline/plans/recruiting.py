"""The recruiting warehouse: staged histories, latest tables, dimensions
and the interview fact, built from five raw change logs and a column
mapping.

``Recruiting`` reads raw logs lazily from a folder of Parquet tables (or
from DataFrames supplied by the caller) and returns DataFrames; nothing is
collected except the small column mapping, which shapes each ``select``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.columns import units_between
from vaultline.functions.dates import calendar
from vaultline.operators.history import latest, with_validity
from vaultline.operators.ordered import order_key
from vaultline.operators.staging import stage
from vaultline.operators.temporal import milestones, point_in_time_join
from vaultline.sources.mapping import ColumnMapping, mapping_for
from vaultline.sources.storage import materialize
from vaultline.sources.tables import TableSource

MAPPING_TABLE = "staging_config"


@dataclass(frozen=True)
class Entity:
    """A raw change log: its table, raw key column and staged key column."""

    table: str
    source_key: str
    key: str


ENTITIES: dict[str, Entity] = {
    "candidates": Entity("candidates", "candidate_id", "candidate_id"),
    "employees": Entity("employees", "employee_id", "employee_id"),
    "interviews": Entity("interviews", "id", "interview_id"),
    "job_functions": Entity("job_functions", "job_function_id", "job_function_id"),
    "skills": Entity("skills", "id", "skill_id"),
}

# Interview statuses and the fact columns holding the last time each was seen.
MILESTONES = [
    ("DRAFT", "draft_datetime"),
    ("REQUESTED", "requested_datetime"),
    ("SCHEDULED", "scheduled_datetime"),
    ("IN_PROGRESS", "started_datetime"),
    ("PENDING_FEEDBACK", "finished_datetime"),
    ("COMPLETED", "feedback_provided_datetime"),
    ("CANCELLED", "cancelled_datetime"),
]

FACT_COLUMNS = [
    "id", "candidate_type", "candidate_offset", "status", "interviewer_offset", "location", "is_logged",
    "is_media_available", "run_type", "type", "media_status", "invite_answer_status", "created_date",
    "created_datetime", "draft_datetime", "requested_datetime", "scheduled_datetime", "started_datetime",
    "finished_datetime", "feedback_provided_datetime", "cancelled_datetime", "interview_duration", "feedback_delay",
]


@dataclass
class Recruiting:
    """Models of the recruiting warehouse over one set of raw logs."""

    spark: SparkSession
    read: Callable[[str], DataFrame]
    strict: bool = True
    hot_key_rows: int | None = None
    persist: bool = False
    _mappings: dict[str, list[ColumnMapping]] = field(default_factory=dict)
    _histories: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def at(cls, spark: SparkSession, root: str, **kw) -> Recruiting:
        """Models over the Parquet tables in folder ``root``."""
        return cls(spark, TableSource(spark, root).table, **kw)

    def with_raw(self, tables: Mapping[str, DataFrame]) -> Recruiting:
        """The same models with some raw logs replaced by DataFrames."""
        base = self.read

        def read(name: str) -> DataFrame:
            return tables[name] if name in tables else base(name)

        return Recruiting(self.spark, read, self.strict, self.hot_key_rows, self.persist, dict(self._mappings))

    def persisted(self) -> Recruiting:
        """The same models, each history (and the fact) computed once and
        written to the shared checkpoint folder, for jobs that derive several
        models from it."""
        if self.persist:
            return self
        return Recruiting(self.spark, self.read, self.strict, self.hot_key_rows, True, dict(self._mappings))

    def with_histories(self, histories: Mapping[str, DataFrame]) -> Recruiting:
        """The same models, built on histories that are written already."""
        return Recruiting(self.spark, self.read, self.strict, self.hot_key_rows, self.persist, dict(self._mappings), dict(histories))

    # ----- raw and staged -------------------------------------------------
    def raw(self, table: str) -> DataFrame:
        return self.read(table)

    def config(self) -> DataFrame:
        return self.read(MAPPING_TABLE)

    def mapping(self, table: str) -> list[ColumnMapping]:
        if table not in self._mappings:
            self._mappings[table] = mapping_for(self.config(), table)
        return self._mappings[table]

    def columns(self, table: str) -> list[str]:
        """Staged columns of ``table`` in position order."""
        present = set(self.raw(table).columns)
        return [m.target_column for m in self.mapping(table) if m.raw_column in present]

    def staged(self, table: str) -> tuple[DataFrame, list[Column]]:
        """Typed rows (non-NULL key) with ordering helpers, and the version order."""
        e = ENTITIES[table]
        return stage(self.raw(table), self.mapping(table), source_key=e.source_key, strict=self.strict)

    def history_with_helpers(self, table: str) -> tuple[DataFrame, list[Column]]:
        typed, order = self.staged(table)
        hist = with_validity(typed, ENTITIES[table].key, order, "updated_at", hot_key_rows=self.hot_key_rows)
        return hist, order

    def history(self, table: str) -> DataFrame:
        """``stg_<table>_historical``: one row per raw row with a key, with validity."""
        if table in self._histories:
            return self._histories[table]
        hist, _ = self.history_with_helpers(table)
        out = hist.select(*self.columns(table), "row_valid_from", "row_valid_to", "row_is_active")
        if self.persist:
            out = materialize(out, "models")
            self._histories[table] = out
        return out

    def latest(self, table: str) -> DataFrame:
        """``stg_<table>_latest``: history rows with an open end."""
        return latest(self.history(table))

    # ----- dimensions -----------------------------------------------------
    def dim_candidate(self) -> DataFrame:
        h = self.history("candidates")
        return h.select(
            F.col("offset").cast("long").alias("_offset"),
            F.col("candidate_id").alias("id"),
            "primary_skill_id", "staffing_status", "english_level", "job_function_id",
            F.col("row_valid_from").alias("valid_from_datetime"),
            F.col("row_valid_to").alias("valid_to_datetime"),
        )

    def dim_employee(self) -> DataFrame:
        h = self.history("employees")
        return h.select(
            F.col("offset").cast("long").alias("_offset"),
            F.col("employee_id").alias("id"),
            "job_function_id", "primary_skill_id", "production_category", "employment_status", "org_category",
            "org_category_type", "work_start_date", "work_end_date", "is_active",
            F.col("row_valid_from").alias("valid_from_datetime"),
            F.col("row_valid_to").alias("valid_to_datetime"),
        )

    def dim_job_function(self) -> DataFrame:
        cur = self.latest("job_functions")
        return cur.select(
            F.col("job_function_id").alias("id"),
            "base_name", "category", "is_active",
            F.col("level").cast("int").alias("level"),
            "track", "seniority_level", "seniority_index",
        )

    def dim_primary_skill(self) -> DataFrame:
        cur = self.latest("skills")
        return cur.select(
            F.col("skill_id").alias("id"),
            "is_active",
            F.col("skill_type").alias("type"),
            F.col("skill_name").alias("name"),
            "url",
            F.col("parent_skill_id").alias("parent_id"),
        )

    def dim_date(self) -> DataFrame:
        return calendar(self.spark)

    # ----- fact -----------------------------------------------------------
    def interview_summary(self) -> DataFrame:
        """Per interview: first record's attributes and keys, least creation
        time and the last time of each status, in one aggregate over the log."""
        iv, order = self.staged("interviews")
        attributes = [
            "candidate_type", "status", "location", "logged", "media_available", "run_type",
            "interview_type", "media_status", "invite_answer_status", "candidate_id", "interviewer_id", "created_at",
        ]
        # The order ends with the text of every mapped column, so the least order key holds the first record's texts.
        columns = self.columns("interviews")
        texts = dict(zip(columns, range(len(order) - len(columns), len(order)), strict=True))
        typed = [c for c in attributes if dict(iv.dtypes)[c] != "string"]
        record = F.struct(order_key(order).alias("order"), *typed)
        summary = milestones(
            iv, "interview_id", "status", "updated_at", MILESTONES,
            extra=[F.min(record).alias("first"), F.min("created_at").alias("created_datetime")],
        )
        first = [F.col(f"first.{c}" if c in typed else f"first.order.k{2 * texts[c] + 1}").alias(c) for c in attributes]
        return summary.select("interview_id", *first, "created_datetime", *[out for _, out in MILESTONES]).withColumnRenamed(
            "created_at", "first_created_at")

    def fact_with_keys(self) -> DataFrame:
        """The fact's rows before the final projection, keeping the first
        record's ``candidate_id``, ``interviewer_id`` and ``first_created_at``."""
        if "_fact" in self._histories:
            return self._histories["_fact"]
        out = self._fact_with_keys()
        if self.persist:
            out = materialize(out, "models")
            self._histories["_fact"] = out
        return out

    def _fact_with_keys(self) -> DataFrame:
        s = self.interview_summary()
        cand = self.history("candidates").select("candidate_id", "offset", "row_valid_from", "row_valid_to")
        emp = self.history("employees").select("employee_id", "offset", "row_valid_from", "row_valid_to")
        s = point_in_time_join(
            s, cand, event_key="candidate_id", history_key="candidate_id", event_time="first_created_at",
            take={"offset": "_cand_offset"},
        )
        return point_in_time_join(
            s, emp, event_key="interviewer_id", history_key="employee_id", event_time="first_created_at",
            take={"offset": "_emp_offset"},
        )

    @staticmethod
    def fact_columns(s: DataFrame) -> DataFrame:
        return s.select(
            F.col("interview_id").alias("id"),
            "candidate_type",
            F.col("_cand_offset").cast("long").alias("candidate_offset"),
            "status",
            F.col("_emp_offset").cast("long").alias("interviewer_offset"),
            "location",
            F.col("logged").alias("is_logged"),
            F.col("media_available").alias("is_media_available"),
            "run_type",
            F.col("interview_type").alias("type"),
            "media_status",
            "invite_answer_status",
            F.to_date("created_datetime").alias("created_date"),
            "created_datetime",
            *[out for _, out in MILESTONES],
            units_between("started_datetime", "finished_datetime", "minute").alias("interview_duration"),
            units_between("finished_datetime", "feedback_provided_datetime", "minute").alias("feedback_delay"),
        )

    def fct_interview(self) -> DataFrame:
        """Accumulating interview fact, one row per interview id.

        Attributes come from the earliest record; each milestone is the last
        time its status was seen; candidate and interviewer versions are
        those valid at the earliest record's creation time.
        """
        return self.fact_columns(self.fact_with_keys())
