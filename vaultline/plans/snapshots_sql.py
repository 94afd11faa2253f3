"""Reference SQL (DuckDB dialect) for the snapshot jobs, in closed form.

With a cumulative source, a key's snapshot gains a version exactly at the
batches whose best row for the key is strictly newer than every earlier
batch's (NULL lowest), or at the key's first batch; each version ends
when the next one starts. Tests compare this with the run-by-run jobs.
"""

from __future__ import annotations

from vaultline.plans import checks_sql as CS

_LOAD = "CAST(regexp_extract(_file, '_(\\d+)\\.[A-Za-z0-9]+$', 1) AS DECIMAL(38,0))"
_UPD = "TRY_CAST(_updated_micros AS DECIMAL(38,0))"


def _closed_form(key: str, rows: str, best_order: str, columns: str) -> str:
    return f"""
WITH per_batch AS (
  SELECT * FROM (
    SELECT r.*, {_LOAD} AS _load, {_UPD} AS _upd,
           row_number() OVER (PARTITION BY {key}, _file ORDER BY {best_order}) AS _rn
    FROM {rows} r
  ) x WHERE _rn = 1
),
ranked AS (
  SELECT *, max(_upd) OVER (PARTITION BY {key} ORDER BY _load, _file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              AS _prev_max,
            row_number() OVER (PARTITION BY {key} ORDER BY _load, _file) AS _seen
  FROM per_batch
),
versions AS (
  SELECT * FROM ranked WHERE _seen = 1 OR (_upd IS NOT NULL AND (_prev_max IS NULL OR _upd > _prev_max))
)
SELECT {columns}, make_timestamp(CAST(_upd AS BIGINT)) AS updated_at,
       make_timestamp(CAST(_upd AS BIGINT)) AS valid_from,
       make_timestamp(CAST(LEAD(_upd) OVER (PARTITION BY {key} ORDER BY _load, _file) AS BIGINT)) AS valid_to
FROM versions"""


_INTERVIEW_BEST = (
    f"{_UPD} DESC NULLS LAST, _file DESC NULLS LAST, "
    + ", ".join(f"{c} DESC NULLS LAST" for c in CS.INTERVIEW_COLUMNS if c != "_updated_micros")
)

SNAP_INTERVIEWS_SQL = _closed_form(
    "_offset", "interviews", _INTERVIEW_BEST, ", ".join(CS.INTERVIEW_COLUMNS) + ", _file"
)

_CANDIDATE_OTHERS = ["candidate_id", "primary_skill_id", "staffing_status", "english_level", "job_function_id",
                     "_created_micros"]
_CANDIDATE_BEST = (
    f"{_UPD} DESC NULLS LAST, TRY_CAST(_offset AS DECIMAL(38,0)) DESC NULLS LAST, _file DESC NULLS LAST, "
    + ", ".join(f"{c} DESC NULLS LAST" for c in _CANDIDATE_OTHERS)
)

SNAPSHOT_CANDIDATES_SQL = _closed_form(
    "candidate_id",
    "(SELECT * FROM candidates WHERE candidate_id IS NOT NULL AND _updated_micros IS NOT NULL)",
    _CANDIDATE_BEST,
    'candidate_id, _offset AS "offset", primary_skill_id, staffing_status, english_level, job_function_id',
)

REBUILD_SNAP_INTERVIEWS_SQL = SNAP_INTERVIEWS_SQL
