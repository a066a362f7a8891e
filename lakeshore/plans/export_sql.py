"""Reference SQL (DuckDB dialect) for the export layers, used to test the jobs.

``EXPORT_LAYERS_SQL`` is a list of common table expressions over a view
``staff_exports``:

* ``clean``  - markers and padding removed (silver_missing_markers)
* ``typed``  - typed silver rows with ``export_date`` (silver_typed_cast)
* ``snap``   - one row per (export_date, employee_id) (a snapshot)
* ``latest`` - the snapshot of the greatest export date (current employees)

Query SQL constants elsewhere start with ``"WITH " + EXPORT_LAYERS_SQL``.
"""

from __future__ import annotations

from lakeshore.functions.cleaning import MONTHS
from lakeshore.sources.exports import EXPORT_COLUMNS

_BLANKS = "' ' || chr(9)"
_MONTH_LIST = "[" + ", ".join(f"'{m}'" for m in MONTHS) + "]"


def _clean(c: str) -> str:
    t = f"trim({c}, {_BLANKS})"
    return f"CASE WHEN {t} NOT IN ('', '-') THEN {t} END AS {c}"


def clean_exports_sql(source: str = "staff_exports", keep: str = "") -> str:
    """The ``clean`` expression over ``source``; ``keep`` lists extra columns to carry."""
    return (
        f"clean AS (SELECT {keep}source_file, line_no, loaded_at, "
        + ", ".join(_clean(c) for c in EXPORT_COLUMNS)
        + f" FROM {source})"
    )


CLEAN_EXPORTS_SQL = clean_exports_sql()

EXPORT_DATE_SQL = (
    "CAST(try_strptime(nullif(regexp_extract(source_file, '([0-9]{8})[^/]*$', 1), ''), '%Y%m%d') AS DATE)"
)

_MONTH_POS = f"coalesce(list_position({_MONTH_LIST}, upper(substr(hire_date, 4, 3))), 0)"
_YY = "CAST(substr(hire_date, 8, 2) AS INTEGER)"
HIRE_DATE_SQL = (
    "CASE WHEN regexp_full_match(hire_date, '[0-9]{2}-[A-Za-z]{3}-[0-9]{2}') "
    f"AND {_MONTH_POS} > 0 THEN CAST(try_strptime("
    f"CAST(CASE WHEN {_YY} >= 69 THEN 1900 + {_YY} ELSE 2000 + {_YY} END AS VARCHAR) || '-' "
    f"|| lpad(CAST({_MONTH_POS} AS VARCHAR), 2, '0') || '-' || substr(hire_date, 1, 2), '%Y-%m-%d') AS DATE) END"
)


def _int(c: str, t: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[0-9]+') THEN TRY_CAST({c} AS {t}) END"


def _dec(c: str, p: int) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[0-9]+(\\.[0-9]{{1,2}})?') THEN TRY_CAST({c} AS DECIMAL({p},2)) END"


def typed_exports_sql(keep: str = "") -> str:
    """The ``typed`` expression over ``clean``; ``keep`` lists extra columns to carry."""
    return (
        f"typed AS (SELECT {keep}{EXPORT_DATE_SQL} AS export_date, source_file, line_no, loaded_at, "
        f"{_int('employee_id', 'BIGINT')} AS employee_id, first_name, last_name, email, phone_number, "
        f"{HIRE_DATE_SQL} AS hire_date, job_id, {_dec('salary', 12)} AS salary, "
        f"{_dec('commission_pct', 4)} AS commission_pct, {_int('manager_id', 'BIGINT')} AS manager_id, "
        f"{_int('department_id', 'INTEGER')} AS department_id FROM clean)"
    )


TYPED_EXPORTS_SQL = typed_exports_sql()

SNAPSHOTS_SQL = (
    "snap AS (SELECT export_date, employee_id, first_name, last_name, email, phone_number, hire_date, "
    "job_id, salary, commission_pct, manager_id, department_id FROM typed WHERE employee_id IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY export_date, employee_id "
    "ORDER BY loaded_at DESC, line_no DESC, source_file DESC) = 1)"
)

LATEST_SQL = (
    "latest AS (SELECT * FROM snap WHERE export_date = "
    "(SELECT max(export_date) FROM snap))"
)

EXPORT_LAYERS_SQL = ", ".join([CLEAN_EXPORTS_SQL, TYPED_EXPORTS_SQL, SNAPSHOTS_SQL, LATEST_SQL])

# Salary band of the ``salary`` column, as in ``lakeshore.functions.privacy.band``.
SALARY_BAND_SQL = (
    "CASE WHEN salary IS NULL THEN NULL WHEN salary < 3000 THEN '< 3000' "
    "WHEN salary < 5000 THEN '3000–4999' WHEN salary < 8000 THEN '5000–7999' "
    "WHEN salary < 12000 THEN '8000–11999' ELSE '12000+' END"
)
