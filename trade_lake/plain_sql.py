"""Independent reference implementations of the jobs, in plain SQL for DuckDB.

Each query is named after its job and stored in the `sql` directory next to the job's module. It is written for
clarity rather than scale, and reads views named after the input tables. Tests compare its output to the job's.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable
from pathlib import Path

from trade_lake import model

_SHARED_SQL_DIR = Path(__file__).parent / "sources" / "sql"


def build_job_sql(job: Callable) -> str | None:
    """Build the full reference query for a job with default parameters, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    if not path.exists():
        return None
    ctes = [
        f"lines AS ({_build_typed_fields_sql('customs_lines')})",
        f"amendments AS ({_build_typed_fields_sql('customs_amendments')})",
        _read(_SHARED_SQL_DIR / "shared_relations.sql"),
    ]
    return f"WITH {', '.join(ctes)} SELECT * FROM ({_read(path)})"


def _build_typed_fields_sql(source_table: str) -> str:
    def format_sql_list(fields: Iterable[str]) -> str:
        return ", ".join(f"'{field}'" for field in fields)

    return _read(_SHARED_SQL_DIR / "typed_fields.sql").format(
        source=source_table,
        amounts=format_sql_list(model.AMOUNT_FIELDS),
        cents=format_sql_list(
            field
            for field in model.AMOUNT_FIELDS
            if model.amount_type(field) == model.MONEY_TYPE
        ),
        dates=format_sql_list(model.DATE_FIELDS),
        numbers=format_sql_list(model.NUMBER_FIELDS),
        countries=format_sql_list(model.COUNTRY_FIELDS),
    )


def _read(path: Path) -> str:
    return path.read_text(encoding="utf-8")
