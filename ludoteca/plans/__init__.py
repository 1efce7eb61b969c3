"""Table builders: functions from input DataFrames to result DataFrames.

Where a result can also be stated in plain SQL, the statement sits beside the plans
as `<result name>.sql` (DuckDB dialect, over the raw tables as views); tests compare
the plan with it.
"""

from __future__ import annotations

from importlib import resources


def sql_statements() -> dict[str, str]:
    """Every `<name>.sql` statement next to the plans, by name."""
    here = resources.files(__name__)
    return {p.name[:-4]: p.read_text(encoding="utf-8")
            for p in here.iterdir() if p.name.endswith(".sql")}
