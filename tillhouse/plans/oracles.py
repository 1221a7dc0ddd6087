"""Reference SQL for queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file next to this module is a DuckDB statement over the
landed tables, registered as views under their names; tests compare the Spark job
with it. Statements share building blocks from ``sql/shared/<name>.sql``; a file
names the blocks it uses on a first line ``-- with: a, b``, and each block is
placed in front of the statement as a common table expression.
"""

from __future__ import annotations

import re
from importlib import resources

_WITH = re.compile(r"^--\s*with:\s*(.+)$", re.M)


def _folder():
    return resources.files("tillhouse.plans").joinpath("sql")


def _uses(text: str) -> list[str]:
    m = _WITH.search(text)
    return [n.strip() for n in m.group(1).split(",") if n.strip()] if m else []


def _expand(text: str, shared: dict[str, str]) -> str:
    order: list[str] = []

    def visit(name: str) -> None:
        if name in order:
            return
        for dep in _uses(shared[name]):
            visit(dep)
        order.append(name)

    for name in _uses(text):
        visit(name)
    if not order:
        return text
    ctes = ",\n".join(f"{name} AS (\n{shared[name].strip()}\n)" for name in order)
    return f"WITH {ctes}\nSELECT * FROM (\n{text.strip()}\n) AS result"


# Landed tables that arrive over time and the column saying when each row landed.
_LANDING_TIME = {
    "pos_sales_extract": "landed_at", "crm_customer_changes": "landed_at", "erp_category_files": "landed_at",
    "erp_subcategory_responses": "fetched_at", "fin_currency_pages": "fetched_at",
}


def _as_of_cutoff(statement: str, cutoff: str) -> str:
    """``statement`` run over the landed tables as they stood before ``cutoff``.

    Each time-stamped table is shadowed by a common table expression of the same
    name that filters the real view (``main.<table>``) on its landing time.
    """
    shadows = ",\n".join(f"{t} AS (SELECT * FROM main.{t} WHERE {c} < TIMESTAMP '{cutoff}')"
                         for t, c in _LANDING_TIME.items())
    body = statement.strip()
    if body.upper().startswith("WITH "):
        return f"WITH {shadows},\n{body[5:]}"
    return f"WITH {shadows}\n{body}"


def _row_count_changes(bronze_counts: str, cutoff: str = "2024-01-01 00:00:00") -> str:
    before = _as_of_cutoff(bronze_counts, cutoff)
    return (f"SELECT coalesce(a.table_name, b.table_name) AS table_name, coalesce(b.row_count, 0) AS rows_before,\n"
            f"       coalesce(a.row_count, 0) AS rows_after, coalesce(a.row_count, 0) - coalesce(b.row_count, 0) AS change\n"
            f"FROM ({bronze_counts}) AS a FULL JOIN ({before}) AS b ON a.table_name = b.table_name")


def oracle_statements() -> dict[str, str]:
    """Query name -> complete DuckDB statement, for every statement shipped with the package.

    ``load_row_count_changes`` is composed from the bronze row-count statement: once
    over everything landed and once over what had landed before 2024-01-01.
    """
    folder = _folder()
    shared = {p.name[:-4]: p.read_text(encoding="utf-8")
              for p in folder.joinpath("shared").iterdir() if p.name.endswith(".sql")}
    out = {}
    for item in sorted(folder.iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = _expand(item.read_text(encoding="utf-8"), shared)
    if "bronze_ingest" in out:
        counts = f"SELECT table_name, row_count FROM ({out['bronze_ingest']}) AS counts"
    return out
