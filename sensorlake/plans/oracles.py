"""DuckDB statements that state what some jobs return, over the same input
tables registered as views under their names.  They are independent
second implementations, used to test the Spark jobs."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_INPUTS = "_inputs.sql"


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.name != _INPUTS)


def statement(name: str) -> str:
    """The full statement for ``name``: the shared decoded inputs as CTEs,
    then the query."""
    return with_inputs((SQL_DIR / f"{name}.sql").read_text())


def with_inputs(body: str) -> str:
    """Prefix a query over the decoded inputs with their definitions."""
    inputs = (SQL_DIR / _INPUTS).read_text()
    lines = [ln for ln in inputs.splitlines() if not ln.startswith("--")]
    shared = "WITH " + "\n".join(lines)
    stripped = body.lstrip()
    if stripped[:5].upper() == "WITH ":
        return shared + ",\n" + stripped[5:]
    return shared + "\n" + body


def statements() -> dict[str, str]:
    return {n: statement(n) for n in names()}


def register_tables(con, tables_dir: str, tables=("reading_log", "announcement_log", "sensor_configs", "families",
                                                  "stat_requests")) -> None:
    """Register each input table of ``tables_dir`` as a DuckDB view."""
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        path = Path(tables_dir) / f"{t}.parquet"
        con.execute(f"CREATE OR REPLACE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
