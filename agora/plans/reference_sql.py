"""Reference SQL for the jobs, for checking them with DuckDB.

Each ``sql/<query>.sql`` states a query's result directly over the source
tables registered as views under their own names, without the rewrites the
Spark jobs use (no pre-aggregation, no guarded broadcasts), so comparing the
two checks those rewrites. Placeholders such as ``{common}`` expand to shared view blocks.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


# Shared view blocks: placeholder -> file.
SHARED = {
    "{common}": "_retail_common.sql",
    "{conformed}": "_conformed.sql",
    "{eligible}": "_eligible.sql",
    "{sweep}": "_sweep.sql",
    "{current}": "_current.sql",
    "{audits}": "_audits.sql",
}


def expand(text: str, sql_dir: Path = SQL_DIR) -> str:
    """Replace the shared-view placeholders of a reference query."""
    for placeholder, file_name in SHARED.items():
        if placeholder in text:
            block = (SQL_DIR / file_name).read_text()
            block = "\n".join(line for line in block.splitlines() if not line.startswith("--"))
            text = text.replace(placeholder, block)
    return text


def reference_sql(name: str, sql_dir: Path = SQL_DIR) -> str:
    return expand((sql_dir / f"{name}.sql").read_text())


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
