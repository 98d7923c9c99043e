"""DuckDB reference queries, stored alongside the jobs, that independently define each job's expected output."""

from pathlib import Path


def get_sql_statements() -> dict[str, str]:
    """Return SQL statements keyed by job name. Each reads the input tables through views of the same names."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.rglob("*.sql"))
    }
