"""DuckDB SQL stating what each query returns, used to test the Spark jobs.

Each file in sql/ is one SELECT over the stored tables (registered as views
under their table names) or over other files' results, which it names in a
leading `-- needs:` line.  reference_sql() inlines those as CTEs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"

# Queries whose result is, by definition, another query's result.
SAME_RESULT_AS = {
    "nightly_transform": "features_daily",
    "stream_news_daily_counts": "news_daily_counts",
    "stream_latest_predictions": "latest_predictions",
}


def _read(name: str) -> tuple[str, list[str]]:
    text = (SQL_DIR / f"{name}.sql").read_text()
    needs: list[str] = []
    body_lines = []
    for line in text.splitlines():
        if line.startswith("-- needs:"):
            needs = [n.strip() for n in line[len("-- needs:"):].split(",") if n.strip()]
        else:
            body_lines.append(line)
    return "\n".join(body_lines).strip(), needs


def _dependency_order(name: str, seen: list[str]) -> None:
    for dep in _read(name)[1]:
        if dep not in seen:
            _dependency_order(dep, seen)
            seen.append(dep)


def available() -> list[str]:
    """Names of the queries that have reference SQL (helper results excluded)."""
    helpers = {"news_articles", "first_loads", "realized_calls"}
    names = sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in helpers)
    return names + sorted(SAME_RESULT_AS)


def reference_sql(name: str) -> str:
    """A standalone DuckDB query for `name`."""
    name = SAME_RESULT_AS.get(name, name)
    body, _ = _read(name)
    order: list[str] = []
    _dependency_order(name, order)
    if not order:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{_read(dep)[0]}\n)" for dep in order)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"
