"""Reference SQL for the jobs, runnable in DuckDB over the raw extracts.

Each job that can be stated in plain SQL has a ``<job>.sql`` file next to its
code. ``sql_for(job)`` prefixes it with the staged sources and the conformed
and literal star as common table expressions, so the statement reads the raw
tables (registered under their own names) and nothing else. The tests compare
every such job with its SQL.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_PREFIX_FILES = (_ROOT / "sources" / "staged_sources.sql", _ROOT / "plans" / "star_tables.sql")


def _strip_comments(text: str) -> str:
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip()


def sql_file(job: str) -> Path | None:
    for path in _ROOT.rglob(f"{job}.sql"):
        return path
    return None


def available() -> list[str]:
    skip = {p.stem for p in _PREFIX_FILES}
    return sorted(p.stem for p in _ROOT.rglob("*.sql") if p.stem not in skip)


def sql_for(job: str) -> str:
    """The full DuckDB statement of one job."""
    path = sql_file(job)
    if path is None:
        raise KeyError(job)
    return compose(path.read_text())


def compose(text: str) -> str:
    """Prefix a final query (which may start with its own WITH) with the star CTEs."""
    body = _strip_comments(text)
    prefix = "\n".join(_strip_comments(p.read_text()) for p in _PREFIX_FILES)
    if body[:14].upper() == "WITH RECURSIVE":
        body = ",\n" + body[14:]
        prefix = "WITH RECURSIVE" + prefix[len("WITH"):]
    elif body[:4].upper() == "WITH":
        body = ",\n" + body[4:]
    return f"{prefix}\n{body}"
