"""Reference SQL of the jobs whose result can be stated exactly.

Each ``sql/<job>.sql`` file states one job's result in DuckDB SQL over the
raw tables (``speeches``, ``members``, ``stopword_lines``,
``event_phases``), on top of the shared definitions in
``sql/speech_base.sql``. The test suite runs both and compares.

Statements over Greek stems call ``greek_stem(term)``; whoever runs them
registers :func:`corpuslens.functions.greek_stem.stem` under that name
(DuckDB: ``create_function``).
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
BASE = "speech_base"
STEMMER_FUNCTION = "greek_stem"


def reference_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != BASE)


def reference_sql(name: str) -> str:
    """Complete DuckDB statement for job ``name``."""
    base = (SQL_DIR / f"{BASE}.sql").read_text()
    body = (SQL_DIR / f"{name}.sql").read_text().strip()
    base_lines = [ln for ln in base.splitlines() if not ln.lstrip().startswith("--")]
    return "WITH " + "\n".join(base_lines).strip() + "\n" + body + "\n"


def uses_stemmer(name: str) -> bool:
    """Whether job ``name``'s statement needs the stemmer function."""
    return f"{STEMMER_FUNCTION}(" in (SQL_DIR / f"{name}.sql").read_text()
