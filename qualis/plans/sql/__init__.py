"""Reference SQL (DuckDB dialect) stating what the queries return.

One ``<query>.sql`` file per query; files starting with ``_`` are shared parts.  A file may use another file's result
as a subquery by writing ``{{other_query}}``; the placeholder is replaced by
that file's SQL.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def _body(name: str) -> str:
    text = (HERE / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: _body(m.group(1)), text)


def reference_sql() -> dict[str, str]:
    """Every query's reference SQL, with includes expanded."""
    return {p.stem: _body(p.stem) for p in sorted(HERE.glob("*.sql")) if not p.stem.startswith("_")}
