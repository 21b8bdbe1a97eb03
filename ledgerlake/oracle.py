"""DuckDB SQL that states the result of some queries, for comparison in tests.

Each statement lives in a ``.sql`` file beside the code of its query and reads
the landing tables as views named after them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def _load() -> dict[str, str]:
    out = {}
    for path in sorted(_HERE.rglob("*.sql")):
        out[path.stem] = path.read_text()
    return out


ORACLE_SQL = _load()
