"""Reference SQL (DuckDB dialect) for checking the Spark jobs independently.

Each ``<query>.sql`` file beside this module holds the final ``SELECT`` of one
query; queries over the clinical models share the common table expressions
of ``clinical_views.sql``.  The SQL reads the raw tables registered as views
under their own names and works straight on the JSON text, sharing no code
with the Spark jobs.

Some queries return JSON sub-documents, which are equal as parsed JSON but not
as text (the two engines order keys differently); they are marked and are
only returned when ``include_json`` is set, for comparisons that parse the
``*_json`` columns first.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_PRELUDE = "clinical_views.sql"
_USES_VIEWS = "-- uses clinical views"
_JSON_MARK = "-- json columns compare as parsed JSON"


def reference_queries(include_json: bool = False) -> dict[str, str]:
    """Query name → complete DuckDB statement."""
    prelude = (_HERE / _PRELUDE).read_text()
    out = {}
    for path in sorted(_HERE.glob("*.sql")):
        if path.name == _PRELUDE:
            continue
        body = path.read_text()
        if _JSON_MARK in body and not include_json:
            continue
        out[path.stem] = f"{prelude}\n{body}" if _USES_VIEWS in body else body
    return out
