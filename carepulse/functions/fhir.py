"""Column expressions for reading FHIR resources held as Spark variants.

Every helper returns a ``Column`` built from Spark's own variant functions, so
the work stays inside the JVM and no Python runs per row.  A missing path, a
JSON ``null`` or a value of the wrong shape yields SQL NULL rather than an
error: landed documents are dirty and one bad resource must not fail a job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def text(v: Column, path: str) -> Column:
    """The value at ``path`` as a string (numbers and booleans are rendered)."""
    return F.try_variant_get(v, path, "string")


def number(v: Column, path: str) -> Column:
    """The value at ``path`` as a double."""
    return F.try_variant_get(v, path, "double")


def flag(v: Column, path: str) -> Column:
    """The value at ``path`` as a boolean."""
    return F.try_variant_get(v, path, "boolean")


def whole_number(v: Column, path: str) -> Column:
    """The value at ``path`` rounded to a long; 1.5 becomes 2, never truncated."""
    return F.round(number(v, path)).cast("bigint")


def items(v: Column, path: str) -> Column:
    """The JSON array at ``path`` as ``array<variant>``; NULL if it is not an array."""
    return F.try_variant_get(v, path, "array<variant>")


def sub_document(v: Column, path: str) -> Column:
    """The JSON text of the sub-document at ``path``, carried through unchanged."""
    return F.to_json(F.try_variant_get(v, path, "variant"))


def instant(v: Column, path: str) -> Column:
    """An ISO-8601 date-time with offset read as an instant (TimestampType)."""
    return text(v, path).try_cast("timestamp")


def written_date(s: Column) -> Column:
    """The calendar date written at the start of an ISO-8601 text, offset ignored.

    ``2024-12-31T20:00:00-08:00`` is 31 December 2024 wherever the session
    runs, which is how measurement periods are judged.
    """
    return F.try_to_date(F.substring(s, 1, 10), "yyyy-MM-dd")


def strict_date(s: Column) -> Column:
    """A ``yyyy-MM-dd`` date; anything else (a bare year, junk, 30 February) is NULL."""
    return F.when(
        s.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(s, "yyyy-MM-dd")
    )


def coding(v: Column, concept_path: str, field: str) -> Column:
    """``field`` of the first coding of the CodeableConcept at ``concept_path``."""
    return text(v, f"{concept_path}.coding[0].{field}")


def reference_after(v: Column, path: str, delimiter: str) -> Column:
    """The part of ``path.reference`` after ``delimiter``.

    ``urn:uuid:<id>`` gives ``<id>``; a reference without the delimiter, such
    as ``Patient/<id>``, gives the empty string; no reference gives NULL.
    """
    return F.split_part(text(v, f"{path}.reference"), F.lit(delimiter), F.lit(2))


def uuid_ref(v: Column, path: str) -> Column:
    return reference_after(v, path, "urn:uuid:")


def bar_ref(v: Column, path: str) -> Column:
    return reference_after(v, path, "|")


def greatest_of(
    array: Column,
    keep: Callable[[Column], Column],
    value: Callable[[Column], Column],
) -> Column:
    """Greatest ``value(x)`` over the elements ``x`` of ``array`` with ``keep(x)``.

    Runs inside each row with higher-order functions: no explode, no shuffle.
    """
    return F.array_max(F.transform(F.filter(array, keep), value))


def nested_values(
    array: Column,
    keep_outer: Callable[[Column], Column],
    keep_inner: Callable[[Column], Column],
    value: Callable[[Column], Column],
) -> Column:
    """Values of inner children of the matching outer elements, flattened.

    Used for extensions inside extensions, such as the ``text`` child of the
    race extension or the ``latitude`` child of the geolocation extension.
    """
    inner = F.transform(
        F.filter(array, keep_outer),
        lambda x: F.coalesce(items(x, "$.extension"), F.array().cast("array<variant>")),
    )
    return F.transform(F.filter(F.flatten(inner), keep_inner), value)


def exists_where(array: Column, keep: Callable[[Column], Column]) -> Column:
    """True when some element satisfies ``keep``; never NULL."""
    return F.coalesce(F.exists(array, lambda x: F.coalesce(keep(x), F.lit(False))), F.lit(False))


def non_empty(array: Column) -> Column:
    return F.coalesce(F.size(array) > 0, F.lit(False))
