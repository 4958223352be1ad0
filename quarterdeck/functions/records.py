"""JSON text handling for source records: strict parsing, envelopes, typed fields.

Records come from a paged JSON API and from landed files. They are parsed
into Spark's VARIANT type and read field by field, so no Python touches a
record and every step stays in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


#: Text that counts as a number; casts alone would also take "1d", "NaN" and "Infinity".
NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_json_value(text: Column | str, kind: str | None = None) -> Column:
    """Parse text holding exactly one JSON value into a VARIANT, NULL if it does not.

    ``kind`` may be ``"object"`` or ``"array"`` to also require that kind. The
    parser skips what follows a first value, so the text must parse as the only
    element of an array, which is the value returned, and as the value of a field.
    """
    text = _col(text)
    alone = elements(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))))
    parsed = F.get(alone, F.lit(0))
    ok = (F.size(alone) == 1) & F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    if kind == "object":
        ok &= is_object(parsed)
    elif kind == "array":
        ok &= is_array(parsed)
    elif kind is not None:
        raise ValueError(f"unknown JSON kind {kind!r}")
    return F.when(ok, parsed)


def is_object(v: Column | str) -> Column:
    """True when the VARIANT holds a JSON object."""
    return F.try_variant_get(_col(v), "$", "map<string,variant>").isNotNull()


def is_array(v: Column | str) -> Column:
    """True when the VARIANT holds a JSON array."""
    return F.try_variant_get(_col(v), "$", "array<variant>").isNotNull()


def elements(v: Column | str, path: str = "$") -> Column:
    """The elements of the JSON array at ``path`` as ``array<variant>``."""
    return F.try_variant_get(_col(v), path, "array<variant>")


def unwrap(v: Column | str, key: str = "data") -> Column:
    """A record's ``key`` object when it holds one, else the record itself."""
    v = _col(v)
    inner = F.try_variant_get(v, f"$.{key}", "variant")
    return F.when(is_object(inner), inner).otherwise(v)


def fold_names(v: Column | str) -> Column:
    """A record whose field names can be looked up in upper or lower case.

    One with names in mixed case gets all names in upper case. Of names that
    differ only in case, the first in byte order with a value other than null counts.
    """
    v = _col(v)
    entries = F.map_entries(F.try_variant_get(v, "$", "map<string,variant>"))
    mixed = F.exists(entries, lambda e: (e.key != F.upper(e.key)) & (e.key != F.lower(e.key)))
    held = F.array_sort(
        F.filter(entries, lambda e: ~F.is_variant_null(e.value)),
        lambda a, b: F.when(a.key < b.key, -1).when(a.key > b.key, 1).otherwise(0),
    )
    names = F.array_distinct(F.transform(held, lambda e: F.upper(e.key)))
    values = F.transform(names, lambda n: F.filter(held, lambda e: F.upper(e.key) == n)[0].value)
    return F.when(mixed, F.to_variant_object(F.map_from_arrays(names, values))).otherwise(v)


def field(v: Column | str, name: str, dtype: str) -> Column:
    """Typed value of field ``name``, looked up upper case first, then lower case.

    JSON numbers and numeric strings become ``dtype`` (fractions truncate
    toward zero for integers); other text, missing keys and JSON null give
    NULL. For string columns a JSON string is kept exactly and a number or
    boolean becomes its JSON text.
    """
    v = _col(v)
    return F.coalesce(*[_typed(v, key, dtype) for key in _spellings(name)])


def _spellings(name: str) -> list[str]:
    upper, lower = name.upper(), name.lower()
    return [upper] if upper == lower else [upper, lower]


def _path(key: str) -> str:
    return f"$['{key}']"


def _typed(v: Column, key: str, dtype: str) -> Column:
    path = _path(key)
    if dtype == "string":
        return F.try_variant_get(v, path, "string")
    kind = F.schema_of_variant(F.try_variant_get(v, path, "variant"))
    text = F.trim(F.try_variant_get(v, path, "string"))
    # A numeric string such as "12.7" does not cast straight to an integer
    # type; read it as a decimal first so the fraction truncates like a number.
    from_text = F.when(
        text.rlike(NUMBER), F.coalesce(text.try_cast(dtype), text.try_cast("decimal(38,10)").try_cast(dtype))
    )
    is_number = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith(
        "DECIMAL"
    )
    return F.when(kind == "STRING", from_text).when(is_number, F.try_variant_get(v, path, dtype))


def typed_fields(v: Column | str, fields: Sequence[tuple[str, str]]) -> list[Column]:
    """Typed columns, one per ``(name, dtype)``, named by the upper-case field."""
    return [field(v, name, dtype).alias(name.upper()) for name, dtype in fields]


def field_sql(v: str, name: str, dtype: str) -> str:
    """``field`` as SQL text, for views that outlive the session; ``v`` names a VARIANT column."""
    if dtype == "string":
        return f"coalesce({', '.join(f"try_variant_get({v}, '$.{key}', 'string')" for key in _spellings(name))})"

    def typed(key: str) -> str:
        value, text = (f"try_variant_get({v}, '$.{key}', '{kind}')" for kind in ("variant", "string"))
        numeric = f"coalesce(try_cast(trim({text}) AS {dtype}), try_cast(try_cast(trim({text}) AS decimal(38,10)) AS {dtype}))"
        return (
            f"CASE WHEN schema_of_variant({value}) = 'STRING' THEN CASE WHEN trim({text}) RLIKE r'{NUMBER}' THEN {numeric} END "
            f"WHEN schema_of_variant({value}) RLIKE '^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)' THEN try_variant_get({v}, '$.{key}', '{dtype}') END"
        )

    return f"coalesce({', '.join(map(typed, _spellings(name)))})"
