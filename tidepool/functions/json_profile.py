"""Reading the customer profile, a JSON document kept in a string column.

Three ways are offered, matching the three ways the data is used:

- ``json_path``: one value by path, like ``profile:address:country``.  The text is
  parsed to a VARIANT first, so an invalid document gives null for every path
  instead of a value read before the point where the text breaks.
- ``parse_like_sample``: the whole document as a struct shaped like a sample
  document (``from_json`` with ``schema_of_json``), fields in alphabetical order.
- ``rescue_parse``: declared fields parsed, and every other top-level field, or one
  whose value has the wrong JSON type, kept as compact JSON text.

All of them are JVM expressions; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A made-up sample profile; its shape is the parse schema (``schema_of_json`` of it).
SAMPLE_PROFILE = (
    '{"first_name":"text","last_name":"text","gender":"text",'
    '"address":{"street":"text","city":"text","country":"text"}}'
)

#: Declared profile fields and the JSON type each must have to be parsed rather than rescued.
DECLARED_PROFILE_FIELDS = {
    "first_name": "string",
    "last_name": "string",
    "gender": "string",
    "address": "struct<street:string,city:string,country:string>",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _alone_in_object(text: Column | str) -> Column:
    """The JSON text as the only entry of the array ``d`` of a VARIANT object; null when it is null or not valid JSON.

    The parser stops after the first value it reads.  Inside an array it has to read on,
    so text that goes on after its value is found out.  Such text could close the array and
    what is around it by itself, so it is read in two surroundings that close differently.
    Text without a closing bracket cannot do that, and is read once.
    """
    in_object = F.try_parse_json(F.concat(F.lit('{"d":['), _col(text), F.lit("]}")))
    in_array = F.try_parse_json(F.concat(F.lit("[["), _col(text), F.lit("]]")))
    stays_inside = ~F.contains(_col(text), F.lit("]")) | in_array.isNotNull()
    alone = F.try_variant_get(in_object, "$.d[1]", "variant").isNull() & stays_inside
    return F.when(alone, in_object)


def as_variant(text: Column | str) -> Column:
    """The JSON text as a VARIANT; null when it is null or not valid JSON."""
    return F.try_variant_get(_alone_in_object(text), "$.d[0]", "variant")


def json_path(text: Column | str, path: str, type_: str = "string") -> Column:
    """Value at a ``$.a.b`` path of JSON text, cast to ``type_``.

    Null when the text is null or invalid, when the path is missing, or when the
    value cannot be cast.  JSON strings come out unescaped.
    """
    return F.try_variant_get(_alone_in_object(text), f"$.d[0]{path.removeprefix('$')}", type_)


def parse_like_sample(text: Column | str, sample: str = SAMPLE_PROFILE) -> Column:
    """Struct parsed with the shape of ``sample``; null when the text is not valid JSON.

    ``from_json`` alone would return partly filled structs for a truncated document,
    so validity is decided by a full parse first.
    """
    c = _col(text)
    parsed = F.from_json(c, F.schema_of_json(F.lit(sample)))
    return F.when(as_variant(c).isNotNull(), parsed)


def _fits(name: str, type_: str, value: Column) -> Column:
    """Whether a top-level JSON value fits the declared type (null always fits)."""
    kind = F.schema_of_variant(value)
    if type_ == "string":
        return kind.isin("STRING", "VOID")
    if type_ in ("bigint", "int"):
        return kind.isin("BIGINT", "VOID")
    if type_ == "boolean":
        return kind.isin("BOOLEAN", "VOID")
    if type_ == "double":
        return kind.isin("BIGINT", "DOUBLE", "VOID") | kind.startswith("DECIMAL")
    if type_.startswith("struct"):
        return kind.startswith("OBJECT") | (kind == "VOID")
    return F.lit(True)


def rescued_fields(text: Column | str, declared: dict[str, str] = DECLARED_PROFILE_FIELDS) -> Column:
    """Compact JSON object of the top-level fields that are undeclared or mistyped.

    Fields keep their input order.  Null when there are none, and null when the text
    is null or invalid JSON.
    """
    c = _col(text)
    fields = F.from_json(c, "map<string,variant>")

    def keep(key: Column, value: Column) -> Column:
        expr = F.lit(True)
        for name, type_ in declared.items():
            expr = F.when(key == name, ~_fits(name, type_, value)).otherwise(expr)
        return expr

    rescued = F.map_filter(fields, keep)
    valid = as_variant(c).isNotNull()
    return F.when(valid & (F.size(rescued) > 0), F.to_json(rescued))


def declared_field(text: Column | str, name: str, type_: str) -> Column:
    """One declared top-level field; null when absent, mistyped or the text is invalid."""
    value = F.try_variant_get(as_variant(text), f"$.{name}", "variant")
    return F.when(_fits(name, type_, value), F.try_variant_get(value, "$", type_))
