"""Normalisation of raw JSON field values to text.

The tracker returns each field as a scalar, an object or a list of objects. A
value is reduced to one text: an object gives its ``name`` if that key is present
(even when it is null), else its ``value``, else its ``id``, else its JSON text;
a list gives its items normalised, nulls skipped, joined by ", "; scalars give
their text. JSON null stays null and an empty result becomes null.

The expressions are written as SQL text and parsed once by Spark; they are the
same built-in expressions the Column API would build, with far fewer calls
between Python and the JVM while the plan is built.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An object's candidate keys read in one step: an absent key is SQL NULL, a key
# present with JSON null is a variant null, so presence is ``IS NOT NULL``.
NAMED = "struct<name: variant, value: variant, id: variant>"


def value_at(bag: Column, field_id: str) -> Column:
    """Raw variant of one field of a parsed field bag; SQL null when absent."""
    return F.try_variant_get(bag, f"$['{field_id}']", "variant")


def fields_struct(bag: Column, field_ids) -> Column:
    """All requested fields of a bag as one struct of variants, read in one pass.

    An absent field is SQL NULL; a field present with JSON null is a variant null.
    """
    members = ", ".join(f"`{fid}`: variant" for fid in field_ids)
    return F.try_variant_get(bag, "$", f"struct<{members}>")


def _text_sql(v: str) -> str:
    return f"(CASE WHEN NOT is_variant_null({v}) THEN CAST({v} AS STRING) END)"


def _object_or_scalar_sql(v: str) -> str:
    obj = f"try_variant_get({v}, '$', '{NAMED}')"
    return (
        f"(CASE WHEN {obj}.name IS NOT NULL THEN {_text_sql(f'{obj}.name')} "
        f"WHEN {obj}.value IS NOT NULL THEN {_text_sql(f'{obj}.value')} "
        f"WHEN {obj}.id IS NOT NULL THEN {_text_sql(f'{obj}.id')} "
        f"ELSE {_text_sql(v)} END)"
    )


def normalise_sql(v: str, obj: str, items: str) -> str:
    """SQL of the normalised text of value ``v`` whose keys ``obj`` and list ``items``
    (see ``value_parts``) are already columns."""
    joined = (
        f"array_join(filter(transform({items}, x -> {_object_or_scalar_sql('x')}), "
        f"y -> y IS NOT NULL), ', ')"
    )
    return (
        f"nullif(CASE WHEN {items} IS NOT NULL THEN {joined} "
        f"WHEN {obj}.name IS NOT NULL THEN {_text_sql(f'{obj}.name')} "
        f"WHEN {obj}.value IS NOT NULL THEN {_text_sql(f'{obj}.value')} "
        f"WHEN {obj}.id IS NOT NULL THEN {_text_sql(f'{obj}.id')} "
        f"ELSE {_text_sql(v)} END, '')"
    )


def value_parts(v: Column) -> tuple[Column, Column]:
    """The object keys and the list items of a value, to be projected once."""
    return F.try_variant_get(v, "$", NAMED), F.try_variant_get(v, "$", "array<variant>")


def normalise_parts(v: str, obj: str, items: str) -> Column:
    """Normalised text from the columns holding a value, its keys and its items."""
    return F.expr(normalise_sql(f"`{v}`", f"`{obj}`", f"`{items}`"))


def normalise_value(v: Column) -> Column:
    """Variant field value -> normalised text (see the module docstring).

    For one-off use on any variant column; ``flatten`` uses the SQL form.
    """
    obj, items = value_parts(v)
    return F.nullif(
        F.when(items.isNotNull(), F.array_join(F.filter(F.transform(items, _object_or_scalar), lambda y: y.isNotNull()), ", "))
        .when(obj["name"].isNotNull(), _text(obj["name"]))
        .when(obj["value"].isNotNull(), _text(obj["value"]))
        .when(obj["id"].isNotNull(), _text(obj["id"]))
        .otherwise(_text(v)),
        F.lit(""),
    )


def _text(v: Column) -> Column:
    return F.when(~F.is_variant_null(v), v.cast("string"))


def _object_or_scalar(v: Column) -> Column:
    obj = F.try_variant_get(v, "$", NAMED)
    return (
        F.when(obj["name"].isNotNull(), _text(obj["name"]))
        .when(obj["value"].isNotNull(), _text(obj["value"]))
        .when(obj["id"].isNotNull(), _text(obj["id"]))
        .otherwise(_text(v))
    )
