"""From exported pages to the typed issue table.

``listings`` -> ``flatten`` -> ``clean`` is a chain of narrow transformations:
no shuffle happens until a report groups or joins. The JSON field bag of each
listing is parsed once into a variant; every field is read from that variant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faena import config
from faena.functions import json_values, scalars


# -- projects and the field catalog -------------------------------------------------

def project_list(projects: DataFrame) -> DataFrame:
    """Projects with the name of their optional category."""
    return projects.select(
        "id", "key", "name", F.col("project_category.name").alias("category_name")
    )


def category_projects(projects: DataFrame, category: str = config.DEFAULT_CATEGORY) -> DataFrame:
    """Projects whose category name equals ``category`` exactly (archived ones kept)."""
    return projects.filter(F.col("project_category.name") == F.lit(category)).select(
        "id", "key", "name"
    )


def field_columns(catalog: DataFrame) -> DataFrame:
    """Each catalogued field with the report column its display name feeds."""
    mapping = F.create_map(*[
        F.lit(x) for pair in config.DISPLAY_NAME_COLUMNS.items() for x in pair
    ])
    return catalog.select(
        "id",
        "name",
        F.try_element_at(mapping, F.col("name")).alias("column_name"),
        F.col("id").isin(*config.REQUESTED_FIELDS).alias("requested"),
    )


def field_sources(catalog: DataFrame) -> list[tuple[str, str, str, list[str]]]:
    """(report column, display name, expected field id, ids that the catalog has under that name) of every column.

    The catalog is metadata of bounded size, so the few rows that name report columns are read here.
    """
    expected = {"CLAVE": "key", **dict(config.FIELD_COLUMNS)}
    names = config.COLUMN_DISPLAY_NAMES
    found: dict[str, list[str]] = {}
    for row in catalog.filter(F.col("name").isin(*names.values())).select("id", "name").distinct().collect():
        found.setdefault(row.name, []).append(row.id)
    return [(column, names[column], own, sorted(found.get(names[column], []))) for column, own in expected.items()]


def fields_by_catalog(catalog: DataFrame) -> tuple[tuple[str, str | None], ...]:
    """(report column, field id) as the catalog has it now: the expected id, else the only other one of that name.

    The id is None where the name is missing or several other fields share it.
    """
    out = []
    for column, _, expected, ids in field_sources(catalog):
        if column != "CLAVE":
            out.append((column, expected if expected in ids else ids[0] if len(ids) == 1 else None))
    return tuple(out)


# -- listings -----------------------------------------------------------------------

def listings(pages: DataFrame) -> DataFrame:
    """One row per issue listed in any page, repeats kept.

    ``issue_pos`` is the page's ``start_at`` plus the element's index in the
    page, so it is unique and orders the search rank.
    """
    return pages.select(
        "start_at", F.posexplode("issues").alias("pos", "issue")
    ).select(
        (F.col("start_at") + F.col("pos")).alias("issue_pos"),
        F.col("issue.id").alias("id"),
        F.col("issue.key").alias("key"),
        F.col("issue.fields").alias("fields"),
    )


def with_bag(listed: DataFrame) -> DataFrame:
    """Adds ``bag``, the parsed variant of the JSON field bag."""
    return listed.withColumn("bag", F.try_parse_json("fields"))


def select_fields(listed: DataFrame, field_ids=config.REQUESTED_FIELDS) -> DataFrame:
    """Keeps only the requested fields of each bag, as raw JSON text per field id.

    A field present with a JSON null keeps the text ``null``; an absent field is
    absent from the map.
    """
    bag = F.try_parse_json("fields")
    entries = F.array(*[
        F.struct(F.lit(fid).alias("key"), F.to_json(json_values.value_at(bag, fid)).alias("value"))
        for fid in field_ids
    ])
    kept = F.map_from_entries(F.filter(entries, lambda e: e["value"].isNotNull()))
    return listed.select("issue_pos", "key", kept.alias("fields_kept"))


def flatten(
    listed: DataFrame, keep_links: bool = False, columns: tuple[tuple[str, str | None], ...] = config.FIELD_COLUMNS
) -> DataFrame:
    """One flat row per listing, each requested field normalised under its column.

    The bag is parsed once and its requested fields read in one step into a
    struct; each column is then normalised from its own struct member. With
    ``keep_links`` the typed ``issuelinks`` list is kept as ``links``, from the
    same parse, so link edges need no second JSON pass. ``columns`` names the
    field of each column; without one, the column is null.
    """
    from faena.schemas import ISSUE_LINKS

    ids = [fid for _, fid in columns if fid] + (["issuelinks"] if keep_links else [])
    staged = listed.select(
        "issue_pos", "key",
        json_values.fields_struct(F.try_parse_json("fields"), ids).alias("f"),
    )
    parts: list[Column] = [F.col("issue_pos"), F.col("key")]
    cols: list[Column] = [F.col("issue_pos"), F.col("key").alias("CLAVE")]
    for i, (column, fid) in enumerate(columns):
        if fid is None:
            cols.append(F.lit(None).cast("bigint" if column in config.SECONDS_COLUMNS else "string").alias(column))
            continue
        value = F.col("f")[fid]
        if column in config.SECONDS_COLUMNS:
            parts.append(F.try_variant_get(value, "$", "bigint").alias(f"_s{i}"))
            cols.append(F.col(f"_s{i}").alias(column))
        else:
            obj, items = json_values.value_parts(value)
            parts += [value.alias(f"_v{i}"), obj.alias(f"_o{i}"), items.alias(f"_a{i}")]
            cols.append(json_values.normalise_parts(f"_v{i}", f"_o{i}", f"_a{i}").alias(column))
    if keep_links:
        parts.append(F.try_variant_get(F.col("f")["issuelinks"], "$", ISSUE_LINKS).alias("links"))
        cols.append(F.col("links"))
    return staged.select(*parts).select(*cols)


# -- typed issues -------------------------------------------------------------------

def clean(flat: DataFrame, cfg: config.ReportConfig = config.ReportConfig()) -> DataFrame:
    """The typed issue table every report shares.

    Dates are parsed to UTC, hours derived from seconds, the status grouped, and
    project, phase and work code taken from the key and the description.
    """
    typed = flat.select(
        "issue_pos", "CLAVE",
        scalars.project_of(F.col("CLAVE")).alias("SOLUCION"),
        "CENTRO",
        scalars.phase_of(F.col("DESCRIPCION")).alias("FASE"),
        "TITULO", "DESCRIPCION",
        scalars.parse_utc(F.col("INICIO")).alias("INICIO"),
        scalars.parse_utc(F.col("FIN")).alias("FIN"),
        scalars.parse_utc(F.col("LIMITE")).alias("LIMITE"),
        scalars.parse_utc(F.col("CREACION")).alias("CREACION"),
        "ACTUALIZACION", "ESTADO",
        scalars.work_code(F.col("DESCRIPCION")).alias("CLAVE_MCMI"),
        "TIPO", "SUBTIPO",
        scalars.seconds_to_hours(F.col("HBS_ESTIMADAS")).alias("HBS_ESTIMADAS"),
        scalars.seconds_to_hours(F.col("HBS_RESTANTES")).alias("HBS_RESTANTES"),
        scalars.status_group(F.col("ESTADO"), cfg.status_groups, cfg.status_default).alias("ESTADO_AGRUPADO"),
        "RESPONSABLE_SERVICIO", "TIPO_SERVICIO",
        "PRIORIDAD", "AGRUPADOR", "JUSTIFICACION_LIMITE",
        *[c for c in ("links",) if c in flat.columns],
    )
    extra = [c for c in ("links",) if c in flat.columns]
    return typed.select(
        *[c for c in typed.columns
          if c not in ("PRIORIDAD", "AGRUPADOR", "JUSTIFICACION_LIMITE", "links")],
        scalars.duration_days(F.col("INICIO"), F.col("FIN")).alias("DIAS"),
        "PRIORIDAD", "AGRUPADOR", "JUSTIFICACION_LIMITE",
        scalars.site_code(F.col("CENTRO"), F.col("CLAVE_MCMI")).alias("ICLAVE"),
        *extra,
    )


def in_scope(issues: DataFrame, scope_projects: DataFrame, project_col: str = "SOLUCION") -> DataFrame:
    """Rows whose project is one of ``scope_projects`` (exact key match).

    A semi-join against the project list; the planner broadcasts that list when
    its measured size is under the broadcast threshold.
    """
    keys = scope_projects.select(F.col("key").alias("_scope_key"))
    return issues.join(keys, F.col(project_col) == F.col("_scope_key"), "left_semi")
