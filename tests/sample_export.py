"""A small hand-made export with known report values.

Projects ALFA and BETA are in the report category; EXT has no category. The
rows are invented for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime

from faena import config, schemas

AS_OF = datetime(2024, 3, 10, 12, 0, 0)
CATEGORY = "PROYECTOS AREA IMPLANTACIONES"

# key, status, type, subtype, centre (list for several), description, start, end, est s, rem s
ISSUES = [
    ("ALFA-1", "Cerrada", "Tarea general", None, "H1", "mc-PRE-a-1.2#x", "2024-01-22", "2024-02-10", 72000, 0),
    ("ALFA-2", "Abierta", "Tarea general", "Tarea", "H1", "mc-IMP-a-2#x", "2024-03-01", "2024-04-08", 108000, 54000),
    ("ALFA-3", "Pdte. Información", "Tarea general", "Tarea", "H1", "mc-IMP-a-3#x", "2024-04-01", "2024-04-10", 27000, 18000),
    ("ALFA-4", "Resuelta", "Tarea general", "Hito", "H1", "mc-IMP-a-4#x", "2024-03-15", "2024-03-15", 6300, 6300),
    ("ALFA-5", "En curso", "Tarea general", "Tarea", "H2", "mc-pre-a-5#x", "2024-02-01", "2024-03-09", 36000, 36000),
    ("ALFA-6", "Abierta", "Tarea general", "Tarea", None, "sin codigo", "2024-03-20", "2024-03-21", 14400, 7200),
    ("BETA-1", "Cerrada", "Tarea general", "Tarea", "H1", "mc-ARR-b-1#x", "2024-02-10", "2024-02-09", 3600, 0),
    ("BETA-2", "Pdte. Información", "Incidencia", None, "H1", None, None, None, None, 3600),
    ("BETA-3", "En curso", "Tarea general", "Tarea", ["H1", "H2"], "mc-CON-b-3#x", "2024-03-10", "2024-03-10", 7200, None),
    ("EXT-9", "Cerrada", "Tarea general", "Tarea", "H1", "externa", "2024-01-01", "2024-01-02", 3600, 0),
]

# origin -> links in order: (relation label, side, target); side picks inward/outward
LINKS = {
    "ALFA-3": [("Depende de", "out", "EXT-9"), ("Clonada por", "in", "ALFA-1"), None, ("Depende de", "out", "ALFA-2")],
    "ALFA-2": [("Depende de", "out", "ALFA-1")],
}

COMMENTS = [
    ("ALFA-3", 0, "2024-03-01T10:00:00.000+0100", "u1", "a"),
    ("ALFA-3", 1, "2024-03-05T10:00:00.000+0100", "u2", "b"),
    ("EXT-9", 0, "2024-02-25T12:59:59.000+0100", "u1", "c"),
    ("EXT-9", 1, "2024-02-25T13:00:00.000+0100", "u2", "d"),
    ("ALFA-2", 0, "2024-03-09T09:00:00.000+0100", "u1", "e"),
    ("ALFA-1", 0, "2024-03-09T09:00:00.000+0100", "u1", "f"),
]


def _link(i, spec):
    if spec is None:
        return {"id": str(900 + i), "type": {"name": "Otra", "inward": "x", "outward": "y"}}
    label, side, target = spec
    other = "Bloquea a" if label == "Depende de" else "Clona a"
    if side == "out":
        return {"id": str(900 + i), "type": {"name": "t", "inward": other, "outward": label},
                "outwardIssue": {"id": "1", "key": target}}
    return {"id": str(900 + i), "type": {"name": "t", "inward": label, "outward": other},
            "inwardIssue": {"id": "1", "key": target}}


def fields_of(row):
    key, status, itype, sub, centre, desc, start, end, est, rem = row
    created = "2024-03-01T00:30:00.000+0100" if key == "EXT-9" else "2024-02-20T10:00:00.000+0100"
    centres = None if centre is None else (
        [{"value": c, "id": c} for c in centre] if isinstance(centre, list) else {"value": centre, "id": "1"}
    )
    return json.dumps({
        "summary": f"Resumen {key}",
        "status": {"name": status, "id": "1"},
        "issuetype": {"name": itype, "id": "2"},
        "priority": {"name": "Media", "id": "3"},
        "description": desc,
        "created": created,
        "updated": "2024-03-02T10:00:00.000+0100",
        "timeoriginalestimate": est,
        "timeestimate": rem,
        "customfield_16301": centres,
        "customfield_12001": None if sub is None else {"value": sub, "id": "4"},
        "customfield_12302": start,
        "customfield_12303": end,
        "customfield_16100": {"name": "resp", "key": "resp", "displayName": "Resp", "active": True},
        "customfield_16000": {"value": "Servicio", "id": "5"},
        "customfield_16002": ["G1"],
        "issuelinks": [_link(i, s) for i, s in enumerate(LINKS.get(key, []))],
    }, ensure_ascii=False)


def write_export(spark, folder: str) -> str:
    projects = [
        ("1", "ALFA", "Alfa", ("10", CATEGORY, None), False),
        ("2", "BETA", "Beta", ("10", CATEGORY, None), True),
        ("3", "EXT", "Externo", None, False),
        ("4", "OLD", "Antiguo", ("11", "Proyectos Area Implantaciones", None), False),
    ]
    spark.createDataFrame(projects, schemas.PROJECTS).write.parquet(f"{folder}/projects.parquet")
    ids = {"CLAVE": "key", **dict(config.FIELD_COLUMNS)}
    catalog = [(ids[c], name, ids[c].startswith("customfield_"), "any") for c, name in config.COLUMN_DISPLAY_NAMES.items()]
    catalog.append(("customfield_99", "Fecha Fin", True, "date"))
    spark.createDataFrame(catalog, schemas.FIELD_CATALOG).write.parquet(f"{folder}/field_catalog.parquet")
    issues = [(str(i), r[0], fields_of(r)) for i, r in enumerate(ISSUES)]
    pages = [
        (0, 100, len(issues), datetime(2024, 3, 10, 23), issues[:6]),
        (100, 100, len(issues), datetime(2024, 3, 10, 23, 1), issues[6:]),
    ]
    spark.createDataFrame(pages, schemas.ISSUE_PAGES).write.parquet(f"{folder}/issue_pages.parquet")
    comments = [
        (1000 + i, k, p, c, None, (f"id-{a}", a, True), b, None, datetime(2024, 3, 10, 22))
        for i, (k, p, c, a, b) in enumerate(COMMENTS)
    ]
    spark.createDataFrame(comments, schemas.ISSUE_COMMENTS).write.parquet(f"{folder}/issue_comments.parquet")
    return folder
