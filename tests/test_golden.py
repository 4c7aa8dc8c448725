"""The five reports on the hand-made export, against hand-derived values."""

from datetime import date, datetime

import pytest

from faena import jobs
from tests.sample_export import AS_OF, write_export


@pytest.fixture(scope="module")
def export_root(spark, tmp_path_factory):
    return write_export(spark, str(tmp_path_factory.mktemp("golden")))


def _nonzero(row, measures):
    return {m: round(row[m], 9) for m in measures if abs(row[m]) > 1e-12}


MEASURES = ["BACKLOG", "BLOQUEADA", "CERRADA", "EN_CURSO", "TOTAL_HBS_RESTANTES",
            "BACKLOG_EST", "BLOQUEADA_EST", "CERRADA_EST", "EN_CURSO_EST"]


def test_monthly_workload(spark, export_root):
    rows = jobs.monthly_workload(spark, export_root, as_of=AS_OF).collect()
    got = {(r.SOLUCION, r.CENTRO, r.MES): _nonzero(r, MEASURES) for r in rows}
    assert got == {
        ("ALFA", "H1", date(2024, 1, 1)): {"CERRADA_EST": 10.0},
        ("ALFA", "H1", date(2024, 2, 1)): {"CERRADA_EST": 10.0},
        ("ALFA", "H1", date(2024, 3, 1)): {"BACKLOG": 11.0, "TOTAL_HBS_RESTANTES": 11.0, "BACKLOG_EST": 22.0},
        ("ALFA", "H1", date(2024, 4, 1)): {"BACKLOG": 4.0, "BLOQUEADA": 5.0, "TOTAL_HBS_RESTANTES": 9.0,
                                           "BACKLOG_EST": 8.0, "BLOQUEADA_EST": 7.5},
        ("BETA", "H1, H2", date(2024, 3, 1)): {"EN_CURSO_EST": 2.0},
    }
    ids = {r.ID for r in rows}
    assert "ALFAH1" in ids and "BETAH1, H2" in ids


def test_monthly_workload_keep_null_centre(spark, export_root):
    rows = jobs.monthly_workload_keep_null_centre(spark, export_root, as_of=AS_OF).collect()
    null_rows = [r for r in rows if r.CENTRO is None]
    assert len(null_rows) == 1
    r = null_rows[0]
    assert (r.SOLUCION, r.MES, r.ID) == ("ALFA", date(2024, 3, 1), "ALFA")
    assert _nonzero(r, MEASURES) == {"BACKLOG": 2.0, "TOTAL_HBS_RESTANTES": 2.0, "BACKLOG_EST": 4.0}
    assert len(rows) == 6


def test_phase_matrix(spark, export_root):
    rows = {(r.SOLUCION, r.CENTRO): r.asDict() for r in jobs.phase_matrix(spark, export_root, as_of=AS_OF).collect()}
    assert set(rows) == {("ALFA", "H1"), ("ALFA", "H2"), ("BETA", "H1, H2")}
    nz = {k: {c: v for c, v in r.items() if c.endswith(("_DISP", "_BLK", "_CERR")) and v} for k, r in rows.items()}
    assert nz[("ALFA", "H1")] == {"IMP_DISP": 31, "IMP_BLK": 7, "PRE_CERR": 20}
    assert nz[("ALFA", "H2")] == {}
    assert nz[("BETA", "H1, H2")] == {"CON_DISP": 2}
    assert rows[("ALFA", "H1")]["ID"] == "ALFAH1"


def test_blocker_report(spark, export_root):
    rows = jobs.blocker_report(spark, export_root, as_of=AS_OF).collect()
    got = sorted((r.CLAVE, r.CLAVE_BLOQUEO, r.INICIO_BLOQUEO, r.DIAS) for r in rows)
    assert got == sorted([
        ("ALFA-3", "EXT-9", datetime(2024, 2, 29), 10),
        ("ALFA-3", "ALFA-2", datetime(2024, 2, 20), 19),
        ("BETA-2", None, None, None),
    ])


def test_blocker_comments(spark, export_root):
    rows = jobs.blocker_comments(spark, export_root, as_of=AS_OF).collect()
    got = sorted((r.CLAVE, r.FECHA_COMENTARIO, r.AUTOR_COMENTARIO, r.COMENTARIO) for r in rows)
    assert got == [
        ("ALFA-2", datetime(2024, 3, 9, 8), "u1", "e"),
        ("EXT-9", datetime(2024, 2, 25, 12), "u2", "d"),
    ]


def test_issue_register(spark, export_root):
    rows = jobs.issue_register(spark, export_root, as_of=AS_OF).collect()
    by_key = {r.CLAVE: r for r in rows}
    assert len(rows) == 9 and "EXT-9" not in by_key
    order = ["ALFA-1", "ALFA-2", "ALFA-3", "ALFA-4", "ALFA-5", "ALFA-6", "BETA-1", "BETA-2", "BETA-3"]
    assert [by_key[k].DIAS for k in order] == [19, 38, 9, 0, 37, 1, -1, None, 0]
    with_comment = {k: (r.FECHA_ULTIMO_COMENTARIO, r.AUTOR_ULTIMO_COMENTARIO, r.ULTIMO_COMENTARIO)
                    for k, r in by_key.items() if r.ULTIMO_COMENTARIO is not None}
    assert with_comment == {"ALFA-3": (datetime(2024, 3, 5, 9), "u2", "b")}
    rel = {k: r.RELACIONES for k, r in by_key.items() if r.RELACIONES is not None}
    assert rel == {"ALFA-3": "Clonada por: ALFA-1; Depende de: EXT-9, ALFA-2", "ALFA-2": "Depende de: ALFA-1"}
    assert by_key["ALFA-1"].CLAVE_MCMI == "MC-PRE-A-1.2"
    assert by_key["ALFA-5"].FASE == "pre"
    assert by_key["BETA-3"].CENTRO == "H1, H2"


def test_category_is_exact(spark, export_root):
    keys = {r.key for r in jobs.category_projects(spark, export_root).collect()}
    assert keys == {"ALFA", "BETA"}


def test_field_catalog_shared_names(spark, export_root):
    rows = {r.id: r for r in jobs.read_field_catalog(spark, export_root).collect()}
    assert rows["customfield_12303"].column_name == "FIN" and rows["customfield_99"].column_name == "FIN"
    assert rows["customfield_12303"].requested and not rows["customfield_99"].requested
