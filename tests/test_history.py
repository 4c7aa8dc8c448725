"""Periods rebuilt from change logs against a plain replay. All changes are invented for these tests."""

import random
from datetime import datetime, timedelta

from faena import schemas
from faena.operators import history

START = datetime(2024, 1, 1)


def _changes(seed: int, issues: int = 40) -> list[tuple]:
    """Random logs with ties, repeated values and fields of no interest; issue A-0 has most of the entries."""
    draw, rows = random.Random(seed), []
    for n in range(1500):
        issue = "A-0" if draw.random() < 0.4 else f"A-{draw.randrange(issues)}"
        at = START + timedelta(hours=draw.randrange(2000), microseconds=draw.choice([0, 1]))
        field = draw.choice(["status", "customfield_16100", "priority"])
        value = draw.choice(["Abierta", "Cerrada", "Pdte. Información", "En curso", None])
        rows.append((n, issue, at, field, "x", "x", value and value[:2], value))
    draw.shuffle(rows)
    return rows


def _replay(rows: list[tuple]) -> list[tuple]:
    """(issue, from, to, status, responsible id and name), one entry after the other."""
    out = []
    for issue in sorted({row[1] for row in rows}):
        status, person, periods = None, (None, None), []
        own = sorted((row for row in rows if row[1] == issue), key=lambda row: (row[2], row[0]))
        for at in sorted({row[2] for row in own}):
            for row in own:
                if row[2] == at and row[3] == "status":
                    status = (row[7],)
                elif row[2] == at and row[3] == "customfield_16100":
                    person = row[6:8]
            if status and (not periods or periods[-1][1] != (*status, *person)):
                periods.append((at, (*status, *person)))
        ends = [at for at, _ in periods[1:]] + [None]
        out += [(issue, at, end, *values) for (at, values), end in zip(periods, ends)]
    return out


def _order(row):
    return row[:2]


def test_periods_equal_a_replay(spark):
    rows = _changes(1)
    found = history.issue_history(spark.createDataFrame(rows, schemas.ISSUE_CHANGES).repartition(5))
    got = [(r.CLAVE, r.valid_from, r.valid_to, r.ESTADO, r.RESPONSABLE_ID, r.RESPONSABLE) for r in found.collect()]
    assert sorted(got, key=_order) == sorted(_replay(rows), key=_order)


def test_stretches_and_the_responsible_at_a_moment(spark):
    rows = _changes(2)
    periods = _replay(rows)
    table = history.issue_history(spark.createDataFrame(rows, schemas.ISSUE_CHANGES))
    blocked = [(r.CLAVE, r.valid_from, r.valid_to) for r in history.stretches(table).filter("ESTADO_AGRUPADO = 'BLOQUEADA'").collect()]
    expected = []
    for issue, at, end, status, *_ in periods:
        if status == "Pdte. Información":
            if expected and expected[-1][0] == issue and expected[-1][2] == at:
                at = expected.pop()[1]
            expected.append((issue, at, end))
    assert sorted(blocked) == sorted(expected)

    draw = random.Random(3)
    moments = {(p[0], p[1] + timedelta(hours=draw.choice([-1, 0, 0, 30]))) for p in periods}
    found = history.responsible_at(table, spark.createDataFrame(sorted(moments), "CLAVE string, at timestamp_ntz"))
    held = {(r.CLAVE, r.at): r.RESPONSABLE_ID for r in found.collect()}
    assert held.keys() == moments
    for (issue, at), person in held.items():
        own = [p[4] for p in periods if p[0] == issue and p[1] <= at and (p[2] is None or at < p[2])]
        assert [person] == (own or [None])


def test_no_changes(spark):
    empty = history.issue_history(spark.createDataFrame([], schemas.ISSUE_CHANGES))
    assert empty.count() == 0 and history.stretches(empty).count() == 0
