"""Independent SQL (DuckDB dialect) stating what some queries return.

Each ``.sql`` file beside this module is a query over the exported tables
registered as views under their own names (``projects``, ``field_catalog``,
``issue_pages``, ``issue_comments``, ``issue_changes``). The tests compare the Spark jobs with them.
"""

from __future__ import annotations

from importlib import resources


SHARED = ("export_tables", "issue_history")


def oracle_queries() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file of this package.

    A file may start with ``WITH {export_tables},``, and go on with
    ``{issue_history},``: each placeholder is replaced by the shared CTEs of the
    ``.sql.part`` file of that name.
    """
    here = resources.files(__name__)
    shared = {name: here.joinpath(f"{name}.sql.part").read_text(encoding="utf-8").strip() for name in SHARED}
    out = {}
    for entry in here.iterdir():
        if entry.name.endswith(".sql"):
            text = entry.read_text(encoding="utf-8")
            for name, tables in shared.items():
                text = text.replace(f"{{{name}}}", tables)
            out[entry.name[:-4]] = text
    return dict(sorted(out.items()))
