"""faena: workload analytics over issue-tracker exports, built on Spark DataFrames.

From one export of projects, the field catalog, the search-result pages of issues
(each with its raw JSON field bag and links) and the exported comments, faena
derives a typed issue table and the five published reports:

* REGISTROS - the state of every in-scope issue, its relations and, for blocked
  issues, the last comment;
* FASES - estimated hours per project and centre by delivery phase;
* BLOQUEOS - each blocked issue with the issues it depends on;
* HBS - hours prorated over calendar months, history for closed tasks and a
  forecast for open ones;
* COMENTARIOS_BLOQUEO - recent comments on the blocking issues.

Every step is a DataFrame -> DataFrame (or Column -> Column) function made of
built-in Spark expressions, so the same code runs on a laptop or a cluster.
"""

from faena.config import ReportConfig

__all__ = ["ReportConfig"]
