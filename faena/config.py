"""Business constants and run settings.

The values below must stay exactly as the issue tracker spells them: status names,
type names, the relation label and the phase codes are compared as exact text.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

# Category whose projects make up the reporting scope.
DEFAULT_CATEGORY = "PROYECTOS AREA IMPLANTACIONES"

# Delivery phases, in report order.
PHASES = ("APS", "RP", "PRE", "IMP", "ARR", "CON", "EXT", "PN3")

# Status -> status group; any other status (or none) is EN_CURSO.
STATUS_GROUPS = {
    "Abierta": "BACKLOG",
    "Cerrada": "CERRADA",
    "Pdte. Información": "BLOQUEADA",
}
STATUS_DEFAULT = "EN_CURSO"
# Status groups in the column order of the monthly workload report.
STATUS_GROUP_ORDER = ("BACKLOG", "BLOQUEADA", "CERRADA", "EN_CURSO")

# Issue type of schedulable work, subtype of milestones, and the link label that
# means "the origin issue depends on (is blocked by) the target".
TASK_TYPE = "Tarea general"
MILESTONE_SUBTYPE = "Hito"
BLOCKING_RELATION = "Depende de"

# Look-back window, in days, of the recent-comments reports.
LOOKBACK_DAYS = 14

# The 23 field ids an export asks the tracker for.
REQUESTED_FIELDS = (
    "key", "summary", "status", "issuetype", "description",
    "created", "resolved", "updated",
    "timeoriginalestimate", "timeestimate",
    "customfield_16301", "customfield_10601", "customfield_10602",
    "customfield_12001", "customfield_12302", "customfield_12303",
    "issuelinks", "customfield_16100", "customfield_16000",
    "customfield_16002", "customfield_12742", "customfield_16104",
    "priority",
)

# Display names of the catalog -> report column (exact, case-sensitive).
DISPLAY_NAME_COLUMNS = {
    "Centros de implantación": "CENTRO",
    "Key": "CLAVE",
    "Summary": "TITULO",
    "Descripción": "DESCRIPCION",
    "Fecha Inicio": "INICIO",
    "Fecha Fin": "FIN",
    "Fecha de Actualización": "ACTUALIZACION",
    "Issue Type": "TIPO",
    "Tipo de Tarea": "SUBTIPO",
    "Status": "ESTADO",
    "Estimadas": "HBS_ESTIMADAS",
    "Restantes": "HBS_RESTANTES",
    "(R) Responsable": "RESPONSABLE_SERVICIO",
    "Tipo de servicio": "TIPO_SERVICIO",
    "Agrupadores": "AGRUPADOR",
    "Fecha límite": "LIMITE",
    "Justificación de la fecha límite": "JUSTIFICACION_LIMITE",
    "Prioridad": "PRIORIDAD",
}

# Report column -> field id it is read from, in flat-table order. The two
# seconds fields are read as whole numbers, the rest as normalised text.
FIELD_COLUMNS = (
    ("TITULO", "summary"),
    ("ESTADO", "status"),
    ("TIPO", "issuetype"),
    ("PRIORIDAD", "priority"),
    ("DESCRIPCION", "description"),
    ("CREACION", "created"),
    ("ACTUALIZACION", "updated"),
    ("HBS_ESTIMADAS", "timeoriginalestimate"),
    ("HBS_RESTANTES", "timeestimate"),
    ("CENTRO", "customfield_16301"),
    ("SUBTIPO", "customfield_12001"),
    ("INICIO", "customfield_12302"),
    ("FIN", "customfield_12303"),
    ("LIMITE", "customfield_12742"),
    ("JUSTIFICACION_LIMITE", "customfield_16104"),
    ("RESPONSABLE_SERVICIO", "customfield_16100"),
    ("TIPO_SERVICIO", "customfield_16000"),
    ("AGRUPADOR", "customfield_16002"),
)
SECONDS_COLUMNS = ("HBS_ESTIMADAS", "HBS_RESTANTES")

# Display name that feeds each report column; the creation date has a name of its own.
COLUMN_DISPLAY_NAMES = {column: name for name, column in DISPLAY_NAME_COLUMNS.items()} | {"CREACION": "Fecha de Creación"}

# Report columns that a run may do without.
OPTIONAL_COLUMNS = ("LIMITE", "JUSTIFICACION_LIMITE")

# Fields of the change log that make up an issue's history.
STATUS_CHANGES = "status"
RESPONSIBLE_CHANGES = "customfield_16100"

# Names of the published outputs.
REPORT_REGISTROS = "REGISTROS"
REPORT_FASES = "FASES"
REPORT_BLOQUEOS = "BLOQUEOS"
REPORT_HBS = "HBS"
REPORT_COMENTARIOS = "COMENTARIOS_BLOQUEO"
REPORT_TIEMPO_BLOQUEO = "TIEMPO_BLOQUEO"
REPORT_CAMBIOS = "CAMBIOS"

# As-of instant of the bundled export snapshot: the jobs that take (spark, root)
# report "today" as of this UTC instant unless they are given another one.
SNAPSHOT_AS_OF = datetime(2025, 7, 31, 12, 0, 0)


@dataclass(frozen=True)
class ReportConfig:
    """Settings of one reporting run."""

    as_of: datetime = SNAPSHOT_AS_OF
    category: str = DEFAULT_CATEGORY
    lookback_days: int = LOOKBACK_DAYS
    phases: tuple[str, ...] = PHASES
    status_groups: dict[str, str] = field(default_factory=lambda: dict(STATUS_GROUPS))
    status_default: str = STATUS_DEFAULT
