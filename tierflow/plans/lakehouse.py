"""Where each layer's tables live under one root folder."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from tierflow.sinks.tables import Check
from tierflow.specs import FEEDS


@dataclass(frozen=True)
class Lakehouse:
    """Paths of the raw, wide and serving layers under ``root``, plus the log folder.

    ``root`` must be on storage that every executor sees.  ``table_name`` is the catalog
    name registered over the wide table and ``log_table_name`` the one over the logs.
    ``checks`` are applied to the new rows of a table (a feed's name, ``wide`` or ``serving``) while
    they are written; one that raises keeps the old table.
    """

    root: str
    table_name: str = "tierflow_wide"
    log_table_name: str = "tierflow_run_log"
    checks: Mapping[str, Check] = field(default_factory=dict)

    def raw(self, name: str) -> str:
        return f"{self.root}/bronze/{name}"

    @property
    def raw_buffer(self) -> str:
        return f"{self.root}/bronze/_buffer"

    @property
    def wide(self) -> str:
        return f"{self.root}/silver/wide"

    @property
    def wide_buffer(self) -> str:
        return f"{self.root}/silver/_buffer"

    @property
    def serving(self) -> str:
        return f"{self.root}/serving/wide"

    @property
    def logs(self) -> str:
        return f"{self.root}/logs"

    @property
    def tables(self) -> dict[str, str]:
        """Paths of the six raw tables, the wide and the serving table, by name."""
        return {name: self.raw(name) for name in FEEDS} | {"wide": self.wide, "serving": self.serving}
