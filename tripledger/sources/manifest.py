"""The manifest written by each warehouse commit, listing table directories and completed jobs."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field, replace

from tripledger.sources.control import ControlTotals
from tripledger.sources.folders import Folder
from tripledger.sources.layout import TableLayout


@dataclass(frozen=True)
class StoredTable:
    """A table's data directories, and the names of the ``retired`` files in them that a rewrite superseded.

    ``totals`` is None while the table contains rows that were not counted by a warehouse write.
    """

    ddl: str
    parts: list[str]
    retired: list[str] = field(default_factory=list)
    layout: TableLayout = TableLayout()
    totals: ControlTotals | None = None

    def emptied(self) -> StoredTable:
        """Return an empty table with the same schema and layout."""
        return StoredTable(self.ddl, [], layout=self.layout, totals=ControlTotals())

    def located_in(self, root: Folder) -> StoredTable:
        """Return a copy with fully qualified paths, for use outside its own warehouse."""
        return replace(self, parts=[*map(root.locate, self.parts)])


@dataclass(frozen=True)
class Manifest:
    """A snapshot of the warehouse. ``done`` maps each job label to its last committed batch.

    ``generation`` is the number of times the warehouse has been cleared.
    """

    version: int = 0
    label: str | None = None
    done: dict[str, int] = field(default_factory=dict)
    tables: dict[str, StoredTable] = field(default_factory=dict)
    generation: int = 0

    @classmethod
    def from_json(cls, text: str) -> Manifest:
        def parse_table(layout: dict, totals: dict | None, **kwargs) -> StoredTable:
            return StoredTable(
                **kwargs,
                layout=TableLayout(**layout),
                totals=totals and ControlTotals(**totals),
            )

        data = json.loads(text)
        tables = {
            name: parse_table(**table) for name, table in data.pop("tables").items()
        }
        return cls(**data, tables=tables)

    def to_json(self) -> str:
        return json.dumps(asdict(self), indent=1)

    def changed_since(self, previous: Manifest) -> list[str]:
        """Return the names of the tables created, modified or dropped since the ``previous`` snapshot."""
        return [
            name
            for name in previous.tables | self.tables
            if previous.tables.get(name) != self.tables.get(name)
        ]
