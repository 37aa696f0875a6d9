"""What a keyed table does with rows that share a key."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any

from tillstream.tables.table import PART_NAME


@dataclass(frozen=True)
class MergeRule(ABC):
    @abstractmethod
    def query(
        self,
        rows: str,
        keys: Sequence[str],
        values: Sequence[str],
        parts: Sequence[str],
    ) -> str:
        """SQL that merges the relation ``rows``, whose ``part_name`` takes the rising ``parts``.

        Rules are SQL so that a catalog view can state the same merge as a DataFrame.
        """

    def to_json(self) -> dict[str, Any]:
        return {"name": type(self).__name__, "settings": asdict(self)}

    @classmethod
    def from_json(cls, saved: Mapping[str, Any]) -> MergeRule:
        rules = {rule.__name__: rule for rule in cls.__subclasses__()}
        return rules[saved["name"]](**saved["settings"])


@dataclass(frozen=True)
class Overwrite(MergeRule):
    """Keep one row per key, with the values that were merged last."""

    def query(
        self,
        rows: str,
        keys: Sequence[str],
        values: Sequence[str],
        parts: Sequence[str],
    ) -> str:
        key = ", ".join(keys)
        return f"SELECT {key}, {_newest(values)} FROM {rows} GROUP BY {key}"


@dataclass(frozen=True)
class Upsert(MergeRule):
    """SQL's MERGE, for a table whose key nothing has enforced.

    A change updates all columns of every stored row with its key, and is inserted if there is none.
    A null key matches nothing. Such rows bypass the joins, where they would all meet in one task.
    """

    def query(
        self,
        rows: str,
        keys: Sequence[str],
        values: Sequence[str],
        parts: Sequence[str],
    ) -> str:
        key = ", ".join(keys)
        columns = ", ".join([*keys, *values])
        has_key = " AND ".join(f"{name} IS NOT NULL" for name in keys)
        changes = f"SELECT * FROM {rows} WHERE {PART_NAME} > '{parts[0]}' AND {has_key}"
        if len(parts) > 2:
            # With the hash in the grouping the join shuffles both sides, and so can split a much stored key.
            changes = f"SELECT {key}, {_newest(values)} FROM ({changes}) GROUP BY {key}, hash({key})"
        updates = ", ".join(
            f"IF(changes.{keys[0]} IS NULL, stored.{v}, changes.{v}) AS {v}"
            for v in values
        )
        return f"""
            WITH stored AS (SELECT * FROM {rows} WHERE {PART_NAME} = '{parts[0]}' AND {has_key}),
                 changes AS ({changes})
            SELECT {key}, {updates} FROM stored LEFT JOIN changes USING ({key})
            UNION ALL
            SELECT {columns} FROM changes ANTI JOIN (SELECT DISTINCT {key} FROM stored) USING ({key})
            UNION ALL
            SELECT {columns} FROM {rows} WHERE NOT ({has_key})
        """


@dataclass(frozen=True)
class KeepLatest(MergeRule):
    """Keep each key's greatest row by ``order``, so that a late row never replaces a newer one."""

    order: Sequence[str]

    def query(
        self,
        rows: str,
        keys: Sequence[str],
        values: Sequence[str],
        parts: Sequence[str],
    ) -> str:
        key = ", ".join(keys)
        latest = f"max_by(struct({', '.join(values)}), struct({', '.join(self.order)}))"
        return f"SELECT {key}, latest.* FROM (SELECT {key}, {latest} AS latest FROM {rows} GROUP BY {key})"


@dataclass(frozen=True)
class Aggregate(MergeRule):
    """Combine stored and new values column by column, with ``sum``, ``min`` or ``max``."""

    functions: Mapping[str, str]

    def query(
        self,
        rows: str,
        keys: Sequence[str],
        values: Sequence[str],
        parts: Sequence[str],
    ) -> str:
        key = ", ".join(keys)
        combined = ", ".join(
            f"{self.functions[name]}({name}) AS {name}" for name in values
        )
        return f"SELECT {key}, {combined} FROM {rows} GROUP BY {key}"


def _newest(values: Sequence[str]) -> str:
    return ", ".join(f"max_by({name}, {PART_NAME}) AS {name}" for name in values)
