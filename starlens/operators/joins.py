"""Joins between a fact table and its dimensions, driven by declared keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_dim(fact: DataFrame, dim: DataFrame, key: str, dim_key: str | None = None,
             how: str = "inner") -> DataFrame:
    """Many-to-one equi-join of a fact to a dimension; the key appears once.

    No hint is forced: Spark broadcasts the dimension when its size estimate is
    under ``spark.sql.autoBroadcastJoinThreshold`` and adaptive execution can
    still switch strategy from runtime sizes, so a dimension that grows with
    the data falls back to a shuffle join instead of exhausting memory.
    """
    if dim_key and dim_key != key:
        dim = dim.withColumnRenamed(dim_key, key)
    return fact.join(dim, key, how)


@dataclass(frozen=True)
class Link:
    """A declared foreign key from ``child`` (a column of the fact, or of the
    dimension reached by link ``via``) to ``key`` of dimension ``table``."""

    table: str
    child: str
    key: str
    via: str | None = None


@dataclass
class Star:
    """A fact table, its dimensions and the links between them.

    ``columns`` attaches only the dimension columns a request names, joining
    just the dimensions on the paths it needs (left joins, so every fact row is
    kept and a missing parent yields nulls).
    """

    fact: DataFrame
    dims: dict[str, DataFrame]
    links: dict[str, Link]
    # column -> link name for attributes that several dimensions share
    prefer: dict[str, str] = field(default_factory=dict)
    # column names per dimension (and "fact") when known without analysis
    known_columns: dict[str, list[str]] = field(default_factory=dict)

    @property
    def fact_columns(self) -> list[str]:
        return self._columns_of("fact")

    def _columns_of(self, table: str) -> list[str]:
        if table not in self.known_columns:
            self.known_columns[table] = (self.fact if table == "fact" else self.dims[table]).columns
        return self.known_columns[table]

    def _find(self, column: str) -> str:
        if column in self.prefer:
            return self.prefer[column]
        direct = [n for n, l in self.links.items() if l.via is None and column in self._columns_of(l.table)]
        if direct:
            return direct[0]
        chained = [n for n, l in self.links.items() if column in self._columns_of(l.table)]
        if not chained:
            raise KeyError(f"no dimension provides {column!r}")
        return chained[0]

    def columns(self, requests: Iterable[str | tuple[str, str, str]],
                keep: Sequence[str] | None = None) -> DataFrame:
        """Fact columns ``keep`` (all when None) plus requested attributes.

        A request is a column name, found in the first directly linked
        dimension that has it, or ``(alias, link, column)`` to follow a
        specific link such as facility through provider.
        """
        wanted: dict[str, list[tuple[str, str]]] = {}
        order: list[str] = []
        for r in requests:
            alias, link, column = (r, self._find(r), r) if isinstance(r, str) else r
            wanted.setdefault(link, []).append((column, alias))
            order.append(alias)
        needed: list[str] = []

        def need(name: str) -> None:
            l = self.links[name]
            if l.via:
                need(l.via)
            if name not in needed:
                needed.append(name)

        for name in wanted:
            need(name)
        out = self.fact if keep is None else self.fact.select(*keep, *self._child_columns(needed, keep))
        for name in needed:
            l = self.links[name]
            child = f"__{l.via}__{l.child}" if l.via else l.child
            cols = [(l.key, f"__{name}__key")]
            cols += [(c, a) for c, a in wanted.get(name, [])]
            cols += [(x.child, f"__{name}__{x.child}") for x in self.links.values() if x.via == name]
            dim = self.dims[l.table].select(*[F.col(c).alias(a) for c, a in dict.fromkeys(cols)])
            out = out.join(dim, out[child] == dim[f"__{name}__key"], "left").drop(f"__{name}__key")
        return out.select(*(keep or self._columns_of("fact")), *order)

    def _child_columns(self, needed: list[str], keep: Sequence[str]) -> list[str]:
        return [self.links[n].child for n in needed if self.links[n].via is None and self.links[n].child not in keep]
