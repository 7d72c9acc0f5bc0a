"""The codebook: how each answer column turns text into a number.

A codebook row is (column_name, position, kind, raw_value, code). ``kind`` is
``category`` (text matched exactly against raw_value) or ``number`` (parsed as
a decimal). A null raw_value marks the column's fallback row, whose code is
given to any other answer; a null fallback code makes such an answer an error.

The codebook is a small dimension table. It is read once to the driver and
compiled into literal Column expressions, so encoding stays a narrow,
codegen-friendly projection with no join at all.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from cardiolens.schema import CODEBOOK_SCHEMA, DEFAULT_CODEBOOK, FIELDS, NUMBER_FIELDS


@dataclass
class ColumnCoding:
    name: str
    position: int
    kind: str
    mapping: dict[str, float | None] = field(default_factory=dict)
    has_fallback: bool = False
    fallback: float | None = None

    @property
    def is_number(self) -> bool:
        return self.kind == "number"


@dataclass
class Codebook:
    columns: list[ColumnCoding]

    def by_name(self, name: str) -> ColumnCoding:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"codebook has no column {name!r}")

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @classmethod
    def from_rows(cls, rows) -> Codebook:
        cols: dict[str, ColumnCoding] = {}
        seen = set()
        for column_name, position, kind, raw_value, code in rows:
            key = (column_name, raw_value)
            if key in seen:
                continue
            seen.add(key)
            cc = cols.get(column_name)
            if cc is None:
                cc = cols[column_name] = ColumnCoding(column_name, int(position), kind)
            if cc.position != int(position) or cc.kind != kind:
                raise ValueError(f"codebook column {column_name!r} has conflicting position or kind")
            if raw_value is None:
                cc.has_fallback = True
                cc.fallback = None if code is None else float(code)
            else:
                cc.mapping[raw_value] = None if code is None else float(code)
        ordered = sorted(cols.values(), key=lambda c: c.position)
        positions = [c.position for c in ordered]
        if positions != list(range(len(ordered))):
            raise ValueError(f"codebook positions must run 0..n-1 without gaps, got {positions}")
        return cls(ordered)

    @classmethod
    def from_table(cls, df: DataFrame) -> Codebook:
        """Read the whole codebook table: configuration that every task needs."""
        cols = [c.name for c in CODEBOOK_SCHEMA.fields]
        return cls.from_rows([tuple(r) for r in df.select(*cols).collect()])

    @classmethod
    def default(cls) -> Codebook:
        rows = []
        category = {name for name, _, _ in DEFAULT_CODEBOOK}
        for pos, name in enumerate(FIELDS):
            if name in NUMBER_FIELDS:
                rows.append((name, pos, "number", None, None))
            elif name in category:
                rows.extend((n, pos, "category", raw, code) for n, raw, code in DEFAULT_CODEBOOK if n == name)
        return cls.from_rows(rows)

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = []
        for c in self.columns:
            rows.extend((c.name, c.position, c.kind, raw, code) for raw, code in c.mapping.items())
            if c.has_fallback or c.is_number:
                rows.append((c.name, c.position, c.kind, None, c.fallback))
        return spark.createDataFrame(rows, CODEBOOK_SCHEMA)
