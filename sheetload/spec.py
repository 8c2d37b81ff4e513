"""Load specifications: how one report layout maps to one warehouse table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Declared column kinds. ``coerced_timestamp`` parses permissively (bad text
# becomes null); ``timestamp`` must parse or the file is rejected.
STRING = "string"
LONG = "long"
DECIMAL = "decimal"
TIMESTAMP = "timestamp"
COERCED_TIMESTAMP = "coerced_timestamp"

KINDS = (STRING, LONG, DECIMAL, TIMESTAMP, COERCED_TIMESTAMP)

DECIMAL_TYPE = T.DecimalType(20, 4)

MODES = ("truncate", "conflict", "upsert")


def spark_type(kind: str) -> T.DataType:
    """Spark type of a declared column kind."""
    return {
        STRING: T.StringType(),
        LONG: T.LongType(),
        DECIMAL: DECIMAL_TYPE,
        TIMESTAMP: T.TimestampNTZType(),
        COERCED_TIMESTAMP: T.TimestampNTZType(),
    }[kind]


@dataclass(frozen=True)
class Column:
    name: str
    kind: str = STRING


@dataclass(frozen=True)
class LoadSpec:
    """One report layout and the table it loads.

    ``file_name`` is the logical name the report is saved under;
    ``header_rows``/``footer_rows`` are the physical rows to skip above and
    below the data; ``columns`` bind the first cells of each row by position.
    ``total_column`` names the column whose exact ``total_label`` marks a
    total row to drop. ``stamped`` tables carry ``updated_at``.
    """

    label: str
    file_name: str
    columns: tuple[Column, ...]
    header_rows: int = 0
    footer_rows: int = 0
    mode: str = "upsert"
    key: tuple[str, ...] = ()
    stamped: bool = False
    total_column: str | None = None
    profile: bool = False
    table: str | None = None

    def __post_init__(self) -> None:
        if self.mode not in MODES:
            raise ValueError(f"{self.label}: unknown mode {self.mode!r}")
        if self.header_rows < 0 or self.footer_rows < 0:
            raise ValueError(f"{self.label}: negative skip")
        names = [c.name for c in self.columns]
        if not names or len(set(names)) != len(names):
            raise ValueError(f"{self.label}: columns must be non-empty and unique")
        for c in self.columns:
            if c.kind not in KINDS:
                raise ValueError(f"{self.label}.{c.name}: unknown kind {c.kind!r}")
        if self.mode != "truncate" and not self.key:
            raise ValueError(f"{self.label}: mode {self.mode} needs a key")
        missing = [k for k in self.key if k not in names]
        if missing:
            raise ValueError(f"{self.label}: key columns {missing} not in schema")
        if self.total_column is not None and self.total_column not in names:
            raise ValueError(f"{self.label}: total column not in schema")

    @property
    def width(self) -> int:
        return len(self.columns)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def target(self) -> str:
        return self.table or self.label

    @property
    def non_key(self) -> list[str]:
        return [c.name for c in self.columns if c.name not in self.key]

    def kind_of(self, name: str) -> str:
        for c in self.columns:
            if c.name == name:
                return c.kind
        raise KeyError(name)

    def struct_type(self, with_stamp: bool | None = None) -> T.StructType:
        fields = [T.StructField(c.name, spark_type(c.kind), True) for c in self.columns]
        if self.stamped if with_stamp is None else with_stamp:
            fields.append(T.StructField("updated_at", T.TimestampType(), True))
        return T.StructType(fields)

    def output_columns(self) -> list[str]:
        return self.names + (["updated_at"] if self.stamped else [])
