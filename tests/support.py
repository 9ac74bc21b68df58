"""Helpers for building small inputs and comparing results."""

from collections import Counter
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickloom.presets import RAW_TABLES
from tests.schemas import table_ddl

SETTING_TABLES = (
    "source_manifest",
    "rename_rules",
    "static_context_rules",
    "conditional_context_rules",
)
INPUT_TABLES = (*RAW_TABLES, *SETTING_TABLES, "inline_contexts", "export_lines")
NOON = datetime(2024, 12, 10, 12)


def at(minutes: float = 0, days: float = 0) -> datetime:
    """Return the timestamp at the given offset from `NOON`."""
    return NOON + timedelta(minutes=minutes, days=days)


def make_df(spark: SparkSession, ddl: str, rows: list[tuple]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )
    return spark.createDataFrame(table, schema)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows into a multiset for order-independent comparison."""
    return Counter(collect_rows(df, *columns))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` matches the DuckDB query: same columns in the same order, and same rows in any order."""
    with duckdb.connect() as conn:
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        query = conn.sql(sql)
        assert df.columns == query.columns
        expected = Counter(query.fetchall())
        actual = row_multiset(df)
    missing = list(expected - actual)
    extra = list(actual - expected)
    assert (
        not missing and not extra
    ), f"{len(missing)} missing: {missing[:3]}\n{len(extra)} surplus: {extra[:3]}"


class SmallWarehouse:
    """A test warehouse directory containing every input table with its real schema, initially empty."""

    def __init__(self, folder: Path):
        self.path = str(folder)
        self._schemas = {
            name: to_arrow_schema(StructType.fromDDL(table_ddl(name)))
            for name in INPUT_TABLES
        }
        self._numbers = count(1)
        for name in INPUT_TABLES:
            Path(folder, f"{name}.parquet").mkdir(parents=True)
            self.add(name)

    def add(self, table: str, *rows: dict) -> None:
        """Append the rows to a table as a new Parquet file."""
        schema = self._schemas[table]
        assert all(
            set(row) <= set(schema.names) for row in rows
        ), f"{table} lacks some of these columns"
        # Write to a temporary path and rename atomically, so a running stream never reads a partial file.
        temp_path = Path(self.path, "draft")
        pq.write_table(pa.Table.from_pylist(list(rows), schema), temp_path)
        temp_path.rename(f"{self.path}/{table}.parquet/{next(self._numbers)}.parquet")

    def raw(self, relation: str, event_id: str | None, **columns: object) -> dict:
        """Build a raw event row with a new load id. `received_at` and `timestamp` default to `NOON`."""
        defaults = {
            "load_id": next(self._numbers),
            "id": event_id,
            "received_at": NOON,
            "timestamp": NOON,
        }
        return defaults | _lineage(relation) | columns

    def declare(
        self,
        source: str,
        *tables: str | None,
        app_id: str | None = None,
        included: bool = True,
    ) -> None:
        entry = {
            "source_name": source,
            "app_id": app_id,
            "included": included,
            "table_names": tables,
        }
        self.add("source_manifest", entry)

    def rename(
        self,
        pattern: str | None,
        target: str | None,
        priority: int | None,
        pattern_type="LIKE",
        active=True,
    ) -> int:
        rule = {
            "source_pattern": pattern,
            "target_event": target,
            "priority": priority,
            "pattern_type": pattern_type,
        }
        return self._add_rule("rename_rules", rule, active)

    def static(
        self, relation: str, context_type: str, payload: str | None, active=True
    ) -> int:
        rule = _lineage(relation) | {
            "context_type": context_type,
            "context_data": payload,
        }
        return self._add_rule("static_context_rules", rule, active)

    def conditional(
        self,
        relation: str,
        context_type: str,
        condition: tuple,
        payload: str | None,
        active=True,
    ) -> int:
        rule = _lineage(relation) | {
            "context_type": context_type,
            "context_data": payload,
        }
        rule |= zip(
            ("condition_field", "condition_operator", "condition_value"), condition
        )
        return self._add_rule("conditional_context_rules", rule, active)

    def _add_rule(self, table: str, rule: dict, active: bool | None) -> int:
        rule_id = next(self._numbers)
        self.add(table, rule | {"rule_id": rule_id, "is_active": active})
        return rule_id


def _lineage(relation: str) -> dict:
    source, _, table = relation.partition(".")
    return {"table_schema": source, "table_name": table}
