"""Apply numbered schema migrations to a populated table, each exactly once."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, lit

from millrace.sinks.warehouse import Warehouse


@dataclass(frozen=True)
class Migration:
    """A numbered transformation of a table's schema and data."""

    number: int
    description: str
    change: Callable[[DataFrame], DataFrame]

    @classmethod
    def of_sql(cls, number: int, description: str, query: str) -> "Migration":
        """Create a migration from a ``SELECT`` that references the current table as ``previous``."""
        escaped_query = (
            query.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
        )
        statement = f"WITH previous AS (SELECT * FROM {{rows}}) SELECT * FROM ({escaped_query}\n)"
        return cls(
            number, description, lambda df: df.sparkSession.sql(statement, rows=df)
        )


def load_migrations(folder: str | Path) -> list[Migration]:
    """Load migrations from a folder of SQL files named like ``001_add_load_date.sql``."""
    migrations = []
    for file in sorted(Path(folder).iterdir()):
        if file.suffix == ".sql":
            if not (match := re.fullmatch(r"(\d+)_(.+)", file.stem)):
                raise ValueError(
                    f"The name of {file} must be a number, an underscore and a description"
                )
            migrations.append(
                Migration.of_sql(int(match[1]), match[2], file.read_text("utf-8"))
            )
    return migrations


def migrate(
    warehouse: Warehouse, table: str, migrations: Sequence[Migration]
) -> list[int]:
    """Apply pending migrations in numeric order and return their numbers.

    The ``<table>_migrations`` history is updated atomically with the table, so a failed migration
    loses no data, stays pending, and blocks later migrations.
    """
    by_number = {migration.number: migration for migration in migrations}
    history_table = f"{table}_migrations"
    if len(by_number) < len(migrations):
        raise ValueError("Every migration needs its own number")
    warehouse.finish_changes(table)
    applied = (
        {row["number"] for row in warehouse.read(history_table).collect()}
        if warehouse.exists(history_table)
        else set()
    )
    pending = sorted(by_number.keys() - applied)
    if pending and applied and pending[0] < max(applied):
        raise ValueError(
            f"Migration {pending[0]} comes too late: {table} is already at {max(applied)}"
        )
    for number in pending:
        history_df = warehouse.spark.range(1, numPartitions=1).select(
            lit(number).cast("bigint").alias("number"),
            lit(by_number[number].description).alias("description"),
            current_timestamp().alias("applied_at"),
        )
        if warehouse.exists(history_table):
            history_df = history_df.union(warehouse.read(history_table))
        warehouse.replace_together(
            {
                table: by_number[number].change(warehouse.read(table)),
                history_table: history_df,
            }
        )
    return pending
