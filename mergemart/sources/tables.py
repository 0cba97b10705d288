"""Table definitions: name, schema, keys and partitioning."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, floor, lit
from pyspark.sql.types import StructType

from mergemart.functions.times import month_key, utc_date


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


@dataclass(frozen=True)
class Partitioning:
    """A non-null partition ``column``, derived from ``source`` on every write, with one folder per value.

    Each write task creates a file for every partition value in its data. Set ``many_values`` for
    high-cardinality columns to rebalance first, which avoids many small files at the cost of a shuffle.
    """

    column: str
    source: str
    derive: Callable[[Column], Column]
    many_values: bool = False

    def value(self) -> Column:
        """Return the expression that computes a row's partition value."""
        return self.derive(col(self.source))


BY_MONTH = Partitioning(
    "month_key",
    "date_key",
    lambda date_key: coalesce(floor(date_key / 100).cast("int"), lit(0)),
)
BY_EXTRACTION_MONTH = Partitioning(
    "extract_month", "extracted_at", lambda ts: month_key(utc_date(ts))
)
BY_EXTRACTION_DAY = Partitioning(
    "extract_date", "extracted_at", utc_date, many_values=True
)


@dataclass(frozen=True)
class Table:
    """A table definition.

    ``ddl`` defines the schema. ``key`` is the natural key that upserts match on, ``surrogate_key`` is
    the ID column they generate, and ``defaults`` holds the values they insert for columns missing from a batch.
    """

    name: str
    ddl: str
    key: tuple[str, ...] = ()
    surrogate_key: str | None = None
    partitioning: Partitioning | None = None
    defaults: Mapping[str, object] = field(default_factory=dict, hash=False)

    @cached_property
    def schema(self) -> StructType:
        """The declared schema. Requires an active Spark session."""
        return StructType.fromDDL(self.ddl)

    @cached_property
    def types(self) -> dict[str, str]:
        """The SQL type of each column, in declared order."""
        return {column.name: column.dataType.simpleString() for column in self.schema}

    @property
    def columns(self) -> list[str]:
        """The column names in declared order."""
        return list(self.types)

    @cached_property
    def change_log(self) -> "Table":
        """The log that merges append to: ``change`` is insert, update or delete, and ``replaced`` is the pre-image."""
        struct_fields = ", ".join(
            f"{name}: {sql_type}" for name, sql_type in self.types.items()
        )
        return Table(
            f"{self.name}_changes",
            f"{self.ddl}, change string, replaced struct<{struct_fields}>, change_no int",
        )

    def placed(self, df: DataFrame) -> DataFrame:
        """Set the partition column, if the table has one."""
        return (
            df.withColumn(self.partitioning.column, self.partitioning.value())
            if self.partitioning
            else df
        )

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` by partition column, so small partitions get one file and large ones span many tasks."""
        return (
            self.placed(df).hint("rebalance", self.partitioning.column)
            if self.partitioning
            else df
        )

    def narrow(self, df: DataFrame) -> DataFrame:
        """Drop columns that are not in the declared schema."""
        input_columns = set(df.columns)
        return df.selectExpr(*[name for name in self.types if name in input_columns])

    def conform(self, df: DataFrame, strict: bool = False) -> DataFrame:
        """Cast ``df`` to the declared schema, dropping extra columns and filling missing ones with null.

        A value that cannot be cast becomes null, or fails the job if ``strict``.
        """
        cast_function = "CAST" if strict else "TRY_CAST"
        input_columns = set(df.columns)
        return df.selectExpr(
            *[
                f"{cast_function}({f'`{name}`' if name in input_columns else 'NULL'} AS {sql_type}) AS `{name}`"
                for name, sql_type in self.types.items()
            ]
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the declared schema. The optimizer eliminates joins and unions with it."""
        return self.conform(spark.range(0).select().limit(0))

    def check(self, df: DataFrame) -> None:
        """Raise ``SchemaError`` unless ``df`` has every declared column with the expected type.

        Extra columns are allowed, as is ``int`` where ``bigint`` is declared.
        """
        actual_types = dict(df.dtypes)
        mismatches = [
            f"{name} is {actual_types.get(name, 'missing')}, expected {expected}"
            for name, expected in self.types.items()
            if actual_types.get(name) != expected
            and (actual_types.get(name), expected) != ("int", "bigint")
        ]
        if mismatches:
            raise SchemaError(f"{self.name}: {'; '.join(mismatches)}")
