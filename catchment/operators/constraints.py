"""Primary key, row-level and foreign key constraints, which Parquet does not enforce."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchment.sources.scratch import materialize
from catchment.sources.tables import Tables

PRIMARY_KEY = "primary_key"
FOREIGN_KEY = "foreign_key"

# Resolves a column name to its typed value, so the same rule works on raw text and typed tables.
ColumnResolver = Callable[[str], Column]


class ConstraintError(ValueError):
    """Raised when a table about to be published violates its constraints."""


@dataclass(frozen=True)
class ForeignKey:
    """A column whose non-null values must exist in the column of the same name in ``parent``."""

    column: str
    parent: str


@dataclass(frozen=True)
class Constraints:
    """A table's constraints. Each ``row_rules`` predicate is true for rows that *violate* it."""

    key: Sequence[str] = ()
    row_rules: Mapping[str, Callable[[ColumnResolver], Column]] = field(
        default_factory=dict
    )
    foreign_key: ForeignKey | None = None

    @property
    def rule_names(self) -> list[str]:
        """The names under which violations are reported."""
        return [
            *([PRIMARY_KEY] if self.key else []),
            *self.row_rules,
            *([FOREIGN_KEY] if self.foreign_key else []),
        ]

    def enforce(self, table_name: str, tables: Tables) -> None:
        """Raise :class:`ConstraintError` if the typed table ``table_name`` violates a constraint."""
        if not self.rule_names:
            return
        df, violation_conditions = self._row_tests(tables[table_name], tables, F.col)
        counts_by_key = df.groupBy(*self.key).agg(
            F.count("*").alias("_copies"),
            *(
                F.count_if(condition).alias(rule)
                for rule, condition in violation_conditions.items()
            ),
        )
        if self.key:
            is_invalid_key = self._key_is_null() | (F.col("_copies") > 1)
            counts_by_key = counts_by_key.withColumn(
                PRIMARY_KEY, F.when(is_invalid_key, F.col("_copies"))
            )
        totals = counts_by_key.agg(
            *(F.sum(rule).alias(rule) for rule in self.rule_names)
        ).first()
        violation_counts = {
            rule: count for rule, count in totals.asDict().items() if count
        }
        if violation_counts:
            raise ConstraintError(
                f"Rows of {table_name} break its constraints: {violation_counts}"
            )

    def violations(
        self, table_name: str, tables: Tables, resolve_column: ColumnResolver = F.col
    ) -> DataFrame:
        """Return the rows of ``table_name`` that violate a constraint, once per violated ``rule``."""
        table = tables[table_name]
        df, violation_conditions = self._row_tests(table, tables, resolve_column)
        if self.key:
            key_counts = table.groupBy(*self.key).agg(F.count("*").alias("_copies"))
            df = df.join(
                materialize(key_counts.filter("_copies > 1")), list(self.key), "left"
            )
            violation_conditions[PRIMARY_KEY] = self._key_is_null() | F.isnotnull(
                "_copies"
            )
        violated_rules = F.array(
            *(
                F.when(condition, rule)
                for rule, condition in violation_conditions.items()
            )
        )
        return df.select(
            F.explode(violated_rules).alias("rule"), *table.columns
        ).dropna(subset="rule")

    def _row_tests(
        self, df: DataFrame, tables: Tables, resolve_column: ColumnResolver
    ) -> tuple[DataFrame, dict[str, Column]]:
        violation_conditions = {
            rule: predicate(resolve_column)
            for rule, predicate in self.row_rules.items()
        }
        if self.foreign_key:
            column = self.foreign_key.column
            parent_keys = tables[self.foreign_key.parent].select(
                column, F.lit(True).alias("_known")
            )
            df = df.join(parent_keys.distinct(), column, "left")
            violation_conditions[FOREIGN_KEY] = F.isnotnull(column) & F.isnull("_known")
        return df, violation_conditions

    def _key_is_null(self) -> Column:
        return F.expr(" OR ".join(f"`{name}` IS NULL" for name in self.key))
