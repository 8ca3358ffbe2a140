"""Data test rules and their evaluation over any set of tables.

All rules on the same columns are evaluated from one frequency table, which holds each value's row count in
every relevant table. Each key is therefore shuffled once for all its rules, after map-side aggregation,
and no rule needs a join that a hot key could skew. The frequencies of all single-column string keys are
computed together, in one pass over each table.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstrata.functions.measures import zero_if_null
from marketstrata.operators.frames import explode_rows, union_all
from marketstrata.operators.joins import get_row_weight

Tables = Mapping[str, DataFrame]


class Rule(ABC):
    """A data quality expectation on one or more columns of a model."""

    kind: str

    def __init__(self, model: str, *columns: str) -> None:
        self.model = model
        self.columns = columns

    @property
    def counts(self) -> dict[str, tuple[str, Sequence[str]]]:
        """The count columns this rule needs in the frequency table, each mapped to its source model and columns."""
        return {self.model: (self.model, self.columns)}

    @abstractmethod
    def failures(self) -> Column:
        """Return the failure count for a row of the frequency table; null or 0 if there are no failures."""

    def violations(self, tables: Tables) -> DataFrame:
        """Return the violating values with their ``row_count`` in the model. The result is empty if the rule passes."""
        violations_df = compute_rule_counts(tables, [self]).filter(self.failures() > 0)
        return violations_df.select(*self.columns, F.col(self.model).alias("row_count"))


class NotNull(Rule):
    """The column must not be null. Each null row counts as one failure."""

    kind = "not_null"

    def failures(self) -> Column:
        return F.when(F.isnull(*self.columns), F.col(self.model))


class Unique(Rule):
    """Non-null values must be unique. Each duplicated value counts as one failure."""

    kind = "unique"

    def failures(self) -> Column:
        return F.when(F.isnotnull(*self.columns) & (F.col(self.model) > 1), 1)


class UniqueGrain(Rule):
    """The composite key must be unique, treating nulls as equal. Each duplicated key counts as one failure."""

    kind = "unique_grain"

    def failures(self) -> Column:
        return F.when(F.col(self.model) > 1, 1)


class References(Rule):
    """Non-null foreign keys must exist in the parent column (same name by default). Each orphan row is a failure."""

    kind = "relationships"

    def __init__(
        self, model: str, column: str, parent: str, parent_column: str | None = None
    ) -> None:
        super().__init__(model, column)
        self.parent = parent
        self.parent_column = parent_column or column
        self._parent_count = (
            parent if self.parent_column == column else f"{parent}_by_{parent_column}"
        )

    @property
    def counts(self) -> dict[str, tuple[str, Sequence[str]]]:
        return super().counts | {
            self._parent_count: (self.parent, [self.parent_column])
        }

    def failures(self) -> Column:
        return F.when(
            F.isnotnull(*self.columns) & (F.col(self._parent_count) == 0),
            F.col(self.model),
        )


def count_by_model(tables: Tables, columns: Sequence[str]) -> DataFrame:
    """Return weighted row counts for each value of ``columns``, with one count column named after each table."""
    values_df = union_all(
        df.select(*columns, get_row_weight(df).alias(model))
        for model, df in tables.items()
    )
    return values_df.groupBy(*columns).agg(
        *(zero_if_null(F.sum(model)).alias(model) for model in tables)
    )


def compute_rule_counts(tables: Tables, rules: Sequence[Rule]) -> DataFrame:
    """Run :func:`count_by_model` on the columns ``rules`` share, reading only nulls if all are not-null rules."""
    columns = rules[0].columns
    projections = {
        name: tables[model]
        .select(*source_columns, get_row_weight(tables[model]))
        .toDF(*columns, "copies")
        for rule in rules
        for name, (model, source_columns) in rule.counts.items()
    }
    counts_df = count_by_model(projections, columns)
    return (
        counts_df.filter(F.isnull(*columns))
        if all(isinstance(rule, NotNull) for rule in rules)
        else counts_df
    )


def _checks_string_key(tables: Tables, rules: Sequence[Rule]) -> bool:
    """Return whether ``rules`` need all values of a single column that is a string in each of their tables."""
    model_columns = {
        (model, *columns) for rule in rules for model, columns in rule.counts.values()
    }
    is_string = all(
        [dtype for _, dtype in tables[model].select(source_columns).dtypes]
        == ["string"]
        for model, *source_columns in model_columns
    )
    return is_string and not all(isinstance(rule, NotNull) for rule in rules)


def _compute_combined_rule_counts(
    tables: Tables, rule_groups: Sequence[Sequence[Rule]]
) -> DataFrame:
    """Like :func:`compute_rule_counts` for several string keys at once. ``_key`` is the index into ``rule_groups``."""
    columns_by_count: dict[tuple[str, str], dict[int, Column]] = defaultdict(dict)
    for key_index, rules in enumerate(rule_groups):
        for rule in rules:
            for name, (model, source_columns) in rule.counts.items():
                columns_by_count[name, model][key_index] = F.col(*source_columns)

    def unpivot_keys(df: DataFrame, columns: Mapping[int, Column]) -> DataFrame:
        key_value_rows = explode_rows(
            {"_key": key_index, "_value": value} for key_index, value in columns.items()
        )
        return df.select(key_value_rows, get_row_weight(df).alias("copies"))

    unpivoted_tables = {
        name: unpivot_keys(tables[model], columns)
        for (name, model), columns in columns_by_count.items()
    }
    counts_df = count_by_model(unpivoted_tables, ["_key", "_value"])
    return counts_df.withColumns(
        {rules[0].columns[0]: F.col("_value") for rules in rule_groups}
    )


def evaluate(tables: Tables, rules: Iterable[Rule]) -> DataFrame:
    """Return one row per rule with its number of ``failures``. A failing rule does not affect the others."""
    rules_by_columns: dict[tuple[str, ...], list[Rule]] = defaultdict(list)
    for rule in rules:
        rules_by_columns[rule.columns].append(rule)

    def build_result_row(rule: Rule, failures: Column) -> dict[str, str | Column]:
        return {
            "model": rule.model,
            "column_name": ",".join(rule.columns),
            "test": rule.kind,
            "failures": zero_if_null(F.sum(failures)),
        }

    def evaluate_batch(rule_groups: list[list[Rule]]) -> DataFrame:
        if len(rule_groups) == 1:
            return compute_rule_counts(tables, rule_groups[0]).select(
                explode_rows(
                    build_result_row(rule, rule.failures()) for rule in rule_groups[0]
                )
            )
        return _compute_combined_rule_counts(tables, rule_groups).select(
            explode_rows(
                build_result_row(
                    rule, F.when(F.col("_key") == key_index, rule.failures())
                )
                for key_index, rule_group in enumerate(rule_groups)
                for rule in rule_group
            )
        )

    # A composite key's cardinality is close to the row count, so counting it in the same pass would double task memory.
    batches: dict[tuple[str, ...] | str, list[list[Rule]]] = defaultdict(list)
    for columns, rule_group in rules_by_columns.items():
        batches[
            "text keys" if _checks_string_key(tables, rule_group) else columns
        ].append(rule_group)
    return union_all(map(evaluate_batch, batches.values())).withColumn(
        "passed", F.col("failures") == 0
    )
