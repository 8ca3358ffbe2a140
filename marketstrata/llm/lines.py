"""Helpers for splitting documents into lines and removing lines by position."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstrata.llm.corpus import text_or_empty
from marketstrata.llm.expressions import let, split_lines


def explode_lines(documents: DataFrame, *passthrough_cols: Column) -> DataFrame:
    """Return one row per ``line``, with its zero-based ``position`` and the document's ``passthrough_cols``."""
    texts = documents.select(*passthrough_cols, text_or_empty().alias("text"))
    return texts.select(
        *texts.columns[:-1],
        F.posexplode(split_lines(F.col("text"))).alias("position", "line"),
    )


def remove_lines_at(positions: Column) -> Column:
    """Remove the lines at ``positions``, in time linear in the text length. If ``positions`` is null, keep all lines."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), positions
        )
        return F.array_join(
            F.transform(remaining_positions, lambda position: lines[position]), "\n"
        )

    return F.when(positions.isNull(), text_or_empty()).otherwise(
        let(split_lines(text_or_empty()), join_remaining_lines)
    )
