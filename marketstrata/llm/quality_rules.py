"""Rule-based quality filters in Spark SQL: remove per-host boilerplate lines and flag documents dominated by them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstrata.llm.corpus import (
    read_documents,
    row_key,
    make_unique_column_name,
    text_or_empty,
    join_annotations,
)
from marketstrata.llm.expressions import WHITE_SPACE, let, split_lines, split_words
from marketstrata.llm.lines import explode_lines, remove_lines_at
from marketstrata.operators.frames import named
from marketstrata.operators.joins import lookup_join
from marketstrata.storage.scratch import materialize

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_WINDOW_WORDS = 3


def _has_word(line: Column) -> Column:
    return F.btrim(line, F.lit(WHITE_SPACE)) != ""


def _find_duplicates(
    values: Column, equals: Callable[[Column, Column], Column]
) -> Column:
    """Sort ``values`` and return the elements that match an adjacent element according to ``equals``."""

    def filter_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda x, i: equals(x, F.get(ordered, i - 1))
            | equals(x, F.get(ordered, i + 1)),
        )

    return let(F.sort_array(values), filter_duplicates)


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Sorting makes equal n-grams adjacent. Each n-gram's hash and start index are packed into one integer, so a cheap
    integer sort finds the candidates before their text is compared.
    """

    def get_ngram(start: Column) -> Column:
        return F.slice(words, start + 1, _WINDOW_WORDS)

    def unpack_ngram(packed: Column) -> Column:
        start = F.pmod(packed, 1 << 32).cast("int")
        return F.struct(
            F.array_join(get_ngram(start), " ").alias("text"), start.alias("start")
        )

    def count_covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda start, i: start - F.get(starts, i - 1))
        return F.aggregate(
            gaps, F.lit(0), lambda acc, gap: acc + F.least(gap, F.lit(_WINDOW_WORDS))
        )

    starts = F.sequence(F.lit(0), F.size(words) - _WINDOW_WORDS)
    packed_hashes = F.transform(
        starts,
        lambda start: F.shiftleft(F.hash(get_ngram(start)).cast("long"), 32) + start,
    )
    candidates = _find_duplicates(
        packed_hashes, lambda a, b: F.shiftright(a.bitwiseXOR(b), 32) == 0
    )
    repeated = _find_duplicates(
        F.transform(candidates, unpack_ngram), lambda a, b: a["text"] == b["text"]
    )
    return F.when(
        F.size(words) > _WINDOW_WORDS,
        let(F.sort_array(repeated["start"]), count_covered),
    ).otherwise(0)


def _compute_measures(words: Column) -> Column:
    non_blank_lines = F.filter(split_lines(text_or_empty()), _has_word)
    values = (
        F.size(words),
        F.length(F.array_join(words, "")),
        F.regexp_count(text_or_empty(), F.lit(_SYMBOL_PATTERN)),
        let(
            non_blank_lines,
            lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
        ),
        _count_words_in_repeated_windows(words),
    )
    return F.struct(
        *named(
            {
                name: value.cast("long")
                for name, value in zip(MEASURES, values, strict=True)
            }
        )
    )


def measure_texts(
    documents: DataFrame, min_words: int = 50, max_repeat_percent: int = 50
) -> DataFrame:
    """Add five per-document metrics and a ``base_failed`` flag for text that is too short or too repetitive.

    Words are delimited by ASCII whitespace, and ``word_chars`` counts their code points. ``n_symbols`` counts
    ``# * $ % & | < >``, ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words``
    counts words covered by a trigram that occurs more than once. All metrics are 0 for null text.
    """
    temp_name = make_unique_column_name(documents, "measures")
    measures = F.col(temp_name)
    n_words = measures["n_words"]
    failed = (n_words < min_words) | (
        100 * measures["n_repeat_words"] > max_repeat_percent * n_words
    )
    return (
        documents.withColumn(
            temp_name, let(split_words(text_or_empty()), _compute_measures)
        )
        .withColumns(
            {
                **{measure: measures[measure] for measure in MEASURES},
                "base_failed": failed,
            }
        )
        .drop(temp_name)
    )


def _normalize_line(line: Column) -> Column:
    collapsed = F.when(
        line.contains("  ") | line.contains("\t"),
        F.regexp_replace(line, r"[ \t]+", " "),
    ).otherwise(line)
    return F.lower(
        F.regexp_replace(F.btrim(collapsed, F.lit(WHITE_SPACE)), r"\d+", "0")
    )


def remove_boilerplate(
    documents: DataFrame,
    host_column: str = "source",
    max_documents: int = 5,
    max_share: float = 0.0,
    min_chars_left: int = 100,
    min_share_left: float = 0.3,
) -> DataFrame:
    """Add ``kept_text`` with per-host boilerplate removed, plus ``n_lines_removed``, ``chars_left`` and ``depleted``.

    Lines are compared after trimming, lowercasing and collapsing runs of spaces, tabs and digits. A line is boilerplate
    for a host if it appears in more than ``max_documents`` of the host's documents, regardless of host size, and is
    removed from all of them. Setting ``max_share`` exempts lines that appear in at most that fraction of the host's
    documents. A document is ``depleted`` if lines were removed and it retains fewer than ``min_chars_left`` code points
    or less than ``min_share_left`` of its original length.

    Blank lines are never removed, so null or empty text is never depleted. Null and empty hosts are grouped together.
    Rows with the same id count as one document, but each gets its own result. Rows with a null id are not counted.
    """
    host_hash = F.xxhash64(F.coalesce(F.col(host_column).cast("string"), F.lit("")))
    lines = materialize(
        explode_lines(
            documents, row_key(host_hash).alias("row"), host_hash.alias("host")
        )
        .filter(_has_word(F.col("line")))
        .withColumns(
            {
                "hash": F.xxhash64(_normalize_line(F.col("line"))),
                "chars": F.length("line") + 1,
            }
        )
        .drop("line")
    )
    doc_frequencies = lines.groupBy("host", "hash").agg(
        F.count_distinct("row.doc_id").alias("documents")
    )
    boilerplate = doc_frequencies.filter(F.col("documents") > max_documents)
    if max_share:
        host_sizes = documents.groupBy(host_hash.alias("host")).agg(
            F.count_distinct("doc_id").alias("size")
        )
        boilerplate = lookup_join(boilerplate, host_sizes, "host", "inner").filter(
            F.col("documents") > max_share * F.col("size")
        )
    removals = (
        lookup_join(
            lines,
            materialize(boilerplate.select("host", "hash")),
            ["host", "hash"],
            "left_semi",
        )
        .groupBy("row")
        .agg(F.collect_set(F.struct("position", "chars")))
    )

    # Compute the length before the join to avoid shuffling the text when the caller only needs the flag.
    with_length = documents.withColumn(
        "chars_left", F.length(text_or_empty()).cast("long")
    )
    joined, temp_name = join_annotations(
        with_length, row_key(host_hash), materialize(removals)
    )
    removed_lines = F.col(temp_name)
    total_chars = F.col("chars_left")
    chars_removed = F.coalesce(
        F.aggregate(removed_lines["chars"], F.lit(0), lambda acc, x: acc + x), F.lit(0)
    )
    chars_left = F.greatest(total_chars - chars_removed, F.lit(0))
    output_columns = {
        "kept_text": remove_lines_at(removed_lines["position"]),
        "n_lines_removed": F.coalesce(F.array_size(removed_lines), F.lit(0)).cast(
            "long"
        ),
        "chars_left": chars_left,
        "depleted": removed_lines.isNotNull()
        & ((chars_left < min_chars_left) | (chars_left < min_share_left * total_chars)),
    }
    return joined.withColumns(output_columns).drop(temp_name)


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and a ``kept`` flag, false if it is short, repetitive or mostly boilerplate."""
    annotated = remove_boilerplate(measure_texts(read_documents(spark, data_dir)))
    passes_rules = ~F.col("base_failed") & ~F.col("depleted")
    return annotated.select(
        "doc_id",
        *MEASURES,
        "base_failed",
        passes_rules.alias("kept"),
        "n_lines_removed",
        "chars_left",
    )
