"""From raw documents to token shards: identify, deduplicate, decontaminate, mix and encode.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the directory of the corpus tables. All stages but the last return rows of ``docs`` unchanged,
including any extra columns. Texts are never truncated, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py hdfs:///corpus hdfs:///shards
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from marketstrata.llm.corpus import read_benchmark, read_documents
from marketstrata.llm.decontamination import drop_contaminated
from marketstrata.llm.language import fit_corpus_language_model, filter_by_language
from marketstrata.llm.mixing import apply_mixture, plan_mixture
from marketstrata.llm.near_duplicates import drop_near_duplicates
from marketstrata.llm.token_shards import export_tokens
from marketstrata.session import create_session
from marketstrata.storage.scratch import materialize


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or cannot be assigned to a single corpus language.

    This removes null and empty texts, texts tied between languages, and texts with over 35% of their content in other
    or unknown languages. If no document has a ``lang`` label to train on, all are dropped. Each row is evaluated
    independently, including duplicates.
    """
    return filter_by_language(docs, fit_corpus_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, using a Jaccard threshold of 0.75 on 5-word shingles.

    Rows that share an id are deduplicated. Rows with null or blank text or a null id are never matched and are kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full.

    Null and empty texts are kept. Rows with the same id, including a null id, are kept or dropped together.
    """
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, emitting one row each time a document is sampled.

    Null is treated as a separate source, a null or empty text counts as one token, and rows that share an id are
    sampled together.
    """
    return apply_mixture(docs, plan_mixture(docs))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write token shards to ``folder`` (scratch storage by default) and return a manifest of their documents.

    Every row is written, null ids first. A null or empty text is encoded as just the end-of-document token.
    """
    return export_tokens(docs, folder)


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages, materializing intermediate results as Parquet, and return the final stage's output."""
    *selection_stages, (_, output_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    for _, stage in selection_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return output_stage(spark, docs, sf_dir, folder)


def main() -> None:
    """Run the pipeline from the command line and print the number of documents and tokens written."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("shards", help="a new folder for the token shards")
    args = parser.parse_args()
    manifest = run(create_session(), args.corpus, args.shards)
    manifest.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
