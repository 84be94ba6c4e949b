"""From raw documents to packed training sequences, in five stages.

Each stage gets the documents that the one before it kept and returns them in
the same columns; the last returns the pieces of the training sequences.
``run`` writes every stage's result to the shared work folder and reads it back,
so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.llm.exact_duplicates import exact_duplicates
from claimscope.llm.language import GRAM, UNDETERMINED, fit_language_filter, identify_languages
from claimscope.llm.mixing import mixed_documents
from claimscope.llm.near_duplicates import near_duplicates
from claimscope.llm.packing import pack_examples
from claimscope.llm.token_ids import tokenizer_path
from claimscope.sources.store import RunFolder

# A text of which the best language knows a smaller share of n-grams is in none of the languages.
LEAST_COVERAGE = 0.1


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those in no language that the labelled documents show.

    A text shorter than an n-gram has none to be known or not, so letters are enough.
    """
    # The documents' own columns travel in one struct, so the operator's don't replace any.
    packed = docs.select(F.struct(*docs.columns).alias("_doc"), F.col("text").alias("_text"))
    found = identify_languages(packed, fit_language_filter(docs), "_text")
    covered = (F.col("coverage") >= LEAST_COVERAGE) | (F.length("_text") < GRAM)
    known = (F.col("lang_pred") != UNDETERMINED) & covered
    return found.filter(known).select("_doc.*")


def _unused(name: str, columns: list[str]) -> str:
    """``name``, or a longer one if a column has it."""
    taken = {c.lower() for c in columns}
    while name in taken:
        name += "_"
    return name


def _one_of_each(docs: DataFrame, find: Callable[[DataFrame, str], DataFrame], group: str) -> DataFrame:
    """Keep the row with the smallest id of each group that ``find`` forms of numbered rows; rows without an id come last.

    Ids may be missing or repeated, so rows are told apart by a number, stored
    so that it stays the same.  ``find`` gets the name of the number's column,
    returns the number as doc_id, and names the group in column ``group``.
    """
    run = RunFolder(docs.sparkSession)
    row = _unused("_row", docs.columns)
    rows = run.materialize(docs.withColumn(row, F.monotonically_increasing_id()), "rows")
    groups = find(rows, row).select(F.col("doc_id").alias(row), F.col(group).alias("_group"))
    # All sides grow with the corpus, so these are merge joins at every size.
    ids = groups.join(rows.select(row, "doc_id").hint("merge"), row)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row))
    kept = run.materialize(ids.groupBy("_group").agg(first.alias("_first")).select(f"_first.{row}"), "kept")
    return rows.join(kept.hint("merge"), row, "left_semi").select(*docs.columns)


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return _one_of_each(docs, lambda rows, row: exact_duplicates(rows, id_col=row), "keep_id")


def distinct_contents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return _one_of_each(docs, lambda rows, row: near_duplicates(rows, id_col=row), "component_id")


def weighted_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as its source's target weight asks for: not at all, or up to three times."""
    return mixed_documents(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut and pack the documents into sequences."""
    return pack_examples(docs, tokenizer_path(), end_id=1)


STAGES = [
    ("language identification", known_languages),
    ("exact deduplication", distinct_texts),
    ("near deduplication", distinct_contents),
    ("source mixing", weighted_sources),
    ("sequence packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(posixpath.join(folder, "documents.parquet"))
    stages = RunFolder(spark)
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = stages.materialize(stage(spark, docs, folder), f"stage_{number}")
    return docs
