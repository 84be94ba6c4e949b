"""Exact duplicates by sorting the texts themselves.

Sampled splitters deal the texts into ranges of their leading bytes, each range
is sorted (on disk where it does not fit in memory), and neighbours that are
equal in full form a group.  Only DataFrame functions take part.

A text that makes up a noticeable share of all rows would overload its range.
Such texts are found beforehand by counting 64-bit hashes, dealt into several
pieces each, and the few piece results are merged afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimscope.sources.store import RunFolder

# A text with more than this share of all rows is sorted in pieces of about this share.
# At most 1 / PIECE_SHARE texts can have it, so their list is small at any input size.
PIECE_SHARE = 0.002

# Leading characters that order the texts; a hash orders those that share them.
LEAD_CHARS = 16


def _hot_texts(texts: DataFrame) -> DataFrame:
    """(_hash, _pieces) of the texts with a large share of the rows; at most 1 / PIECE_SHARE rows."""
    counts = texts.groupBy("_hash").count()
    rows = texts.count()
    hot = counts.filter(F.col("count") > F.lit(rows * PIECE_SHARE))
    return hot.select("_hash", F.ceil(F.col("count") / F.lit(max(1.0, rows * PIECE_SHARE))).cast("int").alias("_pieces"))


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "smallest",
    normalise=lambda text: text,
) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    ``normalise`` maps the text column to what is compared.  Of equal texts the
    row with the smallest (or ``keep="largest"``) id stays.  A null text counts
    as empty, an empty text is a text like any other.  Rows that repeat an id
    are counted in group_size; those with the id that stays are all marked
    kept.  Rows without an id are never chosen unless their whole group has
    none.  Other columns of ``docs`` are ignored.  An empty table gives an
    empty result.
    """
    if keep not in ("largest", "smallest"):
        raise ValueError(f"keep must be 'largest' or 'smallest', not {keep!r}")
    best = F.max if keep == "largest" else F.min
    text: Column = F.coalesce(normalise(F.col(text_col)), F.lit(""))
    texts = docs.select(F.col(id_col).alias("doc_id"), text.alias("_text"))
    texts = texts.withColumn("_hash", F.xxhash64("_text"))
    run = RunFolder(docs.sparkSession)
    hot = run.materialize(_hot_texts(texts.select("_hash")), "hot_texts")

    pieces = F.coalesce(F.col("_pieces"), F.lit(1))
    dealt = (
        texts.join(F.broadcast(hot), "_hash", "left")
        .withColumn("_lead", F.substring("_text", 1, LEAD_CHARS))
        .withColumn("_hot", F.col("_pieces").isNotNull())
        .withColumn("_piece", F.pmod(F.xxhash64("doc_id"), pieces))
        .drop("_pieces")
    )
    # Equal texts have equal leads and hashes, so the ranges keep the equal texts of a piece together.
    ranged = dealt.repartitionByRange("_lead", "_hash", "_piece")
    equal = Window.partitionBy("_lead", "_hash", "_piece", "_text")
    grouped = ranged.select(
        "doc_id",
        "_hot",
        "_piece",
        F.sha2("_text", 256).alias("text_sha256"),
        best("doc_id").over(equal).alias("keep_id"),
        F.count(F.lit(1)).over(equal).alias("group_size"),
        F.row_number().over(equal.orderBy("doc_id")).alias("_row"),
        F.col("_text"),
    )
    # Of the texts, only one copy per piece of the hot ones is still needed.
    first_of_piece = F.col("_hot") & (F.col("_row") == 1)
    found = run.materialize(grouped.withColumn("_text", F.when(first_of_piece, F.col("_text"))), "groups")

    merged = (
        found.filter(F.col("_text").isNotNull())
        .groupBy("_text")
        .agg(
            F.first("text_sha256").alias("text_sha256"),
            best("keep_id").alias("_keep_all"),
            F.sum("group_size").alias("_size_all"),
        )
        .drop("_text")
    )
    out = found.join(F.broadcast(merged), "text_sha256", "left")
    keep_id = F.when(F.col("_size_all").isNotNull(), F.col("_keep_all")).otherwise(F.col("keep_id"))
    return out.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("_size_all", "group_size").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )


# The same groups in SQL over a table named documents, comparing whole texts.
EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER (PARTITION BY coalesce(text, '')) AS keep_id,
       count(*) OVER (PARTITION BY coalesce(text, '')) AS group_size,
       doc_id = max(doc_id) OVER (PARTITION BY coalesce(text, '')) AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
"""
