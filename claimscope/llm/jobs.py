"""The operators applied to whole tables of one folder.

Every function takes (spark, folder); the folder holds ``documents.parquet``,
``pages.parquet``, ``embeddings.parquet`` and ``labels.parquet``.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.llm.alignment import align_tokens
from claimscope.llm.collocations import collocations
from claimscope.llm.exact_duplicates import exact_duplicates
from claimscope.llm.id_files import read_id_files, write_id_files
from claimscope.llm.language import fit_language_filter, identify_languages
from claimscope.llm.mixing import mix_sources
from claimscope.llm.near_duplicates import near_duplicates
from claimscope.llm.packing import pack_examples
from claimscope.llm.secret_spans import count_kind, find_secrets, fit_log_ratios, labelled_samples
from claimscope.llm.token_ids import tokenizer_path
from claimscope.llm.top_k_search import top_k
from claimscope.llm.toxicity import fit_toxicity, score_toxicity
from claimscope.llm.url_filter import UrlRule, fit_url_model, judge_urls, seed_urls
from claimscope.llm.web_archive import assemble_captures, capture_id, read_records, write_captures
from claimscope.sources.store import RunFolder

# Sites that are allowed or blocked whatever the URL model says.
SITE_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(folder, f"{name}.parquet"))


def _fold(doc_id: str, folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out for testing."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = _fold("doc_id", 5) == 0
    model = fit_toxicity(docs, _table(spark, folder, "labels").filter(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back and report each capture's payload."""
    path = RunFolder(spark).stage_path("archive")
    write_captures(_table(spark, folder, "pages"), path)
    response = F.col("response")
    http_length = F.regexp_extract(response["http"], r"(?i)content-length:\s*(\d+)", 1)
    revisit = response["record_type"] == "revisit"
    header = lambda name: F.element_at(response["headers"], F.lit(name))
    return assemble_captures(read_records(spark, path)).select(
        capture_id(F.col("capture")).alias("page_id"),
        F.when(revisit, http_length.try_cast("long")).otherwise(F.octet_length(response["payload"]).cast("long")).alias("payload_bytes"),
        F.when(revisit, F.replace(header("warc-payload-digest"), F.lit("sha1:"), F.lit("")))
        .otherwise(F.sha1(response["payload"]))
        .alias("payload_digest"),
        response["record_type"].alias("record_type"),
        capture_id(header("warc-refers-to")).alias("refers_to"),
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have exactly the same text, and which one of them stays."""
    return exact_duplicates(_table(spark, folder, "documents"), keep="largest")


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their four-word shingles."""
    return near_duplicates(_table(spark, folder, "documents"), words=4)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Positions of passwords, keys and random strings in every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = find_secrets(docs, fit_log_ratios(labelled_samples(docs)))
    return found.select(
        "doc_id",
        *[count_kind("base", kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2("base_spans", 256).alias("base_sha256"),
        F.col("all_spans").alias("spans"),
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all vectors."""
    vectors = _table(spark, folder, "embeddings")
    return top_k(vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of the labels is held out for testing."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = _fold("doc_id", 4) == 2
    model = fit_language_filter(docs.filter(~held_out))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "coverage")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document is taken so that the sources meet their target weights."""
    return mix_sources(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents cut and packed into training sequences of 2048 tokens."""
    return pack_examples(_table(spark, folder, "documents"), tokenizer_path(), end_id=1)


def document_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to packed files and read them back."""
    path = RunFolder(spark).stage_path("token_ids")
    write_id_files(_table(spark, folder, "documents"), path, tokenizer_path(), end_id=2)
    return read_id_files(spark, path)


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language in all documents."""
    return collocations(_table(spark, folder, "documents"), top=2000)


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    judged = judge_urls(pages, fit_url_model(seed_urls(spark)), SITE_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "block_score")


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers lie against each other in every document."""
    paths = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    return align_tokens(_table(spark, folder, "documents"), *paths)[0]
