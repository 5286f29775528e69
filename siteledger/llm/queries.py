"""Queries that run the corpus operators on the tables in a data directory, using production parameters.

Queries that can be expressed in SQL have a DuckDB reference statement named ``<QUERY>_SQL`` next to the function.
The tests check that both return the same rows.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
)

from siteledger.llm.decontamination import WORD_PATTERN, find_contamination
from siteledger.llm.exact_dedup import mark_exact_duplicates
from siteledger.llm.html_extraction import extract_main_text
from siteledger.llm.jaccard_join import JaccardJoin
from siteledger.llm.language_id import LanguageModel
from siteledger.llm.piece_model import PieceModel, parse_piece_model
from siteledger.llm.quality import QualityModel
from siteledger.llm.sharding import KdSharding
from siteledger.llm.substring_dedup import remove_repeated_passages
from siteledger.llm.tables import read_table
from siteledger.llm.tokenization import encode_documents
from siteledger.llm.url_filter import UrlRule, classify_urls, url_path
from siteledger.operators.joins import lookup_join

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)

_LOWER_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates into connected components, linked by Jaccard similarity >= 0.9 on 3-word shingles."""
    return JaccardJoin(
        read_table(spark, data_dir, "documents"), width=3, threshold=0.9
    ).classes()


NEAR_DUPLICATE_CLASSES_SQL = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM split LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n >= 90 * (x.n_shingles + y.n_shingles - n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark the document to keep in each group of exact duplicates."""
    return mark_exact_duplicates(read_table(spark, data_dir, "documents"))


EXACT_COPIES_SQL = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size, doc_id = keep_id AS kept,
    text_sha256
FROM (SELECT doc_id, sha256({_LOWER_TEXT_SQL}) AS text_sha256 FROM documents)
WINDOW copies AS (PARTITION BY text_sha256)
"""


def document_tokens(
    spark: SparkSession, data_dir: str, *, model_file: str | None = None
) -> DataFrame:
    """Tokenize each document with a SentencePiece model and check that it round-trips through decoding."""
    return encode_documents(
        read_table(spark, data_dir, "documents"), load_piece_model(model_file)
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the documents by language and length into 24 shards of nearly equal byte size."""
    assignments_df = KdSharding(
        read_table(spark, data_dir, "documents"), ["lang", "n_chars"], shards=24
    ).assignment()
    # Size-balanced sharding does not guarantee where a row moves when a shard is added.
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignments_df.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on four fifths of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, folds=5)
    predictions_df = LanguageModel.fit(docs.filter(~held_out)).predict(docs)
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on two thirds of the labelled documents."""
    docs = read_table(spark, data_dir, "documents")
    scores_df = fit_quality_model(docs, read_table(spark, data_dir, "labels")).score(
        docs
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scores_df.select(
        "doc_id", _in_fold(1, folds=3).alias("held_out"), "score", predicted
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and flag documents with at least 5% overlap."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    n_items = size("item_ids").cast("long").alias("n_items")
    digest = sha2(array_join("item_ids", ","), 256).alias("items_sha256")
    return contamination_df.select(
        "doc_id", "n_words", "n_hit", n_items, digest, "contaminated"
    )


BENCHMARK_CONTAMINATION_SQL = f"""
WITH split AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT_SQL}, '{WORD_PATTERN}') AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item_id, regexp_extract_all({_LOWER_TEXT_SQL}, '{WORD_PATTERN}') AS words FROM benchmark
), windows AS (
    SELECT item_id, least(len(words), 13) AS n,
        unnest([array_to_string(words[i:i + 12], ' ') FOR i IN range(1, greatest(len(words) - 11, 2))]) AS passage
    FROM items WHERE len(words) > 0
), passages AS (
    SELECT doc_id, n, unnest(range(1, len(words) - n + 2)) AS start,
        unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS passage
    FROM split, (SELECT DISTINCT n FROM windows)
), hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + n)) AS word FROM passages JOIN windows USING (n, passage)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM split) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to host reputation when no rule matches.

    A page whose path ends in a document id inherits that document's labels, and counts as bad if it is toxic or
    low quality. Other pages are unlabelled.
    """
    pages_df = read_table(spark, data_dir, "pages")
    doc_id = (
        regexp_extract(url_path("url"), r"/(\d+)(?:/|\.html?)?$", 1)
        .try_cast("long")
        .alias("doc_id")
    )
    labelled_df = lookup_join(
        pages_df.select("url", doc_id).dropna(),
        read_table(spark, data_dir, "labels"),
        ["doc_id"],
        "inner",
    )
    outcomes_df = labelled_df.select(
        "url", ((col("quality") == 0) | (col("toxic") == 1)).alias("bad")
    )
    return classify_urls(pages_df, outcomes_df, URL_RULES)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    extracted_df = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars, "n_repeated_blocks")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13 or more words that appear in an earlier document, and summarise the remaining text."""
    deduplicated_df = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=13
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


REPEATED_PASSAGES_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
), windows AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS passage
    FROM words
), repeats AS (
    SELECT doc_id, word, place, len(passage) = 13 AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS is_repeat
    FROM windows
), judged AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the quality model, holding out one third of the labels for evaluation."""
    return QualityModel.fit(docs, labels.filter(~_in_fold(1, folds=3)))


def load_piece_model(model_file: str | None = None) -> PieceModel:
    """Load a SentencePiece model from a local file, by default ``$TOKENIZER_DIR/piece_bpe_32k.model``."""
    if model_file is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "Give a SentencePiece model file, or set TOKENIZER_DIR to the folder of the default model."
        )
    return parse_piece_model(
        Path(
            model_file or f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
        ).read_bytes()
    )


def _in_fold(fold: int, folds: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(fold)
