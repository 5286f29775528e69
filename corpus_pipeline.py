"""Pipeline from raw documents to training tokens: filter, deduplicate, decontaminate and tokenize.

Each stage takes a SparkSession, the previous stage's output and the data directory. Every stage except the last
only filters rows and passes all columns through unchanged, regardless of their names. No stage truncates text,
and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siteledger.llm.decontamination import drop_contaminated
from siteledger.llm.exact_dedup import drop_exact_duplicates
from siteledger.llm.jaccard_join import drop_near_duplicates
from siteledger.llm.queries import fit_quality_model, load_piece_model
from siteledger.llm.tables import read_table
from siteledger.llm.tokenization import encode_documents
from siteledger.session import materialize_as_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows with a quality score of at least 0.5. Null text is scored as empty, and duplicates score the same."""
    return fit_quality_model(docs, read_table(spark, sf_dir, "labels")).keep_good(docs)


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null text counts as empty, and null ids sort lowest."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Rows with a null id or no words are retained."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every id (including null) that has a text with at least 5% of its words covered by benchmark n-grams.

    Empty texts are retained.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token ids and verify that they decode to the original text. Null text yields null."""
    return encode_documents(docs, load_piece_model())


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("decontamination", keep_uncontaminated),
    ("tokenization", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs
