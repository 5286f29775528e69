"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string

import duckdb
from pyspark.sql.functions import lit

from siteledger.llm.tables import SCHEMAS

TEXT_SCHEMA = "doc_id bigint, text string"
LONG_TEXT = " ".join(f"long{number}" for number in range(60_000))

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row block bucket shard cell lane keys values size place words position token prefix host path html_part part "
    "statistics score keep_id kept group_size text_sha256 component_id n_words contaminated verdict rule token_ids a.b"
).split()

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower_ascii(text):
    return (text or "").translate(_ASCII_LOWER_TABLE)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words, vocab_size=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def apply_random_edits(text, rng, num_edits, vocab_size=5000):
    """Return the text with random word substitutions, insertions and deletions."""
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randrange(2)] = [
            f"w{rng.randrange(vocab_size)}"
        ] * rng.randrange(2)
    return " ".join(words)


def with_conflicting_columns(df):
    return df.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES])


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()
