"""Extract the main text of web pages by removing content repeated across pages of the same host.

The token streams of a host's pages are concatenated, and a suffix array finds long substrings that occur on
multiple distinct pages. Blocks covered by those substrings are dropped as boilerplate. Repetition cannot detect
reader comments, a one-off ad or the menu of a single-page host, so blocks that the markup identifies as
boilerplate are removed as well.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, lit, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from siteledger.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from siteledger.llm.blocks import dealt_by
from siteledger.llm.columns import null_to_empty
from siteledger.llm.host_repeats import (
    RepeatStats,
    block_page_counts,
    count_distinct_owners,
    assign_ngram_ids,
    token_page_counts,
    apply_with_host_repeats,
)
from siteledger.llm.html_blocks import Block, parse_page
from siteledger.llm.url_filter import url_host
from siteledger.llm.words import Words
from siteledger.operators.joins import lookup_join
from siteledger.session import materialize_as_table

_RESULT_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "text": pa.string(),
        "n_repeated_blocks": pa.int64(),
    }
)

# Per-row overhead on top of the HTML size, so that groups of empty pages are bounded too.
_ROW_BYTES = 128
# Articles get copied and quoted, so their text is boilerplate only above both a page fraction and a page count.
_ARTICLE_SHARE, _ARTICLE_PAGES = 0.9, 8


def extract_main_text(
    pages: DataFrame, *, repeat_tokens: int = 6, group_bytes: int = 2**20
) -> DataFrame:
    """Return each page's ``page_id``, ``url``, main ``text`` and ``n_repeated_blocks`` shared within its host.

    A repeat must span at least ``repeat_tokens`` words and block tags. Hosts with more than ``group_bytes`` of HTML
    are hash-partitioned into groups of about that size. Repeats are still counted across the whole host, so the
    group size does not affect results. Character references are decoded, whitespace within a block is collapsed to
    a single space, and blocks are joined with newlines.

    Null or empty HTML yields empty text, malformed HTML is parsed on a best-effort basis, and pages are never
    truncated. Pages without a host are treated as one host. Identical pages are counted once, so duplicates keep
    their text. Every input row produces an output row, including duplicates and rows with a null ID. Other columns
    are ignored, and empty input returns an empty DataFrame.
    """
    df = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        null_to_empty("html").alias("html"),
        url_host("url").alias("host"),
    )
    group_counts = df.groupBy("host").agg(
        ceil(F.sum(octet_length("html") + _ROW_BYTES) / group_bytes).alias("parts")
    )
    large_hosts = materialize_as_table(group_counts.where(col("parts") > 1))
    salt = pmod(xxhash64("page_id", "url", "html"), coalesce("parts", lit(1)))
    # Consecutive IDs send a host's groups to different tasks.
    group_id = (pmod(xxhash64("host"), lit(2**30)) + salt).cast("int")
    groups = lookup_join(df, large_hosts, ["host"]).withColumn("group", group_id)

    def extract(host_pages: pa.Table) -> pa.Table:
        return _extract_host_text(host_pages, repeat_tokens)

    is_small_host = col("parts").isNull()
    schema = from_arrow_schema(_RESULT_SCHEMA)
    texts = dealt_by(groups.where(is_small_host), "group", "host").applyInArrow(
        extract, schema
    )
    if large_hosts.isEmpty():
        return texts
    return texts.unionByName(
        apply_with_host_repeats(
            groups.where(~is_small_host), repeat_tokens, _build_text_table, schema
        )
    )


def count_sharing_pages(streams: Words, ngram_size: int) -> np.ndarray:
    """Return, for each token, the maximum number of streams (including its own) that share an n-gram covering it."""
    ngram_ids = assign_ngram_ids(streams, ngram_size)
    ngram_counts = np.maximum(streams.counts - ngram_size + 1, 0)
    page_counts = count_distinct_owners(
        ngram_ids, parent_indices(lengths_to_offsets(ngram_counts))
    )[ngram_ids]
    return token_page_counts(
        streams.offsets[-1],
        concat_ranges(streams.offsets[:-1], ngram_counts),
        page_counts,
        ngram_size,
    )


def _extract_host_text(host_pages: pa.Table, repeat_tokens: int) -> pa.Table:
    path_ids = {}
    streams, pages = zip(
        *(parse_page(html.as_py(), path_ids) for html in host_pages["html"])
    )
    return _build_text_table(
        host_pages, pages, _compute_repeat_stats(streams, pages, repeat_tokens)
    )


def _compute_repeat_stats(
    streams: Sequence[str], pages: Sequence[list[Block]], repeat_tokens: int
) -> RepeatStats:
    """Compute repeat statistics for a host whose pages all fit in one group."""
    fields = [
        (b.start, b.end, b.place, not b.in_article_element)
        for page in pages
        for b in page
    ]
    starts, ends, path_ids, is_outside_article = (
        np.array(fields, np.int64).reshape(-1, 4).T
    )
    encoded = pa.array(streams).dictionary_encode()
    words = Words.of(encoded.dictionary)
    sizes = ends - starts
    page_offsets = np.repeat(
        words.offsets[encoded.indices.to_numpy()], [len(page) for page in pages]
    )
    page_counts = block_page_counts(
        count_sharing_pages(words, repeat_tokens), page_offsets + starts, sizes
    )
    token_counts = sizes * is_outside_article
    is_repeating = 2 * np.bincount(
        path_ids, token_counts * (page_counts > 1)
    ) > np.bincount(path_ids, token_counts)
    return RepeatStats(page_counts, is_repeating[path_ids], len(words.counts))


def _build_text_table(
    group: pa.Table, pages: Sequence[list[Block]], repeats: RepeatStats
) -> pa.Table:
    is_repeated = _repeated_block_mask(
        [block for page in pages for block in page], repeats
    ).tolist()
    page_masks = [
        is_repeated[start:end]
        for start, end in pairwise(
            lengths_to_offsets([len(blocks) for blocks in pages])
        )
    ]
    columns = [
        group["page_id"],
        group["url"],
        list(map(_join_content_blocks, pages, page_masks)),
        list(map(sum, page_masks)),
    ]
    return pa.table(columns, _RESULT_SCHEMA)


def _repeated_block_mask(blocks: list[Block], repeats: RepeatStats) -> np.ndarray:
    """Return a mask of the blocks classified as boilerplate based on repetition."""
    page_fraction = repeats.sharing / repeats.host_pages
    is_covered = repeats.sharing > 1
    is_common = np.where(
        [block.in_article for block in blocks],
        (page_fraction >= _ARTICLE_SHARE) & (repeats.sharing >= _ARTICLE_PAGES),
        page_fraction > 0.5,
    )
    # Rotating ads and notices each appear on few pages, but most of the text at their DOM path is repeated.
    is_rotating = repeats.in_repeating_place & ~np.array(
        [block.in_article_element for block in blocks], bool
    )
    return is_covered & (is_common | is_rotating)


def _join_content_blocks(blocks: list[Block], is_repeated: list[bool]) -> str:
    has_article = any(block.in_article and not block.is_furniture for block in blocks)

    def is_content_candidate(block: Block) -> bool:
        return not block.is_furniture and (
            block.in_article if has_article else not block.is_link
        )

    unique_blocks = [
        block for block, repeated in zip(blocks, is_repeated) if not repeated
    ]
    # If no content is unique, the pages are versions of the same article, so keep the text on each of them.
    content_blocks = list(filter(is_content_candidate, unique_blocks)) or filter(
        is_content_candidate, blocks
    )
    return "\n".join(block.text for block in content_blocks)
