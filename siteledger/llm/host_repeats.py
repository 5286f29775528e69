"""Count repeated content across the pages of hosts that are split into multiple groups.

Each host has one shard per group. Token n-grams form passages with a common anchor, as in ``substring_dedup``.

1. Each distinct page is counted only in the first group that contains it, so per-group counts can be summed.
2. Groups send their anchors to the shards, which report the anchors that may belong to a relevant repeat.
3. Those passages are shuffled to their anchor's shard, which uses a suffix array to sum page counts per n-gram.
4. The totals are mapped back to text blocks, and Spark aggregates the repeated tokens per DOM path.

Anchors are used only for sharding and pruning. N-grams are compared by token, so counts are independent of grouping.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterator
from hashlib import blake2b
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, size
from pyspark.sql.types import StructType

from siteledger.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    segment_sums,
)
from siteledger.llm.blocks import dealt_by
from siteledger.llm.html_blocks import Block, parse_page
from siteledger.llm.substring_dedup import _Passages
from siteledger.llm.suffix_array import common_prefixes, sort_suffixes
from siteledger.llm.words import Words, ngram_hashes
from siteledger.operators.joins import lookup_join
from siteledger.operators.rows import union_by_name

_PARSED_SCHEMA = (
    "group int, host string, parts long, page_id long, url string, "
    "digest binary, n_tokens long, stream binary, blocks binary, paths string"
)
_SHARD_KEY_SCHEMA = "group int, host string, shard int"
_POSITIONS_SCHEMA = "runs array<int>, copies array<int>, starts array<int>"
_DOM_PATH_STATS_SCHEMA = "group int, host string, place binary, tokens long, covered long, blocks array<int>, sharing array<long>"

# Routes for an anchor's passages: skip the shuffle, send to the anchor's shard, or spread over all shards by n-gram.
_STAY, _SEND, _SPREAD = range(3)
# Anchors on at least this many pages are spread over all shards to avoid skew. This does not affect results.
_HOT_ANCHOR_THRESHOLD = 1000


class RepeatStats(NamedTuple):
    """Per-block page counts and flags for mostly repeated DOM paths, plus the host's distinct page count."""

    sharing: np.ndarray
    in_repeating_place: np.ndarray
    host_pages: int


def apply_with_host_repeats(
    groups: DataFrame,
    ngram_size: int,
    func: Callable[[pa.Table, list[list[Block]], RepeatStats], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Apply ``func`` to each group's rows, the blocks of each row, and their host-wide repeat statistics.

    ``groups`` has ``page_id``, ``url``, ``html``, ``host``, ``group`` and ``parts`` (the host's group count).
    A repeat is a shared sequence of ``ngram_size`` tokens. Text in an ``article`` element can be boilerplate only if
    most pages contain it, so there ``sharing`` is exact above half of the host's pages and a lower bound otherwise.
    """
    parsed = groups.select(
        "group", "host", "parts", "page_id", "url", "html"
    ).mapInArrow(_parse_pages, _PARSED_SCHEMA)
    # Every step reads all columns of the same shuffle, so pages are parsed and shuffled only once.
    pages = dealt_by(parsed, "group", "host")

    def cogroup_with_pages(
        df: DataFrame,
        step: Callable[[pa.Table, pa.Table], pa.Table],
        output_schema: str,
    ) -> DataFrame:
        sort_keys = [(name, "ascending") for name in ("digest", "blocks", "paths")]
        cogrouped = pages.cogroup(dealt_by(df, "group", "host"))
        return cogrouped.applyInArrow(
            lambda group, right: step(group.sort_by(sort_keys), right), output_schema
        )

    digests = pages.applyInArrow(
        _select_digests, "group int, host string, digest binary"
    )
    canonical_pages = digests.groupBy("host", "digest").agg(
        F.min("group").alias("group")
    )
    anchors = cogroup_with_pages(
        canonical_pages,
        lambda group, canonical: _build_anchor_requests(group, canonical, ngram_size),
        f"{_SHARD_KEY_SCHEMA}, keys binary, marks binary",
    )
    routes = dealt_by(anchors, "shard", "host").applyInArrow(
        _resolve_anchor_routes, f"{_SHARD_KEY_SCHEMA}, routes binary"
    )
    passages = cogroup_with_pages(
        union_by_name(canonical_pages, routes),
        lambda group, digests_and_routes: _route_passages(
            group, digests_and_routes, ngram_size
        ),
        f"{_SHARD_KEY_SCHEMA}, {_POSITIONS_SCHEMA}, passages binary, pages array<int>",
    )
    totals = dealt_by(passages, "shard", "host").applyInArrow(
        lambda shard: _sum_page_counts(shard, ngram_size),
        f"{_SHARD_KEY_SCHEMA}, {_POSITIONS_SCHEMA}, totals array<int>",
    )
    path_stats = cogroup_with_pages(
        totals,
        lambda group, ngram_totals: _places(group, ngram_totals, ngram_size),
        _DOM_PATH_STATS_SCHEMA,
    )
    path_flags = path_stats.groupBy("host", "place").agg(
        (2 * F.sum("covered") > F.sum("tokens")).alias("is_repeating")
    )
    flagged_paths = lookup_join(
        path_stats.filter(size("blocks") > 0), path_flags, ["host", "place"]
    )
    flagged_paths = lookup_join(
        flagged_paths,
        canonical_pages.groupBy("host").agg(count("*").alias("host_pages")),
        ["host"],
    )
    return cogroup_with_pages(
        flagged_paths,
        lambda group, stats: func(group, *_build_blocks_and_repeats(group, stats)),
        schema,
    )


def assign_ngram_ids(texts: Words, ngram_size: int) -> np.ndarray:
    """Return an ID for each n-gram, in text order. Two n-grams share an ID if and only if they are equal."""
    symbols = texts.symbols()
    suffix_array = sort_suffixes(symbols, ngram_size)
    ngram_ids = np.empty(len(symbols), np.int64)
    # Suffixes with a long common prefix are adjacent in the suffix array.
    ngram_ids[suffix_array] = np.cumsum(
        common_prefixes(symbols, suffix_array, ngram_size) < ngram_size
    )
    return ngram_ids[
        concat_ranges(
            lengths_to_offsets(texts.counts + 1)[:-1],
            np.maximum(texts.counts - ngram_size + 1, 0),
        )
    ]


def count_distinct_owners(
    ids: np.ndarray, owners: np.ndarray, min_length: int = 0
) -> np.ndarray:
    """Count the distinct owners of each ID, returning at least ``min_length`` counts."""
    packed_pairs = np.sort(ids << 32 | owners)
    return np.bincount(
        packed_pairs[run_start_mask(packed_pairs)] >> 32, minlength=min_length
    )


def token_page_counts(
    n_tokens: int, starts: np.ndarray, page_counts: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Return each token's maximum page count over the n-grams at ``starts`` that cover it, or 1 if none do."""
    counts_by_token = np.ones(n_tokens, np.int32)
    counts_by_token[starts] = page_counts
    for _ in range(ngram_size - 1):
        counts_by_token[1:] = np.maximum(counts_by_token[1:], counts_by_token[:-1])
    return counts_by_token


def block_page_counts(
    counts_by_token: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return the median page count of each block's tokens, which tolerates a varying date or name in boilerplate."""
    offsets = lengths_to_offsets(sizes)
    sorted_counts = np.sort(
        parent_indices(offsets) << 32 | counts_by_token[concat_ranges(starts, sizes)]
    )
    return sorted_counts[offsets[:-1] + (sizes - 1) // 2] & 0xFFFFFFFF


def _parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        passthrough = batch.drop_columns("html")
        parsed = pa.RecordBatch.from_pylist(
            [_serialize_page(html.as_py()) for html in batch["html"]]
        )
        yield pa.record_batch(
            passthrough.columns + parsed.columns,
            passthrough.column_names + parsed.column_names,
        )


def _serialize_page(html: str) -> dict[str, bytes | int | str]:
    """Serialize a page's token stream, its blocks without text, and the DOM paths their ``place`` IDs refer to."""
    paths = {}
    stream, blocks = parse_page(html, paths)
    data = stream.encode()
    return {
        "digest": _digest(data),
        "n_tokens": data.count(b" ") + bool(data),
        "stream": zlib.compress(data),
        "blocks": zlib.compress(np.array(list(zip(*blocks))[1:], "<i4").tobytes()),
        "paths": json.dumps(list(paths)),
    }


def _digest(data: bytes) -> bytes:
    return blake2b(data, digest_size=16).digest()


def _select_digests(group: pa.Table) -> pa.Table:
    return group.select(["group", "host", "digest"])


def _decompress(texts: pa.ChunkedArray) -> pa.Array:
    return pa.array(map(zlib.decompress, texts.to_pylist()), pa.string())


def _decode_block_fields(group: pa.Table) -> list[np.ndarray]:
    """Return one matrix per page, with a row per ``Block`` field except ``text`` and a column per block."""
    decompressed = map(zlib.decompress, group["blocks"].to_pylist())
    return [
        np.frombuffer(data, "<i4").reshape(len(Block._fields) - 1, -1)
        for data in decompressed
    ]


def _block_layout(group: pa.Table) -> tuple[np.ndarray, ...]:
    """Return each block's page index, group-level token offset, size, page-local path ID and outside-``article`` flag."""
    fields = _decode_block_fields(group)
    page_indices = parent_indices(
        lengths_to_offsets([page.shape[1] for page in fields])
    )
    blocks = dict(zip(Block._fields[1:], np.hstack(fields)))
    starts = (
        lengths_to_offsets(group["n_tokens"].to_numpy())[page_indices] + blocks["start"]
    )
    return (
        page_indices,
        starts,
        blocks["end"] - blocks["start"],
        blocks["place"],
        blocks["in_article_element"] == 0,
    )


def _is_canonical_page(group: pa.Table, canonical_pages: pa.Table) -> np.ndarray:
    """Return a mask of the canonical pages, so each distinct token stream is counted once per host."""
    return pc.is_in(
        group["digest"], canonical_pages["digest"]
    ).to_numpy() & run_start_mask(group["digest"].to_numpy())


def _assign_shards(group: pa.Table, hashes: np.ndarray) -> np.ndarray:
    """Map each hash to a shard. A host's shard IDs are consecutive, so they go to different tasks."""
    base_shard = zlib.crc32(group["host"][0].as_py().encode()) >> 2
    return base_shard + (hashes >> 24).astype(np.int64) % group["parts"][0].as_py()


def _anchor_keys(group: pa.Table, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct keys (shard plus 24 hash bits) and each anchor's key index. Collisions only add shuffled passages."""
    return np.unique(
        _assign_shards(group, anchors) << 24 | (anchors & 0xFFFFFF).astype(np.int64),
        return_inverse=True,
    )


def _build_group_table(group: pa.Table, **columns: pa.Array | np.ndarray) -> pa.Table:
    n_rows = len(next(iter(columns.values())))
    return pa.table(
        {name: pa.repeat(group[name][0], n_rows) for name in ("group", "host")}
        | columns
    )


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.array(
        [values[start:end].tobytes() for start, end in pairwise(offsets)], pa.binary()
    )


def _concat_bytes(binaries: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(binaries.drop_null().to_pylist()), np.uint8)


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy()


def _build_anchor_requests(
    group: pa.Table, canonical_pages: pa.Table, ngram_size: int
) -> pa.Table:
    """Encode anchors per shard as 3-byte keys plus a byte for the local page count (capped at 127) and a relevance bit."""
    words = Words.of(_decompress(group["stream"]))
    is_canonical = _is_canonical_page(group, canonical_pages)
    passages = _Passages.of(words, ngram_size)
    keys, key_indices = _anchor_keys(group, passages.anchors)
    page_indices = parent_indices(passages.offsets)
    page_counts = count_distinct_owners(
        key_indices[is_canonical[page_indices]],
        page_indices[is_canonical[page_indices]],
        len(keys),
    )

    # An anchor on most of the host's pages must also be on most pages of at least one group.
    is_relevant = 2 * page_counts > is_canonical.sum()
    _, starts, sizes, _, is_outside_article = _block_layout(group)
    outside_positions = concat_ranges(
        starts[is_outside_article], sizes[is_outside_article]
    )
    lower, upper = np.searchsorted(
        outside_positions, [passages.starts, passages.starts + passages.lengths]
    )
    is_relevant[key_indices[upper > lower]] = True

    shard_starts = np.flatnonzero(run_start_mask(keys >> 24))
    offsets = np.append(shard_starts, len(keys))
    return _build_group_table(
        group,
        shard=(keys[shard_starts] >> 24).astype(np.int32),
        keys=_to_binary_array(
            keys.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3], offsets
        ),
        marks=_to_binary_array(
            (np.minimum(page_counts, 127) << 1 | is_relevant).astype(np.uint8), offsets
        ),
    )


def _resolve_anchor_routes(shard: pa.Table) -> pa.Table:
    """Return the route of each anchor in request order. An anchor gets the same route in every group."""
    key_indices = np.unique(
        _concat_bytes(shard["keys"]).reshape(-1, 3) @ [1, 2**8, 2**16],
        return_inverse=True,
    )[1]
    packed_stats = _concat_bytes(shard["marks"])
    page_counts = np.bincount(key_indices, packed_stats >> 1)
    is_relevant = np.bincount(key_indices, packed_stats & 1) > 0
    routes = np.select(
        [~is_relevant | (page_counts < 2), page_counts < _HOT_ANCHOR_THRESHOLD],
        [_STAY, _SEND],
        _SPREAD,
    ).astype(np.uint8)
    offsets = lengths_to_offsets(pc.binary_length(shard["marks"]).to_numpy())
    return shard.select(["group", "host", "shard"]).append_column(
        "routes", _to_binary_array(routes[key_indices], offsets)
    )


def _route_passages(
    group: pa.Table, digests_and_routes: pa.Table, ngram_size: int
) -> pa.Table:
    """Return each shard's distinct passages, their n-gram and occurrence counts, and local page counts per n-gram."""
    words = Words.of(_decompress(group["stream"]))
    passages = _Passages.of(words, ngram_size)
    routes = _concat_bytes(digests_and_routes.sort_by("shard")["routes"])[
        _anchor_keys(group, passages.anchors)[1]
    ]
    is_sent = routes == _SEND
    is_spread = routes == _SPREAD
    spread_starts = concat_ranges(
        passages.starts[is_spread], passages.lengths[is_spread] - ngram_size + 1
    )
    spread_words = Words.of(
        words.take(
            concat_ranges(spread_starts, np.full(len(spread_starts), ngram_size))
        )
    )
    shards = _assign_shards(
        group,
        np.append(
            passages.anchors[is_sent],
            ngram_hashes(spread_words.hashes(), ngram_size)[::ngram_size],
        ),
    )
    order = np.argsort(shards, kind="stable")
    starts = np.append(passages.starts[is_sent], spread_starts)[order]
    sizes = np.append(
        passages.lengths[is_sent], np.full(len(spread_starts), ngram_size)
    )[order]

    encoded = words.joined(concat_ranges(starts, sizes), sizes).dictionary_encode()
    passage_ids = encoded.indices.to_numpy()
    tokens = Words.of(encoded.dictionary)
    ngram_counts = tokens.counts - ngram_size + 1
    occurrence_counts = np.bincount(passage_ids)
    ngram_ids = assign_ngram_ids(tokens, ngram_size)
    occurrence_ids = ngram_ids[
        concat_ranges(
            lengths_to_offsets(ngram_counts)[passage_ids], ngram_counts[passage_ids]
        )
    ]
    page_indices = np.repeat(
        np.searchsorted(words.offsets, starts, side="right") - 1,
        ngram_counts[passage_ids],
    )
    is_canonical = _is_canonical_page(group, digests_and_routes)[page_indices]
    # An n-gram may occur in several passages. Store its page count only on the first to avoid double counting.
    page_counts, (unique_ids, first_indices) = np.zeros(
        len(ngram_ids), np.int32
    ), np.unique(ngram_ids, return_index=True)
    page_counts[first_indices] = count_distinct_owners(
        occurrence_ids[is_canonical],
        page_indices[is_canonical],
        unique_ids.max(initial=0) + 1,
    )[unique_ids]

    shard_starts = np.flatnonzero(run_start_mask(shards[order]))
    offsets = np.append(passage_ids[shard_starts], len(ngram_counts))
    payloads = pc.binary_join(to_list_array(encoded.dictionary, offsets), "\n").cast(
        pa.binary()
    )
    return _build_group_table(
        group,
        shard=shards[order][shard_starts].astype(np.int32),
        runs=to_list_array(ngram_counts.astype(np.int32), offsets),
        copies=to_list_array(occurrence_counts.astype(np.int32), offsets),
        starts=to_list_array(
            starts[np.argsort(passage_ids, kind="stable")].astype(np.int32),
            lengths_to_offsets(occurrence_counts)[offsets],
        ),
        passages=pa.array(map(zlib.compress, payloads.to_pylist()), pa.binary()),
        pages=to_list_array(page_counts, lengths_to_offsets(ngram_counts)[offsets]),
    )


def _sum_page_counts(shard: pa.Table, ngram_size: int) -> pa.Table:
    """Replace each row's passages and local page counts with the host-wide page count of each n-gram."""
    passages = pc.list_flatten(pc.split_pattern(_decompress(shard["passages"]), "\n"))
    ngram_ids = assign_ngram_ids(Words.of(passages), ngram_size)
    totals = pa.array(
        np.bincount(ngram_ids, _flatten_to_numpy(shard["pages"]))[ngram_ids]
    ).cast(pa.int32())
    offsets = lengths_to_offsets(pc.list_value_length(shard["pages"]).to_numpy())
    return shard.drop_columns(["passages", "pages"]).append_column(
        "totals", to_list_array(totals, offsets)
    )


def _places(group: pa.Table, ngram_totals: pa.Table, ngram_size: int) -> pa.Table:
    """Return each DOM path's total and repeated token counts outside articles, and all of its repeated blocks."""
    ngram_counts = _flatten_to_numpy(ngram_totals["runs"])
    passage_ids = parent_indices(
        lengths_to_offsets(_flatten_to_numpy(ngram_totals["copies"]))
    )
    totals = _flatten_to_numpy(ngram_totals["totals"])[
        concat_ranges(
            lengths_to_offsets(ngram_counts)[passage_ids], ngram_counts[passage_ids]
        )
    ]
    positions = concat_ranges(
        _flatten_to_numpy(ngram_totals["starts"]), ngram_counts[passage_ids]
    )
    page_indices, starts, sizes, local_path_ids, is_outside_article = _block_layout(
        group
    )
    page_counts = block_page_counts(
        token_page_counts(
            pc.sum(group["n_tokens"]).as_py(), positions, totals, ngram_size
        ),
        starts,
        sizes,
    )

    paths = group["paths"].combine_chunks().dictionary_encode()
    path_hashes = pa.array(
        map(_hash_dom_paths, paths.dictionary.to_pylist()), pa.list_(pa.binary())
    )
    block_paths = path_hashes.values.take(
        path_hashes.offsets.to_numpy()[paths.indices.to_numpy()][page_indices]
        + local_path_ids
    )
    block_paths = block_paths.dictionary_encode()
    path_ids = block_paths.indices.to_numpy()
    order = np.argsort(path_ids, kind="stable")
    offsets = lengths_to_offsets(np.bincount(path_ids))
    token_counts = (sizes * is_outside_article)[order]
    is_covered = page_counts[order] > 1
    covered_blocks = order[is_covered]
    covered_offsets = lengths_to_offsets(is_covered)[offsets]
    return _build_group_table(
        group,
        place=block_paths.dictionary,
        tokens=segment_sums(token_counts, offsets),
        covered=segment_sums(token_counts * is_covered, offsets),
        blocks=to_list_array(covered_blocks.astype(np.int32), covered_offsets),
        sharing=to_list_array(page_counts[covered_blocks], covered_offsets),
    )


def _hash_dom_paths(paths: str) -> list[bytes]:
    """Hash each DOM path of a page into a key that is stable across pages."""
    hashes = [b""]
    for parent, token in json.loads(paths):
        hashes.append(_digest(hashes[parent] + token.encode()))
    return hashes


def _build_blocks_and_repeats(
    group: pa.Table, path_stats: pa.Table
) -> tuple[list[list[Block]], RepeatStats]:
    pages = []
    for stream, fields in zip(
        _decompress(group["stream"]).to_pylist(), _decode_block_fields(group)
    ):
        tokens = stream.split(" ")
        pages.append(
            [
                Block(" ".join(tokens[block[0] : block[1]]), *block)
                for block in fields.T.tolist()
            ]
        )
    n_blocks = sum(map(len, pages))
    covered_blocks = _flatten_to_numpy(path_stats["blocks"])
    page_counts = np.ones(n_blocks, np.int64)
    in_repeating_path = np.zeros(n_blocks, bool)
    page_counts[covered_blocks] = _flatten_to_numpy(path_stats["sharing"])
    in_repeating_path[covered_blocks] = np.repeat(
        path_stats["is_repeating"].to_numpy(),
        pc.list_value_length(path_stats["blocks"]),
    )
    # With no repeated blocks, the host's page count has no effect, so default to 1.
    return pages, RepeatStats(
        page_counts, in_repeating_path, pc.max(path_stats["host_pages"]).as_py() or 1
    )
