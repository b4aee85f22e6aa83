"""Main text extraction from web pages, using a suffix array over the pages of each host.

The pages' token streams are concatenated, and long substrings shared by several distinct pages are found as runs of
suffixes with a common prefix. Blocks covered by them are host-level or section-level boilerplate. The remaining unique
runs locate each page's main content, and markup is used only where repetition is inconclusive.

A host that is too large for one suffix array is partitioned, with the same result. A substring that is frequent in the
host is frequent in at least one partition (Savasere, Omiecinski and Navathe, "An Efficient Algorithm for Mining
Association Rules in Large Databases", 1995). Each partition therefore generates candidates, all partitions count them,
and the threshold is applied to the totals. These passes reuse the same shuffle of the pages.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsift.llm.host_parts import (
    PARTITION_KEYS,
    Page,
    partition_pages,
    deduplicate_pages,
    replicate_to_partitions,
)
from feedsift.llm.story import REPEATED, TEMPLATE, UNIQUE, select_content_blocks
from feedsift.llm.suffixes import build_suffix_array
from feedsift.llm.words import Words, distinct, splitmix64

# A host's partitions together omit at most this fraction of the page threshold from their candidate counts. The rest
# must be reported, which bounds the number of candidates by a multiple of the mean tokens per page, for any host.
_UNREPORTED_SHARE = 0.75
_SUBSTRING_COUNTS_SCHEMA = "host string, substring long, pages long"


@dataclass(frozen=True)
class BoilerplateOptions:
    """Thresholds for classifying repeated text as boilerplate.

    Outside a page's main content, text is boilerplate if it appears on ``side_share`` of the host's pages, and on at
    least two. Articles quote each other, so within the main content it must also be a template: it must appear on at
    least ``template_pages`` pages that make up ``template_share`` of the host or ``section_share`` of the page's
    section (the first directory of its URL path).

    Attributes:
        min_tokens: the minimum length of a shared substring. Each word and each block's tag is one token.
        min_cover: the minimum fraction of a block's tokens that shared substrings must cover.
    """

    min_tokens: int = 5
    min_cover: float = 0.8
    template_share: float = 0.5
    section_share: float = 0.9
    template_pages: int = 5
    side_share: float = 0.01

    def __post_init__(self) -> None:
        if (
            self.min_tokens < 1
            or self.template_pages < 2
            or not 0 < self.side_share <= self.template_share
        ):
            raise ValueError(
                "needs a token, two template pages, and a positive side share up to the template's"
            )


DEFAULT_BOILERPLATE_OPTIONS = BoilerplateOptions()


def extract_main_text(
    pages: DataFrame, options: BoilerplateOptions = DEFAULT_BOILERPLATE_OPTIONS
) -> DataFrame:
    """Extract each page's main ``text`` from its full ``html``, with ``page_id``, ``url`` and ``n_blocks_removed``.

    Blocks are kept or removed whole, and joined with newlines in page order. Repetition is counted across the entire
    host, regardless of its size. Pages with the same main content count once and all keep that content; removing them
    is left to deduplication. Templates are removed from short and long articles alike.

    Null, empty or textless HTML gives an empty string. Pages without a usable URL are grouped as one host, and ids are
    only passed through. Duplicate rows are preserved but do not count as repetition. Other columns are ignored, and
    empty input gives an empty result.
    """
    partitioned_df, split_hosts_df = partition_pages(pages)
    schema_df = pages.select(
        "page_id",
        "url",
        F.lit("").alias("text"),
        F.lit(0).cast("long").alias("n_blocks_removed"),
    )
    cogrouped = partitioned_df.groupBy(*PARTITION_KEYS).cogroup(
        _find_host_repeats(partitioned_df, split_hosts_df, options).groupBy(
            *PARTITION_KEYS
        )
    )
    return cogrouped.applyInArrow(
        lambda partition, repeats: _extract_partition(partition, repeats, options),
        schema_df.schema.toNullable(),
    )


def _find_host_repeats(
    partitioned_df: DataFrame, split_hosts_df: DataFrame, options: BoilerplateOptions
) -> DataFrame:
    """Return each split host's frequent ``substrings`` and their ``pages`` counts, replicated to its partitions."""

    def aggregate_by_host(counts_df: DataFrame, threshold_fraction: float) -> DataFrame:
        min_pages = threshold_fraction * F.greatest(
            F.lit(2), F.col("n_pages") * options.side_share
        )
        totals_df = counts_df.groupBy("host", "substring").agg(
            F.sum("pages").alias("pages")
        )
        frequent_df = totals_df.join(split_hosts_df, "host").filter(
            F.col("pages") >= min_pages
        )
        per_host_df = frequent_df.groupBy("host", "counted", "spare").agg(
            F.expr("collect_list(struct(substring, pages)) AS l")
        )
        return per_host_df.selectExpr(
            "host", "counted", "spare", "l.substring AS substrings", "l.pages AS pages"
        )

    local_candidates_df = partitioned_df.groupBy(*PARTITION_KEYS).applyInArrow(
        lambda partition: _find_candidate_repeats(partition, options),
        _SUBSTRING_COUNTS_SCHEMA,
    )
    candidates_df = replicate_to_partitions(
        aggregate_by_host(local_candidates_df, 1 - _UNREPORTED_SHARE).drop("pages"),
        "counted",
    )
    cogrouped = partitioned_df.groupBy(*PARTITION_KEYS).cogroup(
        candidates_df.groupBy(*PARTITION_KEYS)
    )
    exact_counts_df = cogrouped.applyInArrow(
        lambda partition, candidates: _count_substrings(partition, candidates, options),
        _SUBSTRING_COUNTS_SCHEMA,
    )
    return replicate_to_partitions(
        aggregate_by_host(exact_counts_df, 1), "counted + spare"
    )


def _find_candidate_repeats(
    partition: pa.Table, options: BoilerplateOptions
) -> pa.Table:
    """Find repeats in a counted partition of a split host, with their page counts minus the unreported allowance."""
    partition_id, n_pages, n_counted = (
        partition[name][0].as_py() for name in ("part", "n_pages", "counted")
    )
    if n_counted is None or partition_id >= n_counted:
        return _build_counts_table(partition, [], [])
    max_unreported = (
        int(_UNREPORTED_SHARE * max(2, options.side_share * n_pages)) // n_counted
    )
    substrings, page_counts = _TokenStream(
        deduplicate_pages(partition)[0], options.min_tokens
    ).repeats(max_unreported + 1)
    return _build_counts_table(partition, substrings, page_counts - max_unreported)


def _count_substrings(
    partition: pa.Table, candidates: pa.Table, options: BoilerplateOptions
) -> pa.Table:
    if not (len(partition) and len(candidates)):
        return _build_counts_table(partition, [], [])
    stream = _TokenStream(deduplicate_pages(partition)[0], options.min_tokens)
    return _build_counts_table(
        partition,
        *stream.tallies(*stream.occurrences(_flatten_lists(candidates["substrings"]))),
    )


def _build_counts_table(
    partition: pa.Table, substrings: np.ndarray | list, pages: np.ndarray | list
) -> pa.Table:
    host = partition["host"].take(np.zeros(len(pages), np.int64))
    return pa.table(
        {
            "host": host,
            "substring": pa.array(substrings, pa.int64()),
            "pages": pa.array(pages, pa.int64()),
        }
    )


def _flatten_lists(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy()


def _extract_partition(
    partition: pa.Table, host_repeats: pa.Table, options: BoilerplateOptions
) -> pa.Table:
    pages, row_to_page = deduplicate_pages(partition)
    block_labels = iter(
        _classify_blocks(pages, partition["n_pages"][0].as_py(), host_repeats, options)
        if pages
        else ()
    )
    content_blocks = [
        select_content_blocks(
            blocks, regions, [*itertools.islice(block_labels, len(blocks))]
        )
        for blocks, regions, *_ in pages
    ]
    texts = pa.array(
        [
            "\n".join(block.text for block in content_blocks[page])
            for page in row_to_page
        ],
        pa.string(),
    )
    n_removed = pa.array(
        [len(pages[page].blocks) - len(content_blocks[page]) for page in row_to_page],
        pa.int64(),
    )
    return pa.table(
        [partition["page_id"], partition["url"], texts, n_removed],
        ["page_id", "url", "text", "n_blocks_removed"],
    )


def _classify_blocks(
    pages: list[Page],
    n_host_pages: int | None,
    host_repeats: pa.Table,
    options: BoilerplateOptions,
) -> list[int]:
    """Classify each block of the deduplicated pages, in order, as unique, repeated or template.

    ``n_host_pages`` is None if ``pages`` covers the entire host, in which case repeats are computed locally.
    """
    stream = _TokenStream(pages, options.min_tokens)
    is_whole_host = n_host_pages is None
    n_host_pages = sum(page.counts for page in pages) if is_whole_host else n_host_pages
    min_pages = max(2, options.side_share * n_host_pages)
    if is_whole_host:
        starts, substrings = stream.occurrences(stream.repeats(min_pages)[0])
        frequencies = stream.tallies(starts, substrings)
    else:
        frequencies = _flatten_lists(host_repeats["substrings"]), _flatten_lists(
            host_repeats["pages"]
        )
        starts, substrings = stream.occurrences(frequencies[0])
    host_counts, section_counts, section_sizes = stream.pages_at(
        starts, substrings, *frequencies
    )
    is_template = host_counts >= max(
        options.template_pages, options.template_share * n_host_pages
    )
    is_template |= section_counts >= np.maximum(
        max(options.template_pages, min_pages), options.section_share * section_sizes
    )
    coverage_masks = [
        stream.covered(positions, options.min_cover)
        for positions in (starts[is_template], starts)
    ]
    return np.select(coverage_masks, [TEMPLATE, REPEATED], UNIQUE).tolist()


class _TokenStream:
    """Concatenated tokens of distinct pages. A substring is ``run`` tokens within one page, keyed by a 64-bit hash.

    Sections and (substring, section) pairs are keyed the same way, so one array can hold page counts for all three.
    """

    def __init__(self, pages: list[Page], ngram_size: int):
        blocks = pa.array(
            [f"<{block.tag}> {block.text}" for page in pages for block in page.blocks],
            pa.large_string(),
        )
        words = Words.of(blocks)
        self.run = ngram_size
        self.block_offsets = words.offsets
        self.tokens = words.hashes()
        self.sections = np.array([page.section for page in pages], np.int64)
        self.counting = np.array([page.counts for page in pages], bool)
        self.page_of = (
            np.arange(len(pages))
            .repeat([len(page.blocks) for page in pages])
            .repeat(words.counts())
        )
        end_page = np.append(self.page_of, np.full(ngram_size, -1))[
            ngram_size - 1 : ngram_size - 1 + len(self.tokens)
        ]
        self.starts = np.flatnonzero(end_page == self.page_of)

    def repeats(self, min_pages: float) -> tuple[np.ndarray, np.ndarray]:
        """Use a suffix array to find the substrings on at least ``min_pages`` pages, and their page counts."""
        suffix_array, rank = build_suffix_array(self.tokens, self.run)
        starts = self.starts[
            np.bincount(rank, minlength=1)[rank[self.starts]] >= min_pages
        ]
        page_counts = self._pages(starts, rank[starts], 0)
        frequent_ranks = np.flatnonzero(page_counts >= min_pages)
        return self._names(suffix_array[frequent_ranks]), page_counts[frequent_ranks]

    def occurrences(self, substrings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and hash of every occurrence of the given substrings."""
        hashes = self._names(self.starts)
        is_match = pc.is_in(hashes, value_set=pa.array(substrings)).to_numpy(
            zero_copy_only=False
        )
        return self.starts[is_match], hashes[is_match]

    def tallies(
        self, starts: np.ndarray, substrings: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return keys and page counts for these substrings per host and per section, and for the sections themselves."""
        keys, group_ids = np.unique(
            self._scoped(starts, substrings)[:2].ravel(), return_inverse=True
        )
        sections, sizes = np.unique(self.sections[self.counting], return_counts=True)
        return np.append(keys, sections), np.append(
            self._pages(np.tile(starts, 2), group_ids, len(keys)), sizes
        )

    def pages_at(
        self,
        starts: np.ndarray,
        substrings: np.ndarray,
        keys: np.ndarray,
        pages: np.ndarray,
    ) -> np.ndarray:
        """Look up each occurrence's host page count, section page count and section size in the ``tallies`` output."""
        key_idx = pc.index_in(
            self._scoped(starts, substrings).ravel(), value_set=pa.array(keys)
        ).fill_null(-1)
        return np.append(pages, 0)[key_idx.to_numpy()].reshape(3, len(starts))

    def covered(self, starts: np.ndarray, min_coverage: float) -> np.ndarray:
        """Flag the blocks in which the substrings at ``starts`` cover at least ``min_coverage`` of the tokens."""
        is_covered = np.zeros(len(self.tokens), bool)
        for offset in range(self.run):
            is_covered[starts + offset] = True
        covered_counts = np.diff(
            np.searchsorted(np.flatnonzero(is_covered), self.block_offsets)
        )
        return covered_counts >= min_coverage * np.diff(self.block_offsets)

    def _names(self, starts: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(self.run):
            hashes = splitmix64(hashes ^ self.tokens[starts + offset])
        return hashes.view(np.int64)

    def _scoped(self, starts: np.ndarray, substrings: np.ndarray) -> np.ndarray:
        sections = self.sections[self.page_of[starts]]
        return np.stack(
            [
                substrings,
                splitmix64((substrings ^ sections).view(np.uint64)).view(np.int64),
                sections,
            ]
        )

    def _pages(
        self, starts: np.ndarray, group_ids: np.ndarray, min_groups: int
    ) -> np.ndarray:
        """Count the distinct pages in each group of occurrences, including only pages flagged in ``counting``."""
        pair_keys = (group_ids * len(self.counting) + self.page_of[starts])[
            self.counting[self.page_of[starts]]
        ]
        return np.bincount(
            distinct(pair_keys) // len(self.counting), minlength=min_groups
        )
