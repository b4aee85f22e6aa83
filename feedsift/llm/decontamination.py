"""Benchmark decontamination using suffix arrays over the training text.

Each task splits its documents into shards, builds a word-level suffix array per shard, and binary-searches it for the
longest match of every benchmark suffix. If the benchmark fits in one block, the corpus is read once and never
shuffled. Each additional block needs another scan, and its matches are joined to the corpus before the final scan.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from feedsift.limits import Limit
from feedsift.llm.columns import text_or_empty, row_as_struct
from feedsift.llm.suffixes import narrow_intervals, build_suffix_array
from feedsift.llm.words import (
    Words,
    distinct,
    letter_or_digit,
    concat_ranges,
    make_text_udf,
)
from feedsift.operators.joins import lookup_join
from feedsift.schemas import quoted
from feedsift.storage.scratch import materialize

# Bytes of benchmark text sent to the tasks at a time. A larger benchmark takes one pass over the corpus per block.
BENCHMARK_BLOCK_BYTES = Limit("spark.feedsift.benchmarkBlockBytes", 16 << 20)
# Bytes of training text per suffix array, raised to the benchmark block size if that is larger. Every shard is searched
# for every suffix of the block, so this keeps the search cost from exceeding the sort cost.
SHARD_BYTES = Limit("spark.feedsift.suffixShardBytes", 2 << 20)

_MATCHES = "array<struct<start: long, length: long>>"
_OVERLAP = f"struct<n_words: long, matches: {_MATCHES}, item_ids: array<string>>"
_END_OF_ITEM = -1


def find_contamination(
    docs_df: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Annotate ``docs_df`` with the exact overlap between each full ``text`` and ``benchmark`` (``item_id``, ``text``).

    Words are runs of letters and digits, with A-Z lower-cased. A match is ``window`` or more consecutive words of an
    item, or all words of a shorter item. The following columns are added, replacing any of the same name:

    - ``matches``: the ``start`` and ``length``, in words, of every match not contained in a longer one;
    - ``longest_match``, ``n_words``, and ``n_hit``, the number of words covered by any match;
    - ``item_ids``: the distinct ids of the matched items, as sorted strings;
    - ``contaminated``: whether matches cover at least one word and at least ``min_percent`` of all words.

    Each row is searched independently, so duplicates are preserved and other columns have no effect. A null text has no
    words, and a null item id becomes the empty string. An empty benchmark flags no rows, and an empty corpus gives
    an empty result. A text that exceeds the shard size gets its own shard.
    """
    annotated_df = _with_contamination(docs_df, benchmark, window, min_percent)
    added_columns = [name for name in annotated_df.columns if name != "row"]
    input_columns = (
        F.col("row")[name].alias(name)
        for name in docs_df.columns
        if name.lower() not in added_columns
    )
    return annotated_df.select(*input_columns, *added_columns)


def drop_contaminated(
    docs_df: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, leaving all columns unchanged."""
    return (
        _with_contamination(docs_df, benchmark, window, min_percent)
        .filter("NOT contaminated")
        .select("row.*")
    )


def _with_contamination(
    docs_df: DataFrame, benchmark: DataFrame, window: int, min_percent: int
) -> DataFrame:
    if window < 1:
        raise ValueError("window must be positive")
    block, *remaining_blocks = _split_benchmark(benchmark)
    df = docs_df.select(row_as_struct(docs_df).alias("row"), *_empty_overlap_columns())
    if remaining_blocks:
        df = _with_matches(docs_df, remaining_blocks, window)
    df = df.select(
        "row", _accumulate_overlap(block, window, F.col("row.text").cast("string"))
    )
    return df.withColumns(
        {
            "longest_match": F.coalesce(F.array_max("matches.length"), F.lit(0)),
            "n_hit": _count_covered_words(F.col("matches")),
        }
    ).withColumn(
        "contaminated", F.expr(f"n_hit > 0 AND 100 * n_hit >= {min_percent} * n_words")
    )


def _split_benchmark(benchmark: DataFrame) -> list[DataFrame]:
    """Deduplicate the benchmark items and hash-partition them into blocks based on their total size."""
    items = benchmark.select(
        text_or_empty("item_id").alias("item_id"), text_or_empty().alias("text")
    ).distinct()
    total_bytes = (
        items.selectExpr(
            "sum(octet_length(text) + octet_length(item_id) + 16)"
        ).first()[0]
        or 1
    )
    n_blocks = math.ceil(total_bytes / BENCHMARK_BLOCK_BYTES.of(benchmark.sparkSession))
    return [
        items.filter(f"pmod(xxhash64(item_id, text), {n_blocks}) = {block}")
        for block in range(n_blocks)
    ]


def _accumulate_overlap(block: DataFrame, window: int, text: Column) -> Column:
    """Return the ``_OVERLAP`` columns, merging this block's results into the existing ``matches`` and ``item_ids``."""
    items = block.toArrow()
    shard_bytes = max(SHARD_BYTES.of(block.sparkSession), items["text"].nbytes)
    search_udf = make_text_udf(
        _BenchmarkIndex.of(items, window).search, _OVERLAP, shard_bytes
    )
    return F.inline(F.array(search_udf(text, "matches", "item_ids")))


def _empty_overlap_columns() -> list[Column]:
    return [
        F.array().cast(_MATCHES).alias("matches"),
        F.array().cast("array<string>").alias("item_ids"),
    ]


def _with_matches(
    docs_df: DataFrame, blocks: Sequence[DataFrame], window: int
) -> DataFrame:
    """Return each document as a ``row`` struct with its ``matches`` and ``item_ids`` from the given blocks.

    Each block takes one scan and materializes only its matches, keyed by text digest. Duplicate texts share one entry.
    """
    digest = F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")
    texts_df = docs_df.select(
        digest, text_or_empty().alias("text"), *_empty_overlap_columns()
    )
    scans = (
        texts_df.select("digest", _accumulate_overlap(block, window, F.col("text")))
        for block in blocks
    )
    matches_df = reduce(
        DataFrame.union,
        (materialize(scan.filter("size(matches) > 0").distinct()) for scan in scans),
    )
    names = ("matches", "item_ids")
    lookup_df = materialize(
        matches_df.groupBy("digest").agg(
            *(F.flatten(F.collect_list(name)).alias(name) for name in names)
        )
    )
    salt_columns = (
        quoted(field.name)
        for field in docs_df.schema
        if isinstance(field.dataType, (NumericType, StringType))
    )
    salted_df = docs_df.select(
        row_as_struct(docs_df).alias("row"),
        digest,
        F.xxhash64(F.lit(0), *salt_columns).alias("salt"),
    )
    joined_df = lookup_join(salted_df, lookup_df, ["digest"], spread_by=["salt"])
    return joined_df.select(
        "row",
        *(
            F.coalesce(name, default).alias(name)
            for name, default in zip(names, _empty_overlap_columns())
        ),
    )


def _end(match: Column) -> Column:
    return match["start"] + match["length"]


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by any match. Both the starts and the ends of ``matches`` must be ascending."""
    increments = F.transform(
        matches,
        lambda m, i: F.least(m["length"], _end(m) - _end(F.get(matches, i - 1))),
    )
    return F.aggregate(increments, F.lit(0).cast("long"), lambda acc, x: acc + x)


@dataclass(frozen=True)
class _BenchmarkIndex:
    """A benchmark block as one token stream. Suffix i begins at ``starts[i]`` and must match ``needed[i]`` words."""

    vocabulary: pa.Array
    tokens: np.ndarray
    starts: np.ndarray
    needed: np.ndarray
    items: np.ndarray
    item_ids: list[str]
    longest_item: int

    @classmethod
    def of(cls, items: pa.Table, window: int) -> _BenchmarkIndex:
        words = Words.of(items["text"], letter_or_digit)
        vocabulary, tokens = np.unique(words.hashes(), return_inverse=True)
        word_counts = words.counts()
        suffix_counts = np.where(
            word_counts > 0, np.maximum(word_counts - window + 1, 1), 0
        )
        item_idx = np.repeat(np.arange(len(word_counts), dtype=np.int32), suffix_counts)
        return cls(
            vocabulary=pa.array(vocabulary),
            tokens=np.insert(tokens, words.offsets[1:], _END_OF_ITEM).astype(np.int32),
            starts=(concat_ranges(words.offsets[:-1], suffix_counts) + item_idx).astype(
                np.int32
            ),
            needed=np.minimum(word_counts, window).astype(np.int32)[item_idx],
            items=item_idx,
            item_ids=items["item_id"].to_pylist(),
            longest_item=int(word_counts.max(initial=0)),
        )

    def search(
        self, texts: pa.Array, previous_matches: pa.Array, previous_ids: pa.Array
    ) -> pa.Array:
        """Find the overlap between one shard and this block, and merge it with the results of previous blocks."""
        words = Words.of(texts, letter_or_digit)
        vocab_ids = (
            pc.index_in(words.hashes(), value_set=self.vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        tokens = np.insert(vocab_ids, words.offsets[1:], -1).astype(np.int64)
        # Text separators and out-of-vocabulary words never match, so give each a unique token that breaks sort ties.
        sentinel_idx = np.flatnonzero(tokens < 0)
        tokens[sentinel_idx] = len(self.vocabulary) + sentinel_idx
        bounds = words.offsets + np.arange(len(words.offsets))

        lengths, item_ids = self._match(tokens, bounds)
        start, length = map(np.asarray, previous_matches.flatten().flatten())
        np.maximum.at(
            lengths,
            np.repeat(bounds[:-1], previous_matches.value_lengths().to_numpy()) + start,
            length,
        )
        starts = np.flatnonzero(lengths)
        ends = starts + lengths[starts]
        starts = starts[ends > np.maximum.accumulate(np.append(0, ends))[:-1]]
        offsets = np.searchsorted(starts, bounds)
        relative_starts = starts - np.repeat(bounds[:-1], np.diff(offsets))
        matches = pa.StructArray.from_arrays(
            [relative_starts, lengths[starts]], ["start", "length"]
        )
        columns = (
            words.counts(),
            pa.ListArray.from_arrays(offsets.astype(np.int32), matches),
            pa.array(
                map(sorted, map(set.union, item_ids, previous_ids.to_pylist())),
                pa.list_(pa.string()),
            ),
        )
        return pa.StructArray.from_arrays(columns, ["n_words", "matches", "item_ids"])

    def _match(
        self, tokens: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, list[set[str]]]:
        """Return the longest match length starting at each token of a shard, and the matched item ids per text."""
        suffix_array, _ = build_suffix_array(tokens, self.longest_item)
        lengths = np.zeros(len(tokens), np.int64)
        item_ids = [set() for _ in bounds[1:]]
        active = np.arange(len(self.starts))
        bucket_offsets = np.searchsorted(
            tokens, np.arange(len(self.vocabulary) + 1), sorter=suffix_array
        )
        low = bucket_offsets[self.tokens[self.starts]]
        high = bucket_offsets[self.tokens[self.starts] + 1]
        depth = 1
        while (has_match := low < high).any():
            active = active[has_match]
            low = low[has_match]
            high = high[has_match]
            is_long_enough = self.needed[active] <= depth
            unique_lows, first_idx = np.unique(low[is_long_enough], return_index=True)
            lengths[
                suffix_array[
                    concat_ranges(
                        unique_lows, high[is_long_enough][first_idx] - unique_lows
                    )
                ]
            ] = depth

            ids_by_interval = defaultdict(set)
            for index in np.flatnonzero(self.needed[active] == depth):
                ids_by_interval[low[index], high[index]].add(
                    self.item_ids[self.items[active[index]]]
                )
            for (start, end), ids in ids_by_interval.items():
                for text_idx in distinct(
                    np.searchsorted(bounds, suffix_array[start:end], side="right") - 1
                ):
                    item_ids[text_idx] |= ids

            low, high = narrow_intervals(
                tokens,
                suffix_array,
                low,
                high,
                depth,
                self.tokens[self.starts[active] + depth],
            )
            depth += 1
        return lengths, item_ids
