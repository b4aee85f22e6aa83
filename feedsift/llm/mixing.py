"""Mix sources to target weights using a low-discrepancy schedule, without UDFs.

Each source's documents are reshuffled every epoch, concatenated into a word stream and split into fixed-size blocks.
The unit interval is divided among the sources, and slot i goes to the source whose interval contains the fractional
part of i times the golden ratio, so any contiguous range of slots approximates the target proportions. A source's k-th
slot is filled with its k-th block.

This assignment can miss a source's target by a few blocks, which may be all of a small source. To correct for that,
surplus slots are dropped, missing slots are inserted at pseudorandom positions, and each source's last block is
truncated at its target.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedsift.llm.columns import (
    WORD_PATTERN,
    deduplicate_by_key,
    text_or_empty,
    row_as_struct,
    split_words,
)
from feedsift.operators.joins import lookup_join, salted_join
from feedsift.operators.ordering import with_row_number
from feedsift.storage.scratch import materialize

# The golden ratio minus one, as a decimal literal so that its multiples keep their precision for any number of slots.
GOLDEN_FRACTION = "0.618033988749894848BD"
# Number of bins in the unit interval. Binning turns the range join from points to sources into an equi-join.
_CELLS = 1024


@dataclass(frozen=True)
class MixPlan:
    """A plan for mixing sources. It stores no text; ``documents`` and ``blocks`` read it from the original input.

    Attributes:
        sizes: ``key``, ``origin`` (the source wrapped in a struct for null-safe joins) and ``size`` of each ``entry``.
        targets: ``source_size`` and ``target`` of each ``origin``, in words.
        pieces: the document segments in each ``slot``, ordered by ``offset``. Each covers ``n_words`` of an ``entry``
            starting at ``first_word``. ``epoch``, ``draw`` and ``key`` give the entry's position in its source's stream.
    """

    sizes: DataFrame
    targets: DataFrame
    pieces: DataFrame
    block_words: int
    seed: int

    def taken(self) -> DataFrame:
        """Return sampling statistics for each input row.

        The columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (the number of words sampled),
        ``source`` and ``slots`` (the slots that contain those words, in ascending order).
        """
        usage = self.pieces.groupBy("entry").agg(
            F.sum("n_words").alias("taken"), F.collect_set("slot").alias("slots")
        )
        with_targets = lookup_join(
            self.sizes, self.targets, ["origin"], "inner", ["entry"]
        )
        return with_targets.join(usage, "entry", "left").selectExpr(
            *(
                "key.doc_id",
                "size",
                "source_size",
                "target",
                "coalesce(taken, 0) AS taken",
                "origin.source",
            ),
            "coalesce(sort_array(slots), array()) AS slots",
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows of ``docs``, once for each time they are sampled, with all columns unchanged.

        The document at a source's cutoff is included if at least half of it is sampled.

        A mix uses a prefix of each source's stream, and a row's position in it can be computed from the row alone.
        Each row therefore only needs to look up its source's cutoff, which avoids shuffling the texts.
        """
        position = F.struct("epoch", "draw", "key").alias("place")
        by_occurrence = self.pieces.groupBy("origin", position, "entry")
        occurrences = materialize(
            by_occurrence.agg(F.expr("2 * sum(n_words) >= max(size) AS counts"))
        )
        cutoffs = materialize(
            occurrences.groupBy("origin").agg(F.max("place").alias("place"))
        )

        non_empty_docs = docs.filter(text_or_empty().rlike(WORD_PATTERN))
        keyed = non_empty_docs.select(
            _source_key(), _key().alias("key"), row_as_struct(docs).alias("row")
        )
        rows = lookup_join(keyed, cutoffs, ["origin"], "inner", ["key"])
        epoch = F.col("place.epoch")
        before_cutoff = F.struct(
            epoch, _shuffle_key(self.seed, epoch).alias("draw"), "key"
        ) < F.col("place")
        prefix_rows = rows.select(
            "row",
            F.explode(F.array_repeat(F.lit(0), epoch - 1 + before_cutoff.cast("int"))),
        )

        # Duplicates of the last row share its position, so the cutoff may fall between them.
        at_cutoff = lookup_join(
            occurrences.filter("counts"),
            cutoffs,
            ["origin", "place"],
            "left_semi",
            ["entry"],
        )
        cutoff_docs = deduplicate_by_key(
            rows.filter("key = place.key").select("row.*"), _key()
        )
        cutoff_rows = salted_join(
            at_cutoff.select("place.key", "entry"),
            cutoff_docs,
            ["key"],
            "inner",
            ["entry"],
        )
        return prefix_rows.select("row.*").union(cutoff_rows.select("row.*"))

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Return ``slot``, ``source`` and ``text`` per block, joining words with spaces and documents with newlines."""
        slices = self.pieces.groupBy("key").agg(
            F.expr("collect_list(struct(slot, offset, first_word, n_words)) AS cuts")
        )
        texts = deduplicate_by_key(
            docs.select("doc_id", "source", "text"), _key()
        ).join(slices, "key")
        words = texts.select(
            "row.source",
            "cuts",
            F.explode(F.array(split_words(F.col("row.text")))).alias("words"),
        )
        part_expr = "array_join(transform(sequence(c.first_word, c.first_word + c.n_words - 1), i -> words[i]), ' ')"
        parts = words.selectExpr(
            "source",
            f"inline(transform(cuts, c -> struct(c.slot, c.offset, {part_expr} AS part)))",
        )
        return parts.groupBy("slot", "source").agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("offset", "part")))["part"], "\n"
            ).alias("text")
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``docs`` (``doc_id``, ``source``, ``text``) sized at ``share`` times their total word count.

    ``weights`` has a ``weight`` per ``source``; sources without a positive weight are excluded. No source is read more
    than ``max_epochs`` times, and any shortfall is redistributed among the others by weight. Each source, however
    small, contributes its target rounded up to a whole word, in blocks of ``block_words`` words. Only its last block
    may be shorter. Slots are numbered consecutively from 0.

    The plan is deterministic for the given rows and seed, regardless of partitioning. Null sources and null ids are
    treated as ordinary values. Null or empty texts have no words and are never sampled. Long texts span multiple
    blocks. Duplicate rows each enter the stream. Other columns are ignored, and empty input produces an empty mix.
    """
    if share < 0 or max_epochs < 1 or block_words < 1:
        raise ValueError(
            "share must not be negative, and max_epochs and block_words must be positive"
        )
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    entry_id = F.monotonically_increasing_id()
    sizes = materialize(
        docs.select(
            entry_id.alias("entry"),
            _key().alias("key"),
            _source_key(),
            word_count.alias("size"),
        )
    )
    targets = materialize(_allocate_targets(sizes, weights, share, max_epochs))
    schedule = _build_schedule(targets, block_words, seed)
    scheduled = _split_source_streams(sizes, max_epochs, block_words, seed).join(
        schedule, ["origin", "block"]
    )
    words_within_quota = F.expr("int(least(n_words, quota - offset - first_word))")
    pieces = (
        scheduled.withColumn("n_words", words_within_quota)
        .filter("n_words > 0")
        .drop("quota")
    )
    return MixPlan(sizes, targets, pieces, block_words, seed)


def build_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted by code point with null last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.lit([float(value) for value in cycle]), rank % len(cycle))
    return docs.select("source").distinct().select("source", weight.alias("weight"))


def _key() -> Column:
    return F.struct("doc_id", F.xxhash64("source", "text").alias("digest"))


def _shuffle_key(seed: int, epoch: Column) -> Column:
    """Return the pseudorandom sort key for a source's rows within one epoch."""
    return F.xxhash64(F.lit(seed), epoch, "key")


def _source_key() -> Column:
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def _allocate_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Allocate target word counts by water-filling, on a table with one row per source.

    Sources are exhausted in order of capacity per unit weight. Assuming the first k are exhausted gives a candidate
    level for the rest, in words per unit weight. The actual level is the maximum of these candidates.
    """
    positive_weights = (
        weights.filter("weight > 0")
        .groupBy(_source_key())
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    sources = (
        sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(positive_weights, "origin", "left")
    )
    capacity = F.when(
        F.col("weight").isNotNull(), F.col("source_size") * max_epochs
    ).otherwise(0)
    exhaustion_window = Window.orderBy(capacity / F.col("weight"), "origin")
    full_window = exhaustion_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prior_capacity = (
        F.sum(capacity).over(
            exhaustion_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        - capacity
    )
    remaining_weight = F.sum("weight").over(
        Window.orderBy((capacity / F.col("weight")).desc(), F.col("origin").desc())
    )
    levels = sources.withColumn(
        "level",
        (F.sum("source_size").over(full_window) * share - prior_capacity)
        / remaining_weight,
    )
    target = F.least(
        capacity.cast("double"), F.max("level").over(full_window) * F.col("weight")
    )
    return levels.select("origin", "source_size", target.alias("target"))


def _build_schedule(targets: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Assign an ``origin`` and a ``block`` index to each ``slot``, along with that source's word ``quota``."""
    num_slots = max(
        math.ceil(round(targets.agg(F.sum("target")).first()[0] or 0) / block_words), 1
    )
    initial_slots = materialize(_assign_golden_ratio_slots(targets, num_slots))
    quotas = targets.filter("target > 0").selectExpr("origin", "ceil(target) AS quota")
    shortfall_expr = (
        f"(quota + {block_words - 1}) div {block_words} - coalesce(count, 0)"
    )
    extra_slots = (
        quotas.join(initial_slots.groupBy("origin").count(), "origin", "left")
        .filter(f"{shortfall_expr} > 0")
        .selectExpr(
            "origin", "quota", f"explode(sequence(1L, {shortfall_expr})) AS extra"
        )
        .withColumn(
            "turn", F.pmod(F.xxhash64(F.lit(seed), "origin", "extra"), F.lit(num_slots))
        )
    )
    bucket_expr = (
        f"turn div {max(num_slots >> _get_bucket_bits(targets), 1)} AS stretch"
    )
    candidate_slots = extra_slots.unionByName(
        initial_slots.withColumn("extra", F.lit(0))
    ).selectExpr("*", bucket_expr, "1L AS size")
    ranked = _with_offset(
        candidate_slots, ["stretch"], ["turn", "extra"]
    ).withColumnRenamed("offset", "block")
    within_quota = materialize(
        ranked.filter(f"block * {block_words} < quota").select(
            "origin", "quota", "block", "turn"
        )
    )
    numbered = with_row_number(
        within_quota, [], ["turn", "origin", "block"], "position"
    )
    return numbered.selectExpr("origin", "quota", "block", "position - 1 AS slot")


def _assign_golden_ratio_slots(targets: DataFrame, num_slots: int) -> DataFrame:
    """Assign an ``origin`` to each ``turn`` using the golden ratio sequence, along with that source's word ``quota``."""
    spark = targets.sparkSession
    source_window = Window.orderBy("origin")
    bounds = (
        targets.filter("target > 0")
        .withColumn("upper", F.sum("target").over(source_window))
        .withColumn("upper", F.col("upper") / F.max("upper").over(Window.partitionBy()))
        .withColumn("lower", F.lag("upper", 1, 0.0).over(source_window))
    )
    bins_expr = (
        f"explode(sequence(int(lower * {_CELLS}), int(upper * {_CELLS}))) AS cell"
    )
    intervals = materialize(
        bounds.selectExpr(
            "origin", "ceil(target) AS quota", "lower", "upper", bins_expr
        )
    )
    points = spark.range(num_slots).selectExpr(
        "id AS turn", f"double((id + 1) * {GOLDEN_FRACTION} % 1) AS point"
    )
    joined = lookup_join(
        points.selectExpr("*", f"int(point * {_CELLS}) AS cell"),
        intervals,
        ["cell"],
        "inner",
    )
    return joined.filter("point >= lower AND point < upper").select(
        "origin", "quota", "turn"
    )


def _split_source_streams(
    sizes: DataFrame, num_epochs: int, block_words: int, seed: int
) -> DataFrame:
    """Split each source's shuffled word stream at document and block boundaries."""
    shuffled = (
        sizes.filter("size > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(num_epochs))))
        .withColumn("draw", _shuffle_key(seed, F.col("epoch")))
        .withColumn("stretch", F.shiftright("draw", 64 - _get_bucket_bits(sizes)))
    )
    stream = _with_offset(shuffled, ["epoch", "stretch"], ["draw", "key", "entry"])
    blocks_expr = f"explode(sequence(offset div {block_words}, (offset + size - 1) div {block_words})) AS block"
    start_expr = f"greatest(block * {block_words} - offset, 0)"
    end_expr = f"least((block + 1) * {block_words} - offset, size)"
    return stream.selectExpr(
        "entry", "key", "origin", "size", "epoch", "draw", "offset", blocks_expr
    ).selectExpr(
        "*",
        f"int({start_expr}) AS first_word",
        f"int({end_expr} - {start_expr}) AS n_words",
    )


def _get_bucket_bits(df: DataFrame) -> int:
    """Return the bit count for 2 ** bits buckets per source, several per shuffle partition. Does not affect results."""
    return (
        4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ).bit_length()


def _with_offset(
    df: DataFrame, bucket_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``size`` per source, bucketed so no task processes a whole source."""

    def exclusive_prefix_sum(size_col: str, window: Window) -> Column:
        return F.sum(size_col).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col(size_col)

    bucket_totals = df.groupBy("origin", *bucket_cols).agg(F.sum("size").alias("total"))
    bucket_starts = bucket_totals.withColumn(
        "start",
        exclusive_prefix_sum(
            "total", Window.partitionBy("origin").orderBy(*bucket_cols)
        ),
    )
    local_offset = exclusive_prefix_sum(
        "size", Window.partitionBy("origin", *bucket_cols).orderBy(*order_cols)
    )
    return df.join(bucket_starts, ["origin", *bucket_cols]).select(
        *df.columns, (F.col("start") + local_offset).alias("offset")
    )
