"""Exact similarity join: find every pair within the length band whose ratio meets the cutoff.

The join avoids a full cross product. For a given pair of lengths, the cutoff determines the minimum length of a
common subsequence, and therefore the maximum number of deletions on each side. Each such length class becomes an
equi-join on keys that every qualifying pair is guaranteed to share. There are two key strategies:

subsequences
    Both sides enumerate all subsequences of the required length. A shared subsequence is a match, so there are no
    false positives however similar the strings are, but the key count grows quickly with the number of deletions.
    Classes that require the same length share their keys, at the cost of some false positives across those classes.
segments
    With ``n`` deletions in total, the query is split into ``n + 1`` segments. At least one stays intact, at a
    position that depends only on the preceding deletions (Li, Deng, Wang and Feng, "Pass-Join", 2011). This needs
    few keys, but unrelated strings can share a segment.

A class uses subsequences once segment collisions make segments the more expensive strategy. For large classes the
collision count is estimated from a sample, which affects only the key strategy and never the result. For strings of
typical length, the cost is therefore linear in the number of strings plus true matches. Strings with a hot stem
(a frequent prefix or suffix) form separate classes, keyed with the stem stripped; see ``feedsift.matching.stems``.
Segment keys that are still skewed are replaced by rare q-grams; see ``feedsift.matching.rare_grams``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedsift.functions.similarity import (
    character_bitmask,
    is_within_length_tolerance,
    max_length_difference,
    passes_edit_distance_filter,
    with_similarity_ratio,
)
from feedsift.limits import BUCKET_TILE_ROWS
from feedsift.matching.rare_grams import BUCKETS_EXPR, with_rare_grams
from feedsift.matching.stems import build_nested_families
from feedsift.matching.strings import CLEAN_CANDIDATE, CLEAN_QUERY
from feedsift.operators.joins import bucket_join, lookup_join
from feedsift.operators.spreading import repartition_fixed
from feedsift.storage.scratch import materialize
from feedsift.storage.sizes import totals

# A normalized query and its matching options.
REQUEST = (CLEAN_QUERY, "cutoff", "tolerance")
_QUERY_SHAPE = ("family", "query_length", "cutoff", "tolerance")
_CANDIDATE_SHAPE = ("family", "candidate_length")
_CLASS = (*_QUERY_SHAPE, "candidate_length")
# Pairs that are equal on either column are skipped: they belong to a nested family or are already connected.
_KIN = ("branch", "component")
# Payload columns carried through the join on the query side and the candidate side.
_CARRIED = (
    (*REQUEST, f"{CLEAN_QUERY}_bits", *_KIN),
    (CLEAN_CANDIDATE, f"{CLEAN_CANDIDATE}_bits", *_KIN),
)

# Thresholds for enumerating subsequences: the maximum deletions per side, and the minimum number of pairs
# that would share a segment per enumerated subsequence.
MAX_LISTED_LOSSES = 3
PAIRS_PER_SUBSEQUENCE = 100
# The same thresholds for dense classes, whose single-character segments would be shared by nearly all pairs.
MAX_DENSE_LOSSES = 5
DENSE_PAIRS_PER_SUBSEQUENCE = 3

# Sampling fraction and approximate minimum sample size for each side of a class.
_SAMPLE_SHARE, _SAMPLE_STRINGS = 1 / 32, 2_000

_PAIRS = "queries * candidates"
_SEGMENTS = "(query_loss + candidate_loss + 1)"
_SEGMENT_KEYS = (
    f"queries * {_SEGMENTS} + candidates * (query_loss + 1D) * (candidate_loss + 1)"
)
_SEGMENTABLE = f"{_SEGMENTS} <= query_length AND {_SEGMENT_KEYS} < {_PAIRS}"


def similarity_join(
    requests: DataFrame, clean_candidates: DataFrame, mutual: bool = False
) -> DataFrame:
    """Return each distinct ``REQUEST`` with every distinct matching ``clean_candidate`` and their ``ratio``.

    If both inputs have a ``component`` column, pairs within the same component are never generated. For a
    self-join, ``mutual`` omits a pair of unequal lengths if it is also found with the longer string as the query.
    """
    queries, candidates = _with_root_family(requests, *REQUEST), _with_root_family(
        clean_candidates, CLEAN_CANDIDATE
    )
    classes, may_skew, may_share_stem, max_deletions = _plan_join(
        queries, candidates, mutual
    )
    families = (
        build_nested_families(queries.unionByName(candidates, allowMissingColumns=True))
        if may_skew
        else None
    )
    if families:
        queries, candidates = (
            families.dropna(subset=df.columns[0]).select(*df.columns)
            for df in (queries, candidates)
        )
        classes, may_skew, may_share_stem, max_deletions = _plan_join(
            queries, candidates, mutual
        )

    def assign_length_classes(
        strings: DataFrame, form: str, shape_cols: tuple[str, ...]
    ) -> DataFrame:
        with_features = strings.withColumns(
            {shape_cols[1]: F.length("text"), f"{form}_bits": character_bitmask("text")}
        )
        key_classes = classes.filter(f"keys_{shape_cols[1]}")
        return _with_subsequences(
            repartition_fixed(
                lookup_join(with_features, key_classes, shape_cols, "inner"), form
            ),
            max_deletions,
        )

    def join_on_key(left: DataFrame, right: DataFrame) -> DataFrame:
        sparse_pairs = _sparse_join(left, right)
        return (
            sparse_pairs.union(_skewed_join(left, right)) if may_skew else sparse_pairs
        )

    keyed_sides = (
        _build_query_keys(assign_length_classes(queries, CLEAN_QUERY, _QUERY_SHAPE)),
        _build_candidate_keys(
            assign_length_classes(candidates, CLEAN_CANDIDATE, _CANDIDATE_SHAPE)
        ),
    )
    keyed_sides = (
        with_rare_grams(*keyed_sides, _CARRIED, may_skew)
        if may_share_stem
        else keyed_sides
    )
    queries, candidates = (
        side.select("key", "may_crowd", *payload_cols)
        for side, payload_cols in zip(keyed_sides, _CARRIED)
    )
    if "component" in requests.columns and "component" in clean_candidates.columns:
        return _verified(_join_across_components(queries, candidates, join_on_key))
    join_inputs = queries.drop(*_KIN), candidates.drop(*_KIN)
    if families and may_skew:
        # For non-skewed keys, regenerating a nested family's pairs is cheaper than the shuffles needed to exclude them.
        skewed_pairs = _join_across_components(
            queries.filter("may_crowd"), candidates, _skewed_join
        )
        return _verified(_sparse_join(*join_inputs).unionByName(skewed_pairs))
    return _verified(join_on_key(*join_inputs))


def _sparse_join(left: DataFrame, right: DataFrame) -> DataFrame:
    # Prevent a broadcast: Spark estimates size from the input strings, which the exploded keys far outnumber.
    return left.filter("NOT may_crowd").join(
        right.filter("NOT may_crowd").drop("may_crowd").hint("merge"), "key"
    )


def _skewed_join(left: DataFrame, right: DataFrame) -> DataFrame:
    return bucket_join(
        left.filter("may_crowd"), right.filter("may_crowd").drop("may_crowd"), ["key"]
    )


def _join_across_components(
    queries: DataFrame,
    candidates: DataFrame,
    join_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Join candidates to each bucket's query groups, then expand only groups that share neither branch nor component."""
    queries = materialize(
        queries.withColumn("kind", F.xxhash64("key", "branch", F.lit(0), "component"))
    )
    query_groups = queries.select(
        "key", "kind", "may_crowd", F.struct(*_KIN).alias("kin")
    ).distinct()
    eligible_candidates = join_fn(query_groups, candidates).filter(
        "(kin.branch = branch OR kin.component = component) IS NOT TRUE"
    )
    sides = queries, materialize(eligible_candidates)
    return join_fn(
        *(
            side.withColumn("key", F.col("kind")).drop("kind", "kin", *_KIN)
            for side in sides
        )
    )


def _verified(pairs: DataFrame) -> DataFrame:
    total_length = f"(length({CLEAN_QUERY}) + length({CLEAN_CANDIDATE}))"
    max_deletions = f"{total_length} - 2 * ceil(cutoff * {total_length} / 200 - 1e-9)"
    # Bitmasks of short numeric strings often collide, and those false positives must be dropped before the shuffle.
    passes_bitmask = F.expr(
        f"bit_count({CLEAN_QUERY}_bits ^ {CLEAN_CANDIDATE}_bits) <= {max_deletions}"
    )
    # Subsequence keys shared between classes can pair lengths that do not form a valid class.
    in_band = is_within_length_tolerance(
        CLEAN_QUERY, CLEAN_CANDIDATE, F.col("tolerance")
    )
    prefiltered = pairs.filter(
        passes_bitmask
        & in_band
        & passes_edit_distance_filter(CLEAN_QUERY, CLEAN_CANDIDATE, F.col("cutoff"))
    )
    scored = with_similarity_ratio(
        prefiltered.select(*REQUEST, CLEAN_CANDIDATE).distinct(),
        CLEAN_QUERY,
        CLEAN_CANDIDATE,
    )
    return scored.filter("ratio >= cutoff").drop("lcs_length")


def _with_root_family(strings: DataFrame, form: str, *option_cols: str) -> DataFrame:
    """Assign all strings to the root family, which has no stem."""
    component_expr = (
        "component" if "component" in strings.columns else "string(NULL) AS component"
    )
    return strings.selectExpr(
        form,
        *option_cols,
        f"{form} AS text",
        "0L AS family",
        "0 AS stripped",
        "bigint(NULL) AS branch",
        component_expr,
    )


def _plan_join(
    queries: DataFrame, candidates: DataFrame, mutual: bool
) -> tuple[DataFrame, bool, bool, int]:
    """Return the length classes, whether any may be skewed or share a stem, and the maximum deletions to enumerate."""
    class_sizes = _build_length_classes(queries, candidates)
    if mutual:
        # A short string's length band can be wider than that of a longer one.
        max_length_diff = max_length_difference(
            F.expr("candidate_length + stripped"), F.col("tolerance")
        )
        class_sizes = class_sizes.filter(
            ~F.expr("candidate_length - query_length").between(1, max_length_diff)
        )
    classes = materialize(_with_key_strategy(class_sizes, _PAIRS, _PAIRS))
    plan_aggs = (
        "count_if(may_crowd) > 0",
        "count_if(may_share) > 0",
        "coalesce(max(listed_losses), 0)",
    )
    large_class_count, *plan = totals(classes, "count_if(populous)", *plan_aggs)
    if large_class_count:
        class_sizes = materialize(class_sizes)
        with_estimates = class_sizes.join(
            _estimate_pair_counts(queries, candidates, class_sizes.filter("populous")),
            "length_class",
            "left",
        )
        classes = materialize(
            _with_key_strategy(
                with_estimates,
                f"coalesce(meetings, {_PAIRS})",
                f"coalesce(fullest, {_PAIRS})",
            )
        )
        plan = totals(classes, *plan_aggs)
    return classes, *plan


def _estimate_pair_counts(
    queries: DataFrame, candidates: DataFrame, classes: DataFrame
) -> DataFrame:
    """Estimate each class's segment collisions, in total (``meetings``) and in its largest bucket (``fullest``).

    The sides are sampled independently; otherwise equal strings would be sampled together and inflate the estimate.
    """
    classes = classes.selectExpr("*", "query_length AS span")

    def sample_side(
        strings: DataFrame, shape_cols: tuple[str, ...], side: str
    ) -> DataFrame:
        members = lookup_join(
            strings.withColumn(shape_cols[1], F.length("text")),
            classes,
            shape_cols,
            "inner",
        )
        fraction = f"least(1, greatest({_SAMPLE_SHARE}D, {_SAMPLE_STRINGS} / {side}))"
        weighted = members.selectExpr("*", f"1 / {fraction} AS weight")
        return weighted.filter(
            f"pmod(xxhash64('{side}', text), 65536) * weight < 65536"
        )

    query_keys = _build_query_keys(sample_side(queries, _QUERY_SHAPE, "queries"))
    candidate_keys = _build_candidate_keys(
        sample_side(candidates, _CANDIDATE_SHAPE, "candidates")
    )
    return (
        query_keys.selectExpr(
            "length_class", "weight AS asking", "0D AS offered", BUCKETS_EXPR
        )
        .union(candidate_keys.selectExpr("length_class", "0D", "weight", BUCKETS_EXPR))
        .dropna(subset="bucket")
        .groupBy("length_class", "bucket", "sign")
        .agg(F.sum("asking").alias("asking"), F.sum("offered").alias("offered"))
        .groupBy("length_class")
        .agg(
            F.expr("greatest(sum(sign * asking * offered), 0) AS meetings"),
            F.expr("max(greatest(asking, 1) * greatest(offered, 1)) AS fullest"),
        )
    )


def _build_length_classes(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return one row per family and pair of observed lengths that can produce a match.

    Each row has the ``queries`` and ``candidates`` counts, the subsequence length required by the cutoff
    (``common``), and the deletions allowed on each side. All lengths exclude the family's stem. A class is flagged
    ``populous`` if it can be segmented and has more pairs than a single task should process.
    """
    full_length = F.expr("query_length + stripped")
    cutoff_bound = F.when(F.col("cutoff") > 0, full_length * 200.0 / F.col("cutoff"))
    min_lcs_length = "greatest(0, int(ceil(cutoff * (query_length + candidate_length + 2 * stripped) / 200 - 1e-9)) - stripped)"
    candidates_by_length = candidates.groupBy(
        "family", F.length("text").alias("candidate_length")
    )
    return (
        queries.groupBy(
            "family",
            "stripped",
            F.length("text").alias("query_length"),
            "cutoff",
            "tolerance",
        )
        .agg(F.count("*").cast("double").alias("queries"))
        .withColumn(
            "slack",
            F.least(
                max_length_difference(full_length, F.col("tolerance")), cutoff_bound
            ).cast("int"),
        )
        .filter("slack >= 0")
        .selectExpr(
            "*",
            "explode(sequence(query_length - slack, query_length + slack)) AS candidate_length",
        )
        .join(
            candidates_by_length.agg(F.count("*").alias("candidates")),
            list(_CANDIDATE_SHAPE),
        )
        .selectExpr("*", f"{min_lcs_length} AS common")
        .selectExpr(
            "*",
            "query_length - common AS query_loss",
            "candidate_length - common AS candidate_loss",
        )
        .filter("least(query_loss, candidate_loss) >= 0")
        .selectExpr("*", f"xxhash64({', '.join(_CLASS)}) AS length_class")
        .selectExpr(
            "*",
            f"{_SEGMENTABLE} AND {_PAIRS} > {BUCKET_TILE_ROWS.of(queries.sparkSession) ** 2} AS populous",
        )
    )


def _with_key_strategy(
    classes: DataFrame, segment_pairs: str, max_bucket_pairs: str
) -> DataFrame:
    """Choose each class's key strategy from the pairs that segments would generate, overall and in the largest bucket.

    A ``listed`` class enumerates its subsequences and treats each as a single segment. Any other class is split
    into segments that ``span`` the query, unless that needs more keys than there are pairs or a segment would be
    empty. In that case the span is 0 and the whole class is one bucket.

    Few strings share a subsequence, and they all match. So ``may_crowd`` flags skew only for unlisted classes whose
    largest bucket exceeds the per-task pair limit. At a much lower threshold, ``may_share`` flags classes that may
    share a stem worth avoiding, unless they allow so few deletions that they would be listed before it mattered.
    """
    max_pairs_per_task = BUCKET_TILE_ROWS.of(classes.sparkSession) ** 2
    subsequence_count = f"queries * {_deletion_combinations('query')} + candidates * {_deletion_combinations('candidate')}"

    def build_cost_predicate(
        max_deletions: int, min_pairs_per_key: int, pair_count: str
    ) -> str:
        return f"greatest(query_loss, candidate_loss) <= {max_deletions} AND ({subsequence_count}) * {min_pairs_per_key} <= {pair_count}"

    is_dense = f"query_length < 2 * {_SEGMENTS} AND {build_cost_predicate(MAX_DENSE_LOSSES, DENSE_PAIRS_PER_SUBSEQUENCE, _PAIRS)}"
    # If subsequences need barely more keys than segments, they are worthwhile however few segments would collide.
    avoided_pairs = f"if({subsequence_count} <= 2 * ({_SEGMENT_KEYS}), {_PAIRS}, least({segment_pairs}, {_PAIRS}))"
    use_subsequences = f"{build_cost_predicate(MAX_LISTED_LOSSES, PAIRS_PER_SUBSEQUENCE, avoided_pairs)} OR {is_dense}"
    return _with_key_representatives(
        classes.selectExpr("*", f"{use_subsequences} AS listed")
        .selectExpr("*", f"NOT listed AND {_SEGMENTABLE} AS segmented")
        .selectExpr(
            *_CLASS,
            "if(listed, xxhash64(family, cutoff, tolerance, 'listed', common), length_class) AS length_class",
            "listed",
            "if(listed, greatest(query_loss, candidate_loss), 0) AS listed_losses",
            "CASE WHEN listed THEN bigint(common) WHEN segmented THEN query_length ELSE 0 END AS span",
            "if(segmented, query_loss, 0) AS query_loss",
            "if(segmented, candidate_loss, 0) AS candidate_loss",
            "candidates",
            "populous",
            f"NOT listed AND {max_bucket_pairs} > {max_pairs_per_task} AS may_crowd",
            f"segmented AND query_loss + candidate_loss > 2 AND {max_bucket_pairs} > {max_pairs_per_task // 16} AS may_share",
        )
    )


def _with_key_representatives(classes: DataFrame) -> DataFrame:
    """Among classes sharing a ``length_class``, flag the one that generates the keys for each length on each side."""
    query_window, candidate_window = (
        Window.partitionBy("length_class", f"{side}_length")
        for side in ("query", "candidate")
    )
    flag_cols = {
        "keys_query_length": F.col("candidate_length")
        == F.max("candidate_length").over(query_window),
        "keys_candidate_length": F.col("query_length")
        == F.max("query_length").over(candidate_window),
    }
    return classes.repartition("length_class").withColumns(flag_cols)


def _deletion_combinations(side: str) -> str:
    """Return a SQL expression for the number of ways to choose a side's deletions (a binomial coefficient)."""
    return f"aggregate(sequence(0, {side}_loss), 1D, (n, i) -> if(i = 0, n, n * ({side}_length - i + 1) / i))"


def _with_subsequences(df: DataFrame, max_deletions: int) -> DataFrame:
    """For ``listed`` classes, explode ``text`` into its distinct subsequences of length ``span``.

    Characters are deleted from left to right. In a run of equal characters only the first is deleted, since
    deleting any other would produce a duplicate.
    """
    deletion_positions = (
        "if(listed AND length(text) > span, sequence(cut, int(span) + 1), NULL)"
    )
    df = df.selectExpr("*", "1 AS cut")
    for _ in range(max_deletions):
        df = (
            df.withColumn("cut", F.expr(f"explode_outer({deletion_positions})"))
            .filter(
                "cut IS NULL OR cut = 1 OR substr(text, cut, 1) != substr(text, cut - 1, 1)"
            )
            .withColumn(
                "text",
                F.expr("coalesce(overlay(text PLACING '' FROM cut FOR 1), text)"),
            )
        )
    return df


def _build_query_keys(queries: DataFrame) -> DataFrame:
    segments = queries.selectExpr(
        "*", "explode(sequence(0, query_loss + candidate_loss)) AS segment"
    )
    return segments.selectExpr("*", _segment_key(shift="0"))


def _build_candidate_keys(candidates: DataFrame) -> DataFrame:
    """Generate a join key for each position where an intact query segment can occur in the candidate.

    At least one intact segment is preceded by exactly as many deletions as its index. With ``dropped`` of those
    in the query and ``added`` in the candidate, the segment is shifted by their difference.
    """
    return (
        candidates.selectExpr("*", "explode(sequence(0, query_loss)) AS dropped")
        .selectExpr("*", "explode(sequence(0, candidate_loss)) AS added")
        .selectExpr("*", "dropped + added AS segment")
        .selectExpr("*", _segment_key("added - dropped"))
    )


def _segment_key(shift: str) -> str:
    # Leading characters vary least, so the longer segments come first.
    start, end = (
        f"int(ceil((segment + {offset}) * span / (query_loss + candidate_loss + 1)))"
        for offset in (0, 1)
    )
    return f"xxhash64(length_class, segment, substr(text, 1 + {start} + {shift}, {end} - {start})) AS key"
