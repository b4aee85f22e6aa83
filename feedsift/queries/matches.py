"""Queries for exhaustive fuzzy matching of part numbers, and for evaluation and training on buyer review labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsift.functions.similarity import similarity_score
from feedsift.matching import acceptance, crosswalk, evaluation, exact, groups, refresh
from feedsift.matching.strings import (
    MATCH_COLUMNS,
    QUERY,
    band_sizes,
    candidate_strings,
    query_strings,
)
from feedsift.queries import inputs
from feedsift.queries import sql_parts as sql
from feedsift.sources.tables import read_table
from feedsift.storage.scratch import materialize_all, scratch_path


def normalized_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct query and candidate part numbers with the normalized form used by all matchers."""
    queries = query_strings(inputs.feed(spark, data_dir), "vendor_part_no").selectExpr(
        "'query'", "*"
    )
    candidates = candidate_strings(inputs.spend(spark, data_dir)).selectExpr(
        "'candidate'", "*"
    )
    combined = queries.union(candidates).toDF("side", QUERY, "clean_string")
    return combined.withColumn("clean_length", F.length("clean_string"))


NORMALIZED_KEYS_SQL = f"""
    SELECT 'query' AS side, original_string, q AS clean_string, length(q)::INT AS clean_length FROM {sql.QUERIES}
    UNION ALL SELECT 'candidate', candidate, c, length(c)::INT FROM {sql.CANDIDATES}"""


def length_band_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invoiced part numbers within each contract part number's length band."""
    return band_sizes(*inputs.part_numbers(spark, data_dir))


LENGTH_BAND_PAIRS_SQL = f"""
    SELECT original_string, length(q)::INT AS clean_length, ceil(length(q) - {sql.slack("q")})::INT AS min_length,
           floor(length(q) + {sql.slack("q")})::INT AS max_length, count(candidate) AS pair_count
    FROM {sql.QUERIES} LEFT JOIN {sql.CANDIDATES} ON {sql.in_band("q", "c")} GROUP BY original_string, q"""


def indel_pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the indel (insertion/deletion) similarity of each reviewed pair."""
    scored = evaluation.score_pairs(read_table(spark, data_dir, "match_reviews"))
    return scored.select(
        "review_id",
        "lcs_length",
        "ratio",
        similarity_score("ratio").alias("similarity_score"),
    )


_REVIEWS = f"""(SELECT *, {sql.ratio("q", "c")} AS ratio
                FROM (SELECT *, {sql.clean("part_no")} AS q, {sql.clean("vpn")} AS c FROM match_reviews))"""
INDEL_PAIR_SCORES_SQL = f"""
    SELECT review_id, CASE WHEN ratio IS NOT NULL THEN {sql.lcs_length("q", "c")}::INT END AS lcs_length, ratio,
           round_even(ratio, 0) / 100 AS similarity_score
    FROM {_REVIEWS}"""


def best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each contract part number's best match among all invoiced part numbers, without approximation."""
    return exact.best_match(*inputs.part_numbers(spark, data_dir)).select(
        QUERY, *MATCH_COLUMNS
    )


BEST_MATCH_SQL = f"SELECT * EXCLUDE (ratio) FROM {sql.BEST_MATCHES}"


def ambiguous_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find part numbers that match multiple distinct invoiced part numbers, such as adjacent sizes."""
    return exact.find_ambiguous_matches(*inputs.part_numbers(spark, data_dir))


AMBIGUOUS_MATCHES_SQL = f"""
    SELECT original_string, c AS clean_candidate, count(*) AS spelling_count, ratio,
           (row_number() OVER (PARTITION BY original_string ORDER BY ratio DESC, c))::INT AS place
    FROM {sql.matching_pairs(sql.QUERIES)} GROUP BY original_string, c, ratio
    QUALIFY count(*) OVER (PARTITION BY original_string) > 1"""


def rematch_after_spend_refresh(
    spark: SparkSession, data_dir: str, refreshed_at: str = "2025-03-01"
) -> DataFrame:
    """Store matches against spend loaded before ``refreshed_at``, then return those changed by the remaining spend."""
    spend = inputs.spend(spark, data_dir)
    store = inputs.empty_store(spark)
    is_before_refresh = (
        F.col("loaded_at") < F.lit(refreshed_at).cast("timestamp_ntz")
    ).eqNullSafe(True)
    vpn_status = spend.groupBy("vpn").agg(F.bool_or(is_before_refresh).alias("known"))
    queries, known_candidates, new_candidates = materialize_all(
        query_strings(inputs.feed(spark, data_dir), "vendor_part_no"),
        candidate_strings(vpn_status.filter("known")),
        candidate_strings(vpn_status.filter("NOT known")),
    )
    refresh.store_matches(store, queries, known_candidates)
    return refresh.refresh_matches(store, new_candidates)


_OLD_PAIRS = f"""(SELECT * FROM {sql.matching_pairs(sql.QUERIES)}
                  WHERE candidate IN (SELECT vpn FROM spend_lines WHERE loaded_at < '2025-03-01'))"""
REMATCH_AFTER_SPEND_REFRESH_SQL = f"""
    SELECT original_string, o.matched_string AS old_match, o.similarity_score AS old_score,
           n.matched_string AS new_match, n.similarity_score AS new_score,
           CASE WHEN o.ratio IS NULL THEN 'gained' WHEN n.ratio > o.ratio THEN 'improved' ELSE 'tie_moved' END
               AS change_kind
    FROM {sql.best(sql.QUERIES, _OLD_PAIRS)} o JOIN {sql.BEST_MATCHES} n USING (original_string)
    WHERE o.matched_string IS DISTINCT FROM n.matched_string"""


def one_to_one_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a crosswalk that assigns each invoiced part number to at most one contract part number."""
    queries = query_strings(inputs.feed(spark, data_dir), "vendor_part_no")
    return crosswalk.match_one_to_one(
        queries, candidate_strings(inputs.spend(spark, data_dir))
    )


def part_number_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster invoiced part numbers that are alternative spellings or close variants of one another."""
    return groups.cluster_spellings(inputs.spend(spark, data_dir))


PART_NUMBER_CLUSTERS_SQL = f"""
    WITH RECURSIVE forms AS (SELECT DISTINCT c AS q FROM {sql.CANDIDATES} WHERE c <> ''),
    pairs AS MATERIALIZED (SELECT q, c FROM {sql.matching_pairs("forms")}),
    links AS MATERIALIZED (SELECT q AS a, c AS b FROM pairs UNION SELECT c, q FROM pairs),
    reach(c, a) AS (SELECT q, q FROM forms UNION SELECT c, b FROM reach JOIN links USING (a)),
    members AS (
        SELECT vpn, cluster_id, count(*) AS lines
        FROM spend_lines JOIN (SELECT c, min(a) AS cluster_id FROM reach GROUP BY c) ON c = {sql.clean("vpn")}
        GROUP BY ALL)
    SELECT vpn, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
           first(vpn) OVER (PARTITION BY cluster_id ORDER BY lines DESC, vpn) AS preferred_vpn
    FROM members"""


def part_cross_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vendor and distributor part numbers into connected components, using contract lines as edges."""
    return groups.group_linked_part_numbers(inputs.feed(spark, data_dir))


PART_CROSS_REFERENCE_SQL = f"""
    WITH RECURSIVE ends AS (
        SELECT 'v:' || nullif({sql.clean("vendor_part_no")}, '') AS v,
               'd:' || nullif({sql.clean("distributor_part_no")}, '') AS d
        FROM contract_feed WHERE record_type = 'Line'),
    links AS MATERIALIZED (SELECT v AS a, d AS b FROM ends UNION SELECT d, v FROM ends),
    reach(node, a) AS (
        SELECT a, a FROM links WHERE a IS NOT NULL UNION SELECT node, b FROM reach JOIN links USING (a))
    SELECT node, min(a) AS group_id, count(a) AS group_size FROM reach GROUP BY node"""


def cutoff_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall against buyer review labels for each cutoff from 75 to 100."""
    return evaluation.cutoff_calibration(read_table(spark, data_dir, "match_reviews"))


CUTOFF_CALIBRATION_SQL = f"""
    WITH verdicts AS MATERIALIZED (
        SELECT accepted, ratio, {sql.in_band("q", "c")} AS in_band FROM {_REVIEWS} WHERE ratio IS NOT NULL)
    SELECT cutoff::INT AS cutoff,
           count(*) FILTER (predicted AND accepted) AS true_positives,
           count(*) FILTER (predicted AND NOT accepted) AS false_positives,
           count(*) FILTER (NOT predicted AND accepted) AS false_negatives,
           count(*) FILTER (NOT predicted AND NOT accepted) AS true_negatives,
           true_positives / nullif(true_positives + false_positives, 0) AS match_precision,
           true_positives / nullif(true_positives + false_negatives, 0) AS match_recall
    FROM (SELECT *, in_band AND ratio >= cutoff AS predicted FROM range(75, 101) t(cutoff) LEFT JOIN verdicts ON true)
    GROUP BY cutoff"""


def match_accept_model(
    spark: SparkSession, data_dir: str, trained_until: str = "2025-02-15"
) -> DataFrame:
    """Train a model on reviews labeled before ``trained_until``, save it, and score the remaining reviewed pairs."""
    reviews = read_table(spark, data_dir, "match_reviews").dropna(
        subset=["part_no", "vpn"]
    )
    in_training_period = (
        F.col("reviewed_at") < F.lit(trained_until).cast("timestamp_ntz")
    ).eqNullSafe(True)
    is_train = in_training_period & F.isnotnull("accepted")
    model = acceptance.train_acceptance(reviews.filter(is_train))
    if model:
        model.save(scratch_path(spark, "acceptance-model"))
    return acceptance.with_acceptance(reviews.filter(~is_train), model).select(
        "review_id", "probability", "predicted"
    )
