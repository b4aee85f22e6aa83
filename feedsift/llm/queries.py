"""Report queries that run the corpus operators on a directory of Parquet tables, given ``(spark, data_dir)``."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsift.llm.chat import DEFAULT_TEMPLATE, ChatTemplate, format_chats
from feedsift.llm.columns import text_or_empty
from feedsift.llm.decontamination import find_contamination
from feedsift.llm.extraction import extract_main_text
from feedsift.llm.license_templates import BASE_PHRASES, DEFAULT_TEMPLATES
from feedsift.llm.licenses import build_license_index, scan_licenses
from feedsift.llm.mixing import build_cyclic_weights, plan_mix
from feedsift.llm.near_duplicates import find_near_duplicate_groups
from feedsift.llm.odd_sketches import SimilarityOptions
from feedsift.llm.personal_data import find_personal_data
from feedsift.llm.quality import BASE_RULES, evaluate_quality
from feedsift.llm.sharding import assign_shards
from feedsift.llm.tagger import fit_tagger
from feedsift.llm.toxicity import fit_toxicity, score_toxicity
from feedsift.llm.vector_codes import encode_vectors, fit_codebooks
from feedsift.operators.joins import lookup_join
from feedsift.sources.tables import read_table
from feedsift.storage.scratch import materialize


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by row count, and report the size and checksum of each sharded text."""
    return assign_shards(read_table(spark, data_dir, "documents"), shards=16).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        *("shard", "slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def chat_digests(
    turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Format conversations, then parse the output and hash the turns and the text that contributes to the loss."""
    loss_texts = F.filter("segments", lambda segment: segment["loss"])["text"]
    parsed_df = format_chats(turns, template).withColumns(
        {
            "turns": template.read_turns(F.col("text")),
            "trained": template.unescaped(F.concat_ws("", loss_texts)),
        }
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed_df.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        _sha256(lines, "").alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
        "valid",
        "complete",
    )


CHAT_DIGESTS_SQL = """
    SELECT conv_id, n_turns, sha256(said) AS turns_sha256, length(trained) AS loss_chars, sha256(trained) AS loss_sha256
    FROM (SELECT conv_id, count(*) AS n_turns,
                 string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text) AS said,
                 string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn, role, text) AS trained
          FROM (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations)
          GROUP BY conv_id)"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents transitively at 85% five-word shingle similarity, and flag each group's representative."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityOptions(percent=85)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "n_blocks_removed"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampled word count and slots in a corpus-sized mix with cyclic weights 1, 2, 3."""
    docs = read_table(spark, data_dir, "documents")
    sampled_df = plan_mix(
        docs, build_cyclic_weights(docs), share=1.0, max_epochs=3
    ).taken()
    return sampled_df.withColumn(
        "slots", F.array_join(F.col("slots").cast("array<string>"), ",")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and summarize the matching benchmark items."""
    overlap_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlap_df.select(
        *("doc_id", "n_words", "n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        _sha256(F.col("item_ids"), ",").alias("items_sha256"),
        *("contaminated", "longest_match"),
    )


_ALPHANUMERIC_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""
BENCHMARK_OVERLAP_SQL = f"""
    WITH docs AS MATERIALIZED (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
    items AS (
        SELECT item_id::VARCHAR AS item_id, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 13) AS n FROM benchmark),
    windows AS MATERIALIZED (
        SELECT DISTINCT item_id, n, unnest([words[i : i + n - 1] FOR i IN range(1, len(words) - n + 2)]) AS passage
        FROM items WHERE n > 0),
    ahead AS (
        SELECT doc_id, place, list(word) OVER thirteen AS next
        FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs)
        WINDOW thirteen AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)),
    hits AS (
        SELECT doc_id, item_id, unnest(range(place, place + n)) AS word
        FROM (SELECT doc_id, place, next[:n] AS passage, n FROM ahead, (SELECT DISTINCT n FROM windows))
        JOIN windows USING (n, passage)),
    totals AS (
        SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id))) AS ids
        FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, n_hit, len(ids) AS n_items,
           sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
           n_hit > 0 AND 20 * n_hit >= len(words) AS contaminated
    FROM docs JOIN totals USING (doc_id)"""


def personal_data_report(docs: DataFrame, labelled_spans: DataFrame) -> DataFrame:
    """Fit a tagger and report each document's PII spans, with per-kind counts and a hash of the base spans."""

    def format_spans(column_name: str) -> Column:
        return F.transform(
            column_name,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )

    kinds = ("email", "ip", "card", "phone")
    return find_personal_data(docs, fit_tagger(labelled_spans)).select(
        "doc_id",
        *(
            F.expr(
                f"bigint(size(filter(base_spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in kinds
        ),
        _sha256(format_spans("base_spans"), ",").alias("base_sha256"),
        F.concat_ws(",", format_spans("spans")).alias("spans"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's main quality signals, and whether it passes the base rules and the full rule set."""
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit([rule.name for rule in BASE_RULES])
    )
    return evaluate_quality(read_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


QUALITY_SIGNALS_SQL = r"""
    WITH docs AS MATERIALIZED (
        SELECT doc_id, text, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
               [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)),
    windows AS (
        SELECT doc_id, place, string_agg(word, ' ') OVER eight AS passage
        FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs)
        WINDOW eight AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)),
    repeats AS (
        SELECT doc_id, count(DISTINCT word) AS repeated
        FROM (SELECT doc_id, unnest(range(place, place + 8)) AS word
              FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1))
        GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - list_unique(lines) AS n_dup_lines,
           coalesce(repeated, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
    FROM docs LEFT JOIN repeats USING (doc_id)"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 25% ``held_out`` split."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    predicted = (F.col("score") >= 0.3).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's declared licenses, best match score and base phrase positions."""
    docs = read_table(spark, data_dir, "documents")
    base_template_ids = [DEFAULT_TEMPLATES.index(template) for template in BASE_PHRASES]
    scanned_df = scan_licenses(docs, build_license_index(docs, DEFAULT_TEMPLATES))
    base_matches = F.filter(
        "licenses", lambda match: match["template"].isin(base_template_ids)
    )
    return scanned_df.withColumn("base", base_matches).selectExpr(
        *("doc_id", "n_words", "bigint(size(base)) AS n_base"),
        *("array_min(base.word) AS first_word", "array_max(base.word) AS last_word"),
        "concat_ws(',', sort_array(array_distinct(base.label))) AS base_labels",
        "concat_ws(',', sort_array(array_distinct(licenses.label))) AS labels",
        "coalesce(array_max(licenses.score), 0D) AS score",
    )


LICENSE_PHRASES_SQL = f"""
    WITH docs AS MATERIALIZED (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
    places AS (
        SELECT doc_id, place, CASE WHEN next = ['under', 'the', 'mit', 'license'] THEN 'mit'
                                   WHEN next = ['apache', 'license', 'version', '2'] THEN 'apache-2'
                                   WHEN next[:3] = ['cc', 'by', 'nc'] THEN 'cc-by-nc' END AS label
        FROM (SELECT doc_id, place, list(word) OVER four AS next
              FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs)
              WINDOW four AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)))
    SELECT doc_id, any_value(len(words)) AS n_words, count(label) AS n_base,
           min(place) AS first_word, max(place) AS last_word,
           coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
    FROM docs LEFT JOIN (FROM places WHERE label IS NOT NULL) USING (doc_id) GROUP BY doc_id"""


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each embedding to eight indexes into 16-entry codebooks, and report per-vector and per-label error."""
    embeddings = read_table(spark, data_dir, "embeddings")
    codebooks = fit_codebooks(embeddings, parts=8, entries=16, rounds=6, scale=4096)
    encoded_df = encode_vectors(embeddings, codebooks)
    # Wrap the label in a struct to make the join key null-safe.
    codes_df = materialize(
        encoded_df.select("vec_id", "code", "error", F.struct("label").alias("class"))
    )
    label_errors_df = materialize(
        codes_df.groupBy("class").agg(F.sum("error").alias("label_error"))
    )
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.entries.flat)).encode()
    ).hexdigest()
    return lookup_join(
        codes_df, label_errors_df, ["class"], "inner", ["vec_id"]
    ).selectExpr(
        "vec_id",
        "lower(hex(code)) AS code",
        "error",
        "label_error",
        f"'{digest}' AS codebooks_sha256",
    )


def _sha256(parts: Column, separator: str) -> Column:
    return F.sha2(F.concat_ws(separator, parts), 256)
