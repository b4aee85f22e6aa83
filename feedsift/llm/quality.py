"""Threshold-based text quality rules, compiled into a single projection without UDFs or shuffles."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsift.llm.columns import (
    WORD_PATTERN,
    bind,
    text_or_empty,
    with_struct_fields,
    split_words,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 8

# The most common function words in English, German, French and Spanish.
STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")
STOP_WORDS = (
    *"the of and to a in is that it for was on with as be by are this at from have not or".split(),
    *"der die und den von zu das mit sich des auf für ist im dem nicht ein eine als".split(),
    *"de la le et les des en un du une que est pour qui dans par pas au sur avec".split(),
    *"el y los del se las por con no una su para es al lo".split(),
)

# Maps each ratio to its (numerator, denominator) counts. A ratio is 0 when its denominator is 0.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}
COUNTS = tuple(dict.fromkeys(count for pair in RATIOS.values() for count in pair))


@dataclass(frozen=True)
class QualityRule:
    """A rule that rejects texts of at least ``from_words`` words whose ``signal`` (a count or ratio) is out of bounds.

    If ``languages`` is set, the rule skips texts that are known to be in another language.
    """

    name: str
    signal: str
    at_least: float = float("-inf")
    at_most: float = float("inf")
    from_words: int = 0
    languages: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.signal not in (*COUNTS, *RATIOS):
            raise ValueError(
                f"rule {self.name!r} needs one of the signals {[*COUNTS, *RATIOS]}"
            )

    def failed(self, counts: Column, language: Column) -> Column:
        value = (
            _ratio(counts, self.signal)
            if self.signal in RATIOS
            else counts[self.signal]
        )
        applies = (
            language.isNull() | language.isin(*self.languages)
            if self.languages
            else F.lit(True)
        )
        return (
            applies
            & (counts["n_words"] >= self.from_words)
            & ~value.between(self.at_least, self.at_most)
        )


BASE_RULES = (
    QualityRule("too_short", "n_words", at_least=20),
    QualityRule("repeated_passages", "repeat_word_ratio", at_most=0.3),
)
DEFAULT_RULES = (
    *BASE_RULES,
    QualityRule("odd_word_lengths", "mean_word_length", at_least=2.5, at_most=15),
    QualityRule("many_symbols", "symbol_ratio", at_most=0.1),
    QualityRule("shouting", "capital_ratio", at_most=0.4),
    QualityRule(
        "few_stop_words",
        "stop_word_ratio",
        at_least=0.02,
        from_words=50,
        languages=STOP_WORD_LANGUAGES,
    ),
    QualityRule("repeated_lines", "dup_line_ratio", at_most=0.5),
    QualityRule("bullet_list", "bullet_line_ratio", at_most=0.9),
    QualityRule("teasers", "ellipsis_line_ratio", at_most=0.3),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add the ``COUNTS`` and ``RATIOS`` signals, ``failed_rules`` and a ``kept`` flag for each full ``text``.

    Lines are split on line feeds and counted only if they contain a word. ``n_dup_lines`` counts lines that duplicate
    an earlier one, and ``n_repeat_words`` counts the words covered by any 8-gram that occurs more than once.

    The default stop word rule applies only to the four ``STOP_WORD_LANGUAGES``. The language comes from the ``lang``
    column, if present. Otherwise, text in a non-Latin script is assumed to be in another language.

    Rows are evaluated independently, so duplicates are preserved and other columns have no effect. A null text is
    treated as empty, with all signals 0. Existing columns with the same names as the added ones are replaced. Run time
    is O(n log n) for a text of n words.
    """
    return with_struct_fields(
        docs, _quality_column(rules, stop_words, _infer_language(docs))
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as ``kept``, with all columns unchanged."""
    return docs.filter(
        _quality_column(rules, stop_words, _infer_language(docs))["kept"].eqNullSafe(
            True
        )
    )


def _infer_language(docs: DataFrame) -> Column:
    """Return the primary subtag of ``lang``, falling back to 'other' above 1.5 bytes per character, otherwise null."""
    declared_language = (
        F.lower(F.regexp_extract(text_or_empty("lang"), "^[A-Za-z]*", 0))
        if "lang" in docs.columns
        else F.lit("")
    )
    is_non_latin = 2 * F.octet_length(text_or_empty()).cast("long") > 3 * F.length(
        text_or_empty()
    ).cast("long")
    return F.when(declared_language != "", declared_language).when(
        is_non_latin, "other"
    )


def _quality_column(
    rules: Sequence[QualityRule], stop_words: Sequence[str], language: Column
) -> Column:
    def apply_rules(counts: Column) -> Column:
        rule_names = F.array(
            *(F.when(rule.failed(counts, language), rule.name) for rule in rules)
        ).cast("array<string>")
        failed_rules = F.array_compact(rule_names)
        return F.struct(
            *(counts[name].alias(name) for name in COUNTS),
            *(_ratio(counts, name).alias(name) for name in RATIOS),
            failed_rules.alias("failed_rules"),
            (F.size(failed_rules) == 0).alias("kept"),
        )

    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind(
        bind(
            split_words(text),
            lambda words: bind(
                lines,
                lambda bound_lines: _compute_counts(
                    text, words, bound_lines, stop_words
                ),
            ),
        ),
        apply_rules,
    )


def _ratio(counts: Column, name: str) -> Column:
    numerator, denominator = RATIOS[name]
    return counts[numerator] / F.greatest(counts[denominator], F.lit(1))


def _compute_counts(
    text: Column, words: Column, lines: Column, stop_words: Sequence[str]
) -> Column:
    stop_word_variants = sorted(
        {variant for word in stop_words for variant in (word, word.capitalize())}
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_stop_words": F.size(
            F.filter(words, lambda word: word.isin(stop_word_variants))
        ),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": F.size(
            F.filter(
                lines,
                lambda line: F.left(F.ltrim(line), F.lit(2)).isin("- ", "* ", "• "),
            )
        ),
        "n_ellipsis_lines": F.size(
            F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
        ),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated n-grams. N-grams are compared by 64-bit hash and sorted only if any repeats."""
    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)
    ngram_hashes = F.transform(
        starts,
        lambda start: F.xxhash64(
            *(F.get(words, start + i) for i in range(REPEAT_WINDOW))
        ),
    )

    def count_from_hashes(hashes: Column) -> Column:
        all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_distinct, 0).otherwise(
            bind(_find_repeated_window_starts(hashes), _count_covered_words)
        )

    return F.when(
        F.size(words) > REPEAT_WINDOW, bind(ngram_hashes, count_from_hashes)
    ).otherwise(0)


def _find_repeated_window_starts(hashes: Column) -> Column:
    def keep_adjacent_duplicates(ngrams: Column) -> Column:
        return F.filter(
            ngrams,
            lambda ngram, i: ngram["hash"].isin(
                F.get(ngrams, i - 1)["hash"], F.get(ngrams, i + 1)["hash"]
            ),
        )

    sorted_ngrams = F.sort_array(
        F.transform(
            hashes, lambda value, i: F.struct(value.alias("hash"), i.alias("start"))
        )
    )
    return F.sort_array(bind(sorted_ngrams, keep_adjacent_duplicates)["start"])


def _count_covered_words(starts: Column) -> Column:
    new_word_counts = F.transform(
        starts,
        lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)),
    )
    return F.aggregate(new_word_counts, F.lit(0), lambda acc, count: acc + count)
