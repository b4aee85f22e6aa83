"""Secret scanning: high-recall patterns generate candidates, and a random forest filters out false positives."""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from feedsift.llm.columns import text_or_empty, row_as_struct
from feedsift.llm.spans import mask_spans
from feedsift.llm.training import collect_sample

# Context words that suggest a candidate is a credential or a harmless identifier, respectively.
CREDENTIAL_WORDS = frozenset(
    "access api apikey auth authorization bearer credential credentials key pass passphrase passwd password private "
    "pwd secret session token".split()
)
HARMLESS_WORDS = frozenset(
    "build checksum color commit digest dummy etag example fake file hash id md name order placeholder public request "
    "revision sample sha trace url uuid version".split()
)
# Path words that suggest dummy values or live configuration, respectively.
SAMPLE_PATH_WORDS = frozenset(
    "doc docs example examples fixture fixtures lock mock readme sample test tests".split()
)
LIVE_PATH_WORDS = frozenset(
    "conf config credentials deploy env prod production secrets settings".split()
)
# API key prefixes of well-known services.
KEY_PREFIXES = tuple(
    "ABIA ACCA AIza AKIA ASIA gho_ ghp_ ghr_ ghs_ ghu_ github_pat_ glpat- hf_ npm_ pypi- rk_live_ rk_test_ shpat_ sk- "
    "sk_live_ sk_test_ whsec_ xapp- xoxa- xoxb- xoxp- xoxr- xoxs-".split()
)

_PREFIX = "|".join(KEY_PREFIXES)
_CREDENTIAL = f"(?i:{'|'.join(sorted(CREDENTIAL_WORDS))})"
# Matches a key with a known prefix, or a credential keyword that precedes a value. In an assignment, the keyword may
# be the suffix of a longer name.
_SECRET_INDICATOR_PATTERN = re.compile(
    rf"""(?<![A-Za-z0-9])(?P<token>(?:{_PREFIX})[A-Za-z0-9_+/-]++={{0,2}})
      | {_CREDENTIAL}["']?+[ \t]*+[:=]++>?+[ \t]*+
      | (?:(?<![A-Za-z])|(?<=[a-z])(?=[A-Z])){_CREDENTIAL}[ \t]++(?![:=])""",
    re.VERBOSE,
)
_ASSIGNED_VALUE_PATTERN = re.compile(
    r"""["']?+(?P<assigned>(?<=")[^"\n]++(?=")|(?<=')[^'\n]++(?=')|[^\s"',;]++)"""
)
_PREFILTER_PATTERN = f"[0-9:=]|-----|{_PREFIX}|{_CREDENTIAL}"
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_CONTEXT_CHARS = 48
_MAX_DICTIONARY_WORD_LENGTH = 12
_CANDIDATES_SCHEMA = (
    "array<struct<kind: string, start: int, end: int, features: array<double>>>"
)
_CANDIDATES_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "features": pa.list_(pa.float64()),
        }
    )
)


@dataclass(frozen=True)
class CandidateOptions:
    """Minimum lengths for a value to be a candidate based on its format alone.

    Passwords in URLs, keys with a known prefix and values after a credential keyword are candidates at any length.

    Attributes:
        min_assigned: Minimum length of a value assigned to any name.
        min_token: Minimum length of a standalone alphanumeric token.
    """

    min_assigned: int = 8
    min_token: int = 20

    def pattern(self) -> re.Pattern:
        """Compile the candidate regex, with one named group per candidate kind."""
        return re.compile(
            rf"""(?P<private_key>-----BEGIN[A-Z ]{{0,20}}PRIVATE\ KEY-----[A-Za-z0-9+/=\s\\]++
                     (?:-----END[A-Z ]{{1,32}}-----)?)
              | ://[^\s:/@]*+:(?P<url_password>[^\s/@]++)@
              | [:=](?!//)[ \t]*+["']?(?![a-z+]++://)(?P<assigned>[!#-&(-+\--:<-~]{{{self.min_assigned},}}+)
              | (?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])
                (?P<token>[A-Za-z0-9_+/-]{{{self.min_token},}}+(?:\.[A-Za-z0-9_-]{{10,}}+)*+={{0,2}})""",
            re.VERBOSE,
        )


DEFAULT_CANDIDATE_OPTIONS = CandidateOptions()


@dataclass(frozen=True)
class SecretModel:
    """A trained random forest, the dictionary for its word coverage feature, and the candidate generation options."""

    forest: RandomForestClassificationModel
    dictionary: frozenset[str]
    proposals: CandidateOptions = DEFAULT_CANDIDATE_OPTIONS


def fit_secret_model(
    findings: DataFrame,
    max_examples: int = 20_000,
    max_bytes: int = 32 << 20,
    dictionary_size: int = 5000,
    n_trees: int = 40,
    seed: int = 0,
) -> SecretModel:
    """Train on labelled findings: ``text``, ``path``, ``start``, ``end`` (in code points) and ``is_secret``.

    Uses at most ``max_examples`` findings and ``max_bytes`` of text. The dictionary holds the most frequent words in
    those texts, excluding real secrets. Findings with a null label or an invalid span are dropped. Raises
    ``ValueError`` unless both classes remain.
    """
    valid_df = findings.filter(
        "is_secret IS NOT NULL AND 0 <= start AND start < end AND end <= length(text)"
    ).select(
        "text",
        text_or_empty("path").alias("path"),
        "start",
        "end",
        F.col("is_secret").cast("boolean"),
    )
    examples = [
        tuple(row.values())
        for row in collect_sample(valid_df, max_examples, max_bytes).to_pylist()
    ]
    if len({is_secret for *_, is_secret in examples}) < 2:
        raise ValueError("the findings must hold both real secrets and false positives")
    doc_freqs = Counter()
    for text, _, start, end, is_secret in examples:
        words = _tokenize(f"{text[:start]} {text[end:]}" if is_secret else text)
        doc_freqs.update(
            word
            for word in dict.fromkeys(words)
            if 3 <= len(word) <= _MAX_DICTIONARY_WORD_LENGTH
        )
    dictionary = frozenset(
        word for word, count in doc_freqs.most_common(dictionary_size) if count > 2
    )

    features = [_extract_features(*finding, dictionary) for *finding, _ in examples]
    table = pa.table(
        {
            "features": features,
            "label": [float(is_secret) for *_, is_secret in examples],
        }
    )
    # Bootstrap samples are drawn per partition, so use a single partition for reproducibility across clusters.
    train_df = findings.sparkSession.createDataFrame(table).coalesce(1)
    classifier = RandomForestClassifier(numTrees=n_trees, maxDepth=10, seed=seed)
    return SecretModel(
        classifier.fit(train_df.withColumn("features", array_to_vector("features"))),
        dictionary,
    )


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Scan the full ``text`` of each document and return one row per candidate secret, without a shuffle.

    Returns ``doc_id``, ``kind``, ``start``, ``end`` (in code points), the predicted ``probability`` and ``is_secret``
    (``probability >= threshold``). Matched values are not included. ``path_col`` names the source path column.

    A null text or path is treated as empty, and a text without candidates produces no rows. IDs are passed through,
    so duplicate rows produce duplicate findings. Runtime is linear in text length. Other columns are ignored, and
    empty input returns an empty result.
    """
    dictionary = model.dictionary
    pattern = model.proposals.pattern()

    def extract_candidates(texts: pa.Array, paths: pa.Array) -> pa.Array:
        results = [[] for _ in range(len(texts))]
        for i in pc.indices_nonzero(
            pc.match_substring_regex(texts, _PREFILTER_PATTERN)
        ).to_pylist():
            text, path = texts[i].as_py(), paths[i].as_py()
            results[i] = [
                (*span, _extract_features(text, path, *span[1:], dictionary))
                for span in _find_candidates(text, pattern)
            ]
        return pa.array(results, _CANDIDATES_ARROW_TYPE)

    candidates = F.arrow_udf(extract_candidates, DataType.fromDDL(_CANDIDATES_SCHEMA))(
        text_or_empty(), text_or_empty(path_col)
    )
    candidates_df = docs.select("doc_id", F.inline(candidates)).withColumn(
        "features", array_to_vector("features")
    )
    probability = vector_to_array("probability")[1].alias("probability")
    scored_df = model.forest.transform(candidates_df).select(
        "doc_id", "kind", "start", "end", probability
    )
    return scored_df.withColumn("is_secret", F.col("probability") >= threshold)


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Mask the secrets that ``scan_secrets`` detects in ``text``, leaving everything else unchanged."""
    join_key = F.struct(
        "doc_id", F.xxhash64(text_or_empty(), text_or_empty(path_col)).alias("digest")
    )
    keyed_df = docs.select(
        join_key.alias("doc_id"),
        "text",
        text_or_empty(path_col).alias("path"),
        row_as_struct(docs).alias("row"),
    )
    secrets_df = scan_secrets(keyed_df, model, "path", threshold).filter("is_secret")
    spans_df = secrets_df.groupBy("doc_id").agg(
        F.expr("collect_set(struct('secret' AS kind, start, end)) AS spans")
    )
    redacted_row = F.col("row").withField(
        "text", mask_spans(F.col("row.text").cast("string"), F.col("spans"))
    )
    return (
        keyed_df.join(spans_df, "doc_id", "left")
        .select(redacted_row.alias("row"))
        .select("row.*")
    )


def _find_candidates(text: str, pattern: re.Pattern) -> Iterator[tuple[str, int, int]]:
    """Yield ``(kind, start, end)`` for each pattern match, and for indicator-based candidates in the remaining text."""
    offset = 0
    for match in pattern.finditer(text):
        start, end = match.span(match.lastgroup)
        yield from _find_indicator_candidates(text, offset, start)
        yield match.lastgroup, start, end
        offset = end
    yield from _find_indicator_candidates(text, offset, len(text))


def _find_indicator_candidates(
    text: str, offset: int, end: int
) -> Iterator[tuple[str, int, int]]:
    """Yield candidates in ``text[offset:end]`` that have a known key prefix or follow a credential keyword.

    A keyword at the end of one value can introduce the next. Keywords elsewhere inside a value are ignored.
    """
    for match in _SECRET_INDICATOR_PATTERN.finditer(text, offset, end):
        if match.end() >= offset:
            value_match = (
                match
                if match["token"]
                else _ASSIGNED_VALUE_PATTERN.match(text, match.end(), end)
            )
            if value_match and value_match.end() > offset:
                yield value_match.lastgroup, *value_match.span(value_match.lastgroup)
                offset = value_match.end()


def _tokenize(text: str) -> list[str]:
    return [word.lower() for word in _WORD_PATTERN.findall(text)]


def _extract_features(
    text: str, path: str, start: int, end: int, dictionary: frozenset[str]
) -> list[float]:
    value = text[start:end]
    before = text[max(start - _CONTEXT_CHARS, 0) : start]
    after = text[end : end + _CONTEXT_CHARS]
    preceding_tokens = _tokenize(before)
    path_tokens = _tokenize(path)
    contexts = (
        preceding_tokens[-1:],
        preceding_tokens[-3:],
        _tokenize(after)[:2],
        _tokenize(value),
    )
    return [
        *_extract_character_features(value),
        _dictionary_coverage(value.lower(), dictionary),
        *(
            float(not words.isdisjoint(path_tokens))
            for words in (SAMPLE_PATH_WORDS, LIVE_PATH_WORDS)
        ),
        *(
            len(words.intersection(context))
            for words in (CREDENTIAL_WORDS, HARMLESS_WORDS)
            for context in contexts
        ),
        float(before.rstrip("\"' \t").endswith(("=", ":"))),
        float(before.endswith(('"', "'")) and after.startswith(before[-1])),
        float(before.rstrip().rpartition(" ")[2].startswith("--")),
        float(after.startswith("@")),
        float(value.startswith(KEY_PREFIXES)),
        value.count(" "),
        sum(map(value.count, "()[]{}<>.")),
    ]


def _extract_character_features(value: str) -> list[float]:
    """Compute length, entropy, character class ratios, and rates of class changes and repeated or sequential pairs."""
    length = len(value)
    char_classes = [
        "9" if c.isdigit() else "a" if c.islower() else "A" if c.isupper() else "-"
        for c in value
    ]
    return [
        length,
        -sum(
            count / length * math.log2(count / length)
            for count in Counter(value).values()
        ),
        *(char_classes.count(char_class) / length for char_class in "9aA-"),
        sum(character in "0123456789abcdefABCDEF" for character in value) / length,
        sum(a != b for a, b in itertools.pairwise(char_classes)) / length,
        sum(0 <= ord(b) - ord(a) <= 1 for a, b in itertools.pairwise(value)) / length,
    ]


def _dictionary_coverage(value: str, dictionary: frozenset[str]) -> float:
    """Return the fraction of characters covered by dictionary words, using greedy left-to-right longest matching."""
    n_covered = pos = 0
    while pos < len(value):
        lengths = range(min(_MAX_DICTIONARY_WORD_LENGTH, len(value) - pos), 2, -1)
        length = next(
            (length for length in lengths if value[pos : pos + length] in dictionary), 0
        )
        n_covered, pos = n_covered + length, pos + max(length, 1)
    return n_covered / len(value)
