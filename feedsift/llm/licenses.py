"""Detect licenses using a positional index of each template's rarest words. No text is shuffled.

One pass over the corpus computes the document frequency of every template word. Each template is then indexed by its
words with the highest inverse document frequency (IDF): as many as may be missing from a match, plus two. Every match
therefore contains two indexed words at roughly their distance in the template. The scan looks up these words,
intersects their postings by relative position, and verifies key phrases and word order only for the resulting
candidates. Document frequencies affect only the lookup cost, never the results.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsift.llm.columns import text_or_empty, with_struct_fields
from feedsift.llm.license_templates import (
    DEFAULT_TEMPLATES,
    LicenseTemplate,
    plain_words,
)
from feedsift.llm.words import (
    Words,
    distinct,
    letter_or_digit,
    concat_ranges,
    slice_by_bytes,
    make_text_udf,
    to_utf8_bytes,
)

_SLICE_BYTES = 2 << 20
_MIN_MATCHING_POSTINGS = 2
_SCAN_SCHEMA = (
    "n_words long, "
    "licenses array<struct<word: long, template: int, label: string, score: double, start: long, end: long>>"
)
_MATCH_ARROW_TYPE = pa.struct(
    {
        "word": pa.int64(),
        "template": pa.int32(),
        "label": pa.string(),
        "score": pa.float64(),
    }
    | {"start": pa.int64(), "end": pa.int64()}
)


class Vocabulary:
    """Maps template words to IDs starting at 1. All other words map to 0, barring 64-bit hash collisions."""

    def __init__(self, templates: Sequence[LicenseTemplate]):
        words = sorted(
            {
                word
                for template in templates
                for word in plain_words(" ".join([template.wording, *template.unless]))
            }
        )
        self.numbers = {word: word_id for word_id, word in enumerate(words, 1)}
        self.size = len(words) + 1
        self._hashes = Words.of(pa.array(words, pa.string()), letter_or_digit).hashes()

    def read(self, texts: pa.Array) -> tuple[np.ndarray, Words]:
        """Tokenize the texts and return their concatenated word IDs along with the word layout."""
        words = Words.of(texts, letter_or_digit)
        return (
            pc.index_in(words.hashes(), pa.array(self._hashes)).fill_null(-1).to_numpy()
            + 1,
            words,
        )

    def spelt(self, words: Sequence[str]) -> str:
        """Encode each word as one character so that phrases can be found by substring search."""
        return "".join(chr(self.numbers[word]) for word in words)


class LicenseIndex:
    """An inverted index from each template's rarest words to (template, position) postings."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        vocabulary: Vocabulary,
        idf: np.ndarray,
    ):
        self.vocabulary = vocabulary
        self._matchers = [
            _TemplateMatcher(template, vocabulary) for template in templates
        ]
        postings = []
        for template_id, (template, matcher) in enumerate(
            zip(templates, self._matchers)
        ):
            word_ids = np.array([vocabulary.numbers[word] for word in template.words])
            rarest_positions = np.argsort(-idf[word_ids], kind="stable")[
                : template.spare + matcher.agreeing
            ]
            postings += [
                (word_ids[position], template_id, position)
                for position in rarest_positions
            ]
        word_ids, self._templates, self._positions = (
            np.array(sorted(postings), np.int64).reshape(-1, 3).T
        )
        self.n_postings = np.bincount(word_ids, minlength=vocabulary.size)

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return each text's word count and its license matches, ordered by position."""
        word_ids, layout = self.vocabulary.read(texts)
        offsets = layout.offsets
        offset_mapper = _CharOffsetMapper(texts, layout)
        hits = np.flatnonzero(self.n_postings[word_ids])
        counts = self.n_postings[word_ids[hits]]
        postings = concat_ranges(
            np.cumsum(self.n_postings)[word_ids[hits]] - counts, counts
        )
        template_ids = self._templates[postings]
        starts = hits.repeat(counts) - self._positions[postings]
        sort_order = np.lexsort((starts, template_ids))
        unique_ids, group_offsets = np.unique(
            template_ids[sort_order], return_index=True
        )

        matches = [[] for _ in range(len(texts))]
        for template_id, template_starts in zip(
            unique_ids.tolist(), np.split(starts[sort_order], group_offsets[1:])
        ):
            matcher = self._matchers[template_id]
            positions = matcher.key_places(word_ids, template_starts)
            text_indices = np.searchsorted(offsets, positions, side="right") - 1
            spans = offset_mapper.spans(text_indices, positions, len(matcher.keys[0]))
            for text_idx, position, *span in np.column_stack(
                [text_indices, positions - offsets[text_indices], *spans]
            ).tolist():
                if score := matcher.score(
                    word_ids[offsets[text_idx] : offsets[text_idx + 1]], position
                ):
                    matches[text_idx].append(
                        (position, template_id, matcher.template.label, score, *span)
                    )
        match_array = pa.array(
            [sorted(text_matches) for text_matches in matches],
            pa.list_(_MATCH_ARROW_TYPE),
        )
        return pa.StructArray.from_arrays(
            [pa.array(np.diff(offsets)), match_array], ["n_words", "licenses"]
        )


def build_license_index(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = DEFAULT_TEMPLATES
) -> LicenseIndex:
    """Index the templates using document frequencies from ``docs``. The index can be reused on any other corpus.

    The sizes of the index and of each task's partial counts depend only on the templates. Null texts have no words,
    duplicate rows are counted separately, and an empty table gives every word the same IDF.
    """
    vocabulary = Vocabulary(templates)

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Count the documents containing each word. Word ID 0 holds the total document count."""
        counts = np.zeros(vocabulary.size, np.int64)
        for texts in (
            batch[0][chunk]
            for batch in batches
            for chunk in slice_by_bytes(batch[0], _SLICE_BYTES)
        ):
            word_ids, layout = vocabulary.read(texts)
            known_positions = np.flatnonzero(word_ids)
            offsets = layout.offsets
            doc_word_keys = distinct(
                np.searchsorted(offsets, known_positions, side="right")
                * vocabulary.size
                + word_ids[known_positions]
            )
            counts += np.bincount(
                doc_word_keys % vocabulary.size, minlength=vocabulary.size
            )
            counts[0] += len(texts)
        yield pa.record_batch(
            {"word": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    partial_counts_df = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_document_frequencies, "word long, texts long"
    )
    counts = np.zeros(vocabulary.size)
    np.put(
        counts,
        *(
            column.to_numpy()
            for column in partial_counts_df.groupBy("word")
            .sum("texts")
            .toArrow()
            .columns
        ),
    )
    return LicenseIndex(templates, vocabulary, np.log((counts[0] + 1) / (counts + 1)))


def scan_licenses(docs: DataFrame, index: LicenseIndex) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array of all template matches in ``text`` (see ``LicenseTemplate``).

    Each match has ``word`` (the zero-based word offset of its first key phrase), the ``template`` index and ``label``,
    and ``score`` (the fraction of template words matched). ``start`` and ``end`` are the code point offsets of that
    key phrase, with ``end`` exclusive. Matches are ordered by position and then by template, and may overlap.

    Null or empty texts have no words and no matches, and scan time is linear in text length. Rows are scanned
    independently, so duplicates are preserved and nulls in other columns have no effect. Existing columns with the
    output names are overwritten, and empty input produces empty output.
    """
    return with_struct_fields(docs, _license_scan_column(index))


def get_license_evidence(
    docs: DataFrame, index: LicenseIndex, margin: int = 80
) -> DataFrame:
    """Return the highest-scoring match per row and label for manual review, taking the earliest on ties.

    The output has ``doc_id``, ``label``, the label's ``n_matches`` in the row, the match's ``score``, ``start`` and
    ``end``, and an ``excerpt`` of the original key phrase with ``margin`` characters of context on either side. Rows
    without a match are omitted; other edge cases are handled as in ``scan_licenses``.
    """
    scanned_df = scan_licenses(
        docs.select("doc_id", text_or_empty().alias("text")), index
    )
    by_label_expr = "transform(sort_array(array_distinct(licenses.label)), name -> filter(licenses, m -> m.label = name))"
    best_match_expr = "struct(size(own) AS n, element_at(own, int(array_position(own.score, array_max(own.score)))) AS best)"
    start_expr = f"greatest(e.best.start - {int(margin)}, 0)"
    excerpt_expr = f"substr(text, int({start_expr}) + 1, int(e.best.end + {int(margin)} - {start_expr})) AS excerpt"
    row_expr = f"struct(e.best.label, e.n AS n_matches, e.best.score, e.best.start, e.best.end, {excerpt_expr})"
    return scanned_df.selectExpr(
        "doc_id",
        f"inline(transform(transform({by_label_expr}, own -> {best_match_expr}), e -> {row_expr}))",
    )


def drop_denied_licenses(
    docs: DataFrame, index: LicenseIndex, denied_labels: Collection[str]
) -> DataFrame:
    """Drop rows in which ``scan_licenses`` finds any of ``denied_labels``, leaving all columns unchanged."""
    labels = F.lit(sorted(denied_labels)).cast("array<string>")
    return docs.filter(
        ~F.arrays_overlap(_license_scan_column(index)["licenses"]["label"], labels)
    )


def _license_scan_column(index: LicenseIndex) -> Column:
    return make_text_udf(index.scan, _SCAN_SCHEMA, _SLICE_BYTES)(text_or_empty())


class _CharOffsetMapper:
    """Maps word positions in a batch to code point offsets within each text."""

    def __init__(self, texts: pa.Array, layout: Words):
        self._layout = layout
        self._continuations = np.flatnonzero((layout.data & 0xC0) == 0x80)
        # The layout prefixes each text with a space.
        self._firsts = self._at(
            to_utf8_bytes(texts)[1][:-1] + np.arange(1, len(texts) + 1)
        )

    def spans(
        self, texts: np.ndarray, positions: np.ndarray, n_words: int
    ) -> list[np.ndarray]:
        last_positions = positions + n_words - 1
        bounds = (
            self._layout.starts[positions],
            self._layout.starts[last_positions] + self._layout.lengths[last_positions],
        )
        return [self._at(bound) - self._firsts[texts] for bound in bounds]

    def _at(self, byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(self._continuations, byte_offsets)


class _TemplateMatcher:
    """Finds candidate matches from one template's postings and verifies them."""

    def __init__(self, template: LicenseTemplate, vocabulary: Vocabulary):
        self.template = template
        self.length = len(template.words)
        self.agreeing = min(_MIN_MATCHING_POSTINGS, self.length - template.spare)
        self.keys = [vocabulary.spelt(phrase) for phrase in template.key_phrases]
        self.unless = [
            vocabulary.spelt(plain_words(phrase)) for phrase in template.unless
        ]
        self.positions: dict[str, int] = {}
        for position, word in enumerate(vocabulary.spelt(template.words)):
            self.positions[word] = self.positions.get(word, 0) | 1 << position

    def key_places(
        self, word_ids: np.ndarray, template_starts: np.ndarray
    ) -> np.ndarray:
        """Return the positions of the first key phrase that are supported by enough postings.

        ``template_starts`` holds the template start position implied by each posting, and must be sorted.
        """
        tolerance = self.template.slack + self.template.spare
        max_starts = (
            template_starts[: max(len(template_starts) - self.agreeing + 1, 0)]
            + tolerance
        )
        min_starts = np.maximum(
            template_starts[self.agreeing - 1 :] - tolerance,
            np.append(-self.template.lead, max_starts + 1)[:-1],
        )
        positions = (
            concat_ranges(min_starts, np.maximum(max_starts - min_starts + 1, 0))
            + self.template.lead
        )
        positions = positions[
            (positions >= 0) & (positions + len(self.keys[0]) <= len(word_ids))
        ]
        for offset, word in enumerate(self.keys[0]):
            positions = positions[word_ids[positions + offset] == ord(word)]
        return positions

    def score(self, word_ids: np.ndarray, position: int) -> float:
        """Return the fraction of template words found around a text's key phrase at ``position``, or 0 if no match."""
        start = position - self.template.lead
        slack = self.template.slack
        window = "".join(
            map(
                chr,
                word_ids[max(start - slack, 0) : start + self.length + slack].tolist(),
            )
        )
        has_key_phrases = position + len(self.keys[0]) <= len(word_ids) and all(
            phrase in window for phrase in self.keys
        )
        if not has_key_phrases or any(exclusion in window for exclusion in self.unless):
            return 0.0
        # Bit-parallel longest common subsequence, with one bit per template word (Hyyrö, 2004).
        full_mask = unmatched = (1 << self.length) - 1
        for word in window:
            matched = unmatched & self.positions.get(word, 0)
            unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
        return (
            1 - unmatched.bit_count() / self.length
            if unmatched.bit_count() <= self.template.spare
            else 0.0
        )
