"""Detect licence text in documents using the Dice coefficient over word bigrams.

For bigram sets A and B, Dice is 2|A & B| / (|A| + |B|). It can reach a threshold t only if the
smaller set has at least t / (2 - t) times the size of the larger, which prunes most templates
before any comparison. Ordinary prose has no candidate templates, so it skips the passage search.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import get

from newsdesk.llm.batches import segment_positions, make_text_udf
from newsdesk.llm.licence_templates import TEMPLATES
from newsdesk.llm.words import HashIndex, hash_ngrams, hash_words

MAX_TEMPLATE_CHARACTERS = 20_000_000

_BIGRAM = (0, 1)
# Encode small integer pairs (a, b) as the key a * _BIGRAM_KEY_BASE + b for sorting and counting.
_BIGRAM_KEY_BASE = 1 << 32
_MATCHES_SCHEMA = (
    "array<struct<licence: string, score: double, first_line: int, last_line: int>>"
)
_MATCH_ARROW_TYPE = pa.struct(
    {
        "licence": pa.string(),
        "score": pa.float64(),
        "first_line": "int32",
        "last_line": "int32",
    }
)


class _Template(NamedTuple):
    licence: str
    bigrams: frozenset[int]
    stock_phrases: frozenset[int]
    fewest_shared: int
    most_foreign: int
    longest_passage: int


class _Match(NamedTuple):
    shared: int
    score: float
    licence: str
    start: int
    end: int


def scan_licences(
    docs: DataFrame,
    templates: Iterable[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return each row's `doc_id`, best-matching `licence` and its `score`, and all `matches`.

    If nothing matches, as with null or empty text, `licence` and `score` are null and `matches` is
    empty. Texts are never truncated; see `licence_matches` for tie-breaking. The output has one row
    per input row, including duplicates and null ids, so empty input produces empty output.
    Other columns are ignored.
    """
    scanned = docs.select(
        "doc_id", licence_matches("text", templates, threshold).alias("matches")
    )
    best = get("matches", 0)
    return scanned.select(
        "doc_id",
        best["licence"].alias("licence"),
        best["score"].alias("score"),
        "matches",
    )


def licence_matches(
    text: Column | str,
    templates: Iterable[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> Column:
    """Return the passages of a text whose Dice `score` against a template is at least `threshold`.

    Case, punctuation and line breaks are ignored. A passage may occur anywhere in the text and is
    reported with its `licence` and 1-based `first_line` and `last_line`. Matches are ranked by
    shared bigram count times score, and any that overlap a retained higher-ranked match are
    dropped. Ties are broken by start position, then by licence name.

    Boilerplate common to most licences, such as "distributed under the", does not identify any of
    them, so a passage must also share at least one other bigram with its template.
    """
    return make_text_udf(TemplateSet(templates, threshold).scan, _MATCHES_SCHEMA)(text)


class TemplateSet:
    """(licence, text) templates stored as bigram sets, sorted by size, with an inverted index."""

    def __init__(self, templates: Iterable[tuple[str, str]], threshold: float) -> None:
        templates = list(templates)
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARACTERS:
            raise ValueError(
                "the templates are too long to send with every task; scan in lots"
            )
        self.threshold = threshold
        min_ratio = Fraction(str(threshold)) / (2 - Fraction(str(threshold)))
        self.templates = sorted(
            _prepare_templates(templates, min_ratio), key=lambda t: len(t.bigrams)
        )
        self.fewest_shared = np.array(
            [t.fewest_shared for t in self.templates], np.int64
        )

        bigrams = np.array([b for t in self.templates for b in t.bigrams], np.uint64)
        template_ids, _ = segment_positions(
            np.array([len(t.bigrams) for t in self.templates], np.int64)
        )
        keys, bigram_ids = np.unique(bigrams, return_inverse=True)
        self.vocabulary = HashIndex(keys)
        self.postings = np.sort(bigram_ids * _BIGRAM_KEY_BASE + template_ids)

    def candidates(
        self, bigrams: np.ndarray, bigram_rows: np.ndarray
    ) -> dict[int, list[_Template]]:
        """Return candidate templates by row index, omitting texts that have no candidates."""
        hits, bigram_ids = self.vocabulary.find(bigrams)
        rows, bigram_ids = np.divmod(
            np.unique(bigram_rows[hits] * _BIGRAM_KEY_BASE + bigram_ids),
            _BIGRAM_KEY_BASE,
        )
        # Posting lists are sorted by template size, so templates too large for a text are skipped.
        cutoffs = np.searchsorted(self.fewest_shared, np.bincount(rows), "right")[rows]
        starts = np.searchsorted(self.postings, bigram_ids * _BIGRAM_KEY_BASE)
        ends = np.searchsorted(self.postings, bigram_ids * _BIGRAM_KEY_BASE + cutoffs)
        segments, positions = segment_positions(ends - starts)
        template_ids = self.postings[starts[segments] + positions] % _BIGRAM_KEY_BASE
        pairs, shared_counts = np.unique(
            rows[segments] * _BIGRAM_KEY_BASE + template_ids, return_counts=True
        )

        candidates_by_row = defaultdict(list)
        for pair in pairs[
            shared_counts >= self.fewest_shared[pairs % _BIGRAM_KEY_BASE]
        ].tolist():
            candidates_by_row[pair // _BIGRAM_KEY_BASE].append(
                self.templates[pair % _BIGRAM_KEY_BASE]
            )
        return candidates_by_row

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the licence matches for each text."""
        lines = pc.split_pattern(texts, "\n")
        words, word_lines = hash_words(lines.flatten())
        word_rows = pc.list_parent_indices(lines).to_numpy()[word_lines]
        bigrams, bigram_rows = hash_ngrams(words, word_rows, _BIGRAM)
        bigram_starts = np.flatnonzero(word_rows[:-1] == word_rows[1:])

        results = [[] for _ in range(len(texts))]
        for row, templates in self.candidates(bigrams, bigram_rows).items():
            start, end = np.searchsorted(bigram_rows, [row, row + 1])
            for match in _drop_overlapping_matches(
                self._matches(bigrams[start:end], templates)
            ):
                span = bigram_starts[[start + match.start, start + match.end - 1]] + [
                    0,
                    1,
                ]
                first_line, last_line = (
                    word_lines[span] - lines.offsets[row].as_py() + 1
                )
                results[row].append((match.licence, match.score, first_line, last_line))
        return pa.array(results, pa.list_(_MATCH_ARROW_TYPE))

    def _matches(
        self, bigrams: np.ndarray, templates: list[_Template]
    ) -> Iterator[_Match]:
        hits = self.vocabulary.find(bigrams)[0].tolist()
        text_bigrams = bigrams.tolist()
        for template in templates:
            runs = _consecutive_ranges(
                pos for pos in hits if text_bigrams[pos] in template.bigrams
            )
            for first_run in range(len(runs)):
                yield from self._passages(text_bigrams, template, runs, first_run)

    def _passages(
        self,
        text_bigrams: list[int],
        template: _Template,
        runs: list[list[int]],
        first_run: int,
    ) -> Iterator[_Match]:
        """Yield matches by extending a passage from `first_run` within the template's size bounds."""
        passage_start = passage_end = runs[first_run][0]
        shared = set()
        unmatched = set()
        limit = passage_start + template.longest_passage
        for last_run in range(first_run, len(runs)):
            start, end = runs[last_run]
            if start >= limit:
                return
            unmatched.update(text_bigrams[passage_end:start])
            if len(unmatched) > template.most_foreign:
                return
            previous_count = len(shared)
            passage_end = min(end, limit)
            shared.update(text_bigrams[start:passage_end])
            score = (
                2 * len(shared) / (len(shared) + len(unmatched) + len(template.bigrams))
            )
            if (
                len(shared) > previous_count
                and score >= self.threshold
                and shared - template.stock_phrases
            ):
                yield _Match(
                    len(shared), score, template.licence, passage_start, passage_end
                )


def _prepare_templates(
    templates: list[tuple[str, str]], min_ratio: Fraction
) -> Iterator[_Template]:
    """Compute the bigrams and size bounds of each template that has at least two words."""
    texts = pa.array([text for _, text in templates], pa.string())
    hashes, template_ids = hash_ngrams(*hash_words(texts), _BIGRAM)
    segments = np.split(
        hashes, np.searchsorted(template_ids, np.arange(1, len(templates)))
    )
    non_empty = [
        (name, segment.tolist())
        for (name, _), segment in zip(templates, segments)
        if len(segment)
    ]

    licence_counts = Counter(
        bigram
        for _, bigram in {(name, b) for name, segment in non_empty for b in segment}
    )
    num_licences = len({name for name, _ in non_empty})
    for name, segment in non_empty:
        bigrams = frozenset(segment)
        boilerplate = frozenset(
            bigram for bigram in bigrams if 2 * licence_counts[bigram] > num_licences
        )
        yield _Template(
            name,
            bigrams,
            stock_phrases=boilerplate if boilerplate < bigrams else frozenset(),
            fewest_shared=math.ceil(len(bigrams) * min_ratio),
            most_foreign=math.floor(len(bigrams) / min_ratio) - len(bigrams),
            longest_passage=math.ceil(len(segment) / min_ratio),
        )


def _consecutive_ranges(positions: Iterable[int]) -> list[list[int]]:
    """Return the half-open [start, end) range of each run of consecutive positions."""
    runs = []
    for pos in positions:
        if runs and runs[-1][1] == pos:
            runs[-1][1] += 1
        else:
            runs.append([pos, pos + 1])
    return runs


def _drop_overlapping_matches(matches: Iterable[_Match]) -> Iterator[_Match]:
    ranked = sorted(
        matches, key=lambda m: (-m.shared * m.score, m.start, m.licence, m.end)
    )
    covered = np.zeros(max((match.end for match in ranked), default=0), bool)
    for match in ranked:
        if not covered[match.start : match.end].any():
            covered[match.start : match.end] = True
            yield match
