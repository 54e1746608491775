"""Credential detection using fixed regex rules and formats learned from labelled examples.

The rules match values assigned to sensitive key names, access key ids and long hexadecimal strings. To detect the same
kinds of credential without such cues, automata are inferred from the examples of each label. Every run of a format's
characters is then a candidate, and is reported if it is far more likely under that format than under a background
model of the corpus text.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    regexp_extract_all,
    struct,
    xxhash64,
)

from gleanery.llm.automata import OTHER_CHAR_CODE, Automaton, characters, infer_automata
from gleanery.llm.batches import rechunk_batches, lengths_to_offsets
from gleanery.llm.corpus import prepare_for_python_workers, sanitize_text
from gleanery.operators.ranking import top_k_per_group


class Rule(NamedTuple):
    """A regex rule whose capture group is the secret. Captures shorter than ``min_length`` are dropped.

    The pattern runs in both Python and Arrow, so it must not use lookarounds or backreferences.
    """

    kind: str
    pattern: str
    min_length: int


RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    Rule("access", r"(AKIA[A-Z0-9]{16,})", 20),
    Rule("hex", r"([0-9a-f]{24,})", 24),
)
LEARNED_KIND = "format"
MAX_LABELS = 256
PLACEHOLDER = "[SECRET]"

_ALPHABET_SIZE = OTHER_CHAR_CODE + 1
_IS_BOUNDARY = np.array(
    [not chr(char_code).isalnum() for char_code in range(_ALPHABET_SIZE)]
)
# Mixture weights of the background model: bigram, unigram, and repetition of the previous character.
_AFTER_PREVIOUS = 0.75
_ANYWHERE = 0.125
_REPEATED = 0.125
# Arrow rejects much larger repetition counts. Capping the run length only lets more texts through the prefilter.
_MAX_COUNTED_RUN = 100
_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)
_AUTOMATON_SCHEMA = """label string, stem binary, moves array<array<bigint>>, bits array<array<double>>, lengths array<bigint>,
    length_bits array<double>, pattern binary"""

Span = tuple[str, int, int]


@dataclass(frozen=True)
class SecretFormats:
    """The automata for each label, and the log2 likelihood ratio threshold for reporting a candidate.

    ``ordinary`` is the background model: ``ordinary[a, b]`` is the probability that character ``b`` follows ``a``.
    """

    automata: Mapping[str, Sequence[Automaton]]
    ordinary: np.ndarray
    min_bits: float

    def evidence(self, candidate: str) -> float:
        """Return the log2 likelihood ratio of ``candidate`` under the best format versus the background model."""
        return self._evidence([characters(candidate)], self._all_automata())[0]

    def spans(self, texts: pa.Array, whole_matches: bool = False) -> list[list[Span]]:
        """Return each text's rule spans, plus any learned spans not covered by another span."""
        min_length = min(
            (automaton.lengths[0] for automaton in self._all_automata()), default=None
        )
        candidate_texts = prefilter_texts(texts, min_length)
        spans_by_row = [
            _find_rule_spans(text, whole_matches) if text else []
            for text in candidate_texts
        ]
        for row, start, end in self._learned_spans(
            {row: characters(text) for row, text in enumerate(candidate_texts) if text}
        ):
            spans_by_row[row].append((LEARNED_KIND, start, end))
        return [
            _sort_and_prune_spans(spans) if spans else spans for spans in spans_by_row
        ]

    def _all_automata(self) -> list[Automaton]:
        return [
            automaton
            for label_automata in self.automata.values()
            for automaton in label_automata
        ]

    def _learned_spans(
        self, texts: Mapping[int, bytes]
    ) -> Iterator[tuple[int, int, int]]:
        by_pattern = defaultdict(list)
        for automaton in self._all_automata():
            by_pattern[automaton.pattern].append(automaton)
        for pattern, automata in by_pattern.items():
            min_length = min(automaton.lengths[0] for automaton in automata)
            find_candidates = re.compile(
                rb"(?<![A-Za-z0-9])(?=\S{%d})%s" % (min_length, pattern)
            ).finditer
            matches = [
                (row, match)
                for row, text in texts.items()
                for match in find_candidates(text)
            ]
            log_ratios = self._evidence([match[1] for _, match in matches], automata)
            for row, match in (
                matches[i] for i in np.flatnonzero(log_ratios > self.min_bits)
            ):
                yield row, *match.span(1)

    def _evidence(
        self, candidates: Sequence[bytes], automata: Sequence[Automaton]
    ) -> np.ndarray:
        log_ratios = np.full(len(candidates), -np.inf)
        for automaton in automata:
            np.maximum(
                log_ratios, automaton.log2_probabilities(candidates), out=log_ratios
            )
        accepted_indices = np.flatnonzero(log_ratios > -np.inf)
        # The background model scores a candidate as preceded by a space and followed by any non-alphanumeric character.
        char_codes = np.frombuffer(
            b"".join(b" " + candidates[i] for i in accepted_indices), np.uint8
        )
        offsets = lengths_to_offsets([len(candidates[i]) + 1 for i in accepted_indices])
        probabilities = self.ordinary[char_codes, np.roll(char_codes, -1)]
        last_indices = offsets[1:] - 1
        probabilities[last_indices] = (self.ordinary @ _IS_BOUNDARY)[
            char_codes[last_indices]
        ]
        log_ratios[accepted_indices] -= np.add.reduceat(
            np.log2(probabilities), offsets[:-1]
        )
        return log_ratios


def learn_formats(
    docs: DataFrame,
    credentials: DataFrame | None = None,
    max_examples: int = 1000,
    min_bits: float = 24.0,
) -> SecretFormats:
    """Learn formats per ``label`` from the ``value`` column of ``credentials``, and a background model from ``docs``.

    ``credentials`` defaults to the rule matches in ``docs``, labelled by kind. Each label is fitted on at most
    ``max_examples`` distinct values, sampled by hash. Values may have any length and any characters, and are split on
    whitespace. The background model takes unigram counts from all text, and bigram counts from the text outside rule
    matches and strings that a format accepts.

    Null labels and null or empty values are skipped. With no examples, as with an empty table, only the rules apply.
    Credentials are deduplicated, texts are never truncated, and other columns are ignored.
    """
    texts = prepare_for_python_workers(docs.select(sanitize_text().alias("text")))
    if credentials is None:
        credentials = texts.mapInArrow(
            _extract_rule_matches, "label string, value string"
        )
    value_parts = explode(
        regexp_extract_all(sanitize_text("value"), lit(r"\S+"), 0)
    ).alias("value")
    examples = (
        credentials.where(col("label").isNotNull())
        .select("label", value_parts)
        .distinct()
    )
    sample = top_k_per_group(
        examples, ["label"], [xxhash64("value"), "value"], max_examples, "draw"
    )
    automata_df = sample.groupBy("label").applyInArrow(
        _infer_label_automata, _AUTOMATON_SCHEMA
    )
    by_label = automata_df.groupBy("label").agg(
        collect_list(struct(*Automaton._fields))
    )
    label_rows = by_label.orderBy("label").take(MAX_LABELS + 1)
    if len(label_rows) > MAX_LABELS:
        raise ValueError(f"credentials have more than {MAX_LABELS} labels")
    automata = {
        label: sorted(Automaton(*row) for row in rows) for label, rows in label_rows
    }

    counts = np.zeros((_ALPHABET_SIZE + 1, _ALPHABET_SIZE))
    count_bigrams = partial(
        _count_char_bigrams,
        formats=SecretFormats(
            automata, _build_background_model(counts), min_bits=-np.inf
        ),
    )
    for bigram, count in (
        texts.mapInArrow(count_bigrams, "pair bigint, n bigint")
        .groupBy("pair")
        .sum("n")
        .collect()
    ):
        counts.flat[bigram] = count
    return SecretFormats(automata, _build_background_model(counts), min_bits)


def find_secret_spans(
    formats: SecretFormats, text: Column | str = "text", whole_matches: bool = False
) -> Column:
    """Return an array column with the ``kind``, ``start`` and exclusive ``end`` (in code points) of every secret.

    Spans are ordered by start, then by kind in ``RULES`` order. Spans of different kinds may overlap. Learned spans
    have the kind ``format`` and are dropped if another span covers them. A null or empty text has no spans.

    By default a rule's span covers only the secret. With ``whole_matches`` it covers the full match, so an assignment
    starts at its key name.
    """

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(formats.spans(texts, whole_matches), _SPANS_TYPE)

    # Mark the UDF nondeterministic so that Spark does not evaluate it again for a filter on its result.
    schema = "array<struct<kind: string, start: bigint, end: bigint>>"
    return arrow_udf(scan, schema).asNondeterministic()(sanitize_text(text))


def redact_secrets(
    docs: DataFrame, formats: SecretFormats, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace the secrets in ``text`` with ``placeholder``, merging overlapping spans and keeping all rows and columns.

    Texts without secrets, including null and empty ones, are unchanged. Duplicate rows are each redacted.
    """

    def redact(texts: pa.Array) -> pa.Array:
        texts_with_spans = zip(texts, formats.spans(texts))
        return pa.array(
            [
                _replace(text.as_py(), spans, placeholder) if spans else None
                for text, spans in texts_with_spans
            ],
            pa.string(),
        )

    redacted = arrow_udf(redact, "string").asNondeterministic()(sanitize_text())
    return prepare_for_python_workers(docs).withColumn(
        "text", coalesce(redacted, "text")
    )


def prefilter_texts(
    texts: pa.Array, min_run_length: int | None = None
) -> list[str | None]:
    """Replace each text with None unless it has a rule match or a run of ``min_run_length`` non-whitespace characters.

    This rules out most texts in a single linear Arrow pass, instead of one much slower Python pass per pattern.
    """
    run_patterns = (
        [rf"\S{{{min(min_run_length, _MAX_COUNTED_RUN)}}}"] if min_run_length else []
    )
    has_match = pc.match_substring_regex(
        texts, "|".join([*(rule.pattern for rule in RULES), *run_patterns])
    ).to_pylist()
    return [
        text.as_py() if is_candidate else None
        for text, is_candidate in zip(texts, has_match)
    ]


def _find_rule_spans(text: str, whole_matches: bool = False) -> list[Span]:
    group = 0 if whole_matches else 1
    matches = (
        (rule, match)
        for rule in RULES
        for match in re.finditer(rule.pattern, text, re.ASCII)
    )
    return [
        (rule.kind, *match.span(group))
        for rule, match in matches
        if len(match[1]) >= rule.min_length
    ]


def _sort_and_prune_spans(spans: list[Span]) -> list[Span]:
    """Sort spans by start and drop covered learned spans. Ties list rule spans in input order, then longest learned."""
    result, max_end = [], 0
    for kind, start, end in sorted(
        spans, key=lambda s: (s[1], 1, -s[2]) if s[0] == LEARNED_KIND else (s[1],)
    ):
        if kind != LEARNED_KIND or end > max_end:
            result.append((kind, start, end))
            max_end = max(max_end, end)
    return result


def _replace(text: str, spans: list[Span], placeholder: str) -> str:
    segments, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return placeholder.join([*segments, text[cursor:]])


def _extract_rule_matches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in rechunk_batches(batches):
        texts = filter(None, prefilter_texts(chunk["text"]))
        matches = [
            {"label": kind, "value": text[start:end]}
            for text in texts
            for kind, start, end in _find_rule_spans(text)
        ]
        if matches:
            yield pa.RecordBatch.from_pylist(matches)


def _count_char_bigrams(
    batches: Iterator[pa.RecordBatch], formats: SecretFormats
) -> Iterator[pa.RecordBatch]:
    """Count character bigrams outside secret spans. The count matrix's last row holds unigram counts over all text."""
    counts = np.zeros((_ALPHABET_SIZE + 1) * _ALPHABET_SIZE, np.int64)
    for chunk in rechunk_batches(batches):
        texts = chunk["text"].to_pylist()
        background_text = " ".join(
            _replace(text, spans, " ")
            for text, spans in zip(texts, formats.spans(chunk["text"]))
        )
        char_codes = np.frombuffer(characters(f" {background_text} "), np.uint8).astype(
            np.int16
        )
        counts += np.bincount(
            char_codes[:-1] * _ALPHABET_SIZE + char_codes[1:], minlength=len(counts)
        )
        counts[-_ALPHABET_SIZE:] += np.bincount(
            np.frombuffer(characters("".join(texts)), np.uint8),
            minlength=_ALPHABET_SIZE,
        )
    yield pa.record_batch({"pair": np.flatnonzero(counts), "n": counts[counts > 0]})


def _build_background_model(counts: np.ndarray) -> np.ndarray:
    """Build a smoothed bigram model in which repeated characters, as in a masked key, are never improbable."""
    bigram_counts = counts[:-1]
    unigram_probs = (counts[-1] + 1) / (counts[-1].sum() + _ALPHABET_SIZE)
    bigram_probs = (bigram_counts + unigram_probs) / (
        bigram_counts.sum(axis=1, keepdims=True) + 1
    )
    return (
        _AFTER_PREVIOUS * bigram_probs
        + _ANYWHERE * unigram_probs
        + _REPEATED * np.eye(_ALPHABET_SIZE)
    )


def _infer_label_automata(examples: pa.Table) -> pa.Table:
    automata = infer_automata(
        sorted(set(map(characters, examples["value"].to_pylist())))
    )
    return pa.Table.from_pylist(
        [
            {"label": examples["label"][0].as_py(), **automaton._asdict()}
            for automaton in automata
        ]
    )
