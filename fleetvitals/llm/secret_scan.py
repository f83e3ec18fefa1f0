"""Detect credentials in text using regex rules and formats learned from known credentials."""

import re
import string
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from fleetvitals.llm.batches import map_slices
from fleetvitals.llm.columns import to_valid_utf8
from fleetvitals.llm.grammars import Automaton, infer_automaton
from fleetvitals.llm.sampling import sample_by_hash
from fleetvitals.storage.workspace import scratch_space

# Maps each kind of secret to a pattern whose only group captures it, and its minimum length.
RULES = {
    "assign": (
        re.compile(
            r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        12,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 18),
    "hex": (re.compile(r"([0-9a-f]{16,})"), 16),
}

# The kind for spans detected only by a learned format, and the label for non-secret strings.
LEARNED_KIND = "format"
ORDINARY_LABEL = "ordinary"

MAX_LABELS = 256

_CANDIDATE_PATTERN = re.compile(r"[A-Za-z0-9+/_-]{12,}")
_MIN_EXAMPLES = 5

# Allowed log-likelihood margin below a format's lowest-scoring examples, in nats per character.
_FIT_MARGIN = 0.35

_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "format": pa.string(),
        "score": pa.float64(),
        "match_start": pa.int64(),
    }
)
_SPAN_TYPE = "struct<kind: string, start: long, end: long, format: string, score: double, match_start: long>"


@dataclass(frozen=True)
class FormatModels:
    """One automaton per credential kind, plus a background model of non-secret corpus strings."""

    credentials: Mapping[str, Automaton]
    least_fit: Mapping[str, float]
    ordinary: Automaton

    def judge(self, strings: Sequence[bytes]) -> tuple[list[str | None], np.ndarray]:
        """Return each string's most likely matching format, if any, and its log odds in nats.

        The odds compare that format (or the most likely, if none match) with the background model.
        """
        if not self.credentials:
            return [None] * len(strings), np.zeros(len(strings))
        names = list(self.credentials)
        likelihoods = np.array(
            [self.credentials[name].log_likelihoods(strings) for name in names]
        )
        thresholds = np.array([[self.least_fit[name]] for name in names])
        is_match = _normalize_by_length(likelihoods, strings) >= thresholds
        likelihoods[~is_match & is_match.any(axis=0)] = -np.inf
        best_formats = np.where(
            is_match.any(axis=0),
            np.array(names, object)[likelihoods.argmax(axis=0)],
            None,
        )
        return best_formats.tolist(), likelihoods.max(
            axis=0
        ) - self.ordinary.log_likelihoods(strings)


def label_by_rules(docs: DataFrame) -> DataFrame:
    """Extract the corpus's long tokens as ``value``, each with a rule-based ``label``.

    The label is the most specific kind whose span equals the token, or ``ORDINARY_LABEL``. Numeric
    tokens are labelled ordinary. Tokens that overlap a span in any other way are dropped.
    """
    texts = docs.select(to_valid_utf8().alias("text"))
    return map_slices(texts, _label_batch, "label string, value string")


def learn_formats(
    labelled_df: DataFrame, max_examples: int = 2_000, max_bytes: int = 256
) -> FormatModels:
    """Infer a format for each label from at most ``max_examples`` distinct values, sampled by hash.

    Skips values longer than ``max_bytes``, rows containing nulls and credential kinds with fewer
    than five examples. Without ``ORDINARY_LABEL`` examples, the background model defaults to runs
    of lowercase letters.
    """
    non_null_df = labelled_df.select("label", col("value").cast("binary")).dropna()
    with scratch_space(labelled_df.sparkSession) as scratch:
        training_df = scratch.table(non_null_df.filter(length("value") <= max_bytes))
        labels = sorted(
            row.label
            for row in training_df.select("label").distinct().head(MAX_LABELS + 1)
        )
        if len(labels) > MAX_LABELS:
            raise ValueError(f"cannot learn more than {MAX_LABELS} formats")
        dfs_by_label = {
            label: training_df.filter(col("label") == label) for label in labels
        }
        examples = {
            label: [
                bytes(row.value) for row in sample_by_hash(df, max_examples).collect()
            ]
            for label, df in dfs_by_label.items()
        }
    negatives = examples.pop(ORDINARY_LABEL, None) or [string.ascii_lowercase.encode()]
    models, thresholds = {}, {}
    for label, values in examples.items():
        if len(values) >= _MIN_EXAMPLES:
            models[label] = infer_automaton(values)
            fit_scores = _normalize_by_length(
                models[label].log_likelihoods(values), values
            )
            thresholds[label] = float(np.quantile(fit_scores, 0.05)) - _FIT_MARGIN

    # Undetected credentials are mislabelled as ordinary, so exclude them from the background model.
    initial_models = FormatModels(models, thresholds, infer_automaton(negatives))
    predictions = zip(negatives, *initial_models.judge(negatives))
    clean_negatives = [
        value for value, name, score in predictions if name is None or score <= 0
    ]
    return FormatModels(
        models, thresholds, infer_automaton(clean_negatives or negatives)
    )


def find_secrets(
    docs: DataFrame, formats: FormatModels, least_score: float = 20.0
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans``, sorted by start, then ``RULES`` order.

    A span has a ``kind``, the secret's code point offsets ``start`` and ``end`` (exclusive), and
    the ``format`` and ``score`` from ``FormatModels.judge``. Every rule match is reported. Other
    tokens of 12 or more characters, such as a key pasted without a name, are reported as
    ``LEARNED_KIND`` if they match a format and score at least ``least_score``. A rule's full match
    runs from ``match_start`` to ``end``; for an assignment, it starts at the name.

    Texts are never truncated, and null or empty texts have no spans. Rows are scanned independently
    regardless of id. Other columns are ignored. Empty input gives empty output.
    """
    texts = docs.select(col("doc_id").cast("long"), to_valid_utf8().alias("text"))
    scan = partial(_scan_batch, formats, least_score)
    return map_slices(texts, scan, f"doc_id long, spans array<{_SPAN_TYPE}>")


def _normalize_by_length(
    log_likelihoods: np.ndarray, strings: Sequence[bytes]
) -> np.ndarray:
    return log_likelihoods / (1 + np.array([len(text) for text in strings]))


def _find_rule_spans(text: str) -> dict[str, list[tuple[int, int, int]]]:
    """Return ``(start, end, match_start)`` spans by kind, omitting kinds with no matches.

    Spans of the same kind are sorted and do not overlap.
    """
    return {
        kind: [(*match.span(1), match.start()) for match in matches]
        for kind, (pattern, min_length) in RULES.items()
        if (
            matches := [
                match for match in pattern.finditer(text) if len(match[1]) >= min_length
            ]
        )
    }


def _find_overlapping_spans(
    rule_spans: Mapping[str, list], start: int, end: int
) -> Iterator[tuple[str, int, int]]:
    """Yield the last span of each kind that overlaps the range."""
    for kind, spans in rule_spans.items():
        insertion_idx = bisect_left(spans, (end, 0))
        if insertion_idx and spans[insertion_idx - 1][1] > start:
            yield kind, *spans[insertion_idx - 1][:2]


def _label_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    labelled_tokens = set()
    for text in batch["text"].to_pylist():
        rule_spans = _find_rule_spans(text)
        for token in _CANDIDATE_PATTERN.finditer(text):
            spans = (
                list(_find_overlapping_spans(rule_spans, *token.span()))
                if rule_spans
                else []
            )
            if not spans or token[0].isdigit():
                labelled_tokens.add((ORDINARY_LABEL, token[0]))
            elif kinds := [
                kind for kind, *span in spans if tuple(span) == token.span()
            ]:
                labelled_tokens.add((kinds[-1], token[0]))
    columns = [
        pa.array([pair[i] for pair in labelled_tokens], "string") for i in range(2)
    ]
    return pa.record_batch(columns, ["label", "value"])


def _scan_batch(
    formats: FormatModels, least_score: float, batch: pa.RecordBatch
) -> pa.RecordBatch:
    candidates, strings = [], []
    for row_idx, text in enumerate(batch["text"].to_pylist()):
        for kind, start, end, match_start in _find_candidate_spans(text):
            candidates.append((row_idx, kind, start, end, match_start))
            strings.append(text[start:end].encode())

    spans_by_row = [[] for _ in range(len(batch))]
    names, scores = formats.judge(strings)
    for (row_idx, kind, start, end, match_start), name, score in zip(
        candidates, names, scores.tolist()
    ):
        if kind != LEARNED_KIND or (name is not None and score >= least_score):
            spans_by_row[row_idx].append((kind, start, end, name, score, match_start))
    spans = [sorted(row_spans, key=lambda span: span[1]) for row_spans in spans_by_row]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "spans": pa.array(spans, pa.list_(_SPAN_ARROW_TYPE)),
        }
    )


def _find_candidate_spans(text: str) -> Iterator[tuple[str, int, int, int]]:
    """Yield the rule spans, followed by long tokens not contained in any rule span."""
    rule_spans = _find_rule_spans(text)
    for kind, spans in rule_spans.items():
        yield from ((kind, *span) for span in spans)
    for token in _CANDIDATE_PATTERN.finditer(text):
        start, end = token.span()
        overlaps = _find_overlapping_spans(rule_spans, start, end) if rule_spans else ()
        if not any(
            span_start <= start and end <= span_end
            for _, span_start, span_end in overlaps
        ):
            yield LEARNED_KIND, start, end, start
