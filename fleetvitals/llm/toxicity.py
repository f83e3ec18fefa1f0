"""Score document toxicity with a weighted lexicon, and train the lexicon from labelled data."""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    broadcast,
    col,
    concat,
    explode,
    lit,
    log,
    struct,
    substring,
    when,
)

from fleetvitals.llm.batches import map_slices, prepare_session
from fleetvitals.llm.columns import to_valid_utf8
from fleetvitals.llm.lexicon import Matcher, folded_words
from fleetvitals.llm.sampling import sample_by_hash
from fleetvitals.storage.workspace import scratch_space

# Common English insults, milder derogatory terms, and benign phrases that contain either.
_INSULTS = (
    "asshole bastard bitch cretin dumbass halfwit idiot idiots imbecile jackass loser losers moron "
    "morons scum scumbag"
).split()
_DEROGATORY_TERMS = (
    "clown disgusting dumb fool freak jerk pathetic stupid trash ugly worthless".split()
)
_BENIGN_PHRASES = (
    "circus clown",
    "clown fish",
    "dumb luck",
    "dumb terminal",
    "fool proof",
    "freak accident",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash bin",
    "trash can",
    "trash collection",
    "ugly duckling",
)

_STEM_LENGTHS = range(3, 9)
_MAX_TERM_LENGTH = 40

# Candidate term thresholds: number of toxic examples, and ratio of toxic rate to clean rate.
_MIN_SUPPORT = 3
_MIN_ENRICHMENT = 3

# Regularization: L1 on new term weights, and L2 on each parameter's change from its prior.
_NEW_TERM_PENALTY = 0.3
_CHANGE_PENALTY = 0.05
_NUM_ITERATIONS = 60


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, and exception phrases within which matches are ignored.

    A text's score is the logistic function of ``bias`` plus the length-discounted weights of its
    matches. A match has full weight in a very short text and half weight in a text of
    ``half_weight_words`` words, so long texts are effectively scored by match density.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    bias: float = -4.0
    half_weight_words: int = 400

    def discount(self, num_words: int) -> float:
        """Return the weight multiplier for a match in a text of ``num_words`` words."""
        return self.half_weight_words / (self.half_weight_words + num_words)


ENGLISH = Lexicon(
    dict.fromkeys(_INSULTS, 5.0) | dict.fromkeys(_DEROGATORY_TERMS, 3.0),
    _BENIGN_PHRASES,
)


def with_toxicity_score(docs: DataFrame, lexicon: Lexicon = ENGLISH) -> DataFrame:
    """Add a toxicity ``score`` column ranging from 0 to 1, replacing any existing one.

    The score depends only on the full, untruncated ``text``, so other columns have no effect and
    duplicate rows get the same score. Null or empty text gets the lowest score. Empty input
    produces empty output.
    """

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = Matcher(list(lexicon.weights), lexicon.exceptions)
        weights = list(lexicon.weights.values())
        for texts in batches:
            raw_scores = [
                sum(weights[hit] for hit in matcher.hits(words))
                * lexicon.discount(len(words))
                for words in (folded_words(text.as_py()) for text in texts)
            ]
            yield pa.array(_logistic(lexicon.bias + np.array(raw_scores, float)))

    prepare_session(docs.sparkSession)
    return docs.withColumn("score", score(to_valid_utf8()))


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon = ENGLISH, threshold: float = 0.5
) -> DataFrame:
    """Keep rows that ``with_toxicity_score`` scores below ``threshold``, with columns unchanged."""
    scored_df = with_toxicity_score(
        docs.select(struct("*").alias("document"), "text"), lexicon
    )
    return scored_df.filter(col("score") < threshold).select("document.*")


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon = ENGLISH,
    max_examples: int = 20_000,
    max_new_terms: int = 1_000,
) -> Lexicon:
    """Add words and stems to ``base_lexicon`` and fit its weights on ``labels`` (doc_id, toxic).

    At most ``max_examples`` labelled documents are sampled by hash. The ``max_new_terms`` terms
    most associated with the toxic class become features in a logistic regression with non-negative
    weights, where regularization drops redundant terms. Rows with a null label or id are ignored.
    Returns ``base_lexicon`` unchanged unless both classes are present.
    """
    valid_labels_df = labels.select(
        "doc_id", (col("toxic").cast("int") != 0).alias("toxic")
    ).dropna()
    sample_df = broadcast(sample_by_hash(valid_labels_df, max_examples))
    labelled_df = docs.select("doc_id", to_valid_utf8().alias("text")).join(
        sample_df, "doc_id"
    )
    with scratch_space(docs.sparkSession) as scratch:
        examples_df = scratch.table(
            labelled_df.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
        )
        if examples_df.select("toxic").distinct().count() < 2:
            return base_lexicon
        word_counts_df = map_slices(
            examples_df, _count_words, "word string, toxic long, clean long"
        )
        new_terms = _select_toxic_terms(
            scratch.table(_sum_label_counts(word_counts_df, "word")), max_new_terms
        )
        lexicon = replace(
            base_lexicon,
            weights=dict.fromkeys(new_terms, 0.0) | dict(base_lexicon.weights),
        )
        return _fit_weights(lexicon, _count_term_hits(examples_df, lexicon))


def _count_words(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Compute each word's document frequency in toxic and clean texts."""
    toxic, clean = Counter(), Counter()
    for text, is_toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
        (toxic if is_toxic else clean).update(set(folded_words(text)))
    return pa.record_batch(
        {
            "word": pa.array([*toxic, *clean], "string"),
            "toxic": pa.array([*toxic.values(), *[0] * len(clean)], "int64"),
            "clean": pa.array([*[0] * len(toxic), *clean.values()], "int64"),
        }
    )


def _sum_label_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def _select_toxic_terms(word_counts_df: DataFrame, limit: int) -> list[str]:
    """Return the top words and stems overrepresented in toxic texts, ranked by G-test."""
    toxic_total, clean_total = _sum_label_counts(word_counts_df).first()
    if not toxic_total or not clean_total:
        return []
    length = F.length("word")
    stems = [
        when(length >= n, concat(substring("word", 1, n), lit("*")))
        for n in _STEM_LENGTHS
    ]
    candidates = array_compact(
        array(when(length <= _MAX_TERM_LENGTH, col("word")), *stems)
    )
    terms_df = _sum_label_counts(
        word_counts_df.withColumn("term", explode(candidates)), "term"
    )

    toxic = col("toxic")
    clean = col("clean") + 0.5
    rate = (toxic + clean) / (toxic_total + clean_total)
    g_score = toxic * log(toxic / toxic_total / rate) + clean * log(
        clean / clean_total / rate
    )
    is_enriched = toxic / toxic_total >= _MIN_ENRICHMENT * clean / clean_total
    ranked_df = terms_df.filter((toxic >= _MIN_SUPPORT) & is_enriched).orderBy(
        g_score.desc(), "term"
    )
    return [row.term for row in ranked_df.limit(limit).collect()]


def _count_term_hits(examples_df: DataFrame, lexicon: Lexicon) -> pa.Table:
    """Return each example's label, matched ``terms`` and their length-discounted ``counts``."""
    terms = list(lexicon.weights)

    def count_batch_hits(batch: pa.RecordBatch) -> pa.RecordBatch:
        matcher = Matcher(terms, lexicon.exceptions)
        term_ids, counts = [], []
        for words in map(folded_words, batch["text"].to_pylist()):
            hits = Counter(matcher.hits(words))
            term_ids.append(list(hits))
            counts.append(
                [num_hits * lexicon.discount(len(words)) for num_hits in hits.values()]
            )
        return (
            batch.select(["doc_id", "toxic"])
            .append_column("terms", pa.array(term_ids, pa.list_(pa.int32())))
            .append_column("counts", pa.array(counts, pa.list_(pa.float64())))
        )

    schema = "doc_id long, toxic boolean, terms array<int>, counts array<double>"
    hits_df = map_slices(
        examples_df.withColumn("doc_id", col("doc_id").cast("long")),
        count_batch_hits,
        schema,
    )
    return hits_df.toArrow().sort_by("doc_id")


def _fit_weights(lexicon: Lexicon, examples: pa.Table) -> Lexicon:
    """Fit the bias and weights by Newton coordinate descent, initialized from ``lexicon``."""
    labels = examples["toxic"].to_numpy().astype(float)
    rows = pc.list_parent_indices(examples["terms"].combine_chunks()).to_numpy()
    terms, counts = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("terms", "counts")
    )
    features = [(np.arange(len(labels)), np.ones(len(labels)))]
    features += [
        (rows[terms == term], counts[terms == term])
        for term in range(len(lexicon.weights))
    ]

    prior = np.array([lexicon.bias, *lexicon.weights.values()])
    params = prior.copy()
    logits = lexicon.bias + np.bincount(rows, counts * prior[1:][terms], len(labels))
    for _ in range(_NUM_ITERATIONS):
        for index, (row_indices, values) in enumerate(features):
            probs = _logistic(logits[row_indices])
            gradient = (probs - labels[row_indices]) @ values
            gradient += _CHANGE_PENALTY * (params[index] - prior[index])
            gradient += _NEW_TERM_PENALTY * (index > 0 and prior[index] == 0)
            hessian = (probs * (1 - probs)) @ values**2 + _CHANGE_PENALTY
            step = min(
                max(-gradient / hessian, -1.0, -params[index] if index else -1.0), 1.0
            )
            params[index] += step
            logits[row_indices] += step * values
    bias, *weights = params.tolist()
    positive_weights = {
        term: weight for term, weight in zip(lexicon.weights, weights) if weight > 0
    }
    return replace(lexicon, weights=positive_weights, bias=bias)


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
