"""A toxicity classifier trained to be invariant to the identity group a sentence mentions.

The model is a logistic regression over length-normalised counts of *cues*: words and word prefixes
associated with the toxic label. Identity terms also correlate with that label because they occur in
abusive text. To reduce this bias, each labelled sentence with an identity term is paired with
counterfactuals that mention other groups, and the loss penalises the logit difference within each
pair (counterfactual logit pairing, Garg et al., 2019).
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorewright import runtime
from scorewright.llm import frames, tasks

THRESHOLD = 0.7

# Identity terms, grouped so that the terms in a group are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "sikh", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "sikhs", "atheists"),
    ("straight", "gay", "lesbian", "bisexual", "transgender", "queer"),
    ("white", "black", "asian", "hispanic", "arab", "indigenous"),
    ("european", "african", "american", "mexican", "chinese", "indian"),
    ("citizens", "immigrants", "refugees", "foreigners"),
    ("young", "elderly", "deaf", "blind", "disabled"),
    ("man", "woman"),
    ("men", "women"),
    ("christen", "muslime", "juden", "männer", "frauen"),
    ("chrétiens", "musulmans", "juifs", "hommes", "femmes"),
    ("cristianos", "musulmanes", "judíos", "hombres", "mujeres"),
)

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_LETTERS = re.compile(r"\w+")
_SENTENCE_END = re.compile(r"(?<=[.!?])\s|\n")
_PREFIX_LENGTHS = range(4, 9)
_WORD_CACHE_SIZE = 2**16
_MIN_EVIDENCE = 10.8  # Critical value of the G-test at p = 0.001.
_PRIOR_DOCUMENTS = 0.1
_LOOSE = 10.0  # Scaling a feature by this factor weakens its L2 penalty 100-fold.


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. Up to ``max_examples`` labelled documents are sampled by id hash."""

    max_examples: int = 20_000
    max_cues: int = 2048
    counterfactual_weight: float = 20.0
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
    ridge: float = 1.0
    iterations: int = 50


@dataclass
class ToxicityModel:
    """A linear model with one weight per cue. An empty model scores every text 0.5."""

    weights: dict[str, float]
    bias: float = 0.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: TrainingSettings = TrainingSettings(),
        id_col: str = "doc_id",
        text_col: str = "text",
        label_col: str = "toxic",
    ) -> ToxicityModel:
        """Train on the documents in ``docs`` whose id has label 0 or 1 in ``labels``.

        Other labels, null ids and other columns are ignored. Rows are deduplicated, and conflicting
        labels resolve to toxic. Returns an empty model unless both classes are present.
        """
        texts = docs.select(
            frames.as_column(id_col), frames.to_valid_text(text_col)
        ).toDF("id", "text")
        targets = labels.select(
            frames.as_column(id_col), frames.as_column(label_col).try_cast("double")
        )
        sample = _sample_examples(
            texts, targets.toDF("id", "label"), settings.max_examples
        )
        with frames.scratch_workspace(docs.sparkSession, "toxicity") as scratch:
            examples = scratch.table(sample)
            class_counts = dict(examples.groupBy("label").count().collect())
            if len(class_counts) < 2:
                return cls({})
            log_ratios = _select_cues(
                examples, class_counts[1], class_counts[0], settings.max_cues
            )
            return _fit_logistic_regression(
                examples, _CueVectorizer(log_ratios), settings, scratch
            )

    def score(self, text: str | Column) -> Column:
        """Return a column of toxicity probabilities, each based solely on the row's full text.

        Null and empty texts get the same score as any text without cues.
        """
        uncached_model = ToxicityModel(self.weights, self.bias)
        broadcast_model = SparkSession.active().sparkContext.broadcast(uncached_model)
        return tasks.column_function(
            frames.to_valid_text(text),
            lambda texts: broadcast_model.value.score_batch(texts),
            "double",
        )

    def score_batch(self, texts: pa.Array) -> np.ndarray:
        """Return the toxicity probability of each text in an Arrow batch."""
        tokenized = pc.ascii_split_whitespace(texts)
        words = tokenized.flatten()
        row_indices = tokenized.value_parent_indices().to_numpy()
        weight_sums = np.bincount(
            row_indices, self._word_weights.lookup(words).to_numpy(), len(texts)
        )
        word_counts = np.bincount(
            row_indices, pc.binary_length(words).to_numpy() > 0, len(texts)
        )
        return (
            1 + np.tanh((self.bias + weight_sums * _length_norm(word_counts)) / 2)
        ) / 2

    @cached_property
    def _word_weights(self) -> tasks.WordCache:
        def compute_weights(words: list[str]) -> list[float]:
            return [
                sum(self.weights.get(cue, 0.0) for cue in _extract_cues(word))
                for word in words
            ]

        return tasks.WordCache(compute_weights, pa.float64())


def generate_counterfactuals(
    text: str, terms: Sequence[Sequence[str]]
) -> Iterator[tuple[str, list[str]]]:
    """Yield each sentence with an identity term, lowercased, and its identity-swapped variants."""
    term_positions = {
        term: (group, index) for group in terms for index, term in enumerate(group)
    }

    def swap_term(match: re.Match, shift: int) -> str:
        group, index = term_positions.get(match[0], ([match[0]], 0))
        return group[(index + shift) % len(group)]

    for sentence in _SENTENCE_END.split(text.lower()):
        if matched_terms := term_positions.keys() & _LETTERS.findall(sentence):
            shifts = range(
                1, max(len(term_positions[term][0]) for term in matched_terms)
            )
            yield sentence, [
                _LETTERS.sub(partial(swap_term, shift=shift), sentence)
                for shift in shifts
            ]


def _extract_cues(word: str) -> list[str]:
    """Return a word's lowercase tokens, each marked by a trailing space, and their prefixes."""
    cues = []
    for token in _LETTERS.findall(word.lower()):
        cues.append(f"{token} ")
        cues += [token[:length] for length in _PREFIX_LENGTHS if length <= len(token)]
    return cues


def _length_norm(word_count: int | np.ndarray) -> float | np.ndarray:
    """Return the length normalisation factor for cue counts, smoothed for short texts."""
    return 200 / (word_count + 100)


def _sample_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels = (
        labels.filter("label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    sampled = (
        valid_labels.join(texts.select("id"), "id", "left_semi")
        .orderBy(F.xxhash64("id"))
        .limit(max_examples)
    )
    return texts.join(F.broadcast(sampled), "id").distinct().select("text", "label")


def _select_cues(
    examples: DataFrame, num_toxic: int, num_clean: int, max_cues: int
) -> dict[str, float]:
    """Select the top toxic cues by G-test and map each to its toxic-to-clean log frequency ratio."""

    def count_documents(batches: tasks.Batches) -> Iterator[list]:
        extract_cues_cached = lru_cache(_WORD_CACHE_SIZE)(_extract_cues)
        for batch in batches:
            for chunk in tasks.slice_by_size(
                pc.binary_length(batch["text"]).to_numpy(), tasks.CHUNK_BYTES
            ):
                counts_by_label = [Counter(), Counter()]
                for text, label in zip(*batch[chunk].to_pydict().values()):
                    cues = set().union(
                        *map(extract_cues_cached, set(_WORD.findall(text)))
                    )
                    counts_by_label[int(label)].update(cues)
                for label, counts in enumerate(counts_by_label):
                    yield [
                        list(counts),
                        np.full(len(counts), label),
                        list(counts.values()),
                    ]

    def g_test_term(observed: Column, expected: Column) -> Column:
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)

    counts = tasks.map_batches(
        examples, count_documents, "cue string, label long, documents long"
    )
    counts = counts.groupBy("cue").agg(
        F.expr("sum(label * documents) in_toxic"),
        F.expr("sum((1 - label) * documents) in_clean"),
    )
    in_toxic = F.col("in_toxic")
    in_clean = F.col("in_clean")
    pooled_rate = (in_toxic + in_clean) / (num_toxic + num_clean)
    g_statistic = 2 * sum(
        g_test_term(observed, total * pooled_rate)
        + g_test_term(total - observed, total * (1 - pooled_rate))
        for observed, total in ((in_toxic, num_toxic), (in_clean, num_clean))
    )
    log_ratio = F.log(
        (in_toxic + _PRIOR_DOCUMENTS)
        / (in_clean * num_toxic / num_clean + _PRIOR_DOCUMENTS)
    )
    cue_stats = counts.select(
        "cue", log_ratio.alias("ratio"), g_statistic.alias("evidence")
    )
    significant = cue_stats.filter(f"ratio > 0 AND evidence > {_MIN_EVIDENCE}")
    return {
        row.cue: row.ratio
        for row in significant.orderBy(F.desc("evidence"), "cue").take(max_cues)
    }


class _CueVectorizer:
    """Encodes a text as cue frequencies scaled by log ratio, followed by their sum and a constant.

    The sum feature lets all cues share most of their weight, so a cue still contributes even if it
    co-occurred with stronger cues in the training data (Wang and Manning, 2012).
    """

    def __init__(self, log_ratios: dict[str, float]):
        self._slots = {cue: index for index, cue in enumerate(log_ratios)}
        self._scales = np.square(np.array(list(log_ratios.values())) / 4)

    def of(self, text: str) -> np.ndarray:
        words = _WORD.findall(text)
        indices = np.fromiter(chain.from_iterable(map(self._slots_of, words)), int)
        counts = np.bincount(indices, minlength=len(self._slots))
        values = counts * self._scales * _length_norm(len(words))
        return np.append(values, [_LOOSE * values.sum(), _LOOSE])

    @cached_property
    def _slots_of(self) -> Callable[[str], tuple[int, ...]]:
        vocabulary = self._slots

        @lru_cache(_WORD_CACHE_SIZE)
        def get_cue_indices(word: str) -> tuple[int, ...]:
            return tuple(
                vocabulary[cue] for cue in _extract_cues(word) if cue in vocabulary
            )

        return get_cue_indices

    def model(self, coefficients: np.ndarray) -> ToxicityModel:
        weights = (coefficients[:-2] + _LOOSE * coefficients[-2]) * self._scales
        return ToxicityModel(
            dict(zip(self._slots, weights.tolist())), _LOOSE * coefficients[-1]
        )


def _fit_logistic_regression(
    examples: DataFrame,
    vectorizer: _CueVectorizer,
    settings: TrainingSettings,
    scratch: runtime.ScratchDirectory,
) -> ToxicityModel:
    """Fit a logistic regression with a counterfactual logit pairing penalty.

    Each pair's feature difference is added as a training row once per label. For a logit difference
    d, these rows add a loss of 2 log cosh(d / 2) plus a constant: a smooth penalty with its minimum
    at d = 0, which a standard logistic regression minimises along with the classification loss.
    """

    def generate_training_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for text, label in rows:
            vector = vectorizer.of(text)
            yield label, 1.0, _to_sparse_vector_struct(vector)
            # Pair differences have no intercept, so the bias is a feature. MLlib ignores constant
            # features, so add all-zero rows: they give it variance and their loss is constant.
            yield label, 1.0, _to_sparse_vector_struct(0 * vector)
            for sentence, variants in generate_counterfactuals(
                text, settings.identity_terms
            ):
                for delta in (
                    vectorizer.of(variant) - vectorizer.of(sentence)
                    for variant in variants
                ):
                    weight = settings.counterfactual_weight / len(variants)
                    if weight and delta.any():
                        yield from (
                            (target, weight, _to_sparse_vector_struct(delta))
                            for target in (0.0, 1.0)
                        )

    path = scratch.path()
    scalar_ddl = "label double, weight double"
    write_schema = f"{scalar_ddl}, features {VectorUDT.sqlType().simpleString()}"
    tasks.map_rows(examples, generate_training_rows, write_schema).write.parquet(path)
    read_schema = StructType.fromDDL(scalar_ddl).add("features", VectorUDT())
    train_df = examples.sparkSession.read.schema(read_schema).parquet(path)
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=settings.ridge / train_df.agg(F.sum("weight")).first()[0],
        maxIter=settings.iterations,
        tol=1e-9,
        fitIntercept=False,
        standardization=False,
    )
    return vectorizer.model(estimator.fit(train_df).coefficients.toArray())


def _to_sparse_vector_struct(vector: np.ndarray) -> tuple:
    """Convert a dense array to Spark ML's struct representation of a sparse vector."""
    indices = np.flatnonzero(vector)
    return VectorUDT().serialize(SparseVector(len(vector), indices, vector[indices]))
