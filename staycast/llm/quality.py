"""Document quality scoring with attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018).

Each document is a bag of passages, labelled only at the bag level. The model encodes every passage, weights the
passages with gated attention, and scores the attention-pooled encoding.
"""

import pickle
import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, size, xxhash64

from staycast.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    splitmix64,
    segment_sums,
    sigmoid,
)
from staycast.llm.descent import Weights, minimise_with_adam
from staycast.llm.frames import apply_to_groups, sample_by_hash, make_text_udf
from staycast.llm.text import Words, build_byte_table
from staycast.runtime import SEED

PASSAGE_WORDS = 64
ACCEPTANCE_THRESHOLD = 0.7

# ASCII character classes whose ratios are used as passage features. All other bytes fall into one extra class.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    ".",
    ",;:",
    "!?",
    "\"'-()",
    "|/\\<>[]{}=_",
    "#$%&*+@^`~",
)
_BYTE_CLASS_TABLE = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHARACTER_CLASSES, 1)
            if chr(code) in chars
        ),
        0,
    )
    for code in range(256)
)
_N_CHARACTER_CLASSES = len(_CHARACTER_CLASSES) + 1
_N_FEATURES = _N_CHARACTER_CLASSES + 6
_WHITESPACE_TABLE = build_byte_table(string.whitespace)
_SHORT_WORD_BYTES, _LONG_WORD_BYTES = 3, 20

_ENCODING_WIDTH, _ATTENTION_WIDTH = 24, 12
_BAGS_PER_STEP = 128
_L2_PENALTY = 1e-4


def _duplicate_mask(keys: np.ndarray) -> np.ndarray:
    first_seen_rank = pc.dictionary_encode(pa.array(keys)).indices.to_numpy()
    return np.diff(np.maximum.accumulate(first_seen_rank), prepend=-1) == 0


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the row offsets delimiting each text.

    Features are the square roots of the ratios of each character class, short words, long words, consecutive duplicate
    words, words already seen in the passage and trigrams already seen in the text, followed by the log word count.
    """
    words = Words.split(texts, _WHITESPACE_TABLE)
    passage_offsets, bag_offsets = words.passages(PASSAGE_WORDS)
    word_counts = np.diff(passage_offsets)
    byte_counts = np.diff(words.bounds[passage_offsets])
    bin_idx = np.repeat(np.arange(len(byte_counts)) * _N_CHARACTER_CLASSES, byte_counts)
    bin_idx += np.frombuffer(
        words.data.tobytes().translate(_BYTE_CLASS_TABLE), np.uint8
    )
    class_counts = np.bincount(
        bin_idx, minlength=len(byte_counts) * _N_CHARACTER_CLASSES
    ).reshape(-1, _N_CHARACTER_CLASSES)

    _, word_ids = words.distinct()
    word_hashes = splitmix64(words.text_of_word << 32 | word_ids)
    trigram_hashes = word_hashes.copy()
    trigram_hashes[1:] += 3 * word_hashes[:-1] * (np.diff(words.text_of_word) == 0)
    trigram_hashes[2:] += (
        9 * word_hashes[:-2] * (words.text_of_word[2:] == words.text_of_word[:-2])
    )
    word_lengths = np.diff(words.bounds) - 1
    masks = [
        word_lengths <= _SHORT_WORD_BYTES,
        word_lengths > _LONG_WORD_BYTES,
        np.diff(word_hashes, prepend=~word_hashes[:1]) == 0,
        _duplicate_mask(segment_ids(word_counts) << 32 | word_ids),
        _duplicate_mask(trigram_hashes),
    ]
    mask_counts = np.column_stack(
        [np.diff(lengths_to_offsets(mask)[passage_offsets]) for mask in masks]
    )
    ratios = np.hstack(
        [
            class_counts / np.maximum(byte_counts, 1)[:, None],
            mask_counts / np.maximum(word_counts, 1)[:, None],
        ]
    )
    return (
        np.column_stack([np.sqrt(ratios), np.log1p(word_counts)]).astype(np.float32),
        bag_offsets,
    )


@dataclass(frozen=True)
class Attention:
    """Forward-pass activations for a batch of bags. Every bag must contain at least one passage."""

    bags: np.ndarray
    encoding: np.ndarray
    signal: np.ndarray
    gate: np.ndarray
    share: np.ndarray
    pooled: np.ndarray
    score: np.ndarray

    @classmethod
    def of(
        cls, weights: Weights, passages: np.ndarray, bag_offsets: np.ndarray
    ) -> "Attention":
        bag_idx = segment_ids(np.diff(bag_offsets))
        encoding = np.tanh(passages @ weights["encoder"] + weights["encoder_bias"])
        signal = np.tanh(encoding @ weights["signal"])
        gate = sigmoid(encoding @ weights["gate"])
        energy = (signal * gate) @ weights["energy"]
        attention = np.exp(
            energy - np.maximum.reduceat(energy, bag_offsets[:-1])[bag_idx]
        )
        attention /= segment_sums(attention, bag_offsets)[bag_idx]
        pooled = segment_sums(attention[:, None] * encoding, bag_offsets)
        return cls(
            bag_offsets,
            encoding,
            signal,
            gate,
            attention,
            pooled,
            sigmoid(pooled @ weights["output"] + weights["bias"]),
        )

    def gradient(
        self, weights: Weights, passages: np.ndarray, labels: np.ndarray
    ) -> Weights:
        """Compute the gradient of the mean log loss with respect to the weights."""
        bag_idx = segment_ids(np.diff(self.bags))
        error = (self.score - labels) / len(labels)
        weighted_error = error[bag_idx] * self.share
        grad_energy = weighted_error * (
            (self.encoding - self.pooled[bag_idx]) @ weights["output"]
        )
        grad_product = np.outer(grad_energy, weights["energy"])
        grad_signal = grad_product * self.gate * (1 - self.signal**2)
        grad_gate = grad_product * self.signal * self.gate * (1 - self.gate)
        grad_encoding = (
            np.outer(weighted_error, weights["output"])
            + grad_signal @ weights["signal"].T
            + grad_gate @ weights["gate"].T
        )
        grad_encoding *= 1 - self.encoding**2
        return {
            "encoder": passages.T @ grad_encoding,
            "encoder_bias": grad_encoding.sum(axis=0),
            "signal": self.encoding.T @ grad_signal,
            "gate": self.encoding.T @ grad_gate,
            "energy": grad_energy @ (self.signal * self.gate),
            "output": error @ self.pooled,
            "bias": error.sum(keepdims=True),
        }


def initial_weights(rng: np.random.Generator) -> Weights:
    shapes = {
        "encoder": (_N_FEATURES, _ENCODING_WIDTH),
        "encoder_bias": (_ENCODING_WIDTH,),
        "signal": (_ENCODING_WIDTH, _ATTENTION_WIDTH),
        "gate": (_ENCODING_WIDTH, _ATTENTION_WIDTH),
        "energy": (_ATTENTION_WIDTH,),
        "output": (_ENCODING_WIDTH,),
    }
    weights = {
        name: rng.normal(0, 0.5 / np.sqrt(shape[0]), shape)
        for name, shape in shapes.items()
    }
    return weights | {"bias": np.zeros(1)}


@dataclass(frozen=True)
class QualityModel:
    centre: np.ndarray
    spread: np.ndarray
    weights: Weights

    @classmethod
    def accepting_all(cls) -> "QualityModel":
        weights = initial_weights(np.random.default_rng(SEED)) | {
            "bias": np.array([np.inf])
        }
        return cls(np.zeros(_N_FEATURES), np.ones(_N_FEATURES), weights)

    @classmethod
    def fit(
        cls,
        passages: np.ndarray,
        bag_offsets: np.ndarray,
        labels: np.ndarray,
        steps: int,
    ) -> "QualityModel":
        if labels.all():
            return cls.accepting_all()
        rng = np.random.default_rng(SEED)
        # Clamp the standard deviation so a character class that is rare in training cannot dominate at inference.
        mean = passages.mean(axis=0, dtype=float)
        std = np.maximum(passages.std(axis=0, dtype=float), 0.1)
        scaled = (passages - mean) / std
        bag_sizes = np.diff(bag_offsets)

        def compute_gradient(weights: Weights) -> Weights:
            batch_idx = rng.integers(len(labels), size=_BAGS_PER_STEP)
            batch = scaled[concat_ranges(bag_offsets[batch_idx], bag_sizes[batch_idx])]
            grads = Attention.of(
                weights, batch, lengths_to_offsets(bag_sizes[batch_idx])
            ).gradient(weights, batch, labels[batch_idx])
            return {
                name: grad + _L2_PENALTY * weights[name] for name, grad in grads.items()
            }

        return cls(
            mean,
            std,
            minimise_with_adam(
                compute_gradient, initial_weights(rng), steps, rate=0.02
            ),
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        passages, bag_offsets = extract_passage_features(texts)
        outputs = Attention.of(
            self.weights, (passages - self.centre) / self.spread, bag_offsets
        )
        top_passage = (
            np.lexsort([-outputs.share, segment_ids(np.diff(bag_offsets))])[
                bag_offsets[:-1]
            ]
            - bag_offsets[:-1]
        )
        fields = {
            "score": outputs.score,
            "n_passages": np.diff(bag_offsets),
            "decisive_passage": top_passage,
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _extract_flat_features(texts: pa.Array) -> pa.Array:
    passages, bag_offsets = extract_passage_features(texts)
    return pa.ListArray.from_arrays(bag_offsets * _N_FEATURES, passages.ravel())


def _fit_sample(steps: int, sample: pa.Table) -> pa.Table:
    sample = sample.sort_by("taken")
    passages = pc.list_flatten(sample["features"]).to_numpy().reshape(-1, _N_FEATURES)
    bag_offsets = lengths_to_offsets(
        pc.list_value_length(sample["features"]).to_numpy() // _N_FEATURES
    )
    return pa.table(
        {
            "model": [
                pickle.dumps(
                    QualityModel.fit(
                        passages, bag_offsets, sample["label"].to_numpy(), steps
                    )
                )
            ]
        }
    )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 16_000,
    max_passages: int = 200_000,
    steps: int = 800,
) -> QualityModel:
    """Train a quality model from ``labels`` (``doc_id``, ``label``), where 1 is good and 0 is bad.

    Whole documents are sampled in hash order, up to ``max_documents`` documents and ``max_passages`` passages in total.
    Documents exceeding a quarter of the passage budget are skipped. Null ids and other label values are ignored; an id
    with both labels counts as bad. If the sample has no negative examples, the model scores every text as 1.
    """
    valid_labels = (
        labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
    )
    valid_labels = valid_labels.join(documents.select("doc_id"), "doc_id", "semi")
    sampled_labels = sample_by_hash(
        valid_labels.withColumn("draw", xxhash64("doc_id")), max_documents
    )
    features_udf = make_text_udf(
        documents.sparkSession, _extract_flat_features, "array<float>"
    )
    bags = documents.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    bags = bags.select("draw", "label", features_udf("text").alias("features"))
    max_values = max_passages * _N_FEATURES
    bags = (
        bags.filter(size("features") <= max_values // 4)
        .distinct()
        .orderBy("draw", "features")
        .limit(max_documents)
    )
    cumulative_size = F.sum(size("features")).over(Window.orderBy("draw", "features"))
    sample = bags.withColumn("taken", cumulative_size).filter(
        col("taken") <= max_values
    )
    model_rows = apply_to_groups(
        sample.groupBy(), partial(_fit_sample, steps), "model binary"
    ).collect()
    return (
        pickle.loads(model_rows[0].model)
        if model_rows
        else QualityModel.accepting_all()
    )


def _build_prediction_column(spark: SparkSession, model: QualityModel) -> Column:
    return make_text_udf(
        spark,
        model.predict,
        "struct<score: double, n_passages: int, decisive_passage: int>",
    )("text")


def score_quality(
    documents: DataFrame, model: QualityModel, threshold: float = ACCEPTANCE_THRESHOLD
) -> DataFrame:
    """Score every input row in a single scan.

    Returns ``doc_id``, ``score`` (the probability of label 1), ``predicted`` (1 if the score is at least ``threshold``),
    ``n_passages`` and ``decisive_passage`` (the zero-based index of the passage with the highest attention weight, the
    first on ties). Long texts are not truncated. A null or empty text is scored as a single empty passage.
    """
    scored = documents.select(
        "doc_id", _build_prediction_column(documents.sparkSession, model).alias("found")
    )
    predicted = (col("found.score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", "found.score", predicted, "found.n_passages", "found.decisive_passage"
    )


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = ACCEPTANCE_THRESHOLD
) -> DataFrame:
    """Keep rows whose quality score is at least ``threshold``. Preserves all columns and requires no shuffle."""
    return documents.filter(
        _build_prediction_column(documents.sparkSession, model)["score"] >= threshold
    )
