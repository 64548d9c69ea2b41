"""Licence detection with a trained paragraph classifier.

A multinomial logistic regression on binary word 1- to 3-gram features predicts each paragraph's licence family, or
``unknown``. It is trained on licence templates augmented with word dropout and surrounding corpus text, and calibrated
on held-out examples. A prediction is confirmed only if the text is similar enough to a template of that family.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, make_valid_utf8, octet_length, split

from staycast.llm.arrays import lengths_to_offsets, segment_ids, segment_sums, softmax
from staycast.llm.descent import Weights, minimise_with_adam
from staycast.llm.frames import sample_by_hash, make_text_udf
from staycast.llm.licence_texts import (
    FAMILIES,
    NOTICE_TEMPLATES,
    HARD_NEGATIVES,
    UNLISTED_NAMES,
    LicenceFamily,
)
from staycast.llm.text import Words
from staycast.operators.frames import derive, project
from staycast.runtime import SEED

UNKNOWN = "unknown"
MIN_PROBABILITY = 0.5
MIN_SIMILARITY = 0.6

_EXAMPLES_PER_FAMILY = 120
_RANDOM_WORD_EXAMPLES = 500
_WORD_DROPOUT_RATE = 0.1
_BACKGROUND_CHARS = 2000
_L2_PENALTY = 2e-5
_FINDINGS_SCHEMA = "array<struct<paragraph: int, family: string, probability: double, similarity: double, confirmed: boolean>>"


@dataclass(frozen=True)
class Presence:
    """A sparse binary matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    shape: tuple[int, int]

    def __matmul__(self, matrix: np.ndarray) -> np.ndarray:
        return segment_sums(
            matrix[self.columns],
            lengths_to_offsets(np.bincount(self.rows, minlength=self.shape[0])),
        )

    def transposed(self) -> "Presence":
        order = np.argsort(self.columns, kind="stable")
        return Presence(self.columns[order], self.rows[order], self.shape[::-1])

    def row(self, index: int) -> np.ndarray:
        return self.columns[slice(*np.searchsorted(self.rows, [index, index + 1]))]


def _tokenize_paragraphs(paragraphs: pa.Array | Sequence[str]) -> Words:
    return Words.folded(
        pc.replace_substring_regex(
            pa.array(paragraphs, pa.large_string()), "(?i)licenc", "licens"
        )
    )


def _ngram_keys(words: Words, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the paragraph index and key of every 1- to 3-gram whose words are all in the vocabulary."""
    word_ids = (
        pc.index_in(words.to_arrow(), vocabulary)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
        + 1
    )
    paragraph_ids = words.text_of_word
    end_positions = np.flatnonzero(word_ids)
    ngrams = [(paragraph_ids[end_positions], word_ids[end_positions])]
    for _ in range(2):
        can_extend = (
            end_positions + 1 < words.first[paragraph_ids[end_positions] + 1]
        ) & (word_ids.take(end_positions + 1, mode="clip") > 0)
        end_positions = end_positions[can_extend] + 1
        ngrams.append(
            (
                paragraph_ids[end_positions],
                ngrams[-1][1][can_extend] << 20 | word_ids[end_positions],
            )
        )
    return tuple(np.concatenate(column) for column in zip(*ngrams))


@dataclass(frozen=True)
class Templates:
    """Licence family templates and their n-grams, which serve as the classifier's features."""

    families: list[str]
    vocabulary: pa.Array
    keys: np.ndarray
    family_of_template: np.ndarray
    share_of_template: np.ndarray

    @classmethod
    def of(cls, families: Mapping[str, LicenceFamily]) -> "Templates":
        texts = [text for family in families.values() for text in family.templates]
        words = _tokenize_paragraphs(texts)
        family_of_template = segment_ids(
            [len(family.templates) for family in families.values()]
        )
        vocabulary, _ = words.distinct()
        template_ids, ngram_keys = _ngram_keys(words, vocabulary)
        keys, feature_ids = np.unique(ngram_keys, return_inverse=True)
        used_by_family = np.zeros((len(keys), len(families)))
        used_by_family[feature_ids, family_of_template[template_ids]] = 1
        ngram_weights = np.zeros((len(keys), len(texts)), np.float32)
        ngram_weights[feature_ids, template_ids] = (
            1 / used_by_family.sum(axis=1)[feature_ids]
        )
        return cls(
            list(families),
            vocabulary,
            keys,
            family_of_template,
            ngram_weights / ngram_weights.sum(axis=0),
        )

    def features(self, paragraphs: pa.Array | Sequence[str]) -> Presence:
        return self.features_of(_tokenize_paragraphs(paragraphs))

    def features_of(self, words: Words) -> Presence:
        paragraph_ids, ngram_keys = _ngram_keys(words, self.vocabulary)
        feature_ids = (
            pc.index_in(pa.array(ngram_keys), pa.array(self.keys))
            .fill_null(-1)
            .to_numpy()
        )
        packed_coords = np.sort((paragraph_ids << 32 | feature_ids)[feature_ids >= 0])
        packed_coords = packed_coords[np.diff(packed_coords, prepend=-1) > 0]
        return Presence(
            packed_coords >> 32,
            packed_coords & 0xFFFFFFFF,
            (len(words.counts), len(self.keys)),
        )

    def unlike(self, paragraphs: Sequence[str], threshold: float) -> list[str]:
        """Return the paragraphs whose similarity to every template is below ``threshold``."""
        max_similarities = (self.features(paragraphs) @ self.share_of_template).max(
            axis=1
        )
        return [
            paragraph
            for paragraph, similarity in zip(paragraphs, max_similarities)
            if similarity < threshold
        ]

    def similarity(self, features: np.ndarray, family_id: int) -> float:
        """Return the weighted n-gram coverage of the family's best-matching template.

        Each n-gram is weighted inversely to the number of families that use it.
        """
        return round(
            float(
                self.share_of_template[features]
                .sum(axis=0)[self.family_of_template == family_id]
                .max()
            ),
            4,
        )


@dataclass(frozen=True)
class LicenceModel:
    """Calibrated weights and biases, with one column per family and a final column for the unknown class."""

    templates: Templates
    weights: np.ndarray
    bias: np.ndarray

    def scan(self, texts: pa.Array) -> list[list[dict]]:
        lines = pc.split_pattern(texts, "\n")
        words = _tokenize_paragraphs(lines.flatten())
        text_offsets = lines.offsets.to_numpy()
        blank_lines = np.flatnonzero(words.counts == 0)
        paragraph_offsets = np.unique(
            np.concatenate([text_offsets, blank_lines, blank_lines + 1])
        )
        line_to_text = segment_ids(np.diff(text_offsets))
        line_to_paragraph = segment_ids(np.diff(paragraph_offsets))
        line_findings = list(self._classify(words))
        already_confirmed = {
            (line_to_paragraph[line], finding["family"])
            for line, finding in line_findings
            if finding["confirmed"]
        }
        for paragraph, finding in self._classify(
            replace(words, first=words.first[paragraph_offsets])
        ):
            if (
                finding["confirmed"]
                and (paragraph, finding["family"]) not in already_confirmed
            ):
                line_findings.append((paragraph_offsets[paragraph], finding))
        findings_by_text = [[] for _ in range(len(texts))]
        for line, finding in sorted(line_findings, key=itemgetter(0)):
            findings_by_text[line_to_text[line]].append(
                {"paragraph": line - text_offsets[line_to_text[line]]} | finding
            )
        return findings_by_text

    def _classify(self, words: Words) -> Iterator[tuple[int, dict]]:
        """Classify lines or paragraphs, yielding a ``(row index, finding)`` pair for each prediction."""
        features = self.templates.features_of(words)
        for row in np.flatnonzero(
            1 - softmax(features @ self.weights + self.bias)[:, -1] >= MIN_PROBABILITY
        ):
            yield from ((row, finding) for finding in self._name(features.row(row)))

    def _name(self, features: np.ndarray) -> list[dict]:
        """Predict a paragraph's licence families.

        A paragraph may mention several licences, so it is reclassified after removing each detected family's n-grams.
        """
        findings, remaining_features = {}, features
        while True:
            *family_probs, unknown_prob = softmax(
                self.weights[remaining_features].sum(axis=0, keepdims=True) + self.bias
            )[0]
            family_id = int(np.argmax(family_probs))
            if 1 - unknown_prob < MIN_PROBABILITY or family_id in findings:
                return list(findings.values())
            similarity = self.templates.similarity(features, family_id)
            findings[family_id] = {
                "family": self.templates.families[family_id],
                "probability": float(family_probs[family_id]),
                "similarity": similarity,
                "confirmed": similarity >= MIN_SIMILARITY,
            }
            ngram_weights = self.templates.share_of_template[remaining_features]
            remaining_features = remaining_features[
                ~ngram_weights[:, self.templates.family_of_template == family_id].any(
                    axis=1
                )
            ]


def _examples(
    families: Mapping[str, LicenceFamily],
    templates: Templates,
    background: list[str],
    rng: np.random.Generator,
) -> tuple[Presence, np.ndarray]:
    """Generate features and labels for augmented notices (word dropout, optional context) and negative examples."""
    vocabulary = templates.unlike(
        [word.decode() for word in templates.vocabulary.to_pylist()], MIN_SIMILARITY
    )
    random_word_texts = [
        "etc ".join(rng.choice(vocabulary, rng.integers(1, 30)))
        for _ in range(_RANDOM_WORD_EXAMPLES)
    ]
    negatives = [*background, *random_word_texts]

    def augment(notice: str) -> str:
        words = notice.split()
        retained_words = [
            word
            for word in words
            if len(words) < 8 or rng.random() >= _WORD_DROPOUT_RATE
        ]
        prefix, suffix = (
            negatives[rng.integers(len(negatives))] if rng.random() < 0.3 else ""
            for _ in range(2)
        )
        return " ".join([prefix, *retained_words, suffix])

    texts, labels = [], []
    for family_id, family in enumerate(families.values()):
        notices = family.templates * -(-_EXAMPLES_PER_FAMILY // len(family.templates))
        texts += map(augment, notices)
        labels += [family_id] * len(notices)
    texts += [
        augment(template.format(name))
        for template, name, _ in product(NOTICE_TEMPLATES, UNLISTED_NAMES, range(6))
    ]
    texts += [*negatives, *map(augment, HARD_NEGATIVES * 8)]
    return templates.features(texts), np.pad(
        labels, (0, len(texts) - len(labels)), constant_values=len(families)
    )


def fit_calibration(logits: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit a global logit scale and an unknown-class logit shift that minimise log loss on held-out examples."""
    is_unknown = np.eye(logits.shape[1])[-1]
    one_hot_labels = np.eye(logits.shape[1])[labels]

    def compute_gradient(params: Weights) -> Weights:
        error = (
            softmax(params["scale"] * logits + params["shift"] * is_unknown)
            - one_hot_labels
        )
        return {
            "scale": (error * logits).sum(axis=1).mean(keepdims=True),
            "shift": error[:, -1].mean(keepdims=True),
        }

    params = minimise_with_adam(
        compute_gradient,
        {"scale": np.ones(1), "shift": np.zeros(1)},
        steps=60,
        rate=0.05,
    )
    return float(params["scale"][0]), params["shift"] * is_unknown


def fit_licence_model(
    documents: DataFrame,
    families: Mapping[str, LicenceFamily] = FAMILIES,
    background_paragraphs: int = 1500,
) -> LicenceModel:
    """Train the classifier with licence templates as positive examples and corpus text as negative examples.

    The sample is bounded: ``background_paragraphs`` short paragraphs are sampled by hash, and those that resemble no
    template are labelled unknown. Half are used for training and half for calibration. The corpus may be empty.
    """
    paragraphs_df = documents.select(
        "doc_id", explode(split("text", "\n")).alias("paragraph")
    )
    paragraphs_df = paragraphs_df.filter(
        octet_length("paragraph").between(1, _BACKGROUND_CHARS)
    )
    sample_df = sample_by_hash(
        derive(paragraphs_df, draw="xxhash64(doc_id, paragraph)"), background_paragraphs
    )
    sample_texts = [
        text for text, in sample_df.select(make_valid_utf8("paragraph")).collect()
    ]
    templates = Templates.of(families)
    rng = np.random.default_rng(SEED)
    background = templates.unlike(sample_texts, MIN_SIMILARITY / 2)

    features, labels = _examples(families, templates, background[::2], rng)
    transposed_features = features.transposed()
    one_hot_labels = np.eye(len(families) + 1, dtype=np.float32)[labels]

    def compute_gradient(params: Weights) -> Weights:
        error = (
            softmax(features @ params["weights"] + params["bias"]) - one_hot_labels
        ) / len(labels)
        return {
            "weights": transposed_features @ error + _L2_PENALTY * params["weights"],
            "bias": error.sum(axis=0),
        }

    initial_params = {
        "weights": np.zeros((features.shape[1], one_hot_labels.shape[1]), np.float32),
        "bias": np.zeros_like(one_hot_labels[0]),
    }
    params = minimise_with_adam(compute_gradient, initial_params, steps=100, rate=0.3)
    held_out_features, labels = _examples(families, templates, background[1::2], rng)
    scale, shift = fit_calibration(
        held_out_features @ params["weights"] + params["bias"], labels
    )
    return LicenceModel(
        templates, scale * params["weights"], scale * params["bias"] + shift
    )


def scan_licences(documents: DataFrame, model: LicenceModel) -> DataFrame:
    """Return ``doc_id``, ``licence``, ``families`` and ``findings`` for each input row, in a single scan.

    Notices may wrap across lines, so both lines and whole paragraphs (of any length, delimited by lines with no words)
    are classified. ``findings`` contains all line-level predictions, plus those confirmed only at paragraph level. Each
    has a zero-based start line (``paragraph``), calibrated probability, template similarity and ``confirmed`` flag.
    ``families`` lists the confirmed families in model order, which by default puts ``proprietary`` last; ``licence``
    is the first of them, or ``unknown`` if the text is null, empty or has no confirmed finding.
    """
    scan_udf = make_text_udf(documents.sparkSession, model.scan, _FINDINGS_SCHEMA)
    all_families_col = lit(model.templates.families).alias("listed")
    scanned_df = documents.select(
        "doc_id", scan_udf("text").alias("findings"), all_families_col
    )
    scanned_df = derive(
        scanned_df,
        families="array_intersect(listed, filter(findings, each -> each.confirmed).family)",
    )
    licence_expr = f"coalesce(get(families, 0), '{UNKNOWN}')"
    return project(
        scanned_df,
        "doc_id",
        licence=licence_expr,
        families="families",
        findings="findings",
    )
