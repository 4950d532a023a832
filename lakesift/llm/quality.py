"""Score document quality by co-training (Blum and Mitchell, 1998) on two views of every document.

The *content* view uses word and character features. The *metadata* view uses only the document's origin, size and
line layout. Each view's high-confidence predictions become pseudo-labels for training the other, which reduces
the number of manual labels needed.
"""

import string
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_max,
    col,
    concat,
    exp,
    from_json,
    greatest,
    lit,
    log,
    log1p,
    octet_length,
    pmod,
    sequence,
    split,
    transform,
    xxhash64,
    zip_with,
)

from lakesift.llm.batches import map_texts
from lakesift.llm.documents import doc_id, sanitized_text
from lakesift.llm.training import (
    LogisticModel,
    binary_labels,
    sample_labelled,
    sample_per_label,
    sampling_bias,
)
from lakesift.workspace import materialize_as_table

VIEWS = ("content", "metadata")
_WORD_BUCKETS = 32
_CATEGORY_BUCKETS = 32
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.whitespace.encode(),
    b".,;:'\"-()",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
)
_SIZE_THRESHOLDS = (16, 32, 64, 128, 256, 512, 2048, 8192)
_FEATURE_DIMS = {
    "content": 7 + len(_BYTE_CLASSES) + _WORD_BUCKETS,
    "metadata": 6 + len(_SIZE_THRESHOLDS) + _CATEGORY_BUCKETS,
}
_CALIBRATION_FOLDS = 4
_PENALTY = 5.0


@dataclass(frozen=True)
class QualityModel:
    """A calibrated classifier for each view, and the model that combines their log-odds."""

    views: Mapping[str, LogisticModel]
    combination: LogisticModel


def extract_quality_features(
    docs: DataFrame, categories: Sequence[str] = ("source", "lang")
) -> DataFrame:
    """Materialize ``(doc_id, content, metadata)``, one feature vector per view, in a single pass over the full texts.

    ``categories`` lists the categorical metadata columns; null is its own category, and other columns are ignored.
    A null text is treated as empty. Returns one row per input row, even for null or duplicate ids.
    """
    content = map_texts(
        sanitized_text(), lambda: _batch_content_features, pa.list_(pa.float32())
    )
    category_buckets = [
        pmod(xxhash64(lit(name), col(name)), lit(_CATEGORY_BUCKETS))
        for name in categories
    ]
    features = docs.select(
        doc_id(),
        content.alias("content"),
        array(*category_buckets).cast("array<int>").alias("categories"),
        octet_length(sanitized_text()).alias("size"),
        split(sanitized_text(), "\n").alias("lines"),
    )
    return materialize_as_table(
        features.select("doc_id", "content", _metadata_features().alias("metadata"))
    )


def co_train(
    features: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    docs_per_class: int = 10_000,
    exchanges: int = 3,
    growth_per_round: int = 2000,
    confidence: float = 0.9,
) -> QualityModel:
    """Fit a classifier per view on at most ``docs_per_class`` labelled documents per class, then co-train them.

    In each of ``exchanges`` rounds, both classifiers score all unlabelled documents. Predictions that meet
    ``confidence`` are sampled in proportion to class frequency and used as pseudo-labels for the other view. The
    sample grows by ``growth_per_round`` documents each round. A quarter of the manual labels is held out to calibrate
    and combine the views. Null labels and labels with no matching document are ignored. With no labels, every score
    is 0.5.
    """
    labels = binary_labels(labels, label_column)
    labelled, counts = sample_labelled(features, labels, docs_per_class)
    sample = labelled.toArrow().sort_by(
        [("label", "ascending"), ("doc_id", "ascending")]
    )
    is_holdout = np.arange(len(sample)) % _CALIBRATION_FOLDS == 1
    train = sample.filter(~is_holdout)
    holdout = sample.filter(is_holdout)
    bias = sampling_bias(counts, docs_per_class)

    def fit(view: str, *tables: pa.Table) -> LogisticModel:
        x_train = np.concatenate([_feature_matrix(table, view) for table in tables])
        raw = LogisticModel.fit(
            x_train,
            np.concatenate([table["label"].to_numpy() for table in tables]),
            _PENALTY,
        )
        platt = LogisticModel.fit(
            raw.logit(_feature_matrix(holdout, view))[:, None],
            holdout["label"].to_numpy(),
            penalty=0.1,
        )
        return LogisticModel(
            raw.weights * platt.weights[0],
            raw.bias * platt.weights[0] + platt.bias + bias,
        )

    models = {view: fit(view, train) for view in VIEWS}
    if len(counts) == 2 and exchanges:
        unlabelled = materialize_as_table(features.join(labels, "doc_id", "anti"))
        for round_num in range(1, exchanges + 1):
            quotas = {
                label: -(-round_num * growth_per_round * n // sum(counts.values()))
                for label, n in counts.items()
            }
            pseudo_labels = {
                view: sample_pseudo_labels(
                    unlabelled, view, models[view], confidence, quotas
                )
                for view in VIEWS
            }
            models = {
                view: fit(view, train, pseudo_labels[other])
                for view, other in zip(VIEWS, reversed(VIEWS))
            }
    logits = np.column_stack(
        [models[view].logit(_feature_matrix(holdout, view)) for view in VIEWS]
    )
    return QualityModel(
        models,
        LogisticModel.fit(logits, holdout["label"].to_numpy(), penalty=0.1).shifted(
            bias
        ),
    )


def sample_pseudo_labels(
    features: DataFrame,
    view: str,
    model: LogisticModel,
    confidence: float,
    quotas: Mapping[int, int],
) -> pa.Table:
    """Pseudo-label documents using one view, and sample each class's quota from the high-confidence predictions."""
    probability = _sigmoid(_logit(model, col(view)))
    scored = features.withColumn("probability", probability)
    confident = scored.where(
        greatest("probability", 1 - col("probability")) >= confidence
    )
    labelled = confident.select(
        "doc_id", *VIEWS, (col("probability") > 0.5).cast("int").alias("label")
    )
    counts = dict(labelled.groupBy("label").count().collect())
    sample = sample_per_label(
        labelled.withColumn("draw", xxhash64("doc_id", *VIEWS)),
        col("draw"),
        counts,
        quotas,
    )
    return sample.toArrow().sort_by("draw")


def score_quality(
    features: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``content_score``, ``metadata_score``, ``score`` and ``keep`` for each row of ``features``.

    Scores are probabilities of good quality, and ``keep`` is true when ``score >= threshold``. Rows are scored
    independently, so ids may be null or duplicated, and empty input returns empty output.
    """
    logits = features.select(
        "doc_id", *(_logit(model.views[view], col(view)).alias(view) for view in VIEWS)
    )
    scored = logits.select(
        "doc_id",
        *(_sigmoid(col(view)).alias(f"{view}_score") for view in VIEWS),
        _sigmoid(_logit(model.combination, array(*VIEWS))).alias("score"),
    )
    return scored.withColumn("keep", col("score") >= threshold)


def _batch_content_features(texts: pa.Array) -> list[np.ndarray]:
    byte_class_masks = np.array(
        [[byte in byte_class for byte in range(256)] for byte_class in _BYTE_CLASSES],
        float,
    )
    return [
        _content_features(text, byte_class_masks)
        for text in texts.cast(pa.binary()).to_pylist()
    ]


def _content_features(text: bytes, byte_class_masks: np.ndarray) -> np.ndarray:
    words = text.lower().split() or [b""]
    counts = Counter(words)
    term_freqs = np.fromiter(counts.values(), float) / len(words)
    lengths = np.fromiter(map(len, counts), int)
    lexical_stats = [
        np.log(len(counts)),
        len(counts) ** -0.5,
        len(counts) / len(words),
        len(set(zip(words, words[1:]))) / len(words),
        term_freqs.max(),
        np.log1p(term_freqs @ lengths),
        term_freqs[lengths <= 3].sum(),
    ]
    byte_class_freqs = (
        byte_class_masks
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / max(len(text), 1)
    )
    hashed_term_freqs = np.bincount(
        np.fromiter(map(crc32, counts), int) % _WORD_BUCKETS, term_freqs, _WORD_BUCKETS
    )
    return np.concatenate(
        [lexical_stats, np.sqrt(byte_class_freqs), np.sqrt(hashed_term_freqs)],
        dtype=np.float32,
    )


def _metadata_features() -> Column:
    size = col("size")
    lines = col("lines")
    n_lines = F.size("lines")
    layout_features = array(
        log1p(size),
        log(n_lines),
        log1p(array_max(transform(lines, lambda line: octet_length(line)))),
        F.size(array_distinct(transform(lines, lambda line: xxhash64(line)))) / n_lines,
        F.size(F.filter(lines, lambda line: line.endswith("."))) / n_lines,
        F.size(F.filter(lines, lambda line: line.contains("|") | line.contains("\t")))
        / n_lines,
        *((size < threshold).cast("double") for threshold in _SIZE_THRESHOLDS),
    )
    buckets = sequence(lit(0), lit(_CATEGORY_BUCKETS - 1))
    category_features = transform(
        buckets, lambda bucket: array_contains("categories", bucket).cast("double")
    )
    return concat(layout_features, category_features).cast("array<float>")


def _feature_matrix(table: pa.Table, view: str) -> np.ndarray:
    return (
        table[view]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(float)
        .reshape(-1, _FEATURE_DIMS[view])
    )


def _logit(model: LogisticModel, features: Column) -> Column:
    weights = from_json(lit(str(model.weights.tolist())), "array<double>")
    terms = zip_with(features, weights, lambda feature, weight: feature * weight)
    return aggregate(terms, lit(float(model.bias)), lambda acc, term: acc + term)


def _sigmoid(logit: Column) -> Column:
    return 1 / (1 + exp(-logit))
