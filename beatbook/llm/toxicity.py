"""Toxicity scoring with a classifier chain.

Categories are predicted sequentially. Each has a linear model over the text's word features and the predicted
probabilities of the preceding categories. In-sample predictions are unrealistically accurate and would leak
labels into later models, so those models are trained on out-of-fold predictions instead.

The chain is trained on a bounded sample of the labelled documents. Scoring is a single pass with no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exists, isnotnull, lit, xxhash64

from beatbook.llm.linear import LinearModel, SparseRows, fit_logistic
from beatbook.llm.runtime import make_arrow_udf, deduplicate_by_id
from beatbook.llm.words import Chunk, Words, iter_chunks, lengths_to_offsets
from beatbook.operators.skew import broadcast_if_small
from beatbook.sources.storage import staged

FEATURE_BITS = 22

_IN_WORD = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])
# Byte lookup tables that keep only words and only punctuation, respectively, mapping all other bytes to spaces.
_VIEWS = [
    np.where(mask, np.arange(256), ord(" ")).astype(np.uint8)
    for mask in (_IN_WORD, ~_IN_WORD)
]


@dataclass(frozen=True)
class TrainingConfig:
    """Chain training settings. At most `max_examples` labelled documents are sampled by a hash of id and `seed`."""

    max_examples: int = 20_000
    folds: int = 3
    max_features: int = 512
    lasso: float = 0.003
    ridge: float = 0.0003
    seed: int = 0


@dataclass(frozen=True)
class ClassifierChain:
    """One model per category, in prediction order."""

    categories: tuple[str, ...]
    models: tuple[LinearModel, ...]

    def predict(self, features: SparseRows) -> np.ndarray:
        """Return a probability matrix with one row per text and one column per category."""
        probabilities = np.zeros((features.count, len(self.models)))
        for i, model in enumerate(self.models):
            probabilities[:, i] = model.predict(features, probabilities[:, :i])
        return probabilities


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: TrainingConfig = TrainingConfig(),
) -> ClassifierChain:
    """Train a classifier chain on `labels`, which has `doc_id` and a 0/1 column for each category.

    A null label excludes a document from that category only, and conflicting labels resolve to 1. Labels with
    a null id or no matching document are ignored. Documents are deduplicated by id, keeping the
    lexicographically greatest text. A category with no training examples predicts 0.5 for every text.
    """
    if not categories or config.folds < 2:
        raise ValueError("a chain needs a category and at least two folds")
    label_array = array(
        *(F.max(col(name).cast("boolean")).cast("double") for name in categories)
    ).alias("labels")
    labelled = (
        labels.filter(col("doc_id").isNotNull()).groupBy("doc_id").agg(label_array)
    )
    labelled = labelled.filter(exists("labels", isnotnull)).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    hashed = labelled.withColumn("draw", xxhash64("doc_id", lit(config.seed)))
    feature_udf = make_arrow_udf(
        docs.sparkSession, _feature_batch, "columns array<int>, values array<float>"
    )
    with staged(hashed.orderBy("draw", "doc_id").limit(config.max_examples)) as sample:
        texts = deduplicate_by_id(docs.select("doc_id", "text"), "doc_id", "text")
        featurized = texts.join(broadcast_if_small(sample), "doc_id").withColumn(
            "features", feature_udf("text")
        )
        examples = (
            featurized.select("draw", "labels", "features")
            .toArrow()
            .sort_by("draw")
            .flatten()
        )

    columns, values = (
        examples[f"features.{name}"].combine_chunks() for name in ("columns", "values")
    )
    rows = np.repeat(
        np.arange(len(examples), dtype=np.int32), columns.value_lengths().to_numpy()
    )
    features = SparseRows(
        len(examples), rows, columns.flatten().to_numpy(), values.flatten().to_numpy()
    )
    targets = (
        pc.list_flatten(examples["labels"]).to_numpy().reshape(-1, len(categories))
    )
    return ClassifierChain(
        tuple(categories), tuple(_fit_chain_models(features, targets, config))
    )


def score_toxicity(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Return `doc_id` and, per category, `<category>_score` and a `<category>` flag for scores above `threshold`.

    Each row is scored independently and in full, including duplicates and rows with a null id. Null or blank
    texts score 0 and are not flagged in any category. Other columns are ignored.
    """
    score_udf = make_arrow_udf(
        docs.sparkSession, partial(_score_batch, chain), "array<double>"
    )
    scored = docs.select("doc_id", score_udf(col("text")).alias("scores"))
    columns = []
    for i, name in enumerate(chain.categories):
        columns += [
            col("scores")[i].alias(f"{name}_score"),
            (col("scores")[i] > threshold).alias(name),
        ]
    return scored.select("doc_id", *columns)


def _fit_chain_models(
    features: SparseRows, targets: np.ndarray, config: TrainingConfig
) -> list[LinearModel]:
    oof_preds = np.zeros(targets.shape)
    fold_ids = np.arange(len(targets)) % config.folds
    models = []

    def fit_model(label_idx: int, mask: np.ndarray) -> LinearModel:
        hyperparams = config.max_features, config.lasso, config.ridge
        return fit_logistic(
            features.rows(mask),
            oof_preds[mask, :label_idx],
            targets[mask, label_idx],
            *hyperparams,
        )

    for label_idx, is_labelled in enumerate(~np.isnan(targets).T):
        models.append(fit_model(label_idx, is_labelled))
        if label_idx + 1 < targets.shape[1]:
            for held_out in fold_ids == np.arange(config.folds)[:, None]:
                model = fit_model(label_idx, is_labelled & ~held_out)
                oof_preds[held_out, label_idx] = model.predict(
                    features.rows(held_out), oof_preds[held_out, :label_idx]
                )
    return models


def _extract_features(chunk: Chunk) -> SparseRows:
    """Hash words and punctuation runs into features, weighted by the square root of relative term frequency."""
    keys = []
    for byte_table in _VIEWS:
        tokens = Words(replace(chunk, data=byte_table[chunk.data]))
        keys.append(
            tokens.owner << FEATURE_BITS
            | (tokens.hashes >> 64 - FEATURE_BITS).view(np.int64)
        )
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    rows, columns = np.divmod(keys, 1 << FEATURE_BITS)
    term_freqs = counts / np.bincount(rows, counts, len(chunk))[rows]
    return SparseRows(
        len(chunk),
        rows,
        columns.astype(np.int32),
        np.sqrt(term_freqs).astype(np.float32),
    )


def _feature_batch(texts: pa.Array) -> pa.Array:
    parts = []
    for features in map(_extract_features, iter_chunks(pc.utf8_lower(texts))):
        offsets = lengths_to_offsets(
            np.bincount(features.row, minlength=features.count)
        )
        lists = [
            pa.ListArray.from_arrays(offsets, entries)
            for entries in (features.column, features.value)
        ]
        parts.append(pa.StructArray.from_arrays(lists, ["columns", "values"]))
    return pa.concat_arrays(parts)


def _score_batch(chain: ClassifierChain, texts: pa.Array) -> pa.Array:
    scores = [
        chain.predict(features)
        * (np.bincount(features.row, minlength=features.count) > 0)[:, None]
        for features in map(_extract_features, iter_chunks(pc.utf8_lower(texts)))
    ]
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * len(chain.models), np.concatenate(scores).ravel()
    )
