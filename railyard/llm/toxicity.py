"""Toxicity scores from a classifier that is trained not to react to identity terms.

Documents are described by the words they hold and by those words' first letters, which
covers inflected and compounded insults. A logistic model is fitted to labelled rows.
Each of them that mentions a group (a religion, an origin, an orientation) also appears
with the mention swapped for others of its kind, and any change of score between the two
versions is penalised. A neutral mention therefore doesn't make a text toxic, however
often insults stand next to it in the labelled rows.

The model sees at most `max_rows` labelled rows, picked by a hash of their id. Candidate
features are counted by Spark; the fit itself runs on a matrix of `max_rows` by
`max_features` numbers at most.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.llm.texts import keep_rows, map_batches, raw, text_bytes, words
from railyard.session import durable, read_table

MAX_ROWS = 12_000
MAX_FEATURES = 1_000
RIDGE = 0.3
SWAP_PENALTY = 10.0
THRESHOLD = 0.5

#: Terms that name groups of people, in English, German, French and Spanish; those in one line can stand in for each other.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("black", "white", "asian", "latino"),
    ("muslim", "christian", "jewish", "hindu"),
    ("muslims", "christians", "jews", "hindus"),
    ("gay", "straight", "lesbian", "bisexual"),
    ("transgender", "cisgender"),
    ("immigrants", "natives"),
    ("frauen", "männer"),
    ("frau", "mann"),
    ("schwarze", "weiße", "asiatische"),
    ("schwarzen", "weißen", "asiatischen"),
    ("muslimische", "christliche", "jüdische", "hinduistische"),
    ("muslime", "christen", "juden"),
    ("schwule", "heterosexuelle", "lesbische", "bisexuelle"),
    ("einwanderer", "einheimische"),
    ("femmes", "hommes"),
    ("femme", "homme"),
    ("noirs", "blancs", "asiatiques", "arabes"),
    ("musulman", "chrétien", "juif", "hindou"),
    ("musulmans", "chrétiens", "juifs", "hindous"),
    ("homosexuel", "hétérosexuel", "bisexuel"),
    ("transgenre", "cisgenre"),
    ("immigrés", "autochtones"),
    ("mujeres", "hombres"),
    ("mujer", "hombre"),
    ("negros", "blancos", "asiáticos", "latinos"),
    ("musulmán", "cristiano", "judío", "hindú"),
    ("musulmanes", "cristianos", "judíos", "hindúes"),
    ("homosexual", "heterosexual"),
    ("transgénero", "cisgénero"),
    ("inmigrantes", "nativos"),
)

_PREFIXES = (3, 4, 5, 6, 7)
_LEAST_DOCUMENTS = 3  # a feature seen in fewer labelled rows says nothing
_REMEMBERED_WORDS = 1 << 19


def word_features(word: bytes) -> list[str]:
    """The word itself and its first letters, marked by an asterisk."""
    text = word.decode("utf-8", "replace")
    return [text, *(f"{text[:size]}*" for size in _PREFIXES if len(text) > size)]


class Model(NamedTuple):
    """A fitted classifier: feature numbers, and their weights with the intercept last."""

    features: dict[str, int]
    weights: np.ndarray


class Presence:
    """Which of a model's features a set of words has, remembering the words it has seen."""

    def __init__(self, features: dict[str, int]):
        self.features = features
        self.seen: set[bytes] = set()
        self.telling: dict[bytes, list[int]] = {}

    def __call__(self, found: set[bytes]) -> list[int]:
        if len(self.seen) > _REMEMBERED_WORDS:
            self.seen = set()
            self.telling = {}
        for word in found - self.seen:
            numbers = [self.features[f] for f in word_features(word) if f in self.features]
            if numbers:
                self.telling[word] = numbers
        self.seen |= found
        return list({number for word in found & self.telling.keys() for number in self.telling[word]})


def swapped(found: set[bytes], groups: Iterable[Iterable[str]]) -> list[set[bytes]]:
    """The words with every identity term replaced, once for each alternative in its group."""
    versions = []
    encoded = [[term.encode() for term in group] for group in groups]
    mentioned = [group for group in encoded if not found.isdisjoint(group)]
    for shift in range(1, max(map(len, mentioned), default=1)):
        replace = {term: group[(at + shift) % len(group)] for group in mentioned for at, term in enumerate(group)}
        versions.append({replace.get(word, word) for word in found})
    return versions


def fit(
    rows: np.ndarray, labels: np.ndarray, changes: np.ndarray, ridge: float = RIDGE, swap_penalty: float = SWAP_PENALTY
) -> np.ndarray:
    """Weights of a ridge logistic model that also keeps `changes @ weights` near zero, by Newton's method.

    `changes` holds, for each swapped version of a row, the features that it gained and lost.
    """
    size = rows.shape[1]
    penalty = np.diag(np.append(np.full(size - 1, ridge), 1e-3)) + swap_penalty * (changes.T @ changes)
    weights = np.zeros(size)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        gradient = rows.T @ (chance - labels) + penalty @ weights
        curvature = (rows * (chance * (1 - chance))[:, None].astype(rows.dtype)).T @ rows + penalty
        step = np.linalg.solve(curvature, gradient)
        weights -= step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-4:
            break
    return weights


def _matrix(lists: list[list[int]], size: int) -> np.ndarray:
    matrix = np.zeros((len(lists), size + 1), np.float32)
    for row, numbers in zip(matrix, lists):
        row[numbers] = 1
        row[size] = 1
    return matrix


def train(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    identity_terms: Iterable[Iterable[str]] = IDENTITY_TERMS,
    max_rows: int = MAX_ROWS,
    max_features: int = MAX_FEATURES,
) -> Model:
    """A classifier fitted to the documents that `labels` marks 0 or 1 in `label_col`.

    Rows without an id or a label are not used. With no labelled rows at all, every text
    scores 0.5.
    """
    marked = labels.filter(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
    picked = marked.select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("label")).orderBy(
        F.xxhash64("_id"), "_id", "label"
    )
    texts = docs.select(F.col(id_col).alias("_id"), raw(text_col).alias("text"))
    sample = durable(texts.join(F.broadcast(picked.limit(max_rows)), "_id").select("label", "text"))
    total, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()

    def describe(batch: pa.RecordBatch) -> pa.RecordBatch:
        lists = [list({f for w in set(words(text)) for f in word_features(w)}) for text in text_bytes(batch, "text")]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(lists, pa.list_(pa.string()))], names=["label", "features"])

    described = map_batches(sample, describe, "label double, features array<string>")
    seen, expected = F.count("*"), F.count("*") * (toxic / max(total, 1))
    strength = F.abs(F.sum("label") - expected) / F.sqrt(expected + 1e-9)
    chosen = (
        described.select("label", F.explode("features").alias("feature"))
        .groupBy("feature")
        .agg(seen.alias("seen"), strength.alias("strength"))
        .filter(F.col("seen") >= _LEAST_DOCUMENTS)
        .orderBy(F.desc("strength"), "feature")
        .limit(max_features)
    )
    features = {row.feature: number for number, row in enumerate(chosen.collect())}
    groups = [list(group) for group in identity_terms]

    def versions(batch: pa.RecordBatch) -> pa.RecordBatch:
        present = Presence(features)
        found = [set(words(text)) for text in text_bytes(batch, "text")]
        lists = [[present(version) for version in (own, *swapped(own, groups))] for own in found]
        kind = pa.list_(pa.list_(pa.int32()))
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(lists, kind)], names=["label", "versions"])

    rows = map_batches(sample, versions, "label double, versions array<array<int>>").collect()
    size = len(features)
    own = _matrix([row.versions[0] for row in rows], size)
    changes = _matrix([v for row in rows for v in row.versions[1:]], size)
    changes -= _matrix([row.versions[0] for row in rows for _ in row.versions[1:]], size)
    return Model(features, fit(own, np.array([row.label for row in rows]), changes))


def _score(texts: list[bytes], model: Model, present: Presence) -> np.ndarray:
    sums = [model.weights[present(set(words(text)))].sum() for text in texts]
    return 1 / (1 + np.exp(-np.clip(np.array(sums) + model.weights[-1], -30, 30)))


def score_texts(docs: DataFrame, model: Model, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of `docs`: `id_col` and `score`, the chance (0 to 1) that the whole text is toxic.

    A missing text scores like an empty one: the model's base rate.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = _score(text_bytes(batch, "_text"), shared.value, Presence(shared.value.features))
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=[id_col, "score"])

    rows = docs.select(F.col(id_col), raw(text_col).alias("_text"))
    return map_batches(rows, score, rows.select(id_col, F.lit(0.0).alias("score")).schema)


def remove_toxic(docs: DataFrame, model: Model, *, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The rows of `docs` that score below `threshold`, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def civil(texts: list[bytes]) -> list[bool]:
        return (_score(texts, shared.value, Presence(shared.value.features)) < threshold).tolist()

    return keep_rows(docs, text_col, civil)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training: one in five, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train_on_table(spark: SparkSession, data_dir: str) -> Model:
    """The classifier fitted to the labelled documents that are not held out."""
    labels = read_table(spark, data_dir, "labels")
    return train(read_table(spark, data_dir, "documents"), labels.filter(~held_out(F.col("doc_id"))))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score, and whether its label was held out of training."""
    scores = score_texts(read_table(spark, data_dir, "documents"), train_on_table(spark, data_dir))
    return scores.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
