"""Language identification with string kernels.

Two texts are alike when they share many n-grams: the blended-spectrum presence kernel counts the
distinct byte n-grams of one to three bytes that both hold, divided by the geometric mean of how
many each holds. A Nyström approximation describes every text by its kernel values to a few
*landmark* texts, and one-versus-rest kernel ridge regression on these values separates the
languages. Scoring is two matrix products per block of texts: n-gram presence by landmarks, then
kernel values by languages.

Kernel values shrink with the number of n-grams, so a low score can just mean a short text. Whether a
text is in a learned language at all is told by the share of its letters' n-grams that landmarks
hold. The least share is learned from short pieces of labelled texts that are no landmarks; longer
texts vary less.

Only the fit is bounded: at most ``per_language`` different labelled texts of each language are brought to the
driver. None is longer than ``longest`` characters, unless a language has fewer than ``LEAST_TEXTS`` such
texts; it then teaches by its shortest ones. Whole texts are scored, in the tasks.

Defined results: a null text or one without any letter is ``und`` with score 0, as is everything
when no labelled text exists; texts with a null label teach nothing; equal scores go to the
language that sorts first. Nothing but the text is looked at in a prediction.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from callcost.sources.tables import read_input

PER_LANGUAGE = 300
LANDMARKS_PER_LANGUAGE = 60
LONGEST = 20_000
LEAST_TEXTS = 10
RIDGE = 1e-2
# All but this share of the pieces, each of so many characters, count as written in their language.
ODD_PIECES = 0.001
PIECE = 30
# Whatever the pieces say, texts with a smaller share of known n-grams resemble no learned language,
LEAST_KNOWN = 0.5
# and those with a greater one do: labelled texts can be more alike than the language is.
SURELY_KNOWN = 0.85

UNKNOWN = "und"
# N-grams of one, two and three bytes are numbered one range after the other.
GRAMS = 256 + 256**2 + 256**3
ROWS_AT_ONCE = 256
BYTES_AT_ONCE = 1 << 20


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def _grams(text: str) -> Iterator[np.ndarray]:
    """The numbers of a text's n-grams, with repeats, block by block."""
    data = np.frombuffer(text.lower().encode(), dtype=np.uint8)
    for at in range(0, len(data), BYTES_AT_ONCE):
        one = data[at:at + BYTES_AT_ONCE + 2].astype(np.int32)
        two = one[:-1] * 256 + one[1:]
        yield one
        yield two + 256
        yield two[:-1] * 256 + one[2:] + (256 + 256**2)


@dataclass(frozen=True)
class LanguageModel:
    """Landmarks and regression weights; ``grams`` numbers the n-grams that landmarks hold."""

    languages: list[str]
    grams: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray
    least_known: float = LEAST_KNOWN

    def lookup(self) -> np.ndarray:
        """The column of every n-gram; those that no landmark holds share one spare column."""
        columns = np.full(GRAMS, len(self.grams), dtype=np.int32)
        columns[self.grams] = np.arange(len(self.grams), dtype=np.int32)
        return columns


def _presence(texts: list[str], columns: np.ndarray, width: int) -> np.ndarray:
    rows = np.zeros((len(texts), width + 1), dtype=np.float32)
    for row, text in zip(rows, texts):
        for grams in _grams(text):
            row[columns[grams]] = 1
    return rows[:, :width]


def _known_share(text: str, columns: np.ndarray, width: int) -> float:
    """How much of a text's n-grams landmarks hold; marks and words with digits belong to no language."""
    known = total = 0
    words = filter(str.isalpha, re.findall(r"[^\W_]+", text))
    for grams in _grams(f" {' '.join(words)} "):
        known += np.count_nonzero(columns[grams] < width)
        total += len(grams)
    return known / total


def _least_known(texts: list[str], columns: np.ndarray, width: int) -> float:
    pieces = [text[at:at + PIECE] for text in texts for at in range(0, min(len(text), 10 * PIECE), PIECE)]
    shares = [_known_share(piece, columns, width) for piece in pieces if has_letter(piece)]
    return float(np.clip(np.quantile(shares, ODD_PIECES), LEAST_KNOWN, SURELY_KNOWN)) if shares else LEAST_KNOWN


def _kernel(rows: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    sizes = np.sqrt(np.maximum(rows.sum(axis=1), 1))[:, None] * np.sqrt(np.maximum(landmarks.sum(axis=1), 1))
    return rows @ landmarks.T / sizes


def fit(texts: list[str], labels: list[str], landmarks_per_language: int = LANDMARKS_PER_LANGUAGE,
        ridge: float = RIDGE) -> LanguageModel | None:
    """Fit on labelled texts; None when there are none."""
    languages = sorted(set(labels))
    if not languages:
        return None
    chosen = [i for name in languages
              for i in [k for k, label in enumerate(labels) if label == name][:landmarks_per_language]]
    grams = np.unique(np.concatenate([np.unique(g) for i in chosen for g in _grams(texts[i])]))
    model = LanguageModel(languages, grams, np.empty(0), np.empty(0))
    rows = _presence(texts, model.lookup(), len(grams))
    landmarks = rows[chosen]
    among, to_landmarks = _kernel(landmarks, landmarks).astype(float), _kernel(rows, landmarks).astype(float)
    values, vectors = np.linalg.eigh(among)
    used = values > 1e-6 * values.max()
    whiten = vectors[:, used] / np.sqrt(values[used])
    features = to_landmarks @ whiten
    targets = np.where(np.array(labels)[:, None] == np.array(languages), 1.0, -1.0)
    inner = features.T @ features + ridge * len(texts) * np.eye(features.shape[1])
    weights = whiten @ np.linalg.solve(inner, features.T @ targets)
    others = [texts[i] for i in sorted(set(range(len(texts))) - set(chosen))]
    return LanguageModel(languages, grams, landmarks.astype(bool), weights.astype(np.float32),
                         _least_known(others, model.lookup(), len(grams)))


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang",
                    per_language: int = PER_LANGUAGE, longest: int = LONGEST) -> LanguageModel | None:
    """Fit on a bounded sample: the texts of each language whose hashes are smallest.

    They are chosen by hash and length alone, so that no task has to sort the texts of a language.
    """
    texts = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.xxhash64(text).alias("hash")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    order = W.partitionBy("lang").orderBy("beyond", "hash")
    chosen = (
        texts.select("lang", "hash", F.greatest(F.length("text") - longest, F.lit(0)).alias("beyond")).distinct()
        .withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language)
        .where((F.col("beyond") == 0) | (F.col("n") <= LEAST_TEXTS)).select("lang", "hash", "n")
    )
    sample = texts.join(chosen, ["lang", "hash"]).groupBy("lang", "n").agg(F.min("text").alias("text")).orderBy("lang", "n").toPandas()
    return fit(sample["text"].tolist(), sample["lang"].tolist())


def predicted_language(model: LanguageModel | None, text: str = "text") -> Column:
    """``struct<lang, score, known>`` for a text column.

    The score runs from 0 to 1; ``known`` says whether the text is in a learned language at all.
    """

    @F.pandas_udf("lang string, score double, known boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        columns = model.lookup() if model else None
        landmarks = model.landmarks.astype(np.float32) if model else None
        for texts in batches:
            out = pd.DataFrame({"lang": UNKNOWN, "score": np.zeros(len(texts)), "known": False})
            known = np.flatnonzero([model is not None and has_letter(t) for t in texts])
            for at in range(0, len(known), ROWS_AT_ONCE):
                rows = known[at:at + ROWS_AT_ONCE]
                present = _presence([texts.iloc[i] for i in rows], columns, len(model.grams))
                scores = _kernel(present, landmarks) @ model.weights
                out.iloc[rows, 0] = np.array(model.languages, dtype=object)[scores.argmax(axis=1)]
                out.iloc[rows, 1] = np.clip((scores.max(axis=1) + 1) / 2, 0, 1).astype(float)
                out.iloc[rows, 2] = [_known_share(texts.iloc[i], columns, len(model.grams)) >= model.least_known for i in rows]
            yield out

    return predict(F.col(text))


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of the documents, by a checksum of their id, never teaches the model. Those without an id may."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def with_language(docs: DataFrame) -> DataFrame:
    """The documents with a column ``_language``, learned from those that are not held out."""
    model = learn_languages(docs.where(~held_out()))
    return docs.withColumn("_language", predicted_language(model))


def in_known_language(docs: DataFrame) -> DataFrame:
    """The documents that are written in a learned language, unchanged."""
    return with_language(docs).where("_language.known").select(*docs.columns)


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read_input(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return with_language(docs).select(
        "doc_id", held_out().alias("held_out"), F.col("_language.lang").alias("lang_pred"),
        F.col("_language.score").alias("score"))
