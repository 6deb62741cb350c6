"""Language of whole texts: averaged embeddings of hashed subwords under a linear softmax.

A bounded, balanced sample of labelled documents is turned into subword
frequencies by Spark tasks; only those come to the driver, where numpy fits the
model by stochastic gradient descent. A part of the sample is held back to set
the softmax temperature. The score below which a prediction is rejected lies
where texts of known languages part best from those of languages that a model
has never seen, for which the labelled languages are left out in turn.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Subword buckets, width of the embedding, and labelled documents the model is fitted on, over all languages.
BUCKETS, WIDTH, SAMPLE = 8192, 16, 2400
#: Models at most that leave languages out, and how much the loss of a known text weighs against keeping an unknown one.
FOLDS, CARE = 8, 3
UNKNOWN = "und"
_LETTER = r"\p{L}"
#: Bytes that separate words: all below 128 but the ASCII letters.
_FOLD = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256)], np.uint8)
_PIECE = 1 << 20


def subwords(text: str, buckets: int = BUCKETS) -> np.ndarray:
    """Share of each bucket among the hashed runs of two, three and four bytes of the case-folded text.

    A space stands for whatever is no letter, so runs at the edge of a word differ from those inside.
    """
    raw = _FOLD[np.frombuffer(f" {text} ".encode("utf-8", "surrogatepass"), np.uint8)]
    counts = np.zeros(buckets)
    shift = np.uint32(32 - (buckets.bit_length() - 1))
    for i in range(0, len(raw) - 1, _PIECE):
        b = raw[i : i + _PIECE + 3].astype(np.uint32)
        for n, salt in ((2, 0x9E3779B1), (3, 0x85EBCA6B), (4, 0xC2B2AE35)):
            ends = min(_PIECE, len(b) - n + 1)
            if ends > 0:
                run = b[:ends].copy()
                for k in range(1, n):
                    run |= b[k : k + ends] << np.uint32(8 * k)
                counts += np.bincount((run * np.uint32(salt)) >> shift, minlength=buckets)
    return counts / max(1.0, counts.sum())


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass
class LanguageModel:
    """Languages, the logits that each bucket adds, their offset, the temperature and the score of rejection."""

    languages: list[str]
    logits: np.ndarray
    offset: np.ndarray
    temperature: float = 1.0
    least: float = 0.0

    def scores(self, shares: np.ndarray) -> np.ndarray:
        return softmax((shares @ self.logits + self.offset) / self.temperature)


def threshold(known: np.ndarray, unknown: np.ndarray, care: float = CARE) -> float:
    """The score that keeps most of the known and rejects most of the unknown, by shares; without unknown, one in a hundred known is below."""
    known, unknown = np.sort(known), np.sort(unknown)
    at = len(known) // 100
    if len(unknown):
        lost, passed = np.searchsorted(known, known) / len(known), 1 - np.searchsorted(unknown, known) / len(unknown)
        at = int(np.argmin(care * lost + passed))
    return float(known[at]) - 1e-3  # the sample's subword shares are rounded, so equal texts may score a little less


def unseen(shares: np.ndarray, languages: list[str], folds: int = FOLDS) -> np.ndarray:
    """Scores that rows get from models without their language; none if there are fewer than three languages."""
    names, own, scores = np.unique(languages), np.array(languages), [np.empty(0)]
    for k in range(min(folds, len(names)) if len(names) > 2 else 0):
        out = np.isin(own, names[k::folds])
        model = fit(shares[~out], own[~out].tolist())
        scores.append(model.scores(shares[out]).max(axis=1))
    return np.concatenate(scores)


def fit(
    shares: np.ndarray, languages: list[str], unknown: np.ndarray = np.empty(0), width: int = WIDTH, epochs: int = 40,
    rate: float = 0.5, seed: int = 7,
) -> LanguageModel:
    """Fit embeddings and softmax on subword shares (float32, changed in place); every fifth row is held back for the calibration.

    ``unknown`` holds scores of texts in unknown languages, which the threshold is to reject.
    """
    names = sorted(set(languages))
    y = np.searchsorted(names, languages)
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(y))
    held, train = order[::5], np.delete(order, np.s_[::5])
    if not len(train):
        train = order
    # Rare subwords count as much as common ones: columns are scaled by their spread, and the scale goes into the logits.
    spread = np.sqrt(np.einsum("ij,ij->j", shares, shares) / len(shares))
    scale = 1 / (spread + 1e-4) / np.sqrt(shares.shape[1])
    x = shares
    x *= scale.astype(np.float32)
    embed = rng.normal(0, 0.1, (x.shape[1], width)).astype(np.float32)
    out, bias = rng.normal(0, 0.1, (width, len(names))).astype(np.float32), np.zeros(len(names), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for rows in np.array_split(rng.permutation(train), max(1, len(train) // 32)):
            hidden = x[rows] @ embed
            p = softmax(hidden @ out + bias)
            p[np.arange(len(rows)), y[rows]] -= 1
            p /= len(rows)
            back = p @ out.T
            out -= step * (hidden.T @ p)
            bias -= step * p.sum(axis=0)
            embed -= step * (x[rows].T @ back)
    model = LanguageModel(names, scale[:, None] * (embed @ out).astype(float), bias.astype(float))
    if len(held):
        z, right = x[held] @ (embed @ out) + bias, (np.arange(len(held)), y[held])
        model.temperature = float(min(np.geomspace(0.25, 8, 41), key=lambda t: -np.log(softmax(z / t)[right] + 1e-12).mean()))
        model.least = threshold(softmax(z / model.temperature).max(axis=1), unknown)
    return model


def train(labelled: DataFrame, sample: int = SAMPLE, buckets: int = BUCKETS) -> LanguageModel | None:
    """Fit on at most about ``sample`` rows of ``labelled`` (key, text, lang), as many of each language as can be.

    Rows are drawn by a hash of their key and text, so that null or shared keys are not drawn all together. Without labelled rows that hold a letter there is no model.
    """
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER))
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(sample).collect()}
    if not counts:
        return None
    each = max(1, sample // len(counts))
    share = F.create_map(*(F.lit(v) for lang, n in counts.items() for v in (lang, min(1.0, each / n))))
    drawn = known.where(F.pmod(F.xxhash64("key", "text", F.lit("sample")), F.lit(1_000_000)) < F.element_at(share, F.col("lang")) * 1_000_000)

    def shares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(subwords(t, buckets) * 1000).astype(np.float16).tobytes() for t in batch["text"]]
            yield pd.DataFrame({"key": batch["key"], "lang": batch["lang"], "shares": rows})

    rows = drawn.select(F.col("key").cast("string"), "lang", "text").mapInPandas(shares, "key string, lang string, shares binary").collect()
    rows.sort(key=lambda r: (r["lang"], r["key"] or "", bytes(r["shares"])))
    if not rows:
        return None
    matrix = np.empty((len(rows), buckets), np.float32)
    for i, r in enumerate(rows):
        matrix[i] = np.frombuffer(r["shares"], np.float16)
    matrix /= 1000
    languages = [r["lang"] for r in rows]
    return fit(matrix, languages, unseen(matrix, languages))


def answers(model: LanguageModel | None, texts: pd.Series, worded: pd.Series) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Language, score and acceptance of each text; one without a letter, as ``worded`` tells, is unknown."""
    names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
    for i in np.flatnonzero(worded.to_numpy(bool)) if model else ():
        p = model.scores(subwords(texts.iloc[i], len(model.logits)))
        names[i], scores[i] = model.languages[p.argmax()], p.max()
    known = scores >= (model.least if model else 0)
    return names, scores, known & (np.array(names, object) != UNKNOWN)


def worded() -> Column:
    """Whether the text holds a letter."""
    return F.coalesce(F.col("text").rlike(_LETTER), F.lit(False))


def predict(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """(doc_id, held_out, lang_pred, score, accepted) for ``docs`` (doc_id, held_out, text)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names, scores, accepted = answers(shared.value, batch["text"], batch["worded"])
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "held_out": batch["held_out"], "lang_pred": names, "score": scores, "accepted": accepted,
            })

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "held_out", "text", worded().alias("worded")).mapInPandas(
        of, f"doc_id {kind}, held_out boolean, lang_pred string, score double, accepted boolean"
    )


def held_out(id_col: str = "doc_id") -> Column:
    """A quarter of the documents, by a checksum of the id, never used for fitting; a null id is not in it."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learned(docs: DataFrame) -> LanguageModel | None:
    """The model of the labelled documents that are not held out."""
    return train(docs.where(~held_out()).select(F.col("doc_id").alias("key"), "text", "lang"))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Language of every document: doc_id, held_out, lang_pred, score (0 to 1) and accepted.

    The model learns from text and lang of rows that are not held out. A null text,
    or one without a letter, is ``und`` with score 0, as is every row if nothing is
    labelled. accepted is false for those and below the calibrated score. Repeated
    rows get equal answers; an empty table gives an empty result.
    """
    return predict(docs.select("doc_id", held_out().alias("held_out"), "text"), learned(docs))


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents whose language is rejected, all columns as they were.

    Each row is judged by its own text, so ids may be null or repeat.
    """
    shared = docs.sparkSession.sparkContext.broadcast(learned(docs))

    @F.pandas_udf("boolean")
    def accepted(texts: pd.Series, worded: pd.Series) -> pd.Series:
        return pd.Series(answers(shared.value, texts, worded)[2], dtype=bool)

    return docs.where(accepted("text", worded()))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of the documents table."""
    return identify_languages(spark.read.parquet(f"{folder}/documents.parquet"))
