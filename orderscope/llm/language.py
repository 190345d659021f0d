"""Language identification with multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderscope.llm.columns import send_few_texts

BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
TRAINING_ROWS = 8_192
_GRAMS_AT_ONCE = 1 << 20
_STEP = np.uint32(0x9E3779B1)

_letters: list[np.ndarray] = []


def _letter_table() -> np.ndarray:
    """Which code points are letters; built once in a process."""
    if not _letters:
        _letters.append(np.array([chr(c).isalpha() for c in range(0x110000)]))
    return _letters[0]


def gram_buckets(text: str) -> Iterator[np.ndarray]:
    """Buckets of the 1- to 3-grams of the lower-case letters and word gaps of ``text``.

    Comes in blocks of bounded size.  A text without a letter has none.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = _letter_table()[codes]
    if not letter.any():
        return
    codes = np.where(letter, codes, np.uint32(32))
    keep = letter | np.concatenate([[True], letter[:-1]])
    codes = np.concatenate([[np.uint32(32)], codes[keep], [np.uint32(32)]]).astype(np.uint32)
    for start in range(0, len(codes), _GRAMS_AT_ONCE):
        block = codes[start : start + _GRAMS_AT_ONCE + max(ORDERS) - 1]
        for order in ORDERS:
            count = min(_GRAMS_AT_ONCE, len(block) - order + 1)
            if count > 0:
                h = np.full(count, order, np.uint32)
                for k in range(order):
                    h = (h ^ block[k : k + count]) * _STEP
                yield ((h ^ (h >> np.uint32(15))) * _STEP) >> np.uint32(16)


class LanguageModel:
    """Log-probabilities of every bucket in every language, as broadcast to the executors."""

    def __init__(self, languages: list[str], counts: np.ndarray, smoothing: float = 0.5):
        self.languages = languages
        smooth = counts + smoothing
        self.log_probability = np.log(smooth / smooth.sum(axis=1, keepdims=True)).astype(np.float32).T.copy()

    def score(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its posterior; ``und`` and 0 without a letter or a model."""
        total, grams = np.zeros(len(self.languages)), 0
        for buckets in gram_buckets(text or ""):
            found = np.bincount(buckets, minlength=BUCKETS) if len(buckets) > BUCKETS else None
            if found is None:
                total += self.log_probability[buckets].sum(axis=0, dtype=np.float64)
            else:
                total += found @ self.log_probability
            grams += len(buckets)
        if not grams or not self.languages:
            return "und", 0.0
        weight = np.exp(total - total.max())
        best = int(weight.argmax())
        return self.languages[best], float(weight[best] / weight.sum())


def train(labelled: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id",
          rows: int = TRAINING_ROWS) -> LanguageModel:
    """A model of the languages in ``labelled``, from at most ``rows`` of its rows.

    Rows with a null text, language or key are not learned from.  The sample is the same each
    time: the rows whose keys have the smallest hashes.  Ids are chosen before any text is read.
    The model holds one number for each language and bucket.
    """
    send_few_texts(labelled.sparkSession)
    usable = labelled.filter(F.col(text).isNotNull() & F.col(language).isNotNull() & F.col(key).isNotNull())
    chosen = usable.select(F.col(key).alias("key")).orderBy(F.xxhash64("key"), "key").limit(rows).distinct()
    sample = usable.select(F.col(key).alias("key"), F.col(language).alias("language"), F.col(text).alias("text"))
    sample = sample.join(F.broadcast(chosen), "key", "left_semi").select("language", "text")

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        for frame in frames:
            for name, value in zip(frame["language"], frame["text"]):
                own = counts.setdefault(name, np.zeros(BUCKETS, np.int64))
                for buckets in gram_buckets(value):
                    own += np.bincount(buckets, minlength=BUCKETS)
        for name, own in counts.items():
            met = np.flatnonzero(own)
            yield pd.DataFrame({"language": name, "bucket": met, "n": own[met]})

    found = (
        sample.mapInPandas(count, "language string, bucket int, n long")
        .groupBy("language", "bucket").agg(F.sum("n").alias("n"))
        .groupBy("language").agg(F.collect_list(F.struct("bucket", "n")).alias("counts")).toPandas()
    )
    found = found.sort_values("language")
    matrix = np.zeros((len(found), BUCKETS))
    for row, pairs in zip(matrix, found["counts"]):
        for bucket, n in pairs:
            row[bucket] = n
    return LanguageModel(found["language"].tolist(), matrix)


def identify(text: Column, model: Broadcast) -> Column:
    """``lang_pred`` and ``score`` of a text as a struct."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.value.score(t) for t in texts], columns=["lang_pred", "score"])

    return predict(text)
