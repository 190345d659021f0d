"""Toxicity of texts, seen through the disguises that words are written in.

A disguised word ("1d!0t", "iiidiot", "i d i o t") is taken as a clean word sent through a noisy
channel.  Each of its characters opens a few possible letters at a price; the cheapest way
through this lattice under a character language model (Viterbi) is the restored word.
Ordinary words have one way only and stay as they are.  In a run of single characters the lattice
also has word breaks, and the likeliest few readings count, as the borders of words are unsure.

The restored words are then looked up in counts learned from labelled texts: for words and word
beginnings, a cautious estimate of how often texts that hold them are toxic.  A logistic curve,
fitted on the same texts with each one's own counts taken out, turns their sum into a score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderscope.sources.publish import checkpoint_root

TRAINING_ROWS = 20_000
LEAST_EVIDENCE = 0.25
CACHED_WORDS = 300_000
BEGINNINGS = (4, 5, 6)

# Letters that a digit or symbol may stand for in a disguised word.
DISGUISES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c",
}
SUBSTITUTED, SHORTENED = -1.0, -0.5
SPACED_READINGS = 4

_SYMBOLS = "".join(map(re.escape, DISGUISES))
# Four single characters in a row: without them no run of spaced-out characters needs to be looked for.
_SINGLES = re.compile(r"\S[ .\-_*]\S[ .\-_*]\S[ .\-_*]\S")
_UNITS, _BREAKS = re.compile(rf"[\w{_SYMBOLS}]+"), re.compile(r"[.\-_*]*")
_FIRST_KEPT, _LAST_KEPT = re.compile(r"[\w@$!|+(]"), re.compile(r"[\w@$|+]")
_WORD = re.compile(r"\w")
_DISGUISE = re.compile(rf"[{_SYMBOLS}]|(.)\1\1")
_LETTERS = "abcdefghijklmnopqrstuvwxyz"
_OTHER, _GAP, _KINDS = 26, 27, 28
_SCORE = itemgetter(0)


def without_edges(word: str, first: re.Pattern = _WORD, last: re.Pattern = _WORD) -> str:
    """``word`` from the first character that ``first`` matches to the last one that ``last`` matches."""
    begin = first.search(word)
    end = last.search(word[::-1])
    return word[begin.start() : len(word) - end.start()] if begin and end else ""


def spaced_runs(text: str) -> list[str]:
    """The characters of each run of at least four single ones with a space or one of ``.-_*`` between any two.

    A run ends at other white space and at the first longer word.  Punctuation around it doesn't
    belong to it.  Takes time in proportion to the text.
    """
    if not _SINGLES.search(text):
        return []

    def single(word: str) -> bool:
        return len(word) % 2 == 1 and bool(_UNITS.fullmatch(word[::2]) and _BREAKS.fullmatch(word[1::2]))

    found: list[str] = []
    run: list[str] = []

    def finish() -> None:
        characters = " ".join(run)[::2]
        if len(characters) >= 4:
            found.append(characters)
        run.clear()

    for part in re.split(r"[^\S ]| (?= )", text):
        for word in part.split(" "):
            if single(word):
                run.append(word)
                continue
            core = without_edges(word)
            if run and core and word.startswith(core) and single(core):
                run.append(core)
                finish()
                continue
            finish()
            if core and single(core):
                run.append(core)
                if not word.endswith(core):
                    finish()
        finish()
    return found


def _letter_numbers() -> np.ndarray:
    numbers = np.full(0x250, _OTHER)
    for c in range(0x250):
        if not chr(c).isalpha():
            numbers[c] = _GAP
        elif chr(c).lower() in _LETTERS:
            numbers[c] = _LETTERS.index(chr(c).lower())
    return numbers


_NUMBERS = _letter_numbers()


def train_characters(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Log-probability of a letter after two others, counted over all of ``docs``."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(_KINDS**3, np.int64)
        for frame in frames:
            for value in frame["text"]:
                codes = np.frombuffer(value.encode("utf-32-le", "surrogatepass"), np.uint32)
                for start in range(0, len(codes), 1 << 20):
                    own = _NUMBERS[np.minimum(codes[start : start + (1 << 20) + 2], 0x24F)]
                    total += np.bincount(own[:-2] * _KINDS**2 + own[1:-1] * _KINDS + own[2:], minlength=_KINDS**3)
        met = np.flatnonzero(total)
        yield pd.DataFrame({"gram": met, "n": total[met]})

    found = docs.select(F.col(text).alias("text")).filter("text IS NOT NULL").mapInPandas(count, "gram int, n long")
    counts = np.full(_KINDS**3, 0.1)
    for gram, n in found.groupBy("gram").agg(F.sum("n")).collect():
        counts[gram] += n
    counts = counts.reshape(_KINDS, _KINDS, _KINDS)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


def likeliest_readings(word: str, characters: np.ndarray, spaced: bool = False) -> list[str]:
    """The likeliest clean text behind a disguised word, by Viterbi decoding.

    ``word`` is in lower case.  Characters that can't stand for a letter are left out; runs of
    one letter may be one or two letters.  If it was ``spaced`` out, words may end anywhere,
    symbols may be punctuation, and several readings are returned, the likeliest first.
    """
    kept = SPACED_READINGS if spaced else 1
    # A reading is its score and its letters as links back to the start, so that long words take linear time.
    ways: dict[tuple[int, int], list[tuple[float, tuple]]] = {(_GAP, _GAP): [(0.0, ())]}
    for run in re.finditer(r"(.)\1*", word):
        letter, length = run[1], len(run[0])
        choices = DISGUISES.get(letter, letter if letter.isalpha() else "")
        price = SUBSTITUTED if letter in DISGUISES else 0.0
        if not choices:
            continue
        options = [(c * n, price * n + (SHORTENED if n < length else 0)) for c in choices for n in {1, min(length, 2)}]
        if spaced:
            options += [(" " + letters, cost) for letters, cost in options]
            if length > 1:
                options += [(f"{before}{c} {c}", 2 * price) for c in choices for before in ("", " ")]
            if not letter.isalnum():
                options.append(("", SUBSTITUTED))
        reached: dict[tuple[int, int], list[tuple[float, tuple]]] = {}
        for (a, b), own in ways.items():
            for letters, cost in options:
                state, total = (a, b), cost
                for c in letters:
                    number = int(_NUMBERS[min(ord(c), 0x24F)])
                    total += characters[state[0], state[1], number]
                    state = (state[1], number)
                reached.setdefault(state, []).extend([(score + total, (letters, text)) for score, text in own])
        ways = {state: [max(found, key=_SCORE)] if kept == 1 else sorted(found, key=_SCORE, reverse=True)[:kept]
                for state, found in reached.items()}
    ends = [(score + characters[a, b, _GAP], text) for (a, b), own in ways.items() for score, text in own]
    return [_spelled(text) for _, text in sorted(ends, key=_SCORE, reverse=True)[:kept]]


def _spelled(links: tuple) -> str:
    parts = []
    while links:
        letters, links = links
        parts.append(letters)
    return "".join(reversed(parts))


def restore_word(word: str, characters: np.ndarray) -> str:
    """The likeliest clean word behind a disguised one."""
    return likeliest_readings(word, characters)[0]


def evidence(texts: int, toxic: int) -> float:
    """The lower end of the Wilson interval for the share of toxic texts: rare words need purer counts."""
    if texts < 1:
        return 0.0
    share, z2 = toxic / texts, 4.0
    return (share + z2 / (2 * texts) - (z2 * (share * (1 - share) / texts + z2 / (4 * texts**2))) ** 0.5) / (1 + z2 / texts)


class ToxicityModel:
    """The character model, counts of suspicious words and beginnings, and the final calibration."""

    def __init__(self, characters: np.ndarray, counts: dict[str, tuple[int, int]] | None = None,
                 offset: float = 0.0, slope: float = 1.0):
        self.characters, self.counts, self.offset, self.slope = characters, counts or {}, offset, slope
        self._known: dict[str, tuple] = {}

    def readings(self, written: str) -> tuple[str, ...]:
        """One written word without punctuation and, if it is disguised, restored; all words of a spaced-out run."""
        if " " in written:
            found = likeliest_readings(written.replace(" ", ""), self.characters, spaced=True)
            return tuple(sorted({word for reading in found for word in reading.split()}))
        plain = without_edges(written, _FIRST_KEPT, _LAST_KEPT)
        if not _DISGUISE.search(plain) or not any(map(str.isalpha, plain)):
            return (plain,) if plain else ()
        return plain, restore_word(plain, self.characters)

    @staticmethod
    def written_words(text: str) -> set[str]:
        """Distinct words in lower case, and runs of single characters with a space between any two."""
        text = text.lower()
        runs = (" ".join(run) for run in spaced_runs(text))
        return {*text.split(), *(run for run in runs if any(map(str.isalpha, run)))}

    @staticmethod
    def with_beginnings(word: str) -> list[str]:
        return [word, *(word[:n] + "*" for n in BEGINNINGS if len(word) >= n)]

    def features(self, text: str) -> set[str]:
        return {f for w in self.written_words(text) for r in self.readings(w) for f in self.with_beginnings(r)}

    def _suspicious(self, written: str) -> tuple:
        """The counted features of a word; remembered, as words repeat."""
        if len(self._known) >= CACHED_WORDS:
            self._known.clear()
        found = tuple(f for r in self.readings(written) for f in self.with_beginnings(r) if f in self.counts)
        self._known[written] = found
        return found

    def signs(self, text: str, label: int | None = None) -> float:
        """Evidence of all words together, each an independent sign.

        For a text that the counts were learned from, ``label`` takes its own share out of them.
        """
        written = self.written_words(text)
        hits = set(map(self._known.get, written))
        if None in hits:
            hits = {self._suspicious(w) if (known := self._known.get(w)) is None else known for w in written}
        total = 0.0
        for features in hits:
            if features:
                own = [self.counts[f] for f in features]
                total -= np.log1p(-max(evidence(n, t) if label is None else evidence(n - 1, t - label) for n, t in own))
        return total

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-self.offset - self.slope * self.signs(text or ""))))


def _calibrated(signs: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Offset and slope of a logistic regression on one feature, lightly regularised."""
    x, weight = np.stack([np.ones(len(signs)), signs], axis=1), np.array([-3.0, 1.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weight))
        gradient = x.T @ (toxic - p) - 0.1 * weight
        weight = weight + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), gradient).clip(-1, 1)
    return float(weight[0]), float(max(weight[1], 0.0))


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
          rows: int = TRAINING_ROWS) -> ToxicityModel:
    """A model of ``labels`` (``key, label`` with 1 for toxic), from at most ``rows`` of them.

    The sample is the same each time: the labelled keys with the smallest hashes.  The character
    model counts all of ``docs``; equal texts count once.  Rows with a null key, text or label are not learned from; of a
    repeated key, the highest label counts.
    """
    checkpoint_root(docs.sparkSession)
    characters = train_characters(docs, text)
    chosen = (
        labels.filter(F.col(key).isNotNull() & F.col(label).isNotNull())
        .groupBy(F.col(key).alias("key")).agg(F.max(label).alias("label")).orderBy(F.xxhash64("key"), "key").limit(rows)
    )
    sample = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).filter("text IS NOT NULL").join(
        F.broadcast(chosen), "key").select("text", "label").dropDuplicates(["text"]).checkpoint()
    reader = docs.sparkSession.sparkContext.broadcast(ToxicityModel(characters))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, list[int]] = {}
        for frame in frames:
            for value, toxic in zip(frame["text"], frame["label"]):
                for feature in reader.value.features(value):
                    own = total.setdefault(feature, [0, 0])
                    own[0] += 1
                    own[1] += int(toxic == 1)
        yield pd.DataFrame([(f, *n) for f, n in total.items()], columns=["feature", "texts", "toxic"])

    counts = sample.mapInPandas(count, "feature string, texts long, toxic long").groupBy(
        "feature").agg(F.sum("texts").alias("n"), F.sum("toxic").alias("t"))
    suspicious = counts.filter(F.col("t") >= LEAST_EVIDENCE * F.col("n")).collect()
    known = {r["feature"]: (r["n"], r["t"]) for r in suspicious if evidence(r["n"], r["t"]) >= LEAST_EVIDENCE}
    model = ToxicityModel(characters, known)
    reader = docs.sparkSession.sparkContext.broadcast(model)

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            toxic = (frame["label"] == 1).astype(int)
            yield pd.DataFrame({"signs": [reader.value.signs(t, y) for t, y in zip(frame["text"], toxic)], "toxic": toxic})

    seen = sample.mapInPandas(read, "signs double, toxic int").toPandas()
    model.offset, model.slope = _calibrated(seen["signs"].to_numpy(), seen["toxic"].to_numpy())
    return model


def toxicity(text: Column, model: Broadcast) -> Column:
    """The toxicity of a text, from 0 to 1; null and empty texts get the lowest score."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.value.score(t) for t in texts], dtype="float64")

    return score(text)
