"""Toxic texts, told by a support vector machine over a subsequence string kernel.

The kernel compares two words by the subsequences of four letters that they
share, each weighed down by the letters it spans; an insult with letters
inserted or left out still shares most of them.  The machine sees words through
their kernel with a few landmark words (the Nyström method).  As both steps are
linear in the subsequences, a trained machine is one table of weights, which
reads whole texts quickly.

Texts are labelled as a whole, though only some of their words are insults.
Training therefore alternates: each toxic text is represented by its most toxic
word, every other text by its worst ones, and the machine is fitted to them.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.sources.tables import read_table

#: Letters of a subsequence, the most letters it may span, and the weight of each one spanned.
ORDER, SPAN, DECAY = 4, 6, 0.7
#: Letters are told apart by 5 bits; the ends of a word count as letters.
LETTERS, END = 32, 31
#: Positions of a subsequence's letters relative to its first.
PATTERNS = [(0, *rest) for rest in combinations(range(1, SPAN), ORDER - 1)]
LANDMARKS = 160
#: Longer words are read in overlapping parts of this many letters.
PART = 16
#: A word can be an insult if its share of clean texts is so many times smaller than its share of toxic ones.
RARER = 10
#: Words that a worker remembers before it starts afresh.
MAX_WORDS = 400_000
#: New words are weighed at once for texts of about so many characters.
CHARS = 2_000_000
#: Single letters with white space between them.
SPELLED = re.compile(r"(?<!\S)(?:\S\s+){2,}\S(?!\S)")


def words_of(text: str) -> set[str]:
    """Distinct lower-cased words, those spelled with spaces put together."""
    low = text.lower()
    words = set(low.split())
    words.update(re.sub(r"\s+", "", m) for m in SPELLED.findall(low))
    return words


def _letter_codes() -> np.ndarray:
    codes = np.zeros(0x250, np.int64)
    for i in range(len(codes)):
        if chr(i).isalpha():
            codes[i] = i - 96 if 97 <= i <= 122 else 27 + i % 4
    return codes


CODES = _letter_codes()


class Subsequences:
    """The letters of many words in a row, to compare with any table of subsequence weights."""

    def __init__(self, words: list[str]):
        parts, self.owner = [], []
        for i, w in enumerate(words):
            for at in range(0, max(1, len(w) - PART // 2), PART // 2) if len(w) > PART + 4 else (0,):
                parts.append(w[at:at + PART] if len(w) > PART + 4 else w)
                self.owner.append(i)
        self.n_words, self.n = len(words), len(parts)
        points = np.frombuffer("\n".join([*parts, ""]).encode("utf-32-le", "replace"), np.uint32)
        code = CODES[np.minimum(points, len(CODES) - 1)]
        code[points >= len(CODES)] = 27 + points[points >= len(CODES)] % 4
        ends = points == 10  # one after every part
        word = np.cumsum(ends) - ends
        code[ends] = END
        kept = code > 0
        code, word, ends = code[kept], word[kept], ends[kept]
        # The end before a word's first letter is that of the word before it; it is written twice.
        first = np.flatnonzero(np.concatenate(([True], ends[:-1])))
        self.code, self.word = np.insert(code, first, END), np.insert(word, first, word[first])
        length = np.bincount(self.word, minlength=self.n)
        norm = np.zeros(length.max(initial=0) + 1)
        for p in PATTERNS:
            norm[p[-1] + 1:] += DECAY ** (2 * p[-1]) * np.arange(1, len(norm) - p[-1])
        self.norm = np.sqrt(norm)[length]
        self.norm[self.norm == 0] = 1

    def places(self):
        """(word, subsequence, weight) of every pattern, as arrays."""
        for p in PATTERNS:
            n = max(0, len(self.code) - p[-1])
            inside = self.word[:n] == self.word[p[-1]:]
            key = np.zeros(n, np.int64)
            for at in p:
                key = key * LETTERS + self.code[at:at + n]
            yield self.word[:n][inside], key[inside], DECAY ** p[-1]

    def apply(self, table: np.ndarray) -> np.ndarray:
        """Sum of the table's weights over each word's subsequences, by the word's own length; its best part counts."""
        total = np.zeros(self.n)
        for word, key, weight in self.places():
            total += weight * np.bincount(word, table[key], self.n)
        total /= self.norm
        if self.n == self.n_words:
            return total
        best = np.full(self.n_words, -np.inf)
        np.maximum.at(best, self.owner, total)
        return best

    def table(self, weights: np.ndarray) -> np.ndarray:
        """The table whose ``apply`` is the kernel with these words, weighted."""
        out = np.zeros(LETTERS ** ORDER)
        for word, key, weight in self.places():
            np.add.at(out, key, weight * (weights / self.norm)[word])
        return out


class ToxicityModel(NamedTuple):
    """Weights of subsequences, and the logistic curve from a text's worst word to a probability."""
    table: np.ndarray
    bias: float
    slope: float
    offset: float

    def margins(self, words: list[str]) -> np.ndarray:
        return Subsequences(words).apply(self.table) + self.bias if words else np.empty(0)

    def probability(self, worst: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * worst + self.offset, -30, 30)))


#: The margin of a text without words.
NO_WORDS = -1.5


def fit_machine(words: list[str], toxic: np.ndarray, landmarks: list[str], penalty: float = 1.0) -> tuple[np.ndarray, float]:
    """Subsequence weights and bias of a linear machine on Nyström features, by Newton steps on the squared hinge loss."""
    both = Subsequences([*words, *landmarks])  # one landmark's table (8 MB) is held at a time
    kernel = np.column_stack([both.apply(Subsequences([w]).table(np.ones(1))) for w in landmarks])
    kernel, among = kernel[:len(words)], kernel[len(words):]
    values, axes = np.linalg.eigh((among + among.T) / 2)
    good = values > 1e-6 * values.max()
    root = axes[:, good] / np.sqrt(values[good])
    x = np.column_stack((kernel @ root, np.ones(len(words))))
    y = np.where(toxic, 1.0, -1.0)
    cost = np.where(toxic, 0.5 / max(toxic.sum(), 1), 0.5 / max((~toxic).sum(), 1)) * len(words)
    w = np.zeros(x.shape[1])
    ridge = penalty * np.eye(len(w))
    ridge[-1, -1] = 1e-6
    for _ in range(25):
        short = y * (x @ w) < 1
        xs = x[short] * cost[short, None]
        new = np.linalg.solve(ridge + xs.T @ x[short], xs.T @ y[short])
        if np.allclose(new, w, atol=1e-8):
            break
        w = new
    return Subsequences(landmarks).table(root @ w[:-1]).astype(np.float32), float(w[-1])


def _same_for_all(toxic: bool) -> ToxicityModel:
    return ToxicityModel(np.zeros(LETTERS ** ORDER, np.float32), 0.0, 0.0, 3.0 if toxic else -3.0)


def train_toxicity(texts: list[str], toxic: list[bool], rounds: int = 4, seed: int = 7) -> ToxicityModel:
    """Fit a model to whole labelled texts.

    With one class only, every text counts as of that class.  If no word tells the
    toxic texts from the others, every text counts as clean.
    """
    bags = [{re.sub(r"[\W\d_]+", "", w) for w in words_of(t)} - {""} for t in texts]  # as the kernel sees them
    y = np.array(toxic, bool)
    if y.all() or not y.any():
        return _same_for_all(toxic=len(y) > 0 and y.all())
    rng = np.random.default_rng(seed)
    calibrate = rng.random(len(y)) < 0.25
    vocabulary = sorted(set().union(*bags))
    if not vocabulary:
        return _same_for_all(toxic=False)
    number = {w: i for i, w in enumerate(vocabulary)}
    bags = [np.fromiter((number[w] for w in sorted(b)), np.int64, len(b)) for b in bags]
    train = [(b, t) for b, t, c in zip(bags, y, calibrate) if len(b) and not c]
    seen = {t: np.bincount(np.concatenate([b for b, label in train if label == t] or [np.empty(0, np.int64)]),
                           minlength=len(vocabulary)) for t in (True, False)}
    texts_of = {t: sum(label == t for _, label in train) for t in (True, False)}
    # What makes a text toxic is far rarer in clean texts, where a wrong label or a quotation may put it.
    telling = seen[True] * max(1, texts_of[False]) > RARER * seen[False] * texts_of[True]
    score = np.where(telling, seen[True], -seen[False])  # at first: telling words by their number
    letters = Subsequences(vocabulary)
    clean = np.flatnonzero((seen[False] > 0) & ~telling)
    whole = [len(w) <= PART for w in vocabulary]  # landmarks aren't read in parts
    for _ in range(rounds):
        own = [b[telling[b]] for b, t in train if t]
        worst = Counter(int(b[np.argmax(score[b])]) for b in own if len(b))
        others = [b[~telling[b]] for b, t in train if not t]
        hard = {int(i) for b in others for i in b[np.argsort(-score[b])[:3]]}
        hard |= set(rng.choice(clean, min(len(clean), 3000), replace=False).tolist())
        good = list(worst)
        rows = good + sorted(hard)
        marks = [w for w, _ in worst.most_common() if whole[w]][:LANDMARKS // 2]
        plain = [w for w in sorted(hard) if whole[w]]
        marks += rng.choice(plain, min(len(plain), LANDMARKS - len(marks)), replace=False).tolist()
        if not good or not marks:
            return _same_for_all(toxic=False)
        table, bias = fit_machine([vocabulary[i] for i in rows], np.arange(len(rows)) < len(good), [vocabulary[i] for i in marks])
        score = letters.apply(table) + bias
    top = np.array([score[b].max(initial=NO_WORDS) for b in bags])
    use = calibrate if len(set(y[calibrate])) == 2 else np.ones(len(y), bool)
    slope, offset = _logistic(top[use], y[use])
    return ToxicityModel(table, bias, slope, offset)


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.02) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton steps with a small penalty on the slope."""
    design, w = np.column_stack((x, np.ones(len(x)))), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        gradient = design.T @ (p - y) + ridge * w
        w -= np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + ridge * np.eye(2), gradient)
    return float(w[0]), float(w[1])


def labelled_sample(docs: DataFrame, labels: DataFrame, learn: Column, most_toxic: int = 1200, most_clean: int = 2400,
                    most_chars: int = 20_000) -> tuple[list[str], list[bool]]:
    """Texts and labels to train on: at most so many of each class, those with the smallest hash of doc_id.

    ``learn`` says which doc_ids may be used; longer texts aren't, so that the
    sample's size is bounded.  A document with several labels is toxic if one says so;
    of one with several texts, the first in order is used.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & learn).groupBy("doc_id").agg(
        (F.max("toxic") > 0).alias("toxic"))
    order = F.xxhash64("doc_id")
    chosen = known.where("toxic").orderBy(order).limit(most_toxic).unionByName(
        known.where("not toxic").orderBy(order).limit(most_clean))
    rows = docs.select("doc_id", "text").where(F.length("text") <= most_chars).join(F.broadcast(chosen), "doc_id")
    one = rows.groupBy("doc_id").agg(F.min("text").alias("text"), F.first("toxic").alias("toxic"))
    found = sorted((r["doc_id"], r["text"], r["toxic"]) for r in one.collect())
    return [t for _, t, _ in found], [t for _, _, t in found]


_known: dict[tuple, dict[str, float]] = {}


def _scores(model: ToxicityModel, texts: pd.Series) -> pd.Series:
    known = _known.setdefault((model.bias, model.slope, model.offset), {})
    out = []
    held = np.cumsum(texts.str.len().fillna(0)) // CHARS  # a new group after so many characters
    for _, group in texts.groupby(held.to_numpy(), sort=False):
        bags = [words_of(t or "") for t in group]
        if len(known) > MAX_WORDS:
            known.clear()
        new = list(set().union(*bags).difference(known))
        known.update(zip(new, model.margins(new).tolist()))
        out.extend(max(map(known.__getitem__, b), default=NO_WORDS) for b in bags)
    return pd.Series(model.probability(np.array(out, float)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", into: str = "score") -> DataFrame:
    """``docs`` with column ``into``: how likely each row's whole text is toxic, from 0 to 1.

    Null and empty texts get the score of a text without words.  Repeated rows are
    returned each; a column that is already named ``into`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 4 MB, whatever the data

    def score(texts: pd.Series) -> pd.Series:
        return _scores(shared.value, texts)

    return docs.withColumn(into, F.pandas_udf(score, "double")(F.col(text)))


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, with a fifth held out of training."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity(*labelled_sample(docs, read_table(spark, data_dir, "labels"), ~held_out(F.col("doc_id"))))
    return score_toxicity(docs.select("doc_id", "text"), model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                                              (F.col("score") >= 0.5).cast("int").alias("predicted"))
