"""Language identification in two steps.

Linear support vector machines on letter groups first choose a language
family; within it, one machine for each pair of languages tells close
relatives apart. Everything is learned from labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Language codes by family. A code that is not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la lmo oc pt rm ro scn",
    "slavic": "be bg bs cs hr mk pl ru sh sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "uralic": "et fi hu",
    "turkic": "az kk ky tk tr tt uz",
    "indic": "bn gu hi mr ne pa si ur",
    "semitic": "am ar he mt",
    "malayic": "id jv ms su tl",
}
UNKNOWN = "und"
WIDTH = 4096
#: At most so many labelled documents of a language, and of all languages, are learned from.
PER_LANGUAGE, IN_ALL = 300, 3000


@cache
def _letters() -> np.ndarray:
    """Lower-case code point of every letter; 0 for all else."""
    table = np.zeros(0x110000, np.uint32)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            low = c.lower()
            table[i] = ord(low) if len(low) == 1 else i
    return table


def features(text: str | None) -> np.ndarray | None:
    """Hashed counts of letter groups (one to three, word edges included), of length 1; None without letters."""
    total = np.zeros(WIDTH)
    for at in range(0, len(text or ""), 1 << 20):
        codes = np.frombuffer(text[at: at + (1 << 20)].encode("utf-32-le", "surrogatepass"), np.uint32)
        x = np.concatenate(([0], _letters()[codes], [0])).astype(np.uint32)
        x = x[np.concatenate(([True], (x[1:] != 0) | (x[:-1] != 0)))]
        two = x[:-1] * np.uint32(0x9E3779B1) + x[1:] * np.uint32(0x85EBCA77)
        three = two[:-1] * np.uint32(0xC2B2AE3D) + x[2:] * np.uint32(0x27D4EB2F)
        for group, there in ((x * np.uint32(0x165667B1), x != 0), (two, (x[:-1] != 0) | (x[1:] != 0)), (three, x[1:-1] != 0)):
            total += np.bincount(group[there] >> np.uint32(20), minlength=WIDTH)
    size = np.sqrt(total.sum())
    return (np.sqrt(total) / size).astype(np.float32) if size else None


def fit_machine(x: np.ndarray, y: np.ndarray, cost: float = 10.0, rounds: int = 30) -> np.ndarray:
    """Weights of a linear support vector machine for labels -1 and 1, by dual coordinate descent."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    weights, alpha, order = np.zeros(x.shape[1]), np.zeros(len(x)), np.random.default_rng(0)
    limit = np.where(y > 0, cost * len(y) / (2 * max((y > 0).sum(), 1)), cost * len(y) / (2 * max((y < 0).sum(), 1)))
    norms = (x.astype(float) ** 2).sum(axis=1)
    for _ in range(rounds):
        for i in order.permutation(len(x)):
            step = np.clip(alpha[i] - (y[i] * (x[i] @ weights) - 1) / norms[i], 0, limit[i]) - alpha[i]
            if step:
                alpha[i] += step
                weights += step * y[i] * x[i]
    return weights


class Model:
    """One machine for each pair of families and each pair of languages in a family."""

    def __init__(self, x: np.ndarray, labels: list[str]) -> None:
        family = {code: name for name, codes in FAMILIES.items() for code in codes.split()}
        labels_ = np.array(labels, object)
        self.families: dict[str, list[str]] = {}
        for label in sorted(set(labels)):
            self.families.setdefault(family.get(label.lower().split("-")[0], label), []).append(label)
        groups = np.array([next(f for f, members in self.families.items() if label in members) for label in labels], object)
        self.machines = {pair: self._fit(x, groups, pair) for pair in combinations(self.families, 2)}
        for members in self.families.values():
            self.machines |= {pair: self._fit(x, labels_, pair) for pair in combinations(members, 2)}

    @staticmethod
    def _fit(x: np.ndarray, labels: np.ndarray, pair: tuple[str, str]) -> np.ndarray:
        rows = (labels == pair[0]) | (labels == pair[1])
        return fit_machine(x[rows], np.where(labels[rows] == pair[0], 1.0, -1.0))

    def _choose(self, x: np.ndarray, names: list[str]) -> tuple[str, float]:
        """The name that wins most pairs, and its odds against the closest rival."""
        won, least = dict.fromkeys(names, 0.0), dict.fromkeys(names, np.inf)
        for a, b in combinations(names, 2):
            weights = self.machines[a, b]
            margin = float(x @ weights[:-1] + weights[-1])
            won[a] += (margin > 0) + np.tanh(margin) / 100
            won[b] += (margin <= 0) - np.tanh(margin) / 100
            least[a], least[b] = min(least[a], margin), min(least[b], -margin)
        best = max(names, key=won.__getitem__)
        return best, float(1 / (1 + np.exp(-3 * np.clip(least[best], -20, 20))))

    def predict(self, text: str | None) -> tuple[str, float]:
        x = features(text)
        if x is None or not self.families:
            return UNKNOWN, 0.0
        family, sure = self._choose(x, [*self.families])
        language, surer = self._choose(x, self.families[family])
        return language, sure * surer


def learn(docs: DataFrame, learn_from: Column) -> Model:
    """A model from the rows of ``docs(doc_id, text, lang)`` for which ``learn_from`` holds.

    Reads at most ``PER_LANGUAGE`` documents of a language, chosen by a hash
    of the id, and ``IN_ALL`` together. Rows without label or letters do not
    count. Without any labelled row, the model answers ``und``.
    """
    rows = docs.where(learn_from & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "lang", "text")
    counts = docs.where(learn_from & F.col("lang").isNotNull()).groupBy("lang").count()
    most = max(1, min(PER_LANGUAGE, IN_ALL // max(1, counts.count())))
    odds = F.pmod(F.xxhash64(F.lit("learn"), "doc_id"), F.lit(1 << 30))
    drawn = (rows.join(F.broadcast(counts.orderBy(F.desc("count"), "lang").limit(IN_ALL)), "lang")
             .where(odds < 3.0 * most * (1 << 30) / F.col("count")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(odds, "doc_id"))
    drawn = drawn.select("lang", "doc_id", "text", rank.alias("rank")).where(F.col("rank") <= most)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(lang, x.tobytes()) for lang, text in zip(batch.column(0).to_pylist(), batch.column(1))
                     if (x := features(text.as_py())) is not None]
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                              pa.array([f[1] for f in found], pa.binary())], ["lang", "x"])

    sample = drawn.select("lang", "text").mapInArrow(run, "lang string, x binary").toArrow().sort_by([("lang", "ascending"), ("x", "ascending")])
    x = np.frombuffer(b"".join(sample.column("x").to_pylist()), np.float32).reshape(-1, WIDTH)
    return Model(x, sample.column("lang").to_pylist())


def with_language(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) after its other columns.

    Only ``text`` is looked at. A text that is null or has no letter gets
    ``und`` and score 0. Columns already called ``lang_pred`` or ``score``
    are replaced; no row is dropped.
    """
    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        found = [model.predict(x.as_py()) for x in texts]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                           pa.array([f[1] for f in found], pa.float64())], ["lang_pred", "score"])

    kept = docs.drop("lang_pred", "score")
    return kept.select("*", predict("text").alias("_found")).select(*kept.columns, "_found.*")
