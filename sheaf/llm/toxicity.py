"""Toxicity by a string-kernel support vector machine with Nyström landmarks."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Labelled documents that a model is trained on, at most, how many of them are toxic, and the bytes of
# text they may have together.
TRAIN_DOCS, TRAIN_TOXIC, TRAIN_BYTES = 6_000, 2_000, 64 << 20
LANDMARKS = 300
# Words that a model is trained on, at most: of those that only toxic texts have, the most frequent; of
# clean texts, the most frequent, others at random, and in each round those most like toxic ones.
TOXIC_WORDS, COMMON_WORDS, OTHER_WORDS, HARD_WORDS = 3_000, 4_000, 8_000, 6_000
REJECT_SCORE = 0.7
# Trainings in a row, and the cost of a word on the wrong side.
ROUNDS, COST = 4, 4.0

# The kernel: three letters in order, with up to three others between or after the first,
# weighted by DECAY for each letter spanned.
SPAN, DECAY = 6, 0.5
_STEPS = [(j, k, DECAY ** (k + 1)) for k in range(2, SPAN) for j in range(1, k)]
_SIGNS = 32

# Words whose scores a task remembers, and texts scored together: both take memory beside the JVM's.
REMEMBERED, TEXTS = 100_000, 200

# Runs of more letters are read in overlapping stretches, as words may hide in them.
LONGEST, STRETCH, STEP = 48, 24, 12

# Signs written in place of letters.
_LOOKS_LIKE = str.maketrans("013457@$!", "oieastasi")
_SPACED = re.compile(r"(?<!\S)(?:\w\s){2,}\w(?!\S)")
_LETTERS = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> set[str]:
    """The distinct words of a text, lower-case, as a reader sees them.

    Signs inside a word go, signs that stand for letters become them, and single letters set
    apart by spaces join into a word. Of a run of more than LONGEST letters, which no word has,
    overlapping stretches count as words, so that what stands anywhere in it is seen.
    """
    text = (text or "").lower()
    text = _SPACED.sub(lambda m: "".join(m[0].split()), text)
    words = set(text.split())
    odd = [w for w in words if not w.isalpha()]
    words.difference_update(odd)
    for word in odd:
        parts = _LETTERS.findall(word.strip("!$@.,:;?").translate(_LOOKS_LIKE))
        words.add("".join(parts))
    runs = [w for w in words if len(w) > LONGEST]
    words.difference_update(runs)
    words.update(w[i:i + STRETCH] for w in runs for i in range(0, len(w) - STEP, STEP))
    words.discard("")
    return words


def _subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weighted three-letter subsequences as ``(word index, subsequence id, weight)``.

    Weights are scaled so that a word's squares sum to 1. The product of two words' weights,
    equal subsequences matched, is their kernel value.
    """
    texts = [f"^{w}$".encode("utf-16-le") for w in words]
    sizes = np.array([len(t) // 2 for t in texts])
    units = np.frombuffer(b"".join(texts), np.uint16)
    code = np.where((units >= 97) & (units <= 122), units - 96,
                    np.where(units == 94, 27, np.where(units == 36, 28, 29 + units % 3)))
    code = code.astype(np.int64)
    owner = np.repeat(np.arange(len(words)), sizes)
    ends = np.cumsum(sizes)[owner]
    at = np.arange(len(code))
    ids, owners, weights = [], [], []
    for j, k, weight in _STEPS:
        i = at[at + k < ends]
        ids.append((code[i] * _SIGNS + code[i + j]) * _SIGNS + code[i + k])
        owners.append(owner[i])
        weights.append(np.full(len(i), weight))
    word, weight = np.concatenate(owners), np.concatenate(weights)
    length = np.sqrt(np.bincount(word, weight ** 2, len(words)))
    return word, np.concatenate(ids), weight / length[word]


class ToxicWords:
    """Scores words by a support vector machine over the kernel, texts by their worst words.

    The machine is linear in the kernel values with the landmarks, so a word's score is the
    product of its subsequence weights with one table of fixed size.
    """

    def __init__(self, table: np.ndarray, bias: float, scale: tuple[float, float]):
        self.table, self.bias, self.scale, self.known = table, bias, scale, {}

    def word_scores(self, words: list[str]) -> np.ndarray:
        scores = np.empty(len(words))
        for i in range(0, len(words), 4096):
            part = words[i:i + 4096]
            word, sub, weight = _subsequences(part)
            scores[i:i + 4096] = np.bincount(word, weight * self.table[sub], len(part)) + self.bias
        return scores

    def worst(self, texts: list[str | None]) -> np.ndarray:
        """Each text's highest word score; -3, less than any word's, without words."""
        each = [words_of(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = list(set().union(*each).difference(self.known))
        self.known.update(zip(new, self.word_scores(new).tolist()))
        return np.array([max(map(self.known.__getitem__, words), default=-3.0) for words in each])

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The chance, 0 to 1, that each text is labelled toxic."""
        return 1 / (1 + np.exp(-(self.worst(texts) * self.scale[0] + self.scale[1])))


def _svm(rows: np.ndarray, labels: np.ndarray, weights: np.ndarray, cost: float) -> np.ndarray:
    """Weights of a squared-hinge machine, by Newton steps; the last column of ``rows`` is 1."""
    found = np.zeros(rows.shape[1])
    ridge = np.eye(rows.shape[1])
    ridge[-1, -1] = 1e-3
    for _ in range(12):
        inside = np.flatnonzero(labels * (rows @ found) < 1)
        curve, slope = ridge.copy(), np.zeros(rows.shape[1])
        for i in range(0, len(inside), 4096):  # in parts, as copies of all rows would take much memory
            at = inside[i:i + 4096]
            part = rows[at]
            scaled = part * (cost * weights[at, None]).astype(np.float32)
            curve += scaled.T @ part
            slope += scaled.T @ labels[at].astype(np.float32)
        step = np.linalg.solve(curve, slope)
        if np.abs(step - found).max() < 1e-6:
            break
        found = step
    return found


def _logistic(rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
    rows = np.hstack([rows, np.ones((len(rows), 1))])
    found = np.zeros(rows.shape[1])
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(rows @ found, -30, 30)))
        slope = rows.T @ (labels - chance) - 1e-2 * found
        curve = (rows * (chance * (1 - chance))[:, None]).T @ rows + 1e-2 * np.eye(len(found))
        found = found + np.linalg.solve(curve, slope)
    return found


def train(texts: list[str | None], labels: list[int], landmarks: int = LANDMARKS,
          seed: int = 0) -> ToxicWords:
    """Learn which words make a text toxic from texts labelled as a whole.

    Every word of a clean text is clean; of a toxic text, at least one word is toxic. The
    machine is first trained with the words that toxic texts have more often than clean ones,
    then again with each toxic text's worst words, as the machine sees them, against the clean
    words that it takes for toxic. Landmarks are
    words drawn from both kinds. How many words of each kind a machine learns from is bounded by the
    constants above; scoring has no such bound. Every fourth text is kept from the machine, and the chances
    that scores stand for are fitted there. Without texts of both kinds every text scores 0.
    """
    taught = [(text, label) for i, (text, label) in enumerate(zip(texts, labels)) if i % 4]
    toxic = [words_of(text) for text, label in taught if label]
    n_clean = len(taught) - len(toxic)
    if not toxic or not n_clean:
        return ToxicWords(np.zeros(_SIGNS ** 3), 0.0, (0.0, -30.0))
    in_toxic, in_clean = Counter(), Counter()
    for words in toxic:
        in_toxic.update(words)
    for text, label in taught:
        if not label:
            in_clean.update(words_of(text))
    rng = np.random.default_rng(seed)
    suspects = sorted((w for w in in_toxic if w not in in_clean), key=lambda w: (-in_toxic[w], w))
    innocent = sorted(in_clean, key=lambda w: (-in_clean[w], w))
    rare = [innocent[i] for i in rng.permutation(len(innocent))[:OTHER_WORDS]]
    marks = suspects[:landmarks // 2] + rare[:landmarks // 2]
    word, part, weight = _subsequences(marks)
    by_part = np.zeros((_SIGNS ** 3, len(marks)), np.float32)
    np.add.at(by_part, (part, word), weight)
    values, vectors = np.linalg.eigh((by_part.T @ by_part).astype(float))
    root = (vectors / np.sqrt(np.maximum(values, 1e-3))).astype(np.float32)

    def mapped(words: list[str]) -> np.ndarray:
        """Kernel values with the landmarks, turned so that products approximate the kernel."""
        rows = np.empty((len(words), len(marks)), np.float32)
        for i in range(0, len(words), 50):
            chunk = words[i:i + 50]
            word, part, weight = _subsequences(chunk)
            order = np.argsort(word, kind="stable")
            starts = np.searchsorted(word[order], np.arange(len(chunk)))
            values = by_part[part[order]] * weight[order, None].astype(np.float32)
            rows[i:i + 50] = np.add.reduceat(values, starts)
        return np.hstack([rows @ root, np.ones((len(words), 1), np.float32)])

    negatives = list(dict.fromkeys(innocent[:COMMON_WORDS] + rare))
    rows = mapped(negatives)
    # So many toxic texts, and no clean one, have a word by chance once in 100,000 words.
    telling = np.log(1e-5) / np.log(len(toxic) / (len(toxic) + n_clean))
    certain = {w: in_toxic[w] for w in suspects if in_toxic[w] >= telling}
    picked = {w: in_toxic[w] for w in suspects[:TOXIC_WORDS]}
    for turn in range(ROUNDS):
        positives = sorted(picked)
        signs = np.r_[np.ones(len(positives)), -np.ones(len(negatives))]
        times = np.array([min(picked[w], 50) for w in positives]
                         + [min(in_clean[w], 50) for w in negatives], float)
        found = _svm(np.vstack([mapped(positives), rows]), signs, times, COST)
        model = ToxicWords(by_part @ (root @ found[:-1]), found[-1], (1.0, 0.0))
        if turn == ROUNDS - 1:
            break
        picked = Counter(certain)
        for words in toxic:
            own = sorted(w for w in words if w not in in_clean and w not in certain)
            if own:
                scores = model.word_scores(own)
                least = 0.5 if not certain.keys().isdisjoint(words) else min(0.5, scores.max())
                picked.update(w for w, s in zip(own, scores) if s >= least)
        scores = model.word_scores(innocent)
        known = set(negatives)
        hard = [innocent[i] for i in np.argsort(-scores, kind="stable")[:HARD_WORDS] if scores[i] > -1]
        hard = [w for w in hard if w not in known]
        if hard:
            negatives, rows = negatives + hard, np.vstack([rows, mapped(hard)])
    kept = texts[::4]
    worst = np.concatenate([model.worst(kept[i:i + TEXTS]) for i in range(0, len(kept), TEXTS)])
    scale = _logistic(worst[:, None], np.array(labels[::4], float))
    return ToxicWords(model.table, model.bias, tuple(scale))


def held_out(doc_id: Column) -> Column:
    """Documents that no model learns from: one third, by the CRC-32 of the id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train_on_labels(documents: DataFrame, labels: DataFrame, train_docs: int = TRAIN_DOCS,
                    train_toxic: int = TRAIN_TOXIC, train_bytes: int = TRAIN_BYTES) -> ToxicWords:
    """Train on a bounded sample of ``labels (doc_id, toxic)`` outside the held-out third.

    At most ``train_docs`` documents, of them at most ``train_toxic`` toxic, are taken in the
    order of a hash of their ids, so the same tables give the same model. Those that would bring
    their texts to more than ``train_bytes`` bytes are passed over. Rows with a NULL id or label are
    left out. One task trains; only the finished model, of fixed size, comes to the driver.
    """
    known = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()
                          & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    draw = F.xxhash64("doc_id")
    parts = [known.where(F.col("toxic") == kind).orderBy(draw, "doc_id").limit(n)
             for kind, n in ((1, train_toxic), (0, train_docs - train_toxic))]
    sample = parts[0].unionByName(parts[1])
    rows = (documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .groupBy("doc_id").agg(F.max("text").alias("text"), F.max("toxic").alias("toxic"))
            .select(F.coalesce("text", F.lit("")).alias("text"), "toxic", draw.alias("at")))

    def fit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts, marks, left = [], [], train_bytes
        for frame in frames:
            for text, toxic in zip(frame["text"], frame["toxic"]):
                size = len(text.encode())
                if size <= left:
                    left -= size
                    texts.append(text)
                    marks.append(toxic)
        model = train(texts, marks)
        yield pd.DataFrame({"table": [model.table], "bias": [model.bias], "scale": [list(model.scale)]})

    model = (rows.repartition(1).sortWithinPartitions("at")
             .mapInPandas(fit, "table array<double>, bias double, scale array<double>").first())
    if model is None:  # without labelled documents there is no task
        return train([], [])
    return ToxicWords(np.array(model.table), model.bias, tuple(model.scale))


def _scorer(model: ToxicWords) -> Callable[[str], Column]:
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            parts = [model.scores(texts.iloc[i:i + TEXTS].tolist())
                     for i in range(0, len(texts), TEXTS)]
            yield pd.Series(np.concatenate(parts) if parts else np.empty(0))
    return score


def score_toxicity(documents: DataFrame, model: ToxicWords, reject: float = REJECT_SCORE
                   ) -> DataFrame:
    """``documents`` with ``score`` (0 to 1) and ``predicted`` (1 from ``reject`` on).

    Every row is kept and scored by its whole text; a NULL or empty text scores as one without
    words. Columns named like the new ones are replaced.
    """
    return (documents.withColumn("score", _scorer(model)("text"))
            .withColumn("predicted", (F.col("score") >= reject).cast("int")))


def without_toxic(documents: DataFrame, model: ToxicWords, reject: float = REJECT_SCORE) -> DataFrame:
    """The rows of ``documents`` that score below ``reject``, with their columns as they are."""
    return documents.where(_scorer(model)("text") < reject)


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of the whole ``documents`` table, learnt from ``labels``."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    model = train_on_labels(documents, spark.read.parquet(f"{tables}/labels.parquet"))
    return (score_toxicity(documents.select("doc_id", "text"), model)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted"))
