"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its features describe its own characters and words and those of the
lines before and after it; neighbouring labels depend on each other. The forward-backward
probabilities of "good", weighted by line length, give a document's raw quality, and a logistic
curve turns that into the probability that the document is labelled good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from loglake.llm.shingles import slices, word_hashes
from loglake.llm.work import table, with_python

SLICE_BYTES = 1 << 18
CHUNK_LINES = 64
MOST_LINES = 2048


def _class(chars: str) -> np.ndarray:
    known = np.zeros(256, np.float32)
    known[list(chars.encode())] = 1
    return known


CLASSES = np.stack([
    _class("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _class("abcdefghijklmnopqrstuvwxyz"), _class("0123456789"),
    _class(" \t"), _class(".,;:?'\"()-"), _class("!"), _class("#$%&*@^~+=_"), _class("|<>{}[]\\/"),
    (np.arange(256) >= 128).astype(np.float32)])
N_FEATURES = 3 * (len(CLASSES) + 4) + 1


def line_features(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and length of every line, and the number of lines of each text (at least one)."""
    data = np.frombuffer(b"\n".join(t or b"" for t in texts) + b"\n", np.uint8)
    ends = np.flatnonzero(data == 10)
    starts = np.concatenate(([0], ends[:-1] + 1))
    ends_of_text = np.cumsum([len(t or b"") + 1 for t in texts]) - 1
    lines = np.diff(np.searchsorted(ends, ends_of_text, "right"), prepend=0)
    length = (ends - starts).astype(np.float32)
    own = np.empty((len(ends), len(CLASSES) + 4), np.float32)
    for k, known in enumerate(CLASSES):
        own[:, k] = np.add.reduceat(known[data], starts) / np.maximum(length, 1)
    hashes, _ = word_hashes([data[:-1].tobytes()])
    space = (data == 32) | ((data >= 9) & (data <= 13))
    begins = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    line = np.searchsorted(ends, begins)
    words = np.bincount(line, minlength=len(ends))
    again = np.bincount(line[1:], (hashes[1:] == hashes[:-1]) & (line[1:] == line[:-1]), minlength=len(ends))
    own[:, -4] = again / np.maximum(words, 1)
    own[:, -3] = np.minimum(length / np.maximum(words, 1), 30) / 10
    own[:, -2] = np.log1p(length) / 5
    own[:, -1] = length == 0
    first = np.cumsum(lines) - lines
    before, after = np.roll(own, 1, 0), np.roll(own, -1, 0)
    before[first] = 0
    after[first + lines - 1] = 0
    return np.hstack([own, before, after, np.ones((len(own), 1), np.float32)]), length + 1, lines


@dataclass
class LineModel:
    """Weights of label "good" per feature, a score for equal neighbours, and the final curve."""

    weights: np.ndarray
    stay: float = 0.0
    slope: float = 1.0
    offset: float = 0.0

    def marginals(self, scores: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per line the probability of good; per line that it equals the next line's label."""
        first = np.cumsum(lines) - lines
        order = np.argsort(-lines, kind="stable")
        starts, left = first[order], lines[order]
        forward, backward = scores.astype(float).copy(), np.zeros(len(scores))
        for t in range(1, int(lines.max(initial=0))):  # all texts that have a line t move on together
            at = starts[: np.searchsorted(-left, -t, "left")] + t
            forward[at] += self._pass(forward[at - 1])
        for t in range(int(lines.max(initial=0)) - 2, -1, -1):
            at = starts[: np.searchsorted(-left, -(t + 1), "left")] + t
            backward[at] = self._pass(backward[at + 1] + scores[at + 1])
        good = _curve(forward + backward)
        a, b = forward[:-1], (backward + scores)[1:]
        same = np.logaddexp(a + b, 0) + self.stay
        return good, np.append(_curve(same - np.logaddexp(a, b)), 0.0)

    def _pass(self, odds: np.ndarray) -> np.ndarray:
        """Log odds that a neighbour's log odds lend to a line."""
        return np.logaddexp(odds + self.stay, 0) - np.logaddexp(odds, self.stay)

    def raw_quality(self, scores: np.ndarray, length: np.ndarray, lines: np.ndarray) -> np.ndarray:
        # Very long texts are several chains; a neighbour hundreds of lines away tells nothing.
        chains = np.full(int((-(-lines // MOST_LINES)).sum()), MOST_LINES)
        chains[np.cumsum(-(-lines // MOST_LINES)) - 1] = (lines - 1) % MOST_LINES + 1
        good, _ = self.marginals(scores, chains)
        starts = np.cumsum(lines) - lines
        return np.add.reduceat(good * length, starts) / np.add.reduceat(length, starts)

    def score(self, raw: np.ndarray) -> np.ndarray:
        return _curve(self.slope * raw + self.offset)

    def text_scores(self, texts: pa.Array) -> np.ndarray:
        """Score of every text. Features take several times a text's memory, so only a few texts have them at once."""
        parts = []
        for i, j in slices(pc.binary_length(texts).fill_null(0).to_pylist(), SLICE_BYTES):
            x, length, lines = line_features(texts[i:j].to_pylist())
            parts.append((x @ self.weights, length, lines))
        return self.score(self.raw_quality(*map(np.concatenate, zip(*parts)))) if parts else np.zeros(0)


def _curve(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _adam(start: np.ndarray, gradient, steps: int, rate: float) -> np.ndarray:
    at, mean, square = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for k in range(1, steps + 1):
        g = gradient(at)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        at -= rate * (mean / (1 - 0.9 ** k)) / (np.sqrt(square / (1 - 0.99 ** k)) + 1e-8)
    return at


def train(x: np.ndarray, length: np.ndarray, lines: np.ndarray, label: np.ndarray, steps: int = 200) -> LineModel:
    """Maximise the likelihood of line labels, each line taking its document's label, then fit the curve.

    Long documents count as several chains of at most 64 lines.
    """
    if not len(lines) or label.min() == label.max():
        share = float(label.mean()) if len(label) else 0.5
        return LineModel(np.zeros(N_FEATURES), 0.0, 0.0, float(np.log((share + 0.01) / (1.01 - share))))
    chains = np.concatenate([np.diff(np.append(np.arange(0, n, CHUNK_LINES), n)) for n in lines])
    truth = np.repeat(label, lines).astype(float)
    inner = np.ones(len(truth), bool)
    inner[np.cumsum(chains) - 1] = False
    each = np.repeat(1 / lines, lines)  # every document counts the same
    each /= each.sum()

    def gradient(w):
        good, same = LineModel(w[:-1], w[-1]).marginals(x @ w[:-1], chains)
        return np.append((each * (good - truth)) @ x + 1e-5 * w[:-1], (each * inner * (same - 1)).sum() + 1e-2 * w[-1])
    w = _adam(np.zeros(N_FEATURES + 1), gradient, steps, 0.1)
    model = LineModel(w[:-1], float(w[-1]))
    raw = model.raw_quality(x @ model.weights, length, lines)

    def curve(c):
        miss = _curve(c[0] * raw + c[1]) - label
        return np.array([(miss * raw).mean(), miss.mean()]) + 1e-4 * c
    model.slope, model.offset = map(float, _adam(np.array([1.0, 0.0]), curve, 600, 0.1))
    return model


def _features_of(batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        texts = batch.column(0).to_pylist()
        for i, j in slices((len(t or b"") for t in texts), SLICE_BYTES):
            x, length, lines = line_features(texts[i:j])
            at = np.cumsum(lines) - lines
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[a:a + n].tobytes() for a, n in zip(at, lines)]),
                 pa.array([length[a:a + n].tobytes() for a, n in zip(at, lines)]), batch.column(1)[i:j]], ["x", "length", "label"])


def fit_quality(docs: DataFrame, labels: DataFrame, most_docs: int = 6000, most_bytes: int = 50_000) -> LineModel:
    """Train on at most ``most_docs`` labelled documents of at most ``most_bytes`` bytes each.

    ``docs`` has doc_id and text, ``labels`` has doc_id and label (0 or 1). The sample is drawn by
    a hash of the id and is the only thing that reaches the driver, as line features.
    """
    spark = with_python(docs.sparkSession)
    body = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    chosen = labels.where("label IN (0, 1)").dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_docs)
    sample = (body.where(F.octet_length("text") <= most_bytes).join(F.broadcast(chosen), "doc_id")
              .select("text", F.col("label").cast("int").alias("label")))
    rows = sample.mapInArrow(_features_of, "x binary, length binary, label int").toArrow()
    if not len(rows):
        return train(np.zeros((0, N_FEATURES)), np.zeros(0), np.zeros(0, int), np.zeros(0))
    length = [np.frombuffer(b, np.float32) for b in rows.column("length").to_pylist()]
    x = np.concatenate([np.frombuffer(b, np.float32) for b in rows.column("x").to_pylist()]).reshape(-1, N_FEATURES)
    return train(x, np.concatenate(length), np.array([len(n) for n in length]), rows.column("label").to_numpy())


def quality_scores(docs: DataFrame, model: LineModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score``, the probability that the document is good, for every row.

    Whole texts are read; a null or empty text is one empty line. Other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.text_scores(batch.column(1)))], ["doc_id", "score"])
    with_python(docs.sparkSession)
    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("binary")).mapInArrow(run, "doc_id long, score double")


def keep_good(docs: DataFrame, model: LineModel, least: float = 0.3, text_col: str = "text") -> DataFrame:
    """The rows whose quality reaches ``least``, with all their columns.

    Scores are computed beside the rows in the same tasks, so nothing is joined or shuffled.
    """
    at = [name.lower() for name in docs.columns].index(text_col.lower())

    def run(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            score = model.text_scores(batch.column(at).cast(pa.binary()))
            yield batch.filter(pa.array(score >= least))
    with_python(docs.sparkSession)
    return docs.mapInArrow(run, docs.schema)


def held_out(id_col: str, folds: int):
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == 0


def document_model(docs: DataFrame, labels: DataFrame) -> LineModel:
    """A model of ``labels.quality`` from the four fifths of ids that are not held out."""
    return fit_quality(docs.select("doc_id", "text"), labels.where(~held_out("doc_id", 5)).select("doc_id", F.col("quality").alias("label")))


def document_quality(spark: SparkSession, sf_dir: str, least: float = 0.3) -> DataFrame:
    """Quality of every document, and whether it reaches ``least``."""
    docs = table(spark, sf_dir, "documents")
    scores = quality_scores(docs, document_model(docs, table(spark, sf_dir, "labels")))
    return scores.select("doc_id", held_out("doc_id", 5).alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))
