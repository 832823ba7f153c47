"""Language of whole texts by a bidirectional gated recurrent network over bytes.

A text is read in windows.  In each window one layer runs forwards and one
backwards over the bytes; at every position both states together give a
probability for each language.  A text's probabilities are the means over all
its positions.  The network is trained in numpy by backpropagation through
time on a bounded sample of labelled texts, then applied where the texts lie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.words import text_slices

TEXTS_PER_LANGUAGE = 600  # at most this many labelled texts of each language are sampled,
SAMPLE_LETTERS = 320  # and a stretch of this length from a random place in each
WINDOW = 64
STATES = 8
ROUNDS = 12
UNKNOWN = "und"


class ByteNetwork:
    """Weights and passes of the network; all arrays are (time, window, unit)."""

    def __init__(self, languages: list[str], states: int = STATES, seed: int = 7):
        random = np.random.default_rng(seed)
        self.languages, self.states = languages, states

        def draw(*shape, scale):
            return (random.standard_normal(shape) * scale).astype(np.float32)

        # Per direction: what each byte and each state adds to the gate and to the candidate state.
        self.weights = {f"{name}{way}": value for way in "fb" for name, value in (
            ("byte", draw(256, 2 * states, scale=0.5)), ("state", draw(states, 2 * states, scale=0.3)),
            ("out", draw(states, len(languages), scale=0.3)))}
        self.weights["bias"] = np.zeros(len(languages), np.float32)

    def _run(self, windows: np.ndarray, way: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """States after each byte, gates and candidates; ``windows`` is (time, window)."""
        size = self.states
        byte, state = self.weights[f"byte{way}"].copy(), self.weights[f"state{way}"].copy()
        byte[:, :size] *= 0.5  # a logistic gate is a tanh of half its input
        state[:, :size] *= 0.5
        steps, count = windows.shape
        hidden = np.zeros((steps + 1, count, size), np.float32)
        acts = np.empty((steps, count, 2 * size), np.float32)
        for t in range(steps):
            act = acts[t]
            np.matmul(hidden[t], state, out=act)
            act += byte[windows[t]]
            np.tanh(act, out=act)
            gate = act[:, :size]
            gate += 1
            gate *= 0.5
            np.subtract(act[:, size:], hidden[t], out=hidden[t + 1])
            hidden[t + 1] *= gate
            hidden[t + 1] += hidden[t]
        return hidden, acts[:, :, :size], acts[:, :, size:]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Language probabilities at every position."""
        ahead, back = self._run(windows, "f")[0][1:], self._run(windows[::-1], "b")[0][:0:-1]
        return self._softmax(ahead @ self.weights["outf"] + back @ self.weights["outb"] + self.weights["bias"])

    @staticmethod
    def _softmax(logits: np.ndarray) -> np.ndarray:
        np.exp(np.clip(logits, -30, 30, out=logits), out=logits)
        logits /= logits.sum(-1, keepdims=True)
        return logits

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over all positions, by backpropagation through time."""
        runs = {"f": self._run(windows, "f"), "b": self._run(windows[::-1], "b")}
        states = {"f": runs["f"][0][1:], "b": runs["b"][0][:0:-1]}
        error = self._softmax(states["f"] @ self.weights["outf"] + states["b"] @ self.weights["outb"] + self.weights["bias"])
        error[:, np.arange(len(labels)), labels] -= 1
        error /= error.shape[0] * error.shape[1]
        found = {"bias": error.sum((0, 1))}
        for way in "fb":
            found[f"out{way}"] = np.tensordot(states[way], error, ((0, 1), (0, 1)))
            hidden, gate, candidate = runs[way]
            order = windows if way == "f" else windows[::-1]
            outward = (error if way == "f" else error[::-1]) @ self.weights[f"out{way}"].T
            recurrent = self.weights[f"state{way}"]
            carried = np.zeros_like(hidden[0])
            inputs = np.empty((*windows.shape, 2 * self.states), np.float32)
            for t in range(len(order) - 1, -1, -1):
                carried = carried + outward[t]
                inputs[t, :, :self.states] = carried * (candidate[t] - hidden[t]) * gate[t] * (1 - gate[t])
                inputs[t, :, self.states:] = carried * gate[t] * (1 - candidate[t] ** 2)
                carried = carried * (1 - gate[t]) + inputs[t] @ recurrent.T
            found[f"state{way}"] = np.tensordot(hidden[:-1], inputs, ((0, 1), (0, 1)))
            flat = inputs.reshape(-1, 2 * self.states)
            found[f"byte{way}"] = np.stack([np.bincount(order.ravel(), flat[:, k], 256) for k in range(2 * self.states)], 1)
        return found

    def train(self, windows: np.ndarray, labels: np.ndarray, rounds: int = ROUNDS, batch: int = 128, rate: float = 0.01, seed: int = 7) -> None:
        """Adam over shuffled batches; ``windows`` is (window, time)."""
        random = np.random.default_rng(seed)
        means = {name: np.zeros_like(value) for name, value in self.weights.items()}
        squares = {name: np.zeros_like(value) for name, value in self.weights.items()}
        step, steps = 0, max(1, rounds * -(-len(labels) // batch))
        for _ in range(rounds):
            order = random.permutation(len(labels))
            for first in range(0, len(order), batch):
                some = order[first:first + batch]
                step += 1
                pace = rate * (1 - step / (steps + 1)) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
                for name, slope in self.gradients(np.ascontiguousarray(windows[some].T), labels[some]).items():
                    means[name] += 0.1 * (slope - means[name])
                    squares[name] += 0.001 * (slope ** 2 - squares[name])
                    self.weights[name] -= (pace * means[name] / (np.sqrt(squares[name]) + 1e-8)).astype(np.float32)

    def text_probabilities(self, data: np.ndarray, offsets: np.ndarray, batch: int = 1024) -> np.ndarray:
        """Mean probabilities over all bytes of each text."""
        lengths = np.diff(offsets)
        counts = -(-lengths // WINDOW)
        owner = np.repeat(np.arange(len(lengths)), counts)
        starts = offsets[:-1][owner] + WINDOW * (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts))
        held = np.minimum(offsets[1:][owner] - starts, WINDOW)
        sums = np.zeros((len(lengths), len(self.languages)))
        padded = np.append(data, np.full(WINDOW, 0x20, np.uint8))
        for first in range(0, len(owner), batch):
            part = slice(first, first + batch)
            windows = padded[starts[part] + np.arange(WINDOW)[:, None]]
            inside = np.arange(WINDOW)[:, None] < held[part]
            windows[~inside] = 0x20
            found = np.einsum("twl,tw->wl", self.probabilities(windows), inside.astype(np.float32))
            np.add.at(sums, owner[part], found)
        return sums / np.maximum(lengths, 1)[:, None]


def labelled_sample(documents: DataFrame, text_column: str, label_column: str) -> DataFrame:
    """At most ``TEXTS_PER_LANGUAGE`` stretches of text per language, picked by a hash of the text."""
    rows = documents.where(F.col(label_column).isNotNull() & (F.length(text_column) > 0)).select(
        F.col(label_column).alias("label"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("place"))
    counts = rows.groupBy("label").agg(F.count("*").alias("texts")).withColumnRenamed("label", "counted")
    share = F.least(F.lit(1.0), 2.0 * TEXTS_PER_LANGUAGE / F.col("texts"))  # some to spare; the rank below cuts the rest
    near = rows.join(F.broadcast(counts), F.col("label") == F.col("counted")).where(F.pmod("place", F.lit(1 << 20)) < share * (1 << 20))
    start = F.pmod(F.shiftright("place", 20), F.greatest(F.length("text") - SAMPLE_LETTERS, F.lit(1))).cast("int") + 1
    near = near.select("label", "place", F.substring("text", start, F.lit(SAMPLE_LETTERS)).alias("stretch"))
    rank = F.row_number().over(Window.partitionBy("label").orderBy("place", "stretch"))
    return near.withColumn("rank", rank).where(F.col("rank") <= TEXTS_PER_LANGUAGE).select("label", "stretch")


def train_network(documents: DataFrame, text_column: str = "text", label_column: str = "lang") -> ByteNetwork | None:
    """Fit the network on a sample of the labelled rows; None if there are none."""
    sample = labelled_sample(documents, text_column, label_column).toPandas().sort_values(["label", "stretch"])
    if not len(sample):
        return None
    network = ByteNetwork(sorted(sample["label"].unique()))
    windows, labels = [], []
    for label, stretch in zip(sample["label"], sample["stretch"]):
        data = np.frombuffer(stretch.encode("utf-8"), np.uint8)
        for first in range(0, max(len(data) - WINDOW // 2, 1), WINDOW):
            windows.append(np.pad(data[first:first + WINDOW], (0, WINDOW - len(data[first:first + WINDOW])), constant_values=0x20))
            labels.append(network.languages.index(label))
    network.train(np.stack(windows), np.array(labels))
    return network


def label_languages(documents: DataFrame, network: ByteNetwork | None, text_column: str = "text",
                    columns: list[str] = ("doc_id",)) -> DataFrame:
    """Return ``columns`` of every row with its lang_pred and score.

    ``score`` is the mean probability of the chosen language over all bytes.
    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if there is no network.  Repeated rows get equal results, and
    ties go to the language first in order.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lettered = pc.fill_null(pc.match_substring_regex(batch.column(1), r"\pL"), False).to_numpy(zero_copy_only=False)
            for first, end, data, offsets in text_slices(batch.column(1)):
                known = lettered[first:end] & (network is not None)
                names, scores = np.full(end - first, UNKNOWN, object), np.zeros(end - first)
                if known.any():
                    found = network.text_probabilities(data, offsets)
                    names[known] = np.array(network.languages, object)[found.argmax(1)[known]]
                    scores[known] = np.minimum(found.max(1)[known], 1)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), pa.array(names, pa.string()), pa.array(scores)],
                                                 names=["carried", "lang_pred", "score"])

    rows = documents.select(F.struct(*columns).alias("carried"), F.col(text_column).alias("text"))
    kind = rows.schema["carried"].dataType.simpleString()
    found = rows.mapInArrow(label, f"carried {kind}, lang_pred string, score double")
    return found.select("carried.*", "lang_pred", "score")


def held_out_rows(id_column: str, parts: int, part: int) -> Column:
    """True for one part in ``parts`` of the rows, by the crc32 of the id as text."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % parts == part
