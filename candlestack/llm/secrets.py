"""Secret scans: patterns for known forms, and a character network for all other candidates.

Three patterns find assignments, access keys and hexadecimal strings.  Every
other long run of key characters that holds a digit is a candidate, and a
small convolutional network reads its characters and those around it.  The
network is trained on known findings and a sample of the corpus's own.  Its
threshold finds a required share of all labelled secrets outside that sample,
with the words hidden that announce them, and is no higher than harmless runs
require.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlestack.llm import known_findings
from candlestack.llm import text as T

ASSIGN = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
#: Kinds in the order in which spans with the same start are listed; the last is the network's.
KINDS = ("assign", "access", "hex", "network")

DIGIT = re.compile("[0-9]")
RUN = re.compile("[A-Za-z0-9+/_=-]+")
KEY_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-")
LEAST_RUN = 16

BEFORE, VALUE, AFTER = 24, 40, 8
#: The network reads so many characters at once, and a longer window in views that start so far apart.
VIEW, STRIDE = BEFORE + VALUE + AFTER, VALUE // 2
#: Labelled findings used to fit the network, at most, and the share of secrets its threshold must find.
SAMPLE, RECALL = 6000, 0.95
#: Steps in which scores are counted, and the share of harmless runs that may pass before the threshold rises above a half.
STEPS, HARMLESS = 1 << 16, 0.001
#: Unannounced runs that look like this may be keys, so they are no examples of harmless ones: capital and small
#: letters and digits without a break, or letters and digits in turn.
KEY_LIKE = (r"(?=[A-Za-z0-9+]*[a-z])(?=[A-Za-z0-9+]*[A-Z])(?=[A-Za-z0-9+]*[0-9])[A-Za-z0-9+]{16}|([A-Za-z]+[0-9]+){4}")
#: A candidate that a pattern for announced secrets covers; an example, and no span of its own.
EXAMPLE = 4

Span = tuple[int, int, int]


def base_spans(text: str) -> list[Span]:
    """The spans ``(start, kind, end)`` of the three patterns, in order."""
    found = []
    lower = text.lower()
    if any(w in lower for w in ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m.group(2)) >= 12]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def candidates(text: str) -> list[tuple[int, int]]:
    """Whole runs of at least 16 key characters with a digit among them."""
    found, position = [], 0
    while digit := DIGIT.search(text, position):
        start = digit.start()
        while start > position and text[start - 1] in KEY_CHARS:
            start -= 1
        position = RUN.match(text, start).end()
        if position - start >= LEAST_RUN:
            found.append((start, position))
    return found


def unjudged(text: str, base: list[Span]) -> list[Span]:
    """Candidates that the network must judge (kind 3), less what base spans hold of them, and labelled secrets."""
    covered = []  # the text under base spans, as separate ranges in order
    for start, kind, end in base:
        if covered and start <= covered[-1][1]:
            covered[-1] = (covered[-1][0], max(end, covered[-1][1]), covered[-1][2] or kind < 2)
        else:
            covered.append((start, end, kind < 2))
    found, at = [], 0
    for start, end in candidates(text):
        while at < len(covered) and covered[at][1] <= start:
            at += 1
        inside = at
        while inside < len(covered) and covered[inside][0] < end:
            low, high, announced = covered[inside]
            if low <= start and high >= end and announced:
                found.append((start, EXAMPLE, end))
            if low > start:
                found.append((start, 3, low))
            start = max(start, high)
            inside += 1
        if start < end:
            found.append((start, 3, end))
    return [f for f in found if f[2] - f[0] >= LEAST_RUN and DIGIT.search(text, f[0], f[2])]


def window(text: str, start: int, end: int) -> str:
    """A whole candidate with the characters before and after it, filled up to the length of a view."""
    return (text[max(0, start - BEFORE):start].rjust(BEFORE, "\0") + text[start:end].ljust(VALUE, "\0")
            + text[end:end + AFTER].ljust(AFTER, "\0"))


def views(window: str) -> list[str]:
    """Overlapping views that cover a window to its end."""
    last = len(window) - VIEW
    return [window[i:i + VIEW] for i in (*range(0, last, STRIDE), last)]


@dataclass
class Network:
    """Character embeddings, one convolution, pooling by part of the window, and a logistic output."""

    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    scale: tuple[float, float] = (1.0, 0.0)
    threshold: float = 1.0

    WIDTH = 5

    @classmethod
    def fresh(cls, size: int = 8, count: int = 24, seed: int = 5) -> Network:
        rng = np.random.default_rng(seed)
        return cls(rng.normal(0, 0.5, (128, size)), rng.normal(0, 0.2, (cls.WIDTH * size, count)),
                   np.zeros(count), np.zeros(3 * count + 1))

    @staticmethod
    def codes(views: list[str]) -> np.ndarray:
        """Characters as numbers below 128; all beyond ASCII are one."""
        flat = np.frombuffer("".join(views).encode("utf-32-le"), dtype=np.uint32)
        return np.minimum(flat, 127).astype(np.int64).reshape(len(views), VIEW)

    def _forward(self, codes: np.ndarray):
        chars = self.embedding[codes]
        n = codes.shape[1] - self.WIDTH + 1
        strips = np.concatenate([chars[:, i:i + n] for i in range(self.WIDTH)], axis=2)
        active = np.maximum(strips @ self.filters + self.bias, 0)
        edges = (0, BEFORE - self.WIDTH + 1, BEFORE + VALUE - self.WIDTH + 1, n)
        peaks = [active[:, a:b].argmax(axis=1) + a for a, b in zip(edges, edges[1:])]
        pooled = [np.take_along_axis(active, p[:, None], axis=1)[:, 0] for p in peaks]
        features = np.concatenate([*pooled, np.ones((len(codes), 1))], axis=1)
        return strips, peaks, features, features @ self.output

    def scores(self, windows: list[str]) -> np.ndarray:
        """The calibrated probability that each window holds a secret, the highest of its views."""
        if not windows:
            return np.zeros(0)
        seen = [views(w) for w in windows]
        flat = [v for some in seen for v in some]
        logits = np.concatenate([self._forward(self.codes(flat[i:i + 512]))[3] for i in range(0, len(flat), 512)])
        chances = 1 / (1 + np.exp(-(self.scale[0] * logits + self.scale[1])))
        return np.maximum.reduceat(chances, np.cumsum([0, *map(len, seen[:-1])]))

    def fit(self, codes: np.ndarray, labels: np.ndarray, epochs: int = 8, rate: float = 0.01, seed: int = 6) -> None:
        """Adam over shuffled batches of the logistic loss, both labels weighing the same."""
        rng = np.random.default_rng(seed)
        weights = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9))
        names, step = ("embedding", "filters", "bias", "output"), 0
        first, second = ({n: np.zeros_like(getattr(self, n)) for n in names} for _ in range(2))
        for _ in range(epochs):
            order = rng.permutation(len(codes))
            for i in range(0, len(order), 128):
                rows = order[i:i + 128]
                step += 1
                for name, slope in zip(names, self._slopes(codes[rows], labels[rows], weights[rows])):
                    first[name] = 0.9 * first[name] + 0.1 * slope
                    second[name] = 0.999 * second[name] + 0.001 * slope ** 2
                    move = first[name] / (1 - 0.9 ** step) / (np.sqrt(second[name] / (1 - 0.999 ** step)) + 1e-8)
                    setattr(self, name, getattr(self, name) - rate * move)

    def _slopes(self, codes: np.ndarray, labels: np.ndarray, weights: np.ndarray):
        strips, peaks, features, logits = self._forward(codes)
        error = weights * (1 / (1 + np.exp(-logits)) - labels) / len(codes)
        back = error[:, None] * self.output[None, :-1]
        count, rows = len(self.bias), np.arange(len(codes))
        filters, bias, embedding = np.zeros_like(self.filters), np.zeros_like(self.bias), np.zeros_like(self.embedding)
        for part, peak in enumerate(peaks):
            flows = back[:, part * count:(part + 1) * count] * (features[:, part * count:(part + 1) * count] > 0)
            strip = strips[rows[:, None], peak]
            filters += np.einsum("rfs,rf->sf", strip, flows)
            bias += flows.sum(axis=0)
            chars = (flows[:, :, None] * self.filters.T[None]).reshape(len(codes), count, self.WIDTH, -1)
            places = codes[rows[:, None, None], peak[:, :, None] + np.arange(self.WIDTH)]
            np.add.at(embedding, places, chars)
        return embedding, filters, bias, features.T @ error


def train(windows: list[str], labels: list[bool], recall: float = RECALL) -> Network | None:
    """Fit a network to windows of one view, calibrate it and set its threshold; None with under ten findings of either label.

    Every fourth finding of a label is kept aside for calibration.  A third of
    the others are also shown without the text before them, so that the network learns
    the look of a secret and not only the words that announce it.
    """
    labels = np.array(labels, dtype=float)
    if min(labels.sum(), len(labels) - labels.sum()) < 10:
        return None
    codes = Network.codes(windows)
    place = np.where(labels == 1, np.cumsum(labels), np.cumsum(1 - labels)).astype(int)  # among those of its label
    aside, bare = place % 4 == 0, place % 4 == 1
    hidden = codes[bare]
    hidden[:, :BEFORE] = 0
    network = Network.fresh()
    network.fit(np.concatenate([codes[~aside], hidden]), np.concatenate([labels[~aside], labels[bare]]))
    logits, truth = network._forward(codes[aside])[3], labels[aside]
    network.scale = _calibrated(logits, truth)
    secrets = np.sort(network.scores([w for w, a in zip(windows, aside) if a])[truth == 1])
    if len(secrets):
        network.threshold = float(secrets[int((1 - recall) * len(secrets))])
    return network


def _calibrated(logits: np.ndarray, truth: np.ndarray) -> tuple[float, float]:
    """Scale and shift that make the scores probabilities, by Newton steps on the logistic loss."""
    x = np.stack([logits / max(1.0, np.abs(logits).max()), np.ones_like(logits)], axis=1)
    w = np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), x.T @ (p - truth) + 0.01 * w)
    return float(w[0] / max(1.0, np.abs(logits).max())), float(w[1])


def _found(text: str) -> list[dict]:
    """Base spans, and candidates with their windows."""
    base = base_spans(text)
    return ([{"start": s, "kind": k, "end": e, "window": None} for s, k, e in base]
            + [{"start": s, "kind": k, "end": e, "window": window(text, s, e)} for s, k, e in unjudged(text, base)])


FINDINGS = "array<struct<start:int,kind:int,end:int,window:string>>"


def findings(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id`` and ``found``: all base spans, and all candidates with their windows, of every text."""
    T.small_batches(docs.sparkSession)
    kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("window", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for t in batch["text"].to_pylist():
                t = t or ""
                rows.append(_found(t))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, kind)], names=["doc_id", "found"])
    plain = docs.select("doc_id", F.col(text).alias("text"))
    return plain.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, found {FINDINGS}")


def labelled(found: DataFrame) -> DataFrame:
    """``window, label`` of every candidate that is a secret by its pattern, or harmless because nothing speaks for a key."""
    rows = found.select(F.explode(F.filter("found", lambda f: f["kind"] >= 3)).alias("c")).select("c.window", (F.col("c.kind") == EXAMPLE).alias("label"))
    run = F.substr("window", F.lit(BEFORE + 1), F.length("window") - BEFORE - AFTER)
    return rows.where(F.col("label") | ~F.regexp_like(run, F.lit(KEY_LIKE)))


def known() -> tuple[list[str], list[bool]]:
    """Views and labels of the known findings; of a secret the view at its end."""
    rows = [(views(window(text, s, e))[-1], label) for text, label in known_findings.texts() for s, e in candidates(text)]
    return [r[0] for r in rows], [r[1] for r in rows]


def fit(found: DataFrame, sample: int = SAMPLE) -> Network:
    """Train on the known findings and at most ``sample`` labelled findings, half of each label, the least by hash.

    A quarter of all findings is never trained on.  These and the ones beyond
    the sample set the threshold.  Of a long finding one view is trained on.
    """
    spare = F.length("window") - VIEW
    view = F.substring("window", F.least(STRIDE * F.pmod("h", F.ceil(spare / STRIDE) + 1), spare).cast("int") + 1, F.lit(VIEW))
    hashed, rows, last = labelled(found).withColumn("h", F.xxhash64("window")), [], {}
    for label in (True, False):
        some = hashed.where((F.col("label") == label) & (F.pmod("h", F.lit(4)) != 0)).select(view.alias("window"), "h")
        taken = some.distinct().sort("h", "window").limit(sample // 2).collect()
        last[label] = taken[-1]["h"] if taken else 0
        rows += [(r["h"], r["window"], label) for r in taken]
    rows.sort()
    windows, labels = known()
    network = train(windows + [r[1] for r in rows], labels + [r[2] for r in rows])
    aside = (F.pmod("h", F.lit(4)) == 0) | (F.col("h") > F.when(F.col("label"), last[True]).otherwise(last[False]))
    network.threshold = threshold(hashed.where(aside).select("window", "label"), network)
    return network


def threshold(findings: DataFrame, network: Network, recall: float = RECALL, harmless: float = HARMLESS) -> float:
    """Where to part the scores of ``window, label``, the known findings among them, with nothing before any run.

    It finds at least the share ``recall`` of the secrets.  If a lower one would
    do, a half or the lowest that spares all but the share ``harmless`` of the others.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            windows = ["\0" * BEFORE + w[BEFORE:] for w in batch["window"].to_pylist()]
            steps = np.floor(network.scores(windows) * STEPS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(steps), batch["label"]], names=["step", "label"])
    own = findings.sparkSession.createDataFrame(list(zip(*known())), "window string, label boolean")
    counts = sorted(tuple(r) for r in findings.unionByName(own).mapInArrow(run, "step long, label boolean").groupBy("step", "label").count().collect())

    def quantile(label: bool, share: float) -> int:
        """The highest step that leaves at most ``share`` of the label's scores below."""
        some = [(step, n) for step, of, n in counts if of == label]
        below, total = 0, sum(n for _, n in some)
        for step, n in some:
            below += n
            if below > share * total:
                return step
        return some[-1][0]
    return min(quantile(True, 1 - recall), max(quantile(False, 1 - harmless) + 1, STEPS // 2)) / STEPS


def judged(found: list[dict], network: Network) -> list[Span]:
    """Base spans, and what the network takes for secrets beside them, in order."""
    base, others = ([f for f in found if low <= f["kind"] <= high] for low, high in ((0, 2), (3, 3)))
    scores = network.scores([f["window"] for f in others])
    return sorted((f["start"], f["kind"], f["end"]) for f in base + [f for f, p in zip(others, scores) if p >= network.threshold])


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """All secrets of every document: ``doc_id`` and ``spans``, structs of start, kind and end.

    Places are in characters, the end exclusive.  A null text counts as empty,
    repeated rows give repeated rows, and an empty table gives an empty one.
    The network learns from known findings and from the documents' own, so it
    judges every table.
    """
    found = T.saved(findings(docs, text), "secret-findings")
    network = fit(found)
    kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[{"start": s, "kind": k, "end": e} for s, k, e in judged(f, network)] for f in batch["found"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, kind)], names=["doc_id", "spans"])
    return found.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                                 "spans array<struct<start:int,kind:int,end:int>>")


def redact(docs: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; null texts stay null."""
    network = fit(T.saved(findings(docs, text), "secret-findings"))

    def clean(t: str | None) -> str | None:
        if not t:
            return t
        parts, position = [], 0
        for start, _, end in judged(_found(t), network):
            if start >= position:
                parts += [t[position:start], mark]
            position = max(position, end)
        return "".join([*parts, t[position:]]) if parts else t

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([clean(t) for t in batch[text].to_pylist()], pa.string())
            yield batch.set_column(batch.schema.get_field_index(text), text, texts)
    return docs.mapInArrow(run, docs.schema)


def as_text(spans, kinds: tuple[str, ...] = KINDS):
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in kinds])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
