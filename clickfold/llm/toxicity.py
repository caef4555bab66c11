"""Toxicity scores from the nearest labelled examples.

Every text is compared with labelled examples by exact TF-IDF cosine, and the
closest ones vote with a weight that falls with their distance. The votes are
calibrated against the labels, so a score reads as a probability, and the
neighbours behind it are returned as evidence.

Abuse is often a known stem with an invented ending, so a term is either a word
or the beginning of a longer word. Terms whose presence depends on the label, in
either direction, make up the vectors. Texts without such a term are compared on
all their words, with the examples that have none either.
"""

from __future__ import annotations

import hashlib
import math
import pickle
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfold.session import cut_lineage, small_batches

WORD = re.compile(r"\w+")
STEM_LENGTHS = (4, 5, 6, 7)
#: Examples in a block, and blocks that are opened before the first look at the bounds.
BLOCK, OPENED_FIRST = 64, 8
#: Labelled rows that an index is fitted on.
MAX_EXAMPLES = 20_000


def term_counts(text: str | None, heads: set[str] | None = None) -> Counter:
    """How often each term occurs in the whole text: words, and stems written
    with a hyphen. With ``heads``, only words that begin with one of these four letters count."""
    words = WORD.findall(text.lower()) if text else []
    if heads is not None:
        words = [w for w in words if w[:4] in heads]
    counts = Counter(words)
    for n in STEM_LENGTHS:
        counts.update(w[:n] + "-" for w in words if len(w) > n)
    return counts


def word_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of a text's distinct words, and how often each occurs."""
    words = WORD.findall(text.lower()) if text else []
    counts = Counter(words)
    digests = b"".join(hashlib.blake2b(w.encode("utf-8", "surrogatepass"), digest_size=8).digest() for w in counts)
    hashes = np.frombuffer(digests, dtype=np.uint64)
    order = np.argsort(hashes)
    return hashes[order], np.array(list(counts.values()), dtype=np.int32)[order]


class WordIndex:
    """Examples by all their words, for texts without telling terms. Words in more than a
    twentieth of the examples are columns of a dense matrix, the others have posting lists.

    Only the packed words of the examples travel; a task that searches lays out the rest."""

    def __init__(self, examples: list[tuple[int, int, np.ndarray, np.ndarray]]):
        self.ids = np.array([i for i, *_ in examples], dtype=np.int64)
        self.labels = np.array([y for _, y, *_ in examples], dtype=float)
        words, at = np.unique(np.concatenate([w for *_, w, _ in examples]), return_inverse=True)
        parts = (words, np.diff(at, prepend=0).astype(np.int32), np.concatenate([n for *_, n in examples]).astype(np.int32),
                 np.array([len(w) for *_, w, _ in examples], dtype=np.int32))
        self.packed = [(zlib.compress(part.tobytes(), 1), part.dtype.str) for part in parts]
        self.slope, self.shift = 1.0, 0.0

    def __getstate__(self) -> dict:
        return {name: getattr(self, name) for name in ("ids", "labels", "packed", "slope", "shift")}

    def lay_out(self) -> None:
        """Weights, posting lists and the dense matrix from the packed words."""
        self.words, steps, counts, sizes = (np.frombuffer(zlib.decompress(part), kind) for part, kind in self.packed)
        at, texts = np.cumsum(steps), np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        order = np.argsort(at, kind="stable")
        self.starts = np.searchsorted(at[order], np.arange(len(self.words) + 1))
        self.idf = np.log(1 + len(sizes) / np.diff(self.starts))
        weights = (1 + np.log(counts)) * self.idf[at]
        norms = np.sqrt(np.bincount(texts, weights * weights, len(sizes)))
        self.where, self.weights = texts[order], (weights / np.maximum(norms, 1e-12)[texts]).astype(np.float32)[order]
        common = np.flatnonzero(np.diff(self.starts) > len(sizes) / 20)
        self.column = np.full(len(self.words), -1)
        self.column[common] = np.arange(len(common))
        self.dense = np.zeros((len(common), len(sizes)), dtype=np.float32)
        for row, t in enumerate(common):
            part = slice(self.starts[t], self.starts[t + 1])
            self.dense[row, self.where[part]] = self.weights[part]

    def vector(self, words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions and unit TF-IDF weights of the words that the index knows."""
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        known = self.words[at] == words
        weights = (1 + np.log(counts[known])) * self.idf[at[known]]
        return at[known], weights / max(math.sqrt(weights @ weights), 1e-12)

    def nearest(self, texts: list[tuple[np.ndarray, np.ndarray]], k: int) -> Iterator[list[tuple[float, int]]]:
        """For every text the ``k`` examples of highest cosine, as (cosine, position)."""
        if texts and not hasattr(self, "dense"):
            self.lay_out()
        for first in range(0, len(texts), BLOCK):
            vectors = [self.vector(*x) for x in texts[first:first + BLOCK]]
            left = np.zeros((len(vectors), len(self.dense)), dtype=np.float32)
            for row, (t, w) in enumerate(vectors):
                left[row, self.column[t][self.column[t] >= 0]] = w[self.column[t] >= 0]
            for scores, (t, w) in zip(left @ self.dense, vectors):
                t, w = t[self.column[t] < 0], w[self.column[t] < 0]
                sizes = self.starts[t + 1] - self.starts[t]
                at = np.arange(sizes.sum()) + np.repeat(self.starts[t] - np.cumsum(sizes) + sizes, sizes)
                scores = scores + np.bincount(self.where[at], self.weights[at] * np.repeat(w, sizes), len(self.ids))
                scores = scores.round(6)
                least = np.partition(scores, -k)[-k] if len(scores) > k else 0.0
                best = np.flatnonzero((scores >= least) & (scores > 0))
                best = best[np.argsort(-scores[best], kind="stable")][:k]
                yield list(zip(scores[best].tolist(), best.tolist()))


@dataclass
class ExampleIndex:
    """An inverted index over labelled examples with the largest weight of each
    term in each block of 64 examples."""

    idf: dict[str, float]
    ids: np.ndarray
    labels: np.ndarray
    rows: dict[str, int]
    where: np.ndarray
    weights: np.ndarray
    starts: np.ndarray  # of each term and block, in ``where`` and ``weights``
    block_max: np.ndarray
    silent_rate: float
    slope: float = 1.0
    shift: float = 0.0
    heads: set[str] = field(default_factory=set)
    others: WordIndex | None = None

    def vector(self, counts: dict[str, int]) -> dict[str, float]:
        """The unit TF-IDF vector of a text over the index's terms."""
        raw = {t: (1 + math.log(n)) * self.idf[t] for t, n in counts.items() if t in self.idf}
        norm = math.sqrt(sum(w * w for w in raw.values()))
        return {t: w / norm for t, w in raw.items()}

    def nearest(self, vector: dict[str, float], k: int) -> list[tuple[float, int]]:
        """The ``k`` examples of highest cosine, as (cosine, position).

        Blocks are opened in the order of their upper bound, a few first and
        then more at a time. Once ``k`` cosines reach the next bound, no
        unopened block can hold a better one.
        """
        terms = np.array([self.rows[t] for t in vector if t in self.rows], dtype=int)
        weights = np.array([w for t, w in vector.items() if t in self.rows])
        if not len(terms):
            return []
        bound = weights @ self.block_max[terms]
        order = np.argsort(-bound, kind="stable")[:int((bound > 0).sum())]
        best, scores, at, step = np.array([], dtype=int), np.array([]), 0, OPENED_FIRST
        while at < len(order) and not (len(best) == k and scores[-1] >= bound[order[at]] - 1e-12):
            blocks = order[at:at + step]
            first = self.starts[terms][:, blocks]
            sizes = (self.starts[terms][:, blocks + 1] - first).ravel()
            found = np.repeat(first.ravel() - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            total = np.bincount(self.where[found], self.weights[found] * np.repeat(np.repeat(weights, len(blocks)), sizes))
            new = np.flatnonzero(total)
            best, scores = np.concatenate([best, new]), np.concatenate([scores, total[new]])
            top = np.lexsort((best, -scores))[:k]
            best, scores, at, step = best[top], scores[top], at + step, 4 * step
        return list(zip(scores.tolist(), best.tolist()))


class PackedIndex:
    """An index as it travels to the workers that search it: compressed, with what its votes mean as probabilities.

    The driver passes it on unopened. Laid out, the index takes many times the memory."""

    def __init__(self, data: bytes, by_terms: tuple[float, float] = (1.0, 0.0), by_words: tuple[float, float] = (1.0, 0.0)):
        self.data, self.by_terms, self.by_words = data, by_terms, by_words

    def __getstate__(self) -> dict:
        return {name: getattr(self, name) for name in ("data", "by_terms", "by_words")}

    def open(self) -> ExampleIndex:
        """The index, laid out on the first call."""
        if not hasattr(self, "index"):
            self.index = pickle.loads(zlib.decompress(self.data))
            for part, fitted in ((self.index, self.by_terms), (self.index.others, self.by_words)):
                if part is not None:
                    part.slope, part.shift = fitted
        return self.index


def pack(index: ExampleIndex) -> bytes:
    return zlib.compress(pickle.dumps(index), 1)


Verdict = tuple[float, list[int], list[float]]


def judge(index: ExampleIndex | WordIndex, near: list[tuple[float, int]]) -> Verdict:
    """The calibrated score by these neighbours, their ids and their cosines."""
    score = 1 / (1 + np.exp(-(index.slope * logit(vote(index, near)) + index.shift)))
    return float(score), [int(index.ids[i]) for _, i in near], [s for s, _ in near]


def neighbours(index: ExampleIndex, texts: list[str | None], k: int) -> list[tuple[ExampleIndex | WordIndex, list[tuple[float, int]]]]:
    """The nearest examples of different texts, each with the index they come from."""
    counts = [{t: n for t, n in term_counts(x, index.heads).items() if t in index.idf} for x in texts]
    silent = [i for i, c in enumerate(counts) if not c]
    by_words = index.others.nearest([word_counts(texts[i]) for i in silent], k) if index.others else ([] for _ in silent)
    found, same = dict(zip(silent, by_words)), {}
    for i, c in enumerate(counts):
        if c and (key := tuple(sorted(c.items()))) not in same:
            same[key] = index.nearest(index.vector(c), k)
    return [(index, same[tuple(sorted(c.items()))]) if c else (index.others, found[i]) for i, c in enumerate(counts)]


def near_others(index: ExampleIndex, ids: pd.Series, texts: pd.Series, k: int) -> list[tuple[ExampleIndex | WordIndex, list[tuple[float, int]]]]:
    """The nearest examples of every document other than the document itself."""
    different = list(dict.fromkeys(texts))
    found, out = dict(zip(different, neighbours(index, different, k + 1))), []
    for doc_id, text in zip(ids, texts):
        source, near = found[text]
        out.append((source, [x for x in near if source.ids[x[1]] != doc_id][:k]))
    return out


def vote(index: ExampleIndex | WordIndex, near: list[tuple[float, int]]) -> float:
    """The distance-weighted share of toxic neighbours, with one neutral vote."""
    weights = np.array([1 / (1.05 - min(s, 1.0)) for s, _ in near])
    labels = np.array([index.labels[i] for _, i in near])
    return float((weights @ labels + 0.5) / (weights.sum() + 1))


def rate(labels: list[int]) -> float:
    """The share of toxic labels; a quarter without any, which two further labels' worth of doubt pulls towards."""
    return (sum(labels) + 0.5) / (len(labels) + 2)


def logit(p):
    return np.log(p / (1 - p))


def fit_logistic(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and shift that map votes to probabilities, by damped Newton steps with a weak prior on 1 and 0."""
    prior, design = np.array([1.0, 0.0]), np.column_stack([x, np.ones_like(x)])

    def loss(beta):
        z = design @ beta
        return float(np.sum(np.logaddexp(0, z) - y * z) + np.sum((beta - prior) ** 2) / 2)

    beta = prior
    for _ in range(steps):
        p = 1 / (1 + np.exp(-design @ beta))
        gradient = design.T @ (p - y) + (beta - prior)
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + np.eye(2), gradient)
        while loss(beta - step) > loss(beta) and np.abs(step).max() > 1e-9:
            step = step / 2
        beta = beta - step
    return max(float(beta[0]), 1e-3), float(beta[1])


def build_index(examples: list[tuple[int, int, dict[str, int]]], idf: dict[str, float]) -> ExampleIndex:
    """Index (id, label, term counts) examples."""
    index = ExampleIndex(idf, np.array([]), np.array([]), {}, *[np.array([])] * 4, 0.0, heads={t[:4] for t in idf})
    rows = [(index.vector(counts), i, y) for i, y, counts in examples]
    index.silent_rate = rate([y for v, _, y in rows if not v])
    # Examples that share their heaviest terms lie together, which tightens the bounds.
    rows = sorted((r for r in rows if r[0]), key=lambda r: (sorted(r[0].items(), key=lambda x: (-x[1], x[0])), r[1]))
    index.ids = np.array([i for _, i, _ in rows], dtype=np.int64)
    index.labels = np.array([y for *_, y in rows], dtype=float)
    index.rows = {t: row for row, t in enumerate(sorted({t for vector, *_ in rows for t in vector}))}
    postings = sorted((index.rows[t], at, w) for at, (vector, *_) in enumerate(rows) for t, w in vector.items())
    blocks = -(-len(rows) // BLOCK)
    term, index.where = np.array([p[0] for p in postings], dtype=int), np.array([p[1] for p in postings], dtype=int)
    index.weights = np.array([p[2] for p in postings])
    cell = term * blocks + index.where // BLOCK
    last = np.searchsorted(cell, np.arange(len(index.rows) * blocks), "right").reshape(-1, blocks) if blocks else np.zeros((0, 0), dtype=int)
    index.starts = np.column_stack([np.searchsorted(term, np.arange(len(index.rows))), last])
    index.block_max = np.zeros(len(index.rows) * blocks)
    np.maximum.at(index.block_max, cell, index.weights)
    index.block_max = index.block_max.reshape(-1, max(blocks, 1))
    return index


def fit_examples(documents: DataFrame, labels: DataFrame, max_examples: int, k: int = 15) -> PackedIndex:
    """Choose the terms and build the index from at most ``max_examples`` labelled rows.

    ``labels`` has doc_id and toxic. The rows taken are those with the smallest
    hash of their id, so a rerun takes the same ones. Null labels and labels
    without a document are ignored. A document labelled twice counts as toxic
    if one label says so. Where all labels agree there are no terms to tell
    them apart, and every text gets their rate.

    The examples are stored once and calibrate the votes in parallel. One task builds the index from them, which
    ``max_examples`` bounds, so the driver only passes it on, unopened.
    """
    chosen = (
        labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    texts = cut_lineage(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))

    def count_terms(parts):
        toxic, clean, sizes = Counter(), Counter(), [0, 0]
        for part in parts:
            for text, label in zip(part["text"], part["toxic"]):
                (toxic if label else clean).update(term_counts(text).keys())
                sizes[bool(label)] += 1
        terms = list(toxic.keys() | clean.keys())
        yield pd.DataFrame({"term": ["", *terms], "toxic": [sizes[1], *(toxic[t] for t in terms)],
                            "clean": [sizes[0], *(clean[t] for t in terms)]})

    sums = (texts.mapInPandas(count_terms, "term string, toxic long, clean long")
            .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
            .where((F.col("toxic") + F.col("clean") >= 3)))
    total = sums.where("term = ''").first()
    if total is None or not total.toxic or not total.clean:
        index = build_index([], {})
        index.silent_rate = rate([1] * total.toxic + [0] * total.clean) if total else rate([])
        return PackedIndex(pack(index))
    share = total.toxic / (total.toxic + total.clean)
    df = F.col("toxic") + F.col("clean")
    part = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    gain = 2 * (part(F.col("toxic"), df * share) + part(F.col("clean"), df * (1 - share)))
    # With this bar, about one term of each length passes by chance.
    bar = 2 * math.log(max(sums.count() / (len(STEM_LENGTHS) + 1), 3))
    picked = sums.where((F.col("term") != "") & (gain > bar)).collect()
    idf = {r.term: math.log(1 + (total.toxic + total.clean) / (r.toxic + r.clean)) for r in picked}
    heads = {t[:4] for t in idf}

    def keep_terms(parts):
        for part in parts:
            found = [{t: n for t, n in term_counts(text, heads).items() if t in idf} for text in part["text"]]
            words = [(b"", b"") if x else tuple(a.tobytes() for a in word_counts(text)) for x, text in zip(found, part["text"])]
            yield pd.DataFrame({"doc_id": part["doc_id"], "toxic": part["toxic"],
                                "terms": [list(x) for x in found], "counts": [list(x.values()) for x in found],
                                "words": [w for w, _ in words], "times": [n for _, n in words]})

    def build(parts):
        rows = sorted((r for part in parts for r in part.itertuples(index=False)), key=lambda r: (r.doc_id, r.words))
        index = build_index([(r.doc_id, int(bool(r.toxic)), dict(zip(r.terms, r.counts))) for r in rows], idf)
        silent = [(r.doc_id, int(bool(r.toxic)), np.frombuffer(r.words, np.uint64), np.frombuffer(r.times, np.int32)) for r in rows if r.words]
        index.others = WordIndex(silent) if silent else None
        yield pd.DataFrame({"index": [pack(index)]})

    rows = texts.mapInPandas(keep_terms, "doc_id long, toxic int, terms array<string>, counts array<int>, words binary, times binary")
    index = PackedIndex(bytes(rows.repartition(1).mapInPandas(build, "index binary").first()["index"]))
    calibrate(index, texts, k)
    return index


def calibrate(index: PackedIndex, examples: DataFrame, k: int) -> None:
    """Fit how votes read as probabilities, each example voting only for others. One number for each example comes back."""
    shared = examples.sparkSession.sparkContext.broadcast(index)

    def votes(parts):
        index = shared.value.open()
        for part in parts:
            found = near_others(index, part["doc_id"], part["text"], k)
            yield pd.DataFrame({"by_terms": [source is index for source, _ in found], "toxic": part["toxic"],
                                "vote": [vote(source, near) if near else 0.5 for source, near in found]})

    tasks = int(examples.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = examples.repartition(tasks, "doc_id").mapInPandas(votes, "by_terms boolean, toxic int, vote double").toPandas()
    shared.destroy()
    for name, by_terms in (("by_terms", True), ("by_words", False)):
        own = rows[rows["by_terms"] == by_terms].sort_values(["vote", "toxic"])
        if len(own):
            setattr(index, name, fit_logistic(logit(own["vote"].to_numpy()), (own["toxic"] != 0).to_numpy(dtype=float)))


def score_documents(documents: DataFrame, index: PackedIndex, k: int = 15) -> DataFrame:
    """Score every whole text: doc_id, score (0 to 1), predicted (1 from 0.5 on),
    and the evidence: ids of the nearest examples and their cosines.

    Texts without a telling term are compared on all their words. Null and empty
    texts, and those that share no word with any example, get the toxic rate of
    examples without telling terms. A document that is an example itself does not
    vote on its own score. Repeated rows are scored alike. Other columns of
    ``documents`` are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(index)

    def run(parts):
        index = shared.value.open()
        for part in parts:
            out = [judge(source, near) if near else (index.silent_rate, [], [])
                   for source, near in near_others(index, part["doc_id"], part["text"], k)]
            scores = [x[0] for x in out]
            yield pd.DataFrame({"doc_id": part["doc_id"], "score": scores, "predicted": [int(s >= 0.5) for s in scores],
                                "examples": [x[1] for x in out], "cosines": [x[2] for x in out]})

    schema = "doc_id long, score double, predicted int, examples array<long>, cosines array<double>"
    return documents.select("doc_id", "text").mapInPandas(run, schema)


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not predicted toxic, with all their columns. Rows without an id stay."""
    with small_batches(documents.sparkSession):
        index = fit_examples(documents, labels, MAX_EXAMPLES)
        toxic = cut_lineage(score_documents(documents, index).where("predicted = 1").select("doc_id"))
    return documents.join(toxic, "doc_id", "left_anti").select(documents.columns)



def is_held_out(doc_id):
    """Whether an id belongs to the fifth of all ids that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fifth."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    index = fit_examples(documents, labels.where(~is_held_out(F.col("doc_id"))), MAX_EXAMPLES)
    scored = score_documents(documents, index)
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted", "examples", "cosines")
