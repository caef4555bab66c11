"""Training documents that contain items of a benchmark.

Items go into a BM25 inverted index with the largest impact of each term in
each block of items. Every passage of every document is a query that retrieves
all items above a threshold; bounds from the block maxima skip the rest. A
match counts once both the question and the answer of the item are found, or
almost all of its text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfold.session import cut_lineage

WORD = re.compile(r"\w+")
K1, B = 1.2, 0.75
#: Words in a shingle, items in a block, and bytes of item text in one index.
SHINGLE, BLOCK_ITEMS, INDEX_BYTES = 5, 8, 32_000_000
#: The share of an item's shingles from which its text counts as found whole.
WHOLE = 0.8


def words_of(text: str | None) -> list[str]:
    return WORD.findall(text.lower()) if text else []


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """The last sentence is the answer, the text before it the question; a single sentence is both."""
    sentences = [x for x in re.split(r"(?<=[.!?])\s+|\n+", text.strip()) if WORD.search(x)]
    question, answer = words_of(" ".join(sentences[:-1])), words_of(sentences[-1]) if sentences else []
    return question or answer, answer


def shingles(words: list[str]) -> set[tuple[str, ...]]:
    return {tuple(words[i:i + SHINGLE]) for i in range(max(1, len(words) - SHINGLE + 1))} if words else set()


def answer_near_question(words: list[str], question: list[str], answer: list[str], weight: dict[str, float]) -> float:
    """The weighted share of the answer's words that follow a passage of the question
    where the item has its answer. One changed word breaks every shingle of a short
    answer, but not this share."""
    place = {tuple(question[i:i + SHINGLE]): i for i in range(max(1, len(question) - SHINGLE + 1))}
    size, wanted = min(SHINGLE, len(question)), set(answer)
    starts = {at + len(question) - place[s] for at in range(len(words) - size + 1) if (s := tuple(words[at:at + size])) in place}
    found = (wanted.intersection(words[max(at - 2, 0):at + len(answer) + 2]) for at in starts)
    return max((sum(weight[w] for w in x) for x in found), default=0.0) / sum(weight[w] for w in wanted)


@dataclass
class ItemIndex:
    """BM25 impacts of items, each as a share of the score the item gives itself."""

    ids: list[int]
    parts: list[tuple[set, set, set]]
    wording: list[tuple[list[str], list[str]]]
    idf: np.ndarray
    terms: dict[str, int]
    starts: np.ndarray
    items: np.ndarray
    impacts: np.ndarray
    most: np.ndarray
    block_most: np.ndarray
    span: int

    def scores(self, terms: np.ndarray, threshold: float) -> list[tuple[int, float]]:
        """All items that distinct ``terms`` match from ``threshold`` on, as (position, score)."""
        first, sizes = self.starts[terms], self.starts[terms + 1] - self.starts[terms]
        where = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        blocks = self.items[where] // BLOCK_ITEMS
        # Each term counts once a block, with its largest impact there.
        bound = np.bincount(blocks, self.block_most[where])
        where = where[bound[blocks] >= threshold]
        if not len(where):
            return []
        total = np.bincount(self.items[where], self.impacts[where])
        return [(int(i), float(total[i])) for i in np.flatnonzero(total >= threshold)]


def build_items(rows: list[tuple[int, str]]) -> ItemIndex:
    """Index (id, text) items; items without words are left out."""
    rows = sorted((i, t) for i, t in rows if i is not None and words_of(t))
    texts = [words_of(t) for _, t in rows]
    terms = {w: n for n, w in enumerate(dict.fromkeys(w for t in texts for w in t))}
    mean = sum(map(len, texts)) / max(len(texts), 1)
    count = np.zeros(len(terms))
    for t in texts:
        count[[terms[w] for w in set(t)]] += 1
    idf = np.log(1 + (len(texts) - count + 0.5) / (count + 0.5))
    found = []
    for item, text in enumerate(texts):
        own, times = np.unique([terms[w] for w in text], return_counts=True)
        weight = idf[own] * times * (K1 + 1) / (times + K1 * (1 - B + B * len(text) / mean))
        found += [(t, item, w) for t, w in zip(own, weight / weight.sum())]
    found.sort()
    term, item = np.array([x[0] for x in found], dtype=int), np.array([x[1] for x in found], dtype=int)
    impact = np.array([x[2] for x in found])
    most = np.zeros(len(terms))
    np.maximum.at(most, term, impact)
    # The first posting of a term in a block carries the block's maximum, the others nothing.
    block = term * (len(texts) // BLOCK_ITEMS + 1) + item // BLOCK_ITEMS
    first = np.flatnonzero(np.diff(block, prepend=-1))
    block_most = np.zeros(len(found))
    if len(found):
        block_most[first] = np.maximum.reduceat(impact, first)
    wording = [question_and_answer(t) for _, t in rows]
    parts = [(shingles(q), shingles(a), shingles(text)) for (q, a), text in zip(wording, texts)]
    return ItemIndex([i for i, _ in rows], parts, wording, idf, terms, np.searchsorted(term, np.arange(len(terms) + 1)), item, impact, most, block_most,
                     max(map(len, texts), default=1))


def match_document(text: str | None, index: ItemIndex, threshold: float, overlap: float) -> list[tuple[int, float, float, float]]:
    """Items in a whole text: (item id, score, question overlap, answer overlap).

    Passages are twice as long as the longest item and overlap by half, so any
    item lies within one of them.
    """
    words = words_of(text)
    known = np.array([index.terms.get(w, -1) for w in words], dtype=np.int64)
    at = np.flatnonzero(known >= 0)
    if not len(at):
        return []
    half, size = at // index.span, len(index.terms)
    pairs = np.unique(np.concatenate([half * size, (half + 1) * size]) + np.concatenate([known[at]] * 2))
    passage, term = pairs // size, pairs % size
    bound = np.bincount(passage, index.most[term])
    best: dict[int, float] = {}
    for p in np.flatnonzero(bound >= threshold):
        for item, score in index.scores(term[np.searchsorted(passage, p):np.searchsorted(passage, p, "right")], threshold):
            best[item] = max(best.get(item, 0), score)
    if not best:
        return []
    own, out = {tuple(words[i:i + n]) for n in {len(s) for i in best for part in index.parts[i] for s in part} for i in range(len(words) - n + 1)}, []
    for item, score in sorted(best.items()):
        question, answer, whole = (len(part & own) / len(part) for part in index.parts[item])
        asked, answered = index.wording[item]
        if question >= overlap > answer and len(answered) < 2 * SHINGLE:
            answer = answer_near_question(words, asked, answered, {w: index.idf[index.terms[w]] for w in answered})
        if question >= overlap and answer >= overlap or whole >= WHOLE:
            out.append((index.ids[item], min(score, 1.0), question, answer))
    return out


def find_contaminated(documents: DataFrame, items: DataFrame, threshold: float = 0.5, overlap: float = 0.5) -> DataFrame:
    """Documents that hold benchmark items: doc_id, item_id, score, question_overlap, answer_overlap.

    ``threshold`` is the least BM25 score, as a share of the item's score for
    itself. ``overlap`` is the least share of 5-word shingles found of both
    question and answer; for short answers, of the words that follow the question.
    An item found almost whole counts without its answer. Null and empty texts match nothing. Repeated items and
    documents are reported once for each row. Large benchmarks are split over
    several indices of bounded size, each compared with all documents.
    """
    spark = documents.sparkSession
    items = items.select("item_id", "text").where(F.col("text").isNotNull())
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups, results = -(-total // INDEX_BYTES) or 1, []
    for group in range(groups):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).collect()
        shared = spark.sparkContext.broadcast(build_items([(r.item_id, r.text) for r in rows]))

        def match(parts, shared=shared):
            for part in parts:
                rows = [(i, *x) for i, text in zip(part["doc_id"], part["text"]) for x in match_document(text, shared.value, threshold, overlap)]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

        results.append(documents.select("doc_id", "text").mapInPandas(
            match, "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"))
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found


def drop_contaminated(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The documents without benchmark items, with all their columns. Rows without an id stay."""
    found = cut_lineage(find_contaminated(documents, items).select("doc_id").distinct())
    return documents.join(found, "doc_id", "left_anti").select(documents.columns)



def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items in the documents."""
    return find_contaminated(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
