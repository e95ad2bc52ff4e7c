"""Benchmark decontamination: find benchmark items in documents, also lightly reworded ones.

Passages become TF-IDF vectors over hashed words.  A randomised singular value decomposition of all passages
gives a latent space in which documents' word windows are searched for each item by cosine, with a limit so low that
heavily reworded items pass.  Candidates are settled by the longest common subsequence of words and, if that leaves
doubt, by the item's answer.  An upper bound of the subsequence, computed for many candidates at once, rules out most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellframe.sources.tables import read_table

from .words import word_hashes

#: Hashed vocabulary, latent dimensions, and further ones that only the decomposition uses.
FEATURES, LATENT, OVERSAMPLING = 1 << 15, 80, 8
#: Words in a passage of the decomposition.
PASSAGE_WORDS = 64
#: Words whose passages are multiplied at once, and words searched at once; they bound a task's memory.
BLOCK_WORDS, SEARCH_WORDS = 1 << 11, 1 << 16
#: Windows start and end at multiples of so many words; those of items of up to SHORT words start at every word.
STEP, SHORT = 8, 12
#: Items whose cosines are computed at once.
GROUP_ITEMS = 256
#: Groups of words that the subsequence's upper bound doesn't tell apart, and candidates bounded at once.
BUCKETS, BOUND_ROWS = 1 << 10, 1 << 14
_PIECE = FEATURES // 16


def _features(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(40)).astype(np.uint16) & np.uint16(FEATURES - 1)


def _buckets(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(20)).astype(np.uint16) & np.uint16(BUCKETS - 1)


def _test_matrix() -> np.ndarray:
    return np.random.default_rng(7).standard_normal((FEATURES, LATENT + OVERSAMPLING)).astype(np.float32)


def _corpus_sketch(docs: DataFrame) -> tuple[np.ndarray, np.ndarray, int]:
    """(passages' co-occurrence counts) x (a random matrix), passages with each feature, passages."""
    def run(batches: Iterator[pa.RecordBatch]):
        test = _test_matrix()
        total, frequency, n_passages = np.zeros_like(test), np.zeros(FEATURES, np.int64), 0

        def add(features: list[np.ndarray]) -> int:
            f = np.concatenate(features)
            passage = np.cumsum(np.concatenate([np.arange(len(x)) % PASSAGE_WORDS == 0 for x in features])) - 1
            for at in range(0, len(f), BLOCK_WORDS):
                own, place = np.unique(f[at:at + BLOCK_WORDS], return_inverse=True)
                row = passage[at:at + BLOCK_WORDS] - passage[at]
                present = np.zeros((row[-1] + 1, len(own)), np.float32)
                present[row, place] = 1
                total[own] += present.T @ (present @ test[own])
                frequency[own] += present.sum(axis=0).astype(np.int64)
            return int(passage[-1]) + 1

        held, size = [], 0
        for batch in batches:
            for words in word_hashes(batch.column(0)):
                if len(words):
                    held.append(_features(words))
                    size += len(words)
                if size >= 16 * BLOCK_WORDS:
                    n_passages += add(held)
                    held, size = [], 0
        if held:
            n_passages += add(held)
        for k in range(0, FEATURES, _PIECE):
            yield pa.RecordBatch.from_arrays(
                [pa.array([k]), pa.array([total[k:k + _PIECE].tobytes()], pa.binary()),
                 pa.array([frequency[k:k + _PIECE].tobytes()], pa.binary()), pa.array([n_passages])],
                ["piece", "total", "frequency", "n_passages"])

    def merge(key, rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x, np.float32).astype(np.float64) for x in rows["total"])
        frequency = sum(np.frombuffer(x, np.int64) for x in rows["frequency"])
        return pd.DataFrame({"piece": [key[0]], "total": [total.tobytes()], "frequency": [frequency.tobytes()],
                             "n_passages": [rows["n_passages"].sum()]})

    schema = "piece long, total binary, frequency binary, n_passages long"
    # One partial matrix of fixed size for each task that can run at once, whatever the number of splits.
    few = docs.select("text").coalesce(2 * docs.sparkSession.sparkContext.defaultParallelism)
    rows = few.mapInArrow(run, schema).groupBy("piece").applyInPandas(merge, schema).toPandas().sort_values("piece")
    if rows.empty:
        return np.zeros((FEATURES, LATENT + OVERSAMPLING)), np.zeros(FEATURES, np.int64), 0
    total = np.frombuffer(b"".join(rows["total"]), np.float64).reshape(FEATURES, -1)
    return total, np.frombuffer(b"".join(rows["frequency"]), np.int64), int(rows["n_passages"].iloc[0])


def latent_space(docs: DataFrame) -> np.ndarray:
    """A vector for each feature; a passage's latent vector is the sum over its words.

    Latent dimensions are scaled to equal variance, so that those which tell languages apart don't outweigh the rest.
    One pass over all texts: with A the TF-IDF matrix of passages and R random, A'A R determines the leading
    right singular vectors of A (Nystrom form of the randomised decomposition).
    """
    total, frequency, n_passages = _corpus_sketch(docs)
    weight = np.log((1 + n_passages) / (1 + frequency)) + 0.1
    product = weight[:, None] * total
    small = (_test_matrix() / weight[:, None]).T @ product
    values, vectors = np.linalg.eigh((small + small.T) / 2)
    keep = values > 1e-6 * max(values[-1], 1e-12)
    basis = product @ (vectors[:, keep] / np.sqrt(values[keep]))
    left, singular, _ = np.linalg.svd(basis, full_matrices=False)
    space = np.zeros((FEATURES, LATENT), np.float32)
    found = left[:, :LATENT] / singular[:LATENT]
    space[:, :found.shape[1]] = weight[:, None] * found
    return space


class Item:
    """One benchmark item, ready for comparison with windows of words."""

    def __init__(self, item_id, words: np.ndarray, answer: np.ndarray, space: np.ndarray):
        self.item_id, self.size, self.margin = item_id, len(words), len(words) // 4
        self.step, self.steps = 1, self.size
        if self.size > SHORT:  # windows of a few lengths serve all items
            self.margin = max(STEP, self.margin)
            self.step, self.steps = STEP, round(2 ** (round(np.log2(self.size / STEP) * 2) / 2))
        self.buckets = _buckets(words)
        vector = space[_features(words)].sum(axis=0)
        self.vector = vector / max(float(np.linalg.norm(vector)), 1e-9)
        self.masks: dict[int, int] = {}
        for i, w in enumerate(words.tolist()):
            self.masks[w] = self.masks.get(w, 0) | 1 << i
        self.answer = answer.tolist()

    def common(self, words: list[int]) -> float:
        """Share of the item's words in its longest common subsequence with ``words``."""
        full = (1 << self.size) - 1
        row = full
        for mask in filter(None, map(self.masks.get, words)):
            hit = row & mask
            row = ((row + hit) | (row - hit)) & full
        return (self.size - row.bit_count()) / self.size

    def answered(self, words: list[int]) -> bool:
        """Whether ``words`` holds the answer's words in one run."""
        n = len(self.answer)
        return n > 0 and any(words[i:i + n] == self.answer for i in range(len(words) - n + 1))


class Group:
    """Items that windows of one length, ``steps`` times ``step`` words, serve."""

    def __init__(self, items: list[Item]):
        self.step, self.steps, self.n_words = items[0].step, items[0].steps, items[0].step * items[0].steps
        self.items, self.vectors = items, np.stack([x.vector for x in items])
        self.sizes, self.margin = np.array([x.size for x in items]), max(x.margin for x in items)
        # For each item, 64 words of it and a bucket: a bit for each of those words that is in the bucket.
        self.places = np.zeros((len(items), -(-int(self.sizes.max()) // 64), BUCKETS + 1), np.uint64)
        for k, item in enumerate(items):
            at = np.arange(item.size)
            np.bitwise_or.at(self.places, (k, at // 64, item.buckets), np.uint64(1) << (at % 64).astype(np.uint64))

    def most_common(self, buckets: np.ndarray, start: np.ndarray, n_words: int, which: np.ndarray) -> np.ndarray:
        """Upper bound of ``Item.common`` for the items ``which`` and the ``n_words`` words from each ``start``.

        The sum over an item's parts of 64 words, with words of one bucket taken as equal, is never too small.
        """
        most = np.zeros(len(start), np.int64)
        for at in range(0, len(start), BOUND_ROWS):
            rows = slice(at, at + BOUND_ROWS)
            for part in range(self.places.shape[1]):
                places, own = self.places[:, part].ravel(), which[rows] * (BUCKETS + 1)
                row = np.full(len(own), ~np.uint64(0))
                for j in range(n_words):
                    hit = row & places[own + buckets[start[rows] + j]]
                    row = (row + hit) | (row - hit)
                most[rows] += 64 - np.bitwise_count(row).astype(np.int64)
        return most / self.sizes[which]


def leaked_items(docs: DataFrame, benchmark: DataFrame, cosine: float = 0.3, certain: float = 0.75,
                 likely: float = 0.5, answer_words: int = 5) -> DataFrame:
    """``doc_id, item_id, position, cosine, overlap``: each benchmark item found in each document, at its best place.

    ``docs`` has ``doc_id, text``; ``benchmark`` has ``item_id, text`` and maybe ``answer`` (else an item's last
    ``answer_words`` words are its answer).  A window as long as the item with a latent cosine of ``cosine`` or more
    is a candidate.  It counts if its longest common subsequence with the item has a share ``certain`` of the item's
    words, or a share ``likely`` and the answer.  ``position`` is the window's first word.  Null, blank and
    single-word texts and items match nothing; rows that repeat an id count as parts of one document.  The benchmark is
    the query set: it is held by every task and all documents are searched for it.
    """
    space = latent_space(docs)
    rows = benchmark.select("item_id", "text", *(["answer"] if "answer" in benchmark.columns else [])).toPandas()
    words = list(word_hashes(pa.array(rows["text"], pa.string())))
    answers = (list(word_hashes(pa.array(rows["answer"], pa.string()))) if "answer" in rows
               else [w[-answer_words:] for w in words])
    items = [Item(i, w, a, space) for i, w, a in zip(rows["item_id"].tolist(), words, answers) if len(w) > 1]
    by_window: dict[tuple[int, int], list[Item]] = {}
    for item in items:
        by_window.setdefault((item.step, item.steps), []).append(item)
    groups = [Group(same[at:at + GROUP_ITEMS]) for _, same in sorted(by_window.items()) for at in range(0, len(same), GROUP_ITEMS)]
    longest = max((-(-g.n_words // STEP) for g in groups), default=0)
    edge = max((g.margin for g in groups), default=0)

    def search(texts: list[np.ndarray]) -> Iterator[tuple]:
        """(text, item, first word, cosine, overlap) of each match in texts, which are laid out one after another.

        Gaps as long as the longest window keep windows to one text.
        """
        steps = np.array([-(-len(w) // STEP) + longest for w in texts])
        first = np.cumsum(steps) - steps
        latent = np.zeros((int(steps.sum()) * STEP, LATENT), np.float32)
        buckets = np.full(len(latent) + 2 * edge, BUCKETS, np.uint16)
        for w, at in zip(texts, first * STEP):
            space.take(_features(w), axis=0, out=latent[at:at + len(w)], mode="clip")
            buckets[edge + at:edge + at + len(w)] = _buckets(w)
        sums = {}
        for step in {g.step for g in groups}:
            sums[step] = np.zeros((len(latent) // step + 1, LATENT), np.float32)
            np.cumsum(latent.reshape(-1, step, LATENT).sum(axis=1), axis=0, out=sums[step][1:])
        for group in groups:
            found = sums[group.step][group.steps:] - sums[group.step][:-group.steps]
            length = np.sqrt(np.einsum("ij,ij->i", found, found))
            near = found @ group.vectors.T
            window, which = np.nonzero(near >= np.maximum(cosine * length, 1e-6)[:, None])
            most = group.most_common(buckets, window * group.step + edge - group.margin, group.n_words + 2 * group.margin, which)
            maybe = most >= min(certain, likely)
            for i, k in zip(window[maybe], which[maybe]):
                item, at = group.items[k], int(i) * group.step
                text = int(np.searchsorted(first * STEP, at + group.n_words - group.step, side="right")) - 1
                start = at - int(first[text]) * STEP
                around = texts[text][max(start - item.margin, 0):max(start + group.n_words + item.margin, 0)].tolist()
                share = item.common(around)
                if share >= certain or share >= likely and item.answered(around):
                    yield text, item.item_id, max(start, 0), float(near[i, k] / length[i]), share

    def run(batches: Iterator[pa.RecordBatch]):
        def matches(ids: list[tuple], texts: list[np.ndarray]) -> pa.RecordBatch:
            best: dict = {}
            for text, item_id, position, near, share in search(texts):
                if (text, item_id) not in best or (share, near) > best[text, item_id][:2]:
                    best[text, item_id] = share, near, position
            rows = [(ids[t][0], i, ids[t][1] + position, near, share) for (t, i), (share, near, position) in best.items()]
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows) if rows else [[]] * 5, types)], names)

        for batch in batches:
            ids, texts, size = [], [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), word_hashes(batch.column(1))):
                for at in range(0, len(text), SEARCH_WORDS):  # long texts overlap by a window
                    ids.append((doc_id, at))
                    texts.append(text[at:at + SEARCH_WORDS + 2 * longest * STEP])
                    size += len(texts[-1])
                    if size >= SEARCH_WORDS:
                        yield matches(ids, texts)
                        ids, texts, size = [], [], 0
            if texts:
                yield matches(ids, texts)

    names = ["doc_id", "item_id", "position", "cosine", "overlap"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
    found = (docs.select(F.col("doc_id").cast("long"), "text")
             .mapInArrow(run, "doc_id long, item_id long, position long, cosine double, overlap double"))
    best = F.max(F.struct("overlap", "cosine", "position")).alias("best")
    return (found.groupBy("doc_id", "item_id").agg(best)
            .select("doc_id", "item_id", "best.position", "best.cosine", "best.overlap"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return leaked_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
