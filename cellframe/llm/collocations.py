"""Phrases whose words occur together more often than chance would have it.

Counting every n-gram exactly would keep mostly those that occur once.  So a first pass finds which can be frequent:
n-grams are dealt to partitions by hash, and each partition merges its tasks' counts into one Misra-Gries summary,
which keeps so many counters that no n-gram from the threshold on can drop out.  Three to five words are counted only
where all their word pairs survived.  A second pass then counts the survivors exactly.  It knows them by one bit each in
a table of fixed size; n-grams that share a survivor's bit are counted too and fall to the threshold.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellframe.sources.tables import read_table

from .staging import staged
from .words import ORDER, _LOWER, _hash_block, mix

LONGEST = 5
#: Bits that mark survivors, bytes of text looked at together, and counters that a task holds before it passes them on.
FLAG_BITS, BLOCK_BYTES, HELD = 26, 1 << 20, 1 << 22
#: A summary has so many times the counters that it needs at least, which leaves fewer rare survivors.
ROOM = 4
#: Bytes of text whose n-grams make up one hash partition, about.
PART_BYTES = 1 << 25

_BETWEEN_PIECES = np.zeros(256, dtype=bool)
_BETWEEN_PIECES[list(b".,;:!?\n\x0b\f\r")] = True
_BETWEEN_WORDS = _BETWEEN_PIECES.copy()
_BETWEEN_WORDS[list(b" \t")] = True


class Flags:
    """A set of hashes as one bit each: has every hash put in, and a few others."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    def has(self, keys: np.ndarray) -> np.ndarray:
        at = keys & np.uint64((1 << FLAG_BITS) - 1)
        return (self.bits[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1

    @staticmethod
    def of(keys: DataFrame) -> Flags:
        """Collects the table of bits, whose size doesn't depend on the number of ``keys``."""
        at = F.col("key").bitwiseAND(F.lit((1 << FLAG_BITS) - 1)) + 1  # these functions count from 1
        rows = (keys.groupBy(F.bitmap_bucket_number(at).alias("bucket"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits")).collect())
        bits = np.zeros(1 << (FLAG_BITS - 3), dtype=np.uint8)
        for row in rows:
            first = (row["bucket"] - 1) * 4096
            bits[first:first + 4096] = np.frombuffer(row["bits"], np.uint8)
        return Flags(bits)


class Block:
    """The words of some pieces of text, with hashes of their n-grams."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, salts: np.ndarray):
        self.data = _LOWER[data]
        cuts = bounds[(bounds > 0) & (bounds < len(data))]
        self.start, (self.words,) = _hash_block(self.data, cuts, _BETWEEN_WORDS, ())
        self.ends = np.union1d(np.flatnonzero(_BETWEEN_WORDS[data]), np.append(cuts, len(data)))
        self.text = np.searchsorted(bounds, self.start, side="right") - 1
        self.piece = np.cumsum(_BETWEEN_PIECES[data])[self.start] + self.text
        self.salt = salts[self.text]
        self.linked: np.ndarray | None = None  # whether a word and the next are a known pair

    def grams(self, n: int, pairs: Flags | None = None) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of all runs of ``n`` words within a piece, whose word pairs are all in ``pairs``."""
        at = np.flatnonzero(self.piece[:len(self.piece) - n + 1] == self.piece[n - 1:]) if len(self.piece) >= n else np.zeros(0, np.int64)
        if pairs is not None:
            if self.linked is None:
                first, keys = self.grams(2)
                self.linked = np.zeros(len(self.piece), dtype=bool)
                self.linked[first[pairs.has(keys)]] = True
            for j in range(n - 1):
                at = at[self.linked[at + j]]
        total = self.salt[at] + np.uint64(n)
        for j in range(n):
            total += self.words[at + j] * ORDER[j]
        return at, mix(total)

    def phrase(self, at: int, n: int) -> str:
        end = self.ends[np.searchsorted(self.ends, self.start[at + n - 1], side="right")]
        return " ".join(w for w in self.data[self.start[at]:end].tobytes().decode().replace("\t", " ").split(" ") if w)


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[Block, list[str]]]:
    """The batch's texts (``lang, text``) in blocks that end between pieces; a long text has several."""
    texts, langs = batch.column("text").cast(pa.large_string()), batch.column("lang").to_pylist()
    salts = np.array([int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little") for lang in langs], np.uint64)
    _, offsets, buffer = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(buffer, np.uint8) if buffer else np.zeros(0, np.uint8)
    lo = bounds[0]
    while lo < bounds[-1]:
        hi = min(lo + BLOCK_BYTES, bounds[-1])
        text_end = bounds[np.searchsorted(bounds, hi)]
        gap = np.flatnonzero(_BETWEEN_PIECES[data[hi:text_end]])[:1]
        hi = hi + gap[0] if len(gap) else text_end
        i, j = np.searchsorted(bounds, lo, side="right") - 1, np.searchsorted(bounds, hi)
        yield Block(data[lo:hi], np.maximum(bounds[i:j] - lo, 0), salts[i:j]), langs[i:j]
        lo = hi


def _added(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


def merge_summaries(parts: Iterator[tuple[np.ndarray, np.ndarray]], capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The Misra-Gries summary of counted ``parts``: keys, counts and by how much a count can be too low.

    That is less than the sum of all counts divided by ``capacity``.
    """
    keys, counts, lost = np.zeros(0, np.uint64), np.zeros(0, np.int64), 0
    for more, more_counts in parts:
        keys, counts = _added(np.concatenate((keys, more)), np.concatenate((counts, more_counts)))
        if len(keys) > capacity:
            cut = np.partition(counts, len(counts) - capacity - 1)[len(counts) - capacity - 1]
            keys, counts, lost = keys[counts > cut], counts[counts > cut] - cut, lost + int(cut)
    return keys, counts, lost


def _by_part(keys: np.ndarray, parts: int) -> Iterator[tuple[int, int, int]]:
    """The hash partitions of sorted ``keys``, each with the range of its keys."""
    part = (keys >> np.uint64(64 - (parts - 1).bit_length())).astype(np.int64) if parts > 1 else np.zeros(len(keys), np.int64)
    edges = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1], [True]))) if len(keys) else np.zeros(0, np.int64)
    return zip(part[edges[:-1]].tolist(), edges[:-1].tolist(), edges[1:].tolist())


def _survivors(docs: DataFrame, sizes: tuple[int, ...], at_least: int, parts: int, pairs: Flags | None) -> DataFrame:
    """``key``: hashes of n-grams of these sizes, among them all that occur ``at_least`` times in one language."""
    def count(batches):
        held, size = [], 0

        def dealt():
            keys, counts = _added(np.concatenate([k for k, _ in held]), np.concatenate([c for _, c in held]))
            for part, a, b in _by_part(keys, parts):
                yield pa.RecordBatch.from_pydict({"part": [part], "keys": [keys[a:b].tobytes()],
                                                  "counts": [counts[a:b].astype(np.uint32).tobytes()]})

        for batch in batches:
            for block, _ in _blocks(batch):
                for n in sizes:
                    keys = block.grams(n, pairs)[1]
                    held.append(_added(keys, np.ones(len(keys), np.int64)))
                    size += len(held[-1][0])
                if size > HELD:
                    yield from dealt()
                    held, size = [], 0
        if held:
            yield from dealt()

    def merge(rows: pa.Table) -> pa.Table:
        each = [(np.frombuffer(k.as_buffer(), np.uint64), np.frombuffer(c.as_buffer(), np.uint32).astype(np.int64))
                for k, c in zip(rows.column("keys"), rows.column("counts"))]
        mass = sum(int(counts.sum()) for _, counts in each)
        keys, counts, lost = merge_summaries(iter(each), ROOM * mass // at_least + 1)
        return pa.table({"key": keys[counts + lost >= at_least].view(np.int64)})

    return docs.mapInArrow(count, "part long, keys binary, counts binary").groupBy("part").applyInArrow(merge, "key long")


def _exact_counts(docs: DataFrame, flags: Flags, pairs: Flags, at_least: int, parts: int) -> DataFrame:
    """``lang, phrase, n, a``: the flagged n-grams that occur ``at_least`` times; those with ``n`` 0 are all words of a language."""
    kinds = {"lang": pa.string(), "phrase": pa.string(), "n": pa.int32(), "a": pa.int64()}

    def count(batches):
        known: dict[int, tuple[str, str, int]] = {}
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def dealt():
            keys, counts = _added(np.concatenate([k for k, _ in held]), np.concatenate([c for _, c in held]))
            for part, a, b in _by_part(keys, parts):
                columns = *zip(*(known[k] for k in keys[a:b].tolist())), counts[a:b]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part])] + [pa.array([c], pa.list_(kind)) for c, kind in zip(columns, kinds.values())], ["part", *kinds])

        for batch in batches:
            for block, langs in _blocks(batch):
                words = np.bincount(block.text, minlength=len(langs))
                for lang in set(langs):
                    total = sum(int(w) for w, other in zip(words, langs) if other == lang)
                    key = int.from_bytes(hashlib.blake2b(b"all " + lang.encode(), digest_size=8).digest(), "little")
                    known[key] = (lang, "", 0)
                    held.append((np.array([key], np.uint64), np.array([total])))
                for n in range(1, LONGEST + 1):
                    at, keys = block.grams(n, pairs if n > 2 else None)
                    wanted = flags.has(keys)
                    keys, first, counts = np.unique(keys[wanted], return_index=True, return_counts=True)
                    first = at[wanted][first]
                    for key, i in zip(keys.tolist(), first.tolist()):
                        if key not in known:
                            known[key] = (langs[block.text[i]], block.phrase(i, n), n)
                    held.append((keys, counts))
                if len(known) > HELD // 8:
                    yield from dealt()
                    known, held = {}, []
        if held:
            yield from dealt()

    def add(rows: pa.Table) -> pa.Table:
        flat = pa.table({name: rows[name].combine_chunks().flatten() for name in kinds})
        total = flat.group_by(["lang", "phrase", "n"]).aggregate([("a", "sum")]).rename_columns(list(kinds))
        return total.filter((pc.field("a") >= at_least) | (pc.field("n") == 0))

    return (docs.mapInArrow(count, "part long, lang array<string>, phrase array<string>, n array<int>, a array<long>")
            .groupBy("part").applyInArrow(add, "lang string, phrase string, n int, a long"))


def count_phrases(docs: DataFrame, at_least: int = 100) -> DataFrame:
    """``lang, phrase, n, a`` of every phrase of 1 to 5 words that occurs ``at_least`` times in a language's texts.

    Rows with ``n`` 0 and an empty phrase hold the number of all words of a language.  See ``collocations``.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    parts = 1 << max(0, (size // PART_BYTES)).bit_length()
    short = staged(_survivors(docs, (1, 2), at_least, parts, None), "frequent-words")
    pairs = Flags.of(short)
    longer = staged(_survivors(docs, tuple(range(3, LONGEST + 1)), at_least, parts, pairs), "frequent-phrases")
    flags = Flags(pairs.bits | Flags.of(longer).bits)
    return _exact_counts(docs, flags, pairs, at_least, parts)


def collocations(docs: DataFrame, at_least: int = 100, inside_percent: int = 100, most: int = 2000) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's ``most`` strongest phrases of ``docs`` (``text, lang``).

    Texts (A-Z lower-cased) are split into pieces at ``. , ; : ! ?`` and line ends, and pieces into words at blanks and
    tabs.  A phrase has 2 to 5 words of one piece and occurs ``a`` times, ``at_least`` or more.  Cut in two, its parts
    occur ``l`` and ``r`` times; among the language's ``n`` words its score is 1000 * a * n / (l * r), rounded down, for
    the cut where that is lowest, the first of equal ones.  A phrase is left out if a longer one holds it and occurs
    ``inside_percent`` of its times or more.  Equal scores rank by ``a``, then by phrase.

    A null language is ``und``; null and blank texts have no words; repeated rows count each time.
    """
    counted = staged(count_phrases(docs, at_least), "phrases")
    totals = counted.filter("n = 0").select("lang", F.col("a").alias("words"))
    phrases = counted.filter("n > 0")
    candidates = phrases.filter("n > 1")
    split = F.split("phrase", " ")
    spans = F.flatten(F.transform(F.sequence(F.lit(2), F.col("n") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("n") - size + 1), lambda at: F.array_join(F.slice(split, at, size), " "))))
    inside = (candidates.filter("n > 2").select("lang", F.explode(spans).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    left = phrases.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l"))
    right = phrases.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r"))
    cut = (candidates.join(inside, ["lang", "phrase"], "left")
           .filter(F.col("longer").isNull() | (100 * F.col("longer") < inside_percent * F.col("a")))
           .withColumn("k", F.explode(F.sequence(F.lit(1), F.col("n") - 1)))
           .withColumns({"left": F.expr("substring_index(phrase, ' ', k)"), "right": F.expr("substring_index(phrase, ' ', k - n)")})
           .join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(totals, "lang"))
    whole = "cast({} as decimal(19, 0))".format
    score = F.expr(f"1000 * {whole('a')} * {whole('words')} div ({whole('l')} * {whole('r')})")
    best = cut.groupBy("lang", "phrase", "a", "words").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", F.col("words").alias("n"),
                    F.col("cut.score").cast("long").alias("score")))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of each language's documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
