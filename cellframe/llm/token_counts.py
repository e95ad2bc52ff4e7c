"""Token counts of texts without materialising token ids.

Pieces of the vocabulary never reach over the space that starts a word, so a text's tokens are those of its
pre-tokens (a word with the spaces before it).  Each task counts the pieces of a pre-token once and joins the
counts to the pre-tokens of its documents.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellframe.sources.tables import read_table

#: Rows whose words are held at once, and pre-tokens whose counts a task remembers.
SLICE_ROWS, REMEMBERED = 256, 500_000
_MARK = "▁"  # how the library writes a space


class PieceCounter:
    """Counts pieces of pre-tokens with a SentencePiece model."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = map(self.library.id_to_piece, range(self.library.vocab_size()))
        if any(re.search(f"[^{_MARK}]{_MARK}", p) for p in pieces):
            raise ValueError("this vocabulary has pieces that reach from one word to the next")
        self.single_space = len(self.library.encode("a ")) - len(self.library.encode("a"))
        self.known: dict[str, int] = {}

    def counts(self, words: list[str]) -> np.ndarray:
        """Pieces of each pre-token, given without its first space."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [w for w in words if w not in self.known]
        self.known.update(zip(new, map(len, self.library.encode(new, num_threads=1))))
        return np.array([self.known[w] if w else self.single_space for w in words], np.int64)

    def tokens(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text."""
        texts = pc.replace_substring(texts, _MARK, " ")
        words = pc.split_pattern(texts, " ")
        flat, offsets = words.flatten(), np.concatenate(([0], np.cumsum(pc.list_value_length(words).to_numpy())))
        total = self._joined(flat, offsets)
        # A run of spaces belongs to the word after it: those texts are split with their runs.
        runs = pc.or_(pc.match_substring(texts, "  "), pc.or_(pc.starts_with(texts, " "), pc.ends_with(texts, " ")))
        for i in np.flatnonzero(runs.to_numpy(zero_copy_only=False)):
            parts = re.findall(r" +[^ ]*", " " + texts[i].as_py())
            total[i] = self._joined(pa.array([p[1:] for p in parts]), np.array([0, len(parts)]))[0]
        total[pc.equal(texts, "").to_numpy(zero_copy_only=False)] = 0
        return total

    def _joined(self, words: pa.Array, offsets: np.ndarray) -> np.ndarray:
        coded = words.dictionary_encode()
        per_word = self.counts(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
        return np.diff(np.concatenate(([0], np.cumsum(per_word)))[offsets])


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for each row of ``docs`` (``doc_id, text``).

    ``n_tokens`` is what the SentencePiece model in ``model_file`` gives for the whole text, without begin or end
    tokens; ``over_limit`` tells whether it exceeds ``limit``.  A null or empty text has none.
    """
    with open(model_file, "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]):
        counter = PieceCounter(model)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(counter.tokens(part.column(2)))],
                                                 ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    kind = dict(docs.dtypes)["doc_id"]
    return (docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
            .mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document under the 32k piece vocabulary in the folder ``TOKENIZER_DIR``."""
    return count_tokens(read_table(spark, tables_dir, "documents"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
