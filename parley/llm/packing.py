"""Cost-balanced packing of documents into training sequences.

A document is tokenised, closed with an end token and cut into pieces no
longer than a sequence.  A piece of ``n`` tokens costs ``n + n * n / window``:
a linear part for the feed-forward layers and a quadratic one for attention
within the document.  Pieces are dealt into groups of bounded size; in each
group they are placed from the longest down, each into the sequence of lowest
cost so far that still has room, so that sequences take equal time and are
nearly full.
"""

from __future__ import annotations

import functools
import os
import string
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.llm.tables import documents, id_and_text, staged
from parley.llm.words import portions

END_TOKEN = 2
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
PACKED = PIECES + ", sequence_id long, offset long"

#: Words whose ids a task remembers before it starts anew.
_REMEMBERED = 400_000


class WordIds:
    """Token ids of texts, word by word, each as 32-bit numbers.

    The vocabulary's splitting rule never joins characters across white space,
    nor a letter and the punctuation after it.  So a text's ids are its
    words' ids in a row, and most words recur.  New words of letters alone are
    tokenised a thousand at a time; their ids part after each token that ends a word.
    They are remembered apart from the marks after them, in lower case as the vocabulary has them.
    """

    def __init__(self, tokenizer_file: str) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        # The letters a to z are never changed or parted before the vocabulary is applied.
        self._unaccented = Tokenizer(self._tokenizer.model)
        self._unaccented.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self._ids: dict[bytes, bytes] = {}
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=False)
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._marks: dict[str, bytes] = {}
        self._letters: dict[str, bytes] = {}

    def _one(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _parted(self, words: list[str], ids: list[int]) -> list[bytes]:
        """The ids of each word, from those of all in a row."""
        numbers = np.array(ids, dtype=np.uint32)
        ends = (4 * (np.flatnonzero(self._ends_word[numbers]) + 1)).tolist()
        # Every word has an end; some letters, such as U+0958, are split and have two.
        if len(ends) != len(words):
            return [self._one(x) for x in words]
        raw = numbers.tobytes()
        return [raw[a:b] for a, b in zip([0, *ends], ends)]

    def _learn(self, new: set[bytes]) -> None:
        plain: dict[str, list[tuple[bytes, str]]] = {}
        for word in new:
            text = word.decode()
            letters = text.rstrip(string.punctuation)
            mark = text[len(letters) :]
            letters = letters.lower()
            known = self._letters.get(letters)
            if known is not None or letters.isalpha() and "\u03c2" not in letters:  # a final sigma depends on its place
                if mark not in self._marks:
                    self._marks[mark] = self._one(mark)
                if known is not None:
                    self._ids[word] = known + self._marks[mark]
                else:
                    plain.setdefault(letters, []).append((word, mark))
            else:
                self._ids[word] = self._one(text)
        for tokenizer, unaccented in ((self._unaccented, True), (self._tokenizer, False)):
            letters = [x for x in plain if x.isascii() == unaccented]
            groups = [letters[i : i + 1000] for i in range(0, len(letters), 1000)]
            encoded = tokenizer.encode_batch_fast([" ".join(x) for x in groups], add_special_tokens=False)
            for some, whole in zip(groups, encoded):
                self._letters.update(zip(some, self._parted(some, whole.ids)))
        for letters, words in plain.items():
            for word, mark in words:
                self._ids[word] = self._letters[letters] + self._marks[mark]

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """The ids of each text."""
        if len(self._ids) > _REMEMBERED:
            self._ids.clear()
        if len(self._letters) > _REMEMBERED:
            self._letters.clear()
        split = [text.split() for text in texts]
        self._learn(set().union(*split).difference(self._ids))
        ids = self._ids
        for words in split:
            yield b"".join([ids[w] for w in words])


@functools.cache
def word_ids(tokenizer_file: str) -> WordIds:
    """One vocabulary for each Python worker, which keeps its words from task to task."""
    return WordIds(tokenizer_file)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int) -> DataFrame:
    """Each document's pieces of at most ``capacity`` tokens: doc_id, start, length, ids_crc32, doc_tokens.

    A null or empty text is its end token alone.  Every token lies in exactly one piece.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        words = word_ids(tokenizer_file)
        end = array("I", [END_TOKEN]).tobytes()
        for batch in portions(batches, size=1 << 20):  # each word is a Python object of some 50 bytes
            rows = []
            texts = [text or b"" for text in batch["text"].to_pylist()]
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), words.encode(texts)):
                ids += end
                n = len(ids) // 4
                for at in range(0, n, capacity):
                    part = ids[4 * at : 4 * (at + capacity)]
                    rows.append((doc_id, at, len(part) // 4, zlib.crc32(part), n))
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, type=pa.int64()) for c in columns],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"],
            )

    return id_and_text(docs).mapInArrow(cut, PIECES)


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and offset of each piece; ``lengths`` are positive and at most ``capacity``."""
    sequence = np.zeros(len(lengths), dtype=np.int64)
    offset = np.zeros(len(lengths), dtype=np.int64)
    order = np.argsort(-lengths, kind="stable")
    n = -(-int(lengths.sum()) // capacity)
    room = np.full(len(lengths), capacity, dtype=np.int64)  # one sequence a piece is always enough
    cost = np.zeros(len(lengths))
    for i in order:
        size = lengths[i]
        fits = room[:n] >= size
        k = int(np.argmin(np.where(fits, cost[:n], np.inf)))
        if not fits[k]:
            k, n = n, n + 1
        sequence[i], offset[i] = k, capacity - room[k]
        room[k] -= size
        cost[k] += size + size * size / capacity
    return sequence, offset


def pack(pieces: DataFrame, capacity: int, group_pieces: int = 8192) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; a sequence's pieces lie side by side from 0.

    Pieces are dealt by hash into groups of about ``group_pieces``, which bounds
    the memory and time of a task whatever the size of the table.
    """
    groups = max(1, -(-pieces.count() // group_pieces))

    def pack_group(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        sequence, group["offset"] = place(group["length"].to_numpy(), capacity)
        group["sequence_id"] = (key[0] << 32) + sequence
        return group.drop(columns="_group")

    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))
    return dealt.groupBy("_group").applyInPandas(pack_group, PACKED)


def packed_documents(
    spark: SparkSession, root: str, tokenizer_file: str | None = None, capacity: int = 4096
) -> DataFrame:
    """All documents packed into sequences of at most ``capacity`` tokens, one row a piece.

    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    return pack_table(documents(spark, root), tokenizer_file, capacity)


def pack_table(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = 4096) -> DataFrame:
    """``docs`` tokenised, cut and packed; see ``packed_documents``.  No rows give no rows."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(staged(token_pieces(docs, tokenizer_file, capacity), "token-pieces"), capacity)
