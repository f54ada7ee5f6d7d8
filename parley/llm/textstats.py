"""Counts that describe a text's form: words, symbols, letter case, repeated lines and passages."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from parley.llm import words as W
from parley.llm.tables import id_and_text

COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_distinct_words", "n_letters", "n_capitals", "n_exclamations",
    "n_plain_words", "n_short_words",
)

#: Words of a passage that counts as repeated when it occurs twice in a text.
REPEAT_WINDOW = 8


def _bytes_in(chars: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(chars)] = True
    return table


_SYMBOLS = _bytes_in(b"#*$%&|<>")
_CAPITALS = _bytes_in(bytes(range(65, 91)))
_LETTERS = _CAPITALS | _bytes_in(bytes(range(97, 123)))
_EXCLAMATIONS = _bytes_in(b"!?")
_SYMBOLS_OR_DIGITS = _SYMBOLS | _bytes_in(b"0123456789")
_WORD_STARTS = _LETTERS | _bytes_in(bytes(range(0xC0, 0x100)))
#: Bytes that begin a character other than white space; the rest of a character's bytes are 0x80 to 0xBF.
_CHARACTERS = ~_bytes_in(W.SPACES + bytes(range(0x80, 0xC0)))


def repeated_words(window_hashes: np.ndarray, n: int) -> int:
    """Words covered by a window of ``n`` words whose hash occurs twice or more."""
    if len(window_hashes) < 2:
        return 0
    ordered = np.sort(window_hashes)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    covered = np.zeros(len(window_hashes) + n, dtype=np.int64)
    at = np.flatnonzero(np.isin(window_hashes, twice))
    covered[at] += 1
    covered[at + n] -= 1
    return int(np.count_nonzero(np.cumsum(covered)))


def count_texts(batch: W.Texts) -> dict[str, np.ndarray]:
    """``COUNTS`` for each text of a batch."""
    found = W.words(batch)
    runs = W.windows(found.hash, REPEAT_WINDOW)
    first, offsets, data = found.first, batch.offsets, batch.data
    # A plain word holds no symbol or digit; a short one begins with a letter and has three bytes at most.
    odd = np.concatenate(([0], np.cumsum(_SYMBOLS_OR_DIGITS[data], dtype=np.uint32)))
    plain = odd[found.end] == odd[found.start]
    short = (found.end - found.start <= 3) & _WORD_STARTS[data[found.start]]
    per_word = lambda flags: np.diff(np.concatenate(([0], np.cumsum(flags)))[first])
    per_text = lambda table: np.diff(np.append(np.uint32(0), np.cumsum(table[data], dtype=np.uint32))[offsets].astype(np.int64))
    out = {name: np.zeros(batch.rows, dtype=np.int64) for name in COUNTS}
    out |= {
        "n_words": np.diff(first),
        "word_chars": per_text(_CHARACTERS),
        "n_symbols": per_text(_SYMBOLS),
        "n_letters": per_text(_LETTERS),
        "n_capitals": per_text(_CAPITALS),
        "n_exclamations": per_text(_EXCLAMATIONS),
        "n_plain_words": per_word(plain),
        "n_short_words": per_word(short),
    }
    for i in np.flatnonzero(out["n_words"]):
        a, b = first[i], first[i + 1]
        lines = [x for x in data[offsets[i] : offsets[i + 1]].tobytes().split(b"\n") if x.strip(W.SPACES)]
        out["n_lines"][i] = len(lines)
        out["n_dup_lines"][i] = len(lines) - len(set(lines))
        out["n_distinct_words"][i] = len(np.unique(found.hash[a:b]))
        out["n_repeat_words"][i] = repeated_words(runs[a : max(a, b - REPEAT_WINDOW + 1)], REPEAT_WINDOW)
    return out


def text_counts(docs: DataFrame) -> DataFrame:
    """One row a document: doc_id and ``COUNTS``.  A null text has no words and no lines."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.portions(batches):
            counts = count_texts(W.texts(batch["text"]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(counts[c], type=pa.int64()) for c in COUNTS)], names=["doc_id", *COUNTS]
            )

    return id_and_text(docs).mapInArrow(count, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS))
