"""Personal data in text: fixed patterns, and a conditional random field for what they miss.

The patterns find e-mail addresses, IP addresses, payment cards and phone
numbers in their usual form.  A linear-chain conditional random field adds what is written
otherwise: phone numbers without a country code, cards with other separators, addresses
spelled out.  Such strings look like order numbers or plain words, so the field goes by the shapes
of words (digits, dots, leading sign, length, ...) and by the words around them.  It learns both
from a small labelled table.  A span it proposes is added only if it could be such data and overlaps none of the patterns' matches.

Spans are ``kind:start:end`` in code points, the end exclusive.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.llm import words as W
from parley.llm.tables import documents, id_and_text, likely_sampled

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, place in KINDS, end

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match never starts inside a run of digits, so long runs are read once.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
# An address spelled out: a name, "at", a domain with a dot or the word for it.
_SPELLED = re.compile(r"[A-Za-z0-9._%+-]+ ?[(\[]?at[)\]]? ?[A-Za-z0-9-]+(?: ?[(\[]?dot[)\]]? ?[A-Za-z0-9-]+|\.[A-Za-z0-9-]+)+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def passes_luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def valid(kind: int, text: str) -> bool:
    """Whether a string of the right form can be such data."""
    digits = re.sub("[^0-9]", "", text)
    if KINDS[kind] == "email":
        return re.fullmatch(r"[^@\s]+@[^@\s]+\.[^@\s]+", text) is not None or _SPELLED.fullmatch(text) is not None
    if KINDS[kind] == "ip":
        parts = text.split(".")
        return len(parts) == 4 and all(re.fullmatch("[0-9]+", p) and len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts)
    if KINDS[kind] == "card":
        return 14 <= len(digits) <= 19 and passes_luhn(digits)
    return 10 <= len(digits) <= 15


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of a local part, ``@`` and a dotted domain, found from each ``@`` backwards."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at)):
            done = m.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[Span]:
    """The patterns' valid matches, by start and then by kind."""
    found = [(a, 0, b) for a, b in _emails(text)]
    for kind, pattern in ((1, _IP), (2, _CARD), (3, _PHONE)):
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if valid(kind, m[0])]
    return sorted(found)


def spell(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


# --- word shapes ---------------------------------------------------------------------------------

#: For each feature of a word, the number of its values.
_SIZES = (2, 7, 5, 5, 2, 2, 4)
_SHAPES = int(np.prod(_SIZES))  # one further shape stands for the outside of a text
_LEAD = np.full(256, 4)
_LEAD[list(b"0123456789")] = 0
_LEAD[ord("+")] = 1
_LEAD[ord("(")] = 2
_LEAD[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 3


def _table(chars: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(chars)] = True
    return table


_COUNTED = (_table(b"@"), _table(b"0123456789"), _table(b"."), _LEAD == 3, _table(b"-)"))


def word_shapes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The shape of each word, a number below ``_SHAPES``."""
    count = []
    for table in _COUNTED:
        total = np.append(np.uint32(0), np.cumsum(table[data], dtype=np.uint32))
        count.append((total[end] - total[start]).astype(np.int64))
    at, digits, dots, letters, joints = count
    values = (
        at > 0,
        np.searchsorted([1, 4, 7, 10, 14, 20], digits, side="right"),
        np.minimum(dots, 4),
        _LEAD[data[start]],
        letters > 0,
        joints > 0,
        np.searchsorted([4, 9, 17], end - start, side="right"),
    )
    return np.ravel_multi_index([np.asarray(v, dtype=np.int64) for v in values], _SIZES)


#: Buckets for words by their letters; 0 is for words without any and for the outside of a text.
_BUCKETS = 1024
#: The places, relative to a word, of the words that say what it is.
_AROUND = (-3, -2, -1, 0, 1)
_LETTER = np.zeros(256, dtype=np.uint64)
_LETTER[65:91] = _LETTER[97:123] = np.arange(1, 27)


def letter_buckets(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A bucket for each word by its pairs of neighbouring letters, whatever their case and the punctuation."""
    own = _LETTER[data]
    after = np.append(own[1:], np.uint64(0))
    pairs = np.where(own > 0, W.mix(own * np.uint64(32) + after), np.uint64(0))
    total = np.append(np.uint64(0), np.cumsum(pairs, dtype=np.uint64))
    found = total[end] - total[start]
    return np.where(found > 0, W.mix(found) % np.uint64(_BUCKETS - 1) + np.uint64(1), np.uint64(0)).astype(np.int64)


def _neighbours(buckets: np.ndarray, first: np.ndarray) -> Iterator[np.ndarray]:
    """For each of ``_AROUND`` the bucket of the word there, 0 beyond the text."""
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    for k in _AROUND:
        at = np.arange(len(buckets)) + k
        there = np.clip(at, 0, max(len(buckets) - 1, 0))
        yield np.where((at == there) & (row[there] == row), buckets[there], 0)


def _one_hot() -> np.ndarray:
    """A row of 0/1 features for each shape; the outside has none."""
    out = np.zeros((_SHAPES + 1, sum(_SIZES)))
    for k, values in enumerate(np.unravel_index(np.arange(_SHAPES), _SIZES)):
        out[np.arange(_SHAPES), sum(_SIZES[:k]) + values] = 1
    return out


# --- the conditional random field -----------------------------------------------------------------

_LABELS = 1 + len(KINDS)  # 0: outside any span


class ShapeField(NamedTuple):
    """Scores of labels for the shapes of the word before, the word itself and the next, for the words around, and of label pairs."""

    shapes: np.ndarray  # (3, shapes, labels)
    around: np.ndarray  # (places of _AROUND, buckets, labels)
    steps: np.ndarray  # (labels, labels)


def fit_field(shapes: np.ndarray, around: np.ndarray, labels: np.ndarray, rounds: int = 250, decay: float = 1e-4) -> ShapeField:
    """The field of greatest likelihood, by Adam over all examples.

    ``shapes`` and ``labels`` have a row for each example, all equally long,
    filled up with the outside shape and label 0; ``around`` has the buckets of the words around each.
    Every example starts and ends outside.
    """
    one_hot = _one_hot()
    n, length = shapes.shape
    edge = np.full((n, 1), _SHAPES)
    padded = np.hstack([edge, shapes, edge])
    inputs = np.concatenate([one_hot[padded[:, k : k + length]] for k in range(3)], axis=2)
    truth = np.eye(_LABELS)[labels]
    pairs = np.zeros((_LABELS, _LABELS))
    np.add.at(pairs, (labels[:, :-1], labels[:, 1:]), 1 / max(n, 1))
    size = inputs.shape[2] * _LABELS
    places = np.arange(len(_AROUND)) * _BUCKETS + around  # a column of its own for each place
    seen, column = np.unique(places, return_inverse=True)
    column = column.reshape(-1, len(_AROUND))
    w = np.zeros(size + len(seen) * _LABELS + _LABELS * _LABELS)
    m, v = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, rounds + 1 if n else 1):
        weights, words, steps = w[:size].reshape(-1, _LABELS), w[size : -_LABELS * _LABELS].reshape(-1, _LABELS), w[-_LABELS * _LABELS :].reshape(_LABELS, _LABELS)
        score = np.exp(inputs @ weights + words[column].sum(axis=1).reshape(n, length, _LABELS))
        move = np.exp(steps)
        ahead, behind = np.empty_like(score), np.ones_like(score)
        for i in range(length):
            ahead[:, i] = score[:, i] * (ahead[:, i - 1] @ move if i else 1)
            ahead[:, i] /= ahead[:, i].sum(axis=1, keepdims=True)
        for i in range(length - 2, -1, -1):
            behind[:, i] = (score[:, i + 1] * behind[:, i + 1]) @ move.T
            behind[:, i] /= behind[:, i].sum(axis=1, keepdims=True)
        belief = ahead * behind
        belief /= belief.sum(axis=2, keepdims=True)
        both = ahead[:, :-1, :, None] * move * (score * behind)[:, 1:, None, :]
        both /= both.sum(axis=(2, 3), keepdims=True)
        error = (belief - truth).reshape(-1, _LABELS)
        per_word = np.stack([np.bincount(column.ravel(), np.repeat(error[:, k], len(_AROUND)), len(seen)) for k in range(_LABELS)], axis=1)
        slope = np.concatenate([
            np.einsum("nlf,nlk->fk", inputs, belief - truth, optimize=True).ravel() / n,
            per_word.ravel() / n,
            (both.sum(axis=(0, 1)) / n - pairs).ravel(),
        ]) + decay * w
        m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope * slope
        w = w - 0.1 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    weights = w[:size].reshape(3, -1, _LABELS)
    words = np.zeros((len(_AROUND) * _BUCKETS, _LABELS))
    words[seen] = w[size : -_LABELS * _LABELS].reshape(-1, _LABELS)
    return ShapeField(
        np.einsum("sf,kfl->ksl", one_hot, weights), words.reshape(len(_AROUND), _BUCKETS, _LABELS), w[-_LABELS * _LABELS :].reshape(_LABELS, _LABELS)
    )


def decode(field: ShapeField, shapes: np.ndarray, buckets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The most likely labels of all words of a batch (Viterbi), whole texts at a time.

    A word whose lead for label 0 exceeds all that label pairs can add is
    outside in every best path, so texts are cut there and the stretches
    between are decoded side by side.
    """
    n = len(shapes)
    labels = np.zeros(n, dtype=np.int64)
    if not n:
        return labels
    begins = np.zeros(n + 1, dtype=bool)
    begins[first] = True
    before = np.where(begins[:-1], _SHAPES, np.roll(shapes, 1))
    after = np.where(begins[1:], _SHAPES, np.roll(shapes, -1))
    after[-1] = _SHAPES
    score = field.shapes[0][before] + field.shapes[1][shapes] + field.shapes[2][after]
    for table, there in zip(field.around, _neighbours(buckets, first)):
        score += table[there]
    open_ = score[:, 0] - score[:, 1:].max(axis=1) <= 2 * (field.steps.max() - field.steps.min())
    at = np.flatnonzero(open_)
    if not len(at):
        return labels
    new = np.append(True, (np.diff(at) > 1) | begins[at[1:]])
    start, length = at[new], np.diff(np.append(np.flatnonzero(new), len(at)))
    order = np.argsort(-length, kind="stable")
    start, length = start[order], length[order]
    active = [int(np.searchsorted(-length, -t, side="left")) for t in range(length[0])]
    best = field.steps[0] + score[start]
    back = [np.zeros(0)]
    for t in range(1, length[0]):
        k = active[t]
        paths = best[:k, :, None] + field.steps
        back.append(paths.argmax(axis=1))
        best[:k] = paths.max(axis=1) + score[start[:k] + t]
    label = (best + field.steps[:, 0]).argmax(axis=1)
    for t in range(length[0] - 1, -1, -1):
        k = active[t]
        labels[start[:k] + t] = label[:k]
        if t:
            label[:k] = back[t][np.arange(k), label[:k]]
    return labels


# --- training table and search --------------------------------------------------------------------

EXAMPLE_WORDS = 16
LABELLED = "text string, spans string"

# Made-up examples of what the patterns miss: # stands for any digit.  The same numbers after other words are no personal data.
_PHONES = ("(###) ###-####", "###-###-####", "###.###.####", "0### ### ####", "0##/#######", "1-###-###-####", "00## ### #######")
_PHONE_CUES = ("call {}", "call me at {}", "phone: {}", "phone number {}", "tel. {}", "Telephone {}", "fax {}", "my mobile is {}", "mobile: {}", "ring {} after six", "text us on {}", "WhatsApp {}", "cell {}", "Contact: {}", "reach her on {}")
_OTHER_CUES = ("order {}", "invoice no. {}", "ISBN {}", "part number {}", "ticket {}", "serial {}", "item {} is sold out", "see section {}", "version {}", "between {} and later", "account code {}", "reference: {}", "a total of {} units", "patent {}", "row {} of the table")
_CARDS = ("####.####.####.####", "####/####/####/####", "####_####_####_####")
_CARD_CUES = ("card {}", "credit card: {}", "Visa {}", "my card number is {}", "Mastercard {}", "pay with card {}")
_ADDRESSES = ("{0} at {1} dot {2}", "{0} (at) {1}.{2}", "{0}[at]{1}[dot]{2}", "{0} [at] {1} [dot] {2}")
_ADDRESS_CUES = ("mail {}", "email: {}", "e-mail me: {}", "write to {}", "send it to {}", "contact {}")
_PLAIN = ("we met at noon and left", "look at this dot on the map", "she arrived at home late", "contact us for more", "the call was short", "he works at school now")


def made_up_examples(seed: int = 5, rounds: int = 4) -> list[tuple[str, str]]:
    """``(text, spans)`` of made-up sentences with data that the patterns miss, and of similar ones without."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("aeioubdfglmnprst") for _ in range(rng.randrange(2, 9)))
    digits = lambda form: re.sub("#", lambda _: rng.choice("0123456789"), form)
    out = []

    def add(cue: str, found: str, kind: int | None) -> None:
        head = " ".join(word() for _ in range(rng.randrange(5)))
        text = f"{head} {cue.format(found)} {' '.join(word() for _ in range(rng.randrange(5)))}{rng.choice(['', '.'])}"
        at = text.index(found)
        out.append((text, "" if kind is None else spell([(at, kind, at + len(found))])))

    for _ in range(rounds):
        for form in _PHONES:
            for cue in _PHONE_CUES:
                add(cue, digits(form), 3)
            for cue in _OTHER_CUES:
                add(cue, digits(form), None)
        for cue in _CARD_CUES:
            for form in _CARDS:
                add(cue, digits(form), 2)
        for cue in _ADDRESS_CUES:
            for form in _ADDRESSES:
                add(cue, form.format(word(), word(), rng.choice(["com", "org", "net"])), 0)
        for text in _PLAIN:
            add("{}", text, None)
    return out


def labelled_excerpts(docs: DataFrame, rows: int = 1000, seed: int = 11) -> DataFrame:
    """A small labelled table ``(text, spans)``: excerpts of documents around the patterns' matches, and made-up examples.

    At most ``rows`` excerpts of about ``EXAMPLE_WORDS`` words, of documents picked evenly; some hold no personal data.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.portions(batches):
            out = []
            for i, (order, value) in enumerate(zip(batch["order"].to_pylist(), batch["text"])):
                text = (value.as_py() or b"").decode()
                for middle in [a for a, _, _ in pattern_spans(text)[:3]] or [len(text) // 2] * (i % 8 == 0):
                    a, b = text.rfind(" ", 0, max(0, middle - 40)) + 1, text.find(" ", middle + 60)
                    part = text[a : b if b >= 0 else None][:400]
                    out.append((order, part, spell(pattern_spans(part))))
            kinds = (pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*out)) or [()] * 3, kinds)], names=["order", "text", "spans"])

    picked = likely_sampled(docs, 10 * rows, seed).select("order", F.col("text").cast("binary").alias("text"))
    excerpts = picked.mapInArrow(cut, "order long, text string, spans string").orderBy("order", "text").limit(rows).select("text", "spans")
    return excerpts.union(docs.sparkSession.createDataFrame(made_up_examples(), LABELLED))


def train_field(labelled: DataFrame) -> ShapeField:
    """The field learned from a small table ``(text, spans)``; spans as ``spell`` writes them."""
    shapes, around, labels = [], [], []
    for row in labelled.collect():
        text = row["text"] or ""
        batch = W.texts(pa.array([text]))
        start, end, first = W.bounds(batch)
        own = np.zeros(len(start), dtype=np.int64)
        for item in filter(None, (row["spans"] or "").split(",")):
            kind, a, b = item.split(":")
            a, b = (len(text[: int(x)].encode()) for x in (a, b))
            own[(start < b) & (end > a)] = 1 + KINDS.index(kind)
        seen = word_shapes(batch.data, start, end)
        near = np.stack(list(_neighbours(letter_buckets(batch.data, start, end), first)), axis=1)
        for i in range(0, len(own), EXAMPLE_WORDS):
            fill = (0, EXAMPLE_WORDS - len(own[i : i + EXAMPLE_WORDS]))
            shapes.append(np.pad(seen[i : i + EXAMPLE_WORDS], fill, constant_values=_SHAPES))
            around.append(np.pad(near[i : i + EXAMPLE_WORDS], (fill, (0, 0))))
            labels.append(np.pad(own[i : i + EXAMPLE_WORDS], fill))
    empty = np.zeros((0, EXAMPLE_WORDS), dtype=np.int64)
    if not shapes:
        return fit_field(empty, np.zeros((0, len(_AROUND)), dtype=np.int64), empty)
    return fit_field(np.array(shapes), np.concatenate(around), np.array(labels))


def added_spans(field: ShapeField, batch: W.Texts) -> dict[int, list[Span]]:
    """For each row with any, the valid spans that the field finds, in code points."""
    start, end, first = W.bounds(batch)
    labels = decode(field, word_shapes(batch.data, start, end), letter_buckets(batch.data, start, end), first)
    at = np.flatnonzero(labels)
    out: dict[int, list[Span]] = {}
    rows = np.searchsorted(first, at, side="right") - 1
    i = 0
    while i < len(at):
        j = i + 1
        while j < len(at) and at[j] == at[j - 1] + 1 and rows[j] == rows[i] and labels[at[j]] == labels[at[i]]:
            j += 1
        row, kind = int(rows[i]), int(labels[at[i]]) - 1
        head = batch.data[batch.offsets[row] : start[at[i]]]
        found = batch.data[start[at[i]] : end[at[j - 1]]].tobytes().decode()
        bare = found.lstrip("\"'<[,;:").rstrip("\"'>].,;:!?")
        if bare and valid(kind, bare):
            a = int(np.count_nonzero((head & 0xC0) != 0x80)) + len(found) - len(found.lstrip("\"'<[,;:"))
            out.setdefault(row, []).append((a, kind, a + len(bare)))
        i = j
    return out


RESULT = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, n_added long"
_MARKS = _table(b"@0123456789")


def find_personal_data(docs: DataFrame, field: ShapeField) -> DataFrame:
    """Per document the patterns' counts and digest, and all spans with those the field adds.

    ``base_sha256`` is the digest of the patterns' spans as ``spell`` writes
    them.  A null text is an empty one: no spans.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.portions(batches):
            texts = W.texts(batch["text"])
            added = added_spans(field, texts)
            marked = np.flatnonzero(_MARKS[texts.data])
            may_match = set(np.unique(np.searchsorted(texts.offsets, marked, side="right") - 1).tolist())
            rows = []
            for i in range(texts.rows):
                base = pattern_spans(texts.data[texts.offsets[i] : texts.offsets[i + 1]].tobytes().decode()) if i in may_match else []
                more = [x for x in added.get(i, ()) if not any(x[0] < b and a < x[2] for a, _, b in base)]
                counts = [sum(kind == k for _, kind, _ in base) for k in range(len(KINDS))]
                digest = hashlib.sha256(spell(base).encode()).hexdigest()
                rows.append((*counts, digest, spell(sorted(base + more)), len(more)))
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, type=t) for c, t in zip(zip(*rows), kinds))],
                names=["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans", "n_added"],
            )

    return id_and_text(docs).mapInArrow(search, RESULT)


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document; the field is trained on excerpts of the same documents."""
    docs = documents(spark, root)
    return find_personal_data(docs, train_field(labelled_excerpts(docs)))
