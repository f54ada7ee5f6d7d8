"""Even shards and packed sequences: whole, balanced, reproducible."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from parley.llm import packing, sharding
from tests.llm.conftest import ODD_ROWS


def test_shards_are_even_and_slots_gapless(spark, sf001):
    rows = sharding.document_shards(spark, sf001).collect()
    size, slots = Counter(), defaultdict(list)
    for r in rows:
        size[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert set(size) == set(range(24)) and max(size.values()) < 1.1 * min(size.values())
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())


def test_a_new_shard_moves_few_arcs():
    rng = np.random.default_rng(1)
    sizes = [(a, int(s)) for a, s in enumerate(rng.integers(1, 1000, 1 << 12))]
    place = lambda n: sharding.place_arcs(sizes, sharding.ring(n, 128, 1 << 12), n, 0.01)
    before, after = place(10), place(11)
    assert sum(before[a] != after[a] for a, _ in sizes) < 0.35 * len(sizes)  # all but a tenth if dealt anew


def test_shards_of_odd_and_empty_tables(spark, odd_docs, no_docs, tmp_path):
    odd_docs.write.parquet(str(tmp_path / "odd/documents.parquet"))
    no_docs.write.parquet(str(tmp_path / "none/documents.parquet"))
    got = sharding.document_shards(spark, str(tmp_path / "odd"), shards=2).collect()
    assert len(got) == len(ODD_ROWS)
    assert sorted(r["size"] for r in got) == sorted(len((x[1] or "").encode()) + 8 for x in ODD_ROWS)
    assert sharding.document_shards(spark, str(tmp_path / "none")).count() == 0


@pytest.fixture(scope="module")
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def check_packed(rows, texts, tokenizer_file, capacity):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    want = Counter()
    for doc_id, text in texts:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_TOKEN]
        for at in range(0, len(ids), capacity):
            part = np.array(ids[at : at + capacity], dtype="<u4")
            want[doc_id, at, len(part), zlib.crc32(part.tobytes()), len(ids)] += 1
    assert Counter((r["doc_id"], r["start"], r["length"], r["ids_crc32"], r["doc_tokens"]) for r in rows) == want
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= capacity
    return sum(n for x in sequences.values() for _, n in x) / len(sequences) / capacity


def test_every_token_is_packed_once(spark, sf001, tokenizer_file):
    texts = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    rows = packing.packed_documents(spark, sf001, tokenizer_file).collect()
    assert check_packed(rows, texts, tokenizer_file, 4096) > 0.97


def test_packing_odd_and_empty_tables(odd_docs, no_docs, tokenizer_file):
    rows = packing.pack_table(odd_docs, tokenizer_file, 512).collect()
    check_packed(rows, [x[:2] for x in ODD_ROWS], tokenizer_file, 512)
    assert packing.pack_table(no_docs, tokenizer_file).count() == 0


def test_costs_are_balanced():
    lengths = np.random.default_rng(2).integers(1, 2000, 3000)
    sequence, _ = packing.place(lengths, 4096)
    cost = np.bincount(sequence, weights=lengths + lengths**2 / 4096)
    assert np.std(cost) / np.mean(cost) < 0.15


def test_word_by_word_ids_equal_whole_text_ids(tokenizer_file):
    from tokenizers import Tokenizer

    texts = [
        "Don't stop... it's 3.14%, ÉTÉ! naïve»; x<|endoftext|>y, (a)b[c]. ΣΟΦΟΣ İstanbul 'quoted' foo's.",
        "ét́  non breaking\x1fseparator  wide a''' ''b it'll.'re 世界、 ﬁne",
        "",
        "###---### $$$word$$$ word$$$ WORD,%%%",
    ]
    whole = Tokenizer.from_file(tokenizer_file)
    got = packing.WordIds(tokenizer_file).encode([x.encode() for x in texts])
    for text, ids in zip(texts, got, strict=True):
        assert np.frombuffer(ids, dtype=np.uint32).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_every_letter_of_unicode(tokenizer_file):
    """Some letters are split into several tokens, alone and within words."""
    from tokenizers import Tokenizer

    letters = [c for c in map(chr, range(0x110000)) if c.isalpha()]
    texts = [c for c in letters if not 0x3400 < ord(c) < 0xA000 and not 0xAC00 < ord(c) < 0xD7A4] + [f"a{c}b {c}c" for c in letters if ord(c) < 0x3000]
    texts += [" ".join(letters[i : i + 500]) for i in range(0, len(letters), 500)]
    whole = Tokenizer.from_file(tokenizer_file)
    got = packing.WordIds(tokenizer_file).encode([x.encode() for x in texts])
    for text, ids, want in zip(texts, got, whole.encode_batch(texts, add_special_tokens=False), strict=True):
        assert np.frombuffer(ids, dtype=np.uint32).tolist() == want.ids, text
