"""Aligned tokens against whole texts encoded and counted in plain Python."""

import os
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from cytospark.llm import token_alignment as ta

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain(docs):
    """All links by the tokenizers' own libraries."""
    bpe = Tokenizer.from_file(FILES[0])
    bpe.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    spelled_a = ta.byte_level_tokens(FILES[0])
    texts, holds = [], Counter()
    for doc, text in docs:
        a = bpe.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = model.encode(text) if text else []
        spelled_b = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [model.id_to_piece(i)]]
        ends = []
        for spelled in ([spelled_a[i] for i in a], spelled_b):
            if text and b"".join(spelled) != (" " + text).encode():
                a = b = []
            ends.append(np.cumsum([len(x) for x in spelled]).tolist())
        cuts = sorted({*ends[0]} & {*ends[1]}) if a else []
        groups = [tuple([i for i, e in zip(ids, at, strict=True) if lo < e <= hi] for ids, at in ((a, ends[0]), (b, ends[1]))) for lo, hi in zip([0, *cuts], cuts, strict=False)]
        links = Counter((i, j) for x, y in groups for i in x for j in y)
        holds.update(links.keys())
        texts.append((doc, a, b, groups, links))
    top = Counter()
    for (i, _), n in holds.items():
        top[i] = max(top[i], n)
    out = []
    for doc, a, b, groups, links in texts:
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        best = sum(n for p, n in links.items() if holds[p] == top[p[0]])
        sha = sha256(written.encode()).hexdigest() if a else ""
        out.append((doc, len(a), len(b), len(groups), links.total(), best, sum(n * holds[p] for p, n in links.items()), sha))
    return sorted(out, key=str), {(*p, n, n == top[p[0]]) for p, n in holds.items()}


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def odd_texts():
    texts = [None, "", " ", "  ", "a", "  a  b ", "a\n b\r\n\r\n  c", "x▁ y", "▁", "a  b  c", "　 x 　 y", "<|endoftext|> </s> <s>"]
    texts += ["a" * 700, " " * 90, "é à ü", "да нет, 今日は 世界 \U0001f642\U0001f642 x", "I'll we'd 'S x's", "\x00 \x1c \x85 b", "12 345 ٣٤ ½", "é ​ z‍ "]
    return texts + [f"{x} {y}" for x in texts[5:] for y in ("end", " end", "énd", " end", "\tend")]


@pytest.mark.parametrize("batch_bytes", [1, 2000, 1 << 24])
def test_odd_texts(spark, batch_bytes):
    docs = [*enumerate(odd_texts()), (3, "repeated row"), (3, "repeated row"), (None, "no id")]
    df = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, n_a int, `row.x` int").repartition(3)
    assert rows(ta.token_alignment(df, *FILES, batch_bytes)) == plain(docs)[0]
    assert ta.token_alignment(df.limit(0), *FILES).collect() == []


def test_whole_table(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet")).select("doc_id", "text")
    digests, pairs = plain(docs.collect())
    assert rows(ta.token_alignment(docs, *FILES)) == digests
    assert {tuple(r) for r in ta.linked_tokens(docs, *FILES).collect()} == pairs


def test_runs_of_many_blocks_are_merged(monkeypatch):
    monkeypatch.setattr(ta, "BLOCK_PAIRS", 7)
    rng = np.random.default_rng(1)
    runs = [np.unique(rng.integers(0, 300, n)) for n in (1, 5, 200, 90, 300)]
    parts = list(ta.merge_runs([ta._blocks(r, r % 5 + 1) for r in runs]))
    want = Counter()
    for r in runs:
        want.update(dict(zip(r.tolist(), (r % 5 + 1).tolist(), strict=True)))
    assert len(parts) > 5
    assert list(zip(*(np.concatenate(c).tolist() for c in zip(*parts, strict=True)), strict=True)) == sorted(want.items())
