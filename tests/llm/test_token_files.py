"""Flat token files against the documents they were written from."""

import os

import numpy as np
import pytest

from cytospark.llm.token_files import documents_in_token_files


@pytest.mark.parametrize("block", [1, 7, 1 << 20])
def test_round_trip(spark, scratch, block):
    rng = np.random.default_rng(4)
    want = set()
    for name, sizes in {"a": [3, 0, 0, 90, 1], "b": rng.integers(0, 12, 60).tolist(), "c": [], "d": [0], "e": [40]}.items():
        tokens, ended = [], name != "e"
        for i, n in enumerate(sizes):
            want.add((f"{name}.bin", i, len(tokens), n))
            tokens += rng.integers(10, 60_000, n).tolist() + [9] * (ended or i + 1 < len(sizes))
        tokens = np.array(tokens, "<u2")
        tokens.tofile(os.path.join(scratch, f"{name}.bin"))
    got = documents_in_token_files(spark, scratch, end_id=9, block_tokens=block).collect()
    assert len(got) == len(want)
    assert {(os.path.basename(r.path), r.nth, r.start, r.n_tokens) for r in got} == want


@pytest.mark.parametrize("begin", [[], [0xBBEF, 0x01BF], [0x0A0A, 0x0A00]])
def test_one_file_over_many_tasks(spark, scratch, begin):
    rng = np.random.default_rng(5)
    tokens = np.concatenate((begin, rng.choice([9, 10, 0x0900, 0x0A09, 0x090A, 0xBBEF, 77], 30_000))).astype("<u2")
    tokens.tofile(os.path.join(scratch, "all.bin"))
    limits = {"spark.sql.sources.binaryFile.maxLength": "1000", "spark.sql.files.maxPartitionBytes": "7001"}
    for name, value in limits.items():
        spark.conf.set(name, value)
    try:
        for end_id in (9, 10, 0xBBEF):
            ends = np.flatnonzero(tokens == end_id).tolist()
            starts = [0, *(e + 1 for e in ends)]
            want = [(i, a, b - a) for i, (a, b) in enumerate(zip(starts, [*ends, len(tokens)], strict=True)) if i < len(ends) or b > a]
            got = documents_in_token_files(spark, scratch, end_id, block_tokens=500).orderBy("nth").collect()
            assert [(r.nth, r.start, r.n_tokens) for r in got] == want
    finally:
        for name in limits:
            spark.conf.unset(name)


def test_half_a_token(spark, scratch):
    with open(os.path.join(scratch, "x.bin"), "wb") as f:
        f.write(b"abc")
    with pytest.raises(Exception, match="half a token"):
        documents_in_token_files(spark, scratch, end_id=0).collect()
