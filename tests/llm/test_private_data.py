"""Spans of personal data against plain regular expressions. All such data here is made up."""

import hashlib
import os
import re

from cytospark.llm.private_data import masked, private_data, private_data_in_documents

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def right(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        twice = sum(sum(divmod(2 * int(c), 10)) if i % 2 else int(c) for i, c in enumerate(digits[::-1]))
        return 14 <= len(digits) <= 19 and twice % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def expected(doc_id, text):
    spans = []
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            if right(kind, m[0]):
                spans.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}", kind))
    listed = ",".join(s[2] for s in sorted(spans))
    counts = [sum(s[3] == k for s in spans) for k in PATTERNS]
    return (doc_id, *counts, hashlib.sha256(listed.encode()).hexdigest()), {s[2] for s in spans}


def check(got, rows):
    want = sorted((expected(*r) for r in rows), key=str)
    got = sorted(((tuple(r)[:6], set(filter(None, r.spans.split(",")))) for r in got.collect()), key=str)
    assert [g[0] for g in got] == [w[0] for w in want]
    assert sum(len(w[1]) for w in want) == sum(len({s for s in g[1] if s.split(":")[0] != "secret"} & w[1]) for g, w in zip(got, want, strict=True))


ODD = [
    "a@b.c%d@e.f and a@b.c.@x.y, a@b, @b.c a..b@c-d.e.",
    "1.2.3.4.5.6.7.8 256.1.1.1 01.02.03.004 1.2.3 99999999999999999999.1.1.1",
    "4111 1111 1111 1111, 4111-1111-1111-1112 4111  1111 1111 1111 0 0 0 0 0 0 0 0 0 0 0 0 0 0",
    "+1 (555) 555-0100, +1 555 +49 30 1234567- +1 (((( +123456789012345678",
    "é😀ü a@b.co 😀 10.0.0.1 é +1 555 555 0100",
    "9" * 30_000,
    "a" * 30_000 + "@" + "b." * 20_000,
    "x@y.z " * 300 + "1 " * 5_000,
    "",
    None,
]


def test_odd_texts(spark):
    rows = [*enumerate(ODD), (None, "a@b.c"), (3, "a@b.c")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, spans string")
    check(private_data(docs), rows)
    assert private_data(docs.limit(0)).count() == 0


def test_whole_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    check(private_data_in_documents(spark, folder), rows)


def test_masking(spark):
    rows = [(1, "é write to a@b.com now"), (2, "none"), (3, None), (4, "+1 555 555 0100"), (5, 'x token = "0123456789abcdef0123456789abcdef01234567" y')]
    got = masked(spark.createDataFrame(rows * 20, "doc_id long, text string")).distinct().orderBy("doc_id").collect()
    assert [r.text for r in got] == ["é write to [EMAIL] now", "none", None, "[PHONE]", 'x token = "[SECRET]" y']
