"""Which tokens of two tokenizers stand for the same text, and in how many documents.

A text is encoded both ways. Where tokens of both end at the same byte, the text is cut; within such a
group, every token of one side is linked with every token of the other. How many documents link two ids
tells which ids correspond, as needed to carry embeddings over to another vocabulary.

Counting works like an external sort. Each batch of texts becomes sorted, compressed runs of pairs, one
for each residue of the first side's ids, with the documents that hold a pair beside them. Runs are
merged through a heap, a bounded number at a time, until each residue has one list of pairs and counts.
This list is in the order of the first side's ids, so the highest count of each id is found in passing.
It then meets the runs again, and every document gets its share back.

Runs hold a pair once for each batch, so pairs that occur in most documents are small in them.
"""

import heapq
import json
import os
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cytospark.llm.packing import pack, unpack
from cytospark.llm.tables import read_table, saved
from cytospark.llm.words import slices, text_bytes

#: Parts that the first side's ids are dealt into, runs merged at a time, pairs in a block of a run.
RADIX = 16
FAN_IN = 64
BLOCK_PAIRS = 1 << 16
BATCH_BYTES = 4 << 20

#: The split pattern of byte-level tokenizers that have no other in their file.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_level_tokens(path: str) -> list[bytes]:
    """The bytes of each id in a tokenizer file of the kind byte-level BPE, empty for special tokens."""
    with open(path, encoding="utf-8") as f:
        file = json.load(f)
    model, split = file["model"], file["pre_tokenizer"]
    ids = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if split["type"] != "ByteLevel" or not split.get("use_regex", True) or file["normalizer"] or ids != sorted(ids):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    # Visible Latin-1 characters stand for themselves, other bytes for characters from 256 on.
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {t["id"] for t in file["added_tokens"]}
    out = [b""] * (1 + max([*model["vocab"].values(), *special]))
    for token, i in model["vocab"].items():
        if i not in special:
            out[i] = bytes(byte[c] for c in token)
    return out


def _piece_tokens(model) -> list[bytes]:
    """The bytes of each id of a SentencePiece model."""
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    if any("▁" in p.lstrip("▁") for p in pieces):
        raise ValueError("words can't be encoded on their own where pieces span them")
    return [bytes([int(p[3:-1], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]


class _Spelling:
    """Bytes and decimal digits of a vocabulary's ids."""

    def __init__(self, tokens: list[bytes]):
        self.length = np.array([len(t) for t in tokens], np.int64)
        self.start = np.cumsum(self.length) - self.length
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def bytes_of(self, ids: np.ndarray) -> np.ndarray:
        n = self.length[ids]
        return self.data[np.arange(n.sum()) + np.repeat(self.start[ids] - np.cumsum(n) + n, n)]


def _segments(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The texts, each with a space before it, in pieces that encode alike alone and in place.

    A piece starts at a space between a character that isn't one and a visible character, so it mostly is
    a word. Also the number of pieces before each text.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    data, at = text_bytes(pc.binary_join_element_wise(pa.scalar("", pa.large_string()), texts, pa.scalar(" ", pa.large_string())))
    visible = np.ones(256, bool)
    # Leading bytes of white space, and of other characters that are no loss.
    visible[[*range(0x21), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3]] = False
    cut = np.zeros(len(data) + 1, bool)
    if len(data):
        cut[1:-2] = (data[1:-1] == 0x20) & (data[:-2] != 0x20) & (data[:-2] != 0x81) & visible[data[2:]]
    cut[at] = True
    cut[-1] = False
    starts = np.flatnonzero(cut)
    offsets = pa.py_buffer(np.append(starts, len(data)))
    pieces = pa.Array.from_buffers(pa.large_string(), len(starts), [None, offsets, pa.py_buffer(data)])
    return pieces.dictionary_encode(), np.searchsorted(starts, at)


def _sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(values))[at])


def _ranges(lo: np.ndarray, n: np.ndarray) -> np.ndarray:
    """``lo[0], lo[0] + 1, ...``: ``n[i]`` numbers from each ``lo[i]`` on."""
    return np.arange(n.sum()) + np.repeat(lo - np.cumsum(n) + n, n)


def _total(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order, with the sum of their values."""
    if not len(keys):
        return keys, values
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(values[order], first)


class _Encoded:
    """Distinct pieces of text, encoded both ways and aligned.

    ``good`` marks those whose tokens spell the piece. All have ``n_a``, ``n_b``, ``n_groups``, ``n_links``
    and ``written`` (their groups in digits, each with a semicolon). Pairs of ids are ``pairs``, as often
    as ``pair_links`` says, from ``pair_at`` on for each piece.
    """

    def __init__(self, pieces: pa.Array, encode_a, encode_b, a: _Spelling, b: _Spelling):
        data, at = text_bytes(pieces)
        size = np.diff(at)
        owner, ids, ends, self.good = {}, {}, {}, np.ones(len(size), bool)
        for side, encode, spelling in (("a", encode_a, a), ("b", encode_b, b)):
            ids[side], n = encode(pieces, size, spelling)
            owner[side] = np.repeat(np.arange(len(size)), n)
            length = _sums(spelling.length[ids[side]], np.append(0, np.cumsum(n)))
            same = length == size
            spelled = spelling.bytes_of(ids[side][same[owner[side]]])
            wrong = spelled != data[_ranges(at[:-1][same], size[same])]
            same[np.repeat(np.flatnonzero(same), size[same])[wrong]] = False
            self.good &= same
        for side, spelling in (("a", a), ("b", b)):
            keep = self.good[owner[side]]
            ids[side], owner[side] = ids[side][keep], owner[side][keep]
            ends[side] = np.cumsum(spelling.length[ids[side]])
        both = np.intersect1d(ends["a"], ends["b"], assume_unique=True)
        group = {side: np.searchsorted(both, ends[side]) for side in ids}
        piece = owner["a"][np.searchsorted(ends["a"], both)]
        count = lambda owners, weights=None: np.bincount(owners, weights, len(size)).astype(np.int64)
        n = {side: np.bincount(group[side], minlength=len(both)) for side in ids}
        self.n_a, self.n_b, self.n_groups = count(owner["a"]), count(owner["b"]), count(piece)
        self.n_links = count(piece, n["a"] * n["b"])
        self.written = self._write(ids, group, piece, len(size))

        # Each distinct id of a group with each of the other side.
        (keys_a, times_a), (keys_b, times_b) = (
            _total(group[s] * len(v.length) + ids[s], np.ones(len(ids[s]), np.int64)) for s, v in (("a", a), ("b", b))
        )
        group_a, id_a = np.divmod(keys_a, len(a.length))
        group_b, id_b = np.divmod(keys_b, len(b.length))
        first = np.searchsorted(group_b, np.arange(len(both) + 1))
        partners = np.diff(first)[group_a]
        other = _ranges(first[group_a], partners)
        pairs = np.repeat(id_a, partners) * len(b.length) + id_b[other]
        known, pair = np.unique(pairs, return_inverse=True)
        keys, self.pair_links = _total(np.repeat(piece[group_a], partners) * max(1, len(known)) + pair, np.repeat(times_a, partners) * times_b[other])
        piece_of, pair = np.divmod(keys, max(1, len(known)))
        self.pairs, self.pair_at = known[pair], np.searchsorted(piece_of, np.arange(len(size) + 1))

    @staticmethod
    def _write(ids: dict, group: dict, piece: np.ndarray, n_pieces: int) -> pa.Array:
        tokens = np.concatenate((ids["a"], ids["b"]))
        side = np.concatenate((2 * group["a"], 2 * group["b"] + 1))
        order = np.argsort(side, kind="stable")
        tokens, side = tokens[order], side[order]
        digits = np.char.mod("%d", np.arange(tokens.max(initial=0) + 1)).astype("S")
        width = digits.itemsize + 1
        n = np.char.str_len(digits)[tokens]
        text = digits.astype(f"S{width}").view(np.uint8).reshape(-1, width)[tokens]
        after = np.append(side[1:], -1)
        text[np.arange(len(n)), n] = np.where(after == side, ord(","), np.where(side % 2 == 0, ord("|"), ord(";")))
        flat = text[np.arange(width) <= n[:, None]]
        sizes = np.bincount(piece[side // 2], n + 1, n_pieces).astype(np.int64)
        offsets = np.append(0, np.cumsum(sizes))
        return pa.Array.from_buffers(pa.large_binary(), n_pieces, [None, pa.py_buffer(offsets), pa.py_buffer(flat)])


def _blocks(*columns: np.ndarray) -> list[bytes]:
    return [pack(*(c[i : i + BLOCK_PAIRS] for c in columns)) for i in range(0, len(columns[0]), BLOCK_PAIRS)]


_DIGEST = ["n_a", "n_b", "n_groups", "n_links"]
#: Rows of documents have ``nth``, those of runs ``radix``.
_ROWS = "batch long, nth long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, radix int, pairs array<binary>, documents binary"


def _encode(tokens: list[bytes], model: bytes, batch_bytes: int):
    """A row for each document, and runs of the pairs that a batch of documents links."""

    def encoders():
        import sentencepiece
        import tiktoken

        bpe = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks={t: i for i, t in enumerate(tokens) if t}, special_tokens={})
        pieces_model = sentencepiece.SentencePieceProcessor(model_proto=model)

        def encode_a(pieces, size, spelling):
            # Pieces encode alike end to end.
            ids = np.array(bpe.encode_ordinary("".join(pieces.to_pylist())), np.int64)
            return ids, np.diff(np.searchsorted(np.cumsum(spelling.length[ids]), np.append(0, np.cumsum(size)), "right"))

        def encode_b(pieces, size, spelling):
            # The space before a piece is added by the model.
            ids = pieces_model.encode(pc.utf8_slice_codeunits(pieces, 1).to_pylist(), num_threads=1)
            n = np.fromiter(map(len, ids), np.int64, len(ids))
            return np.fromiter((i for x in ids for i in x), np.int64, n.sum()), n

        return encode_a, encode_b, _Spelling(tokens), _Spelling(_piece_tokens(pieces_model))

    def rows(batch: pa.RecordBatch, number: int, tools) -> Iterator[pa.Table]:
        pieces, at = _segments(batch.column("text"))
        x = _Encoded(pieces.dictionary, *tools)
        code, n_pieces = pieces.indices.to_numpy().astype(np.int64), np.diff(at)
        filled = pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False) > 0
        good = filled & (_sums(~x.good[code], at) == 0)
        nth = np.repeat(np.arange(len(good)), n_pieces)
        written = text_bytes_of(x.written.take(pieces.indices))
        ends = np.append(0, np.cumsum(pc.binary_length(x.written).to_numpy()[code]))[at]
        shas = [sha256(written[i : j - 1]).hexdigest() if ok else "" for i, j, ok in zip(ends[:-1].tolist(), ends[1:].tolist(), good, strict=True)]
        digest = {c: _sums(getattr(x, c)[code], at) * good for c in _DIGEST}
        yield pa.table({"row": batch.column("row"), "batch": np.full(len(good), number), "nth": np.arange(len(good)), **digest, "groups_sha256": shas})

        # Distinct pieces of each document, then their pairs.
        keep = good[nth]
        keys, times = _total(nth[keep] * max(1, len(x.good)) + code[keep], np.ones(keep.sum(), np.int64))
        doc, piece = np.divmod(keys, max(1, len(x.good)))
        n = np.diff(x.pair_at)[piece]
        entry = _ranges(x.pair_at[:-1][piece], n)
        known, pair = np.unique(x.pairs, return_inverse=True)
        keys, links = _total(pair[entry] * len(good) + np.repeat(doc, n), np.repeat(times, n) * x.pair_links[entry])
        pair, doc = np.divmod(keys, len(good))
        radix = known // len(tools[3].length) % RADIX
        for r in np.unique(radix[pair]).tolist():
            mine = radix[pair] == r
            ids, n_docs = np.unique(pair[mine], return_counts=True)
            yield pa.table({"batch": [number], "radix": pa.array([r], pa.int32()), "pairs": [_blocks(known[ids], n_docs)], "documents": [pack(doc[mine], links[mine])]})

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools, number, schema = None, TaskContext.get().partitionId() << 32, None
        for batch in batches:
            tools = tools or encoders()
            schema = schema or pa.schema([batch.schema.field("row"), *_ARROW])
            for lo, hi in slices(batch.column("text"), batch_bytes):
                for table in rows(batch.slice(lo, hi - lo), number, tools):
                    columns = [table[f.name].cast(f.type) if f.name in table.column_names else pa.nulls(len(table), f.type) for f in schema]
                    yield from pa.Table.from_arrays(columns, schema=schema).combine_chunks().to_batches()
                number += 1

    return work


_ARROW = [pa.field(c, pa.int64()) for c in ("batch", "nth", *_DIGEST)] + [
    pa.field("groups_sha256", pa.string()),
    pa.field("radix", pa.int32()),
    pa.field("pairs", pa.list_(pa.binary())),
    pa.field("documents", pa.binary()),
]


def text_bytes_of(values: pa.Array) -> memoryview:
    """The values of a large binary array end to end."""
    data = values.buffers()[2]
    return memoryview(data) if data else memoryview(b"")


def merge_runs(runs: list[list[bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sum the counts of sorted runs: ascending pairs with their counts, some at a time.

    Every run has one block open. The heap holds the last pair of each; up to the smallest of these,
    nothing can follow from a block that is still closed.
    """
    rest, heap, opened = [iter(r) for r in runs], [], {}

    def open_next(i: int) -> None:
        if (block := next(rest[i], None)) is not None:
            opened[i] = unpack(block, 2)
            heapq.heappush(heap, (int(opened[i][0, -1]), i))

    for i in range(len(runs)):
        open_next(i)
    while heap:
        bound, taken = heap[0][0], []
        for i, block in opened.items():
            n = np.searchsorted(block[0], bound, "right")
            taken.append(block[:, :n])
            opened[i] = block[:, n:]
        while heap and heap[0][0] == bound:
            i = heapq.heappop(heap)[1]
            del opened[i]
            open_next(i)
        yield _total(*np.concatenate(taken, axis=1))


def _merge(table: pa.Table) -> pa.Table:
    """One run for all runs of a group."""
    out = [pack(*part) for part in merge_runs(table["pairs"].to_pylist())]
    return pa.table({"batch": table["batch"][:1], "radix": table["radix"][:1], "pairs": pa.array([out], pa.list_(pa.binary()))})


def _highest(pairs: np.ndarray, counts: np.ndarray, size_b: int) -> np.ndarray:
    """Whether a pair's count is the highest of its first id. Pairs ascend."""
    side = pairs // size_b
    first = np.flatnonzero(np.append(True, side[1:] != side[:-1]))
    return counts == np.repeat(np.maximum.reduceat(counts, first), np.diff(np.append(first, len(side))))


def _give_back(size_b: int):
    """What the pairs of each run add to its documents."""

    def work(runs: pa.Table, totals: pa.Table) -> pa.Table:
        pairs, counts = np.concatenate([unpack(b, 2) for b in totals["pairs"][0].as_py()], axis=1)
        best, out = _highest(pairs, counts, size_b), []
        for row in runs.to_pylist():
            own, n_docs = np.concatenate([unpack(b, 2) for b in row["pairs"]], axis=1)
            doc, links = unpack(row["documents"], 2)
            i = np.repeat(np.searchsorted(pairs, own), n_docs)
            keys, n_best = _total(doc, links * best[i])
            out.append((np.full(len(keys), row["batch"]), keys, n_best, _total(doc, links * counts[i])[1]))
        return pa.table(dict(zip(("batch", "nth", "n_best", "count_sum"), np.concatenate(out, axis=1), strict=True)))

    return work


def _group(n_batches: int):
    """Which ``FAN_IN`` or so runs of a residue are merged together."""
    return F.pmod(F.xxhash64("batch"), F.lit(-(-n_batches // FAN_IN))).alias("part")


def _counted(docs: DataFrame, row: list[str], tokenizer: str, pieces: str, batch_bytes: int) -> tuple[DataFrame, DataFrame, int, int]:
    """The saved rows of ``_encode``, one run of all pairs for each residue, the size of the second
    vocabulary and the number of batches."""
    import sentencepiece

    with open(pieces, "rb") as f:
        model = f.read()
    size_b = sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size()
    texts = docs.select(F.struct(*(docs[f"`{c}`"] for c in row)).alias("row"), docs["text"])
    schema = StructType([StructField("row", texts.schema["row"].dataType), *StructType.fromDDL(_ROWS).fields])
    encoded = saved(texts.mapInArrow(_encode(byte_level_tokens(tokenizer), model, batch_bytes), schema), "aligned")
    runs = encoded.where("radix is not null").select("batch", "radix", "pairs")
    n_batches = left = max(1, runs.select("batch").distinct().count())
    while True:
        runs = runs.groupBy("radix", _group(left)).applyInArrow(_merge, "batch long, radix int, pairs array<binary>")
        if left <= FAN_IN:
            return encoded, runs, size_b, n_batches
        left = -(-left // FAN_IN)


def linked_tokens(docs: DataFrame, tokenizer: str, pieces: str) -> DataFrame:
    """Every two ids that some text links: ``a``, ``b``, ``n_documents`` and ``best``.

    ``tokenizer`` is the file of a byte-level BPE tokenizer (``a``), ``pieces`` that of a SentencePiece
    model (``b``). ``best`` marks the partners with which ``a`` is linked in the most documents.
    """
    _, totals, size_b, _ = _counted(docs, ["doc_id"], tokenizer, pieces, BATCH_BYTES)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for blocks in batch.column("pairs").to_pylist():
                pairs, counts = np.concatenate([unpack(b, 2) for b in blocks], axis=1)
                columns = [pairs // size_b, pairs % size_b, counts, _highest(pairs, counts, size_b)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b", "n_documents", "best"])

    return totals.mapInArrow(work, "a long, b long, n_documents long, best boolean")


def token_alignment(docs: DataFrame, tokenizer: str, pieces: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """How each text's tokens align, and how common its links are in all of ``docs``.

    Files are as for ``linked_tokens``. The result has a row for each row of ``docs``: ``doc_id``, ``n_a``
    and ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best`` (links whose pair of ids is ``best``),
    ``count_sum`` (documents that have a link's pair, summed over links) and ``groups_sha256`` (over the
    ids of all groups, written ``a1,a2|b1;a3|b2,b3``).

    Texts are encoded with a space before them. Special tokens' names in a text are ordinary text. Null
    and empty texts, and those that a tokenizer can't spell exactly, have zeros and an empty
    ``groups_sha256``. Repeated rows count as documents of their own. Other columns are not read.
    """
    encoded, totals, size_b, n_batches = _counted(docs, ["doc_id"], tokenizer, pieces, batch_bytes)
    runs = encoded.where("radix is not null").select("batch", "radix", "pairs", "documents")
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(-(-n_batches // FAN_IN) - 1).cast("long"))).alias("part")
    totals = totals.select("radix", "pairs", parts).groupBy("radix", "part")
    shares = runs.groupBy("radix", _group(n_batches)).cogroup(totals).applyInArrow(
        _give_back(size_b), "batch long, nth long, n_best long, count_sum long"
    )
    shares = shares.groupBy("batch", "nth").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    found = encoded.where("nth is not null").drop("radix", "pairs", "documents").join(shares, ["batch", "nth"], "left")
    given = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
    return found.select("row.doc_id", *_DIGEST, *given, "groups_sha256")


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``token_alignment`` of ``documents``, for the tokenizers in the folder ``TOKENIZER_DIR``."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return token_alignment(read_table(spark, data_dir, "documents"), *files)
