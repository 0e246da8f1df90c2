"""Passages that occur more than once, removed from all places but the first.

A window of 20 words that occurs again somewhere is counted as genome assemblers count k-mers. Windows
that follow each other mostly have the same minimiser, the smallest hash of five words within them. Such
a run travels as one packed string to the bucket of its minimiser, so that its words are sent once and
not twenty times. Equal windows have equal minimisers and therefore meet in a bucket, where sorting
brings them together and their words are compared.

Windows that occur again within the texts of one batch are settled there and not sent at all. However
often a passage occurs, its bucket thus gets it once from each batch.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cytospark.llm.packing import pack, unpack
from cytospark.llm.tables import by_text_size, read_table
from cytospark.llm.words import NON_SPACE, hash_words, rolling, slices, text_bytes

WINDOW = 20
#: Words of a minimiser. Each window has ``WINDOW - MINIMISER + 1`` of them to choose from.
MINIMISER = 5
#: Text handled at a time before it is sent, and text that a bucket gets on average.
BATCH_BYTES = 8 << 20
BUCKET_BYTES = 8 << 20
#: Strings take about this many times the bytes of the texts: a run has nine windows on average.
OVERLAP = 3

_SENT = "bucket int, strings binary, places binary, found binary"
_FOUND = pa.schema([(c, pa.int64()) for c in ("id", "text_id", "first", "after")])


def words_in_line(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """The texts with a line break after each, and their words end to end, each with one space after it.

    Also the place of each of these spaces, and the number of words before each text.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    lines = pc.binary_join_element_wise(texts, pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string()))
    data, at = text_bytes(lines)
    word = NON_SPACE[data]
    after = np.zeros(len(data), bool)
    after[1:] = word[:-1] & ~word[1:]
    kept = word | after
    ends = np.flatnonzero(after[kept])
    packed = data[kept]
    packed[ends] = 32
    return lines, packed, ends, np.searchsorted(np.flatnonzero(after), at)


def _same_bytes(data: np.ndarray, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Whether ``length`` bytes from ``a`` on equal those from ``b`` on. ``data`` has 8 bytes more."""
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    same = np.ones(len(a), bool)
    for i in range(0, int(length.max(initial=0)), 8):
        left = np.flatnonzero(same & (length > i) & (a != b))
        # Bytes beyond the end are shifted out.
        beyond = (8 * np.maximum(0, i + 8 - length[left])).astype(np.uint64)
        same[left] = (eight[a[left] + i] ^ eight[b[left] + i]) << beyond == 0
    return same


def occurs_before(hashes: np.ndarray, place: np.ndarray, data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Whether each window's words also stand at a smaller ``place``. Places ascend."""
    out = np.zeros(len(hashes), bool)
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    order = order[np.append(same, False) | np.append(False, same)] if len(order) else order
    data = np.append(data, np.zeros(8, np.uint8))
    while len(order):
        h = hashes[order]
        first = np.append(True, h[1:] != h[:-1])
        head = order[np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))]
        equal = length[order] == length[head]
        equal &= _same_bytes(data, start[order], start[head], np.where(equal, length[order], 0))
        out[order] = equal & (place[order] > place[head])
        order = order[~equal]  # other words with the same hash
    return out


def _runs(joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run, where ``joined[i]`` tells that ``i + 1`` continues the run of ``i``."""
    return np.flatnonzero(np.append(True, ~joined)), np.flatnonzero(np.append(~joined, True))


def _minimisers(words: np.ndarray, window: int, size: int) -> np.ndarray:
    """The smallest hash of ``size`` words within each window."""
    least, reach, want = rolling(words, size), 1, window - size + 1
    while reach < want:
        step = min(reach, want - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    return least


def _send(buckets: int, window: int, batch_bytes: int):
    """Packed strings of the windows that may occur elsewhere, a row for each bucket and batch."""

    def rows(batch: pa.RecordBatch):
        batch = pa.Table.from_batches([batch]).sort_by([("id", "ascending"), ("text_id", "ascending")]).combine_chunks()
        ids, text_ids = (batch.column(c).to_numpy() for c in ("id", "text_id"))
        new = np.append(True, (ids[1:] != ids[:-1]) | (text_ids[1:] != text_ids[:-1]))
        ids, text_ids = ids[new], text_ids[new]
        lines, data, ends, at = words_in_line(batch.column("text").combine_chunks().filter(pa.array(new)))
        n = np.maximum(0, np.diff(at) - window + 1)
        if not n.any():
            return
        words, _ = hash_words(lines, NON_SPACE, fold_case=False)
        text = np.repeat(np.arange(len(n)), n)
        at_word = np.arange(len(text)) - np.repeat(np.cumsum(n) - n - at[:-1], n)
        begin = np.append(0, ends[:-1] + 1)
        start, length = begin[at_word], ends[at_word + window - 1] - begin[at_word]
        again = occurs_before(rolling(words, window)[at_word], at_word, data, start, length)
        compressor = zstandard.ZstdCompressor(level=7)

        settled = np.flatnonzero(again)
        if len(settled):
            a, b = _runs(np.diff(at_word[settled]) == 1)
            a, b = settled[a], settled[b]
            first = at_word[a] - at[text[a]]
            yield int(ids[0] % buckets), b"", b"", pack(ids[text[a]], text_ids[text[a]], first, first + b - a + window)

        sent = np.flatnonzero(~again)
        key = _minimisers(words, window, MINIMISER)[at_word[sent]]
        a, b = _runs((np.diff(at_word[sent]) == 1) & (key[1:] == key[:-1]))
        bucket = (key[a] % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        bucket, a, b = bucket[order], sent[a[order]], sent[b[order]]
        n_words = b - a + window
        first, after, whole = begin[at_word[a]], ends[at_word[b] + window - 1] + 1, memoryview(data)
        lo, hi = _runs(bucket[1:] == bucket[:-1])
        for i, j in zip(lo, hi + 1, strict=True):
            strings = b"".join([whole[x:y] for x, y in zip(first[i:j].tolist(), after[i:j].tolist(), strict=True)])
            t = text[a[i:j]]
            places = pack(ids[t], text_ids[t], at_word[a[i:j]] - at[t], n_words[i:j])
            yield int(bucket[i]), compressor.compress(strings), places, b""

    def work(batches):
        for batch in batches:
            for lo, hi in slices(batch.column("text"), batch_bytes):
                for row in rows(batch.slice(lo, hi - lo)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row[0]], pa.int32()), *(pa.array([x], pa.binary()) for x in row[1:])],
                        ["bucket", "strings", "places", "found"],
                    )

    return work


def _count(window: int):
    """Places in a bucket whose words also stand at an earlier place, as ranges of words."""

    def work(table: pa.Table) -> pa.Table:
        found = [unpack(x, 4) for x in table.column("found").to_pylist() if x]
        strings = [(zstandard.decompress(s), unpack(p, 4)) for s, p in zip(table.column("strings").to_pylist(), table.column("places").to_pylist(), strict=True) if s]
        if strings:
            data = np.frombuffer(b"".join(s for s, _ in strings), np.uint8)
            ids, text_ids, first, n_words = np.concatenate([p for _, p in strings], axis=1)
            del strings
            offsets = pa.py_buffer(np.array([0, len(data)]))
            line = pa.Array.from_buffers(pa.large_string(), 1, [None, offsets, pa.py_buffer(data)])
            words, _ = hash_words(line, NON_SPACE, fold_case=False)
            ends = np.flatnonzero(data == 32)
            begin = np.append(0, ends[:-1] + 1)
            n = n_words - window + 1
            order = np.lexsort((first, text_ids, ids))
            changed = (np.diff(ids[order]) != 0) | (np.diff(text_ids[order]) != 0)
            rank = np.empty(len(order), np.int64)
            rank[order] = np.cumsum(np.append(False, changed))
            # Windows in the order of their places.
            string = np.repeat(order, n[order])
            step = np.arange(len(string)) - np.repeat(np.cumsum(n[order]) - n[order], n[order])
            place = (rank[string] << 32) + first[string] + step
            at_word = (np.cumsum(n_words) - n_words)[string] + step
            if (np.diff(place) < 0).any():  # rows that repeat a document
                by_place = np.argsort(place, kind="stable")
                place, at_word, string = place[by_place], at_word[by_place], string[by_place]
            start = begin[at_word]
            again = occurs_before(rolling(words, window)[at_word], place, data, start, ends[at_word + window - 1] - start)
            place, string = place[again], string[again]
            if len(place):
                a, b = _runs(np.diff(place) <= 1)
                low = place & 0xFFFFFFFF
                found.append(np.stack([ids[string[a]], text_ids[string[a]], low[a], low[b] + window]))
        columns = np.concatenate(found, axis=1) if found else np.zeros((4, 0), np.int64)
        return pa.Table.from_arrays([pa.array(c) for c in columns], schema=_FOUND)

    return work


def _keep(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Texts without the words in their ``ranges``."""
    texts, ranges = batch.column("text"), batch.column("ranges")
    _, data, ends, at = words_in_line(texts)
    spans = ranges.flatten()
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(ranges).to_numpy(zero_copy_only=False))
    edges = [at[text] + spans.field(i).to_numpy() for i in range(2)]
    depth = np.bincount(edges[0], minlength=len(ends) + 1) - np.bincount(edges[1], minlength=len(ends) + 1)
    kept = np.cumsum(depth)[: len(ends)] == 0
    bytes_kept = np.repeat(kept, np.diff(ends, prepend=-1))
    n_kept = np.diff(np.append(0, np.cumsum(kept))[at])
    # No space after a text's last word.
    last = np.flatnonzero(kept)[np.cumsum(n_kept)[n_kept > 0] - 1]
    bytes_kept[ends[last]] = False
    offsets = np.append(0, np.cumsum(bytes_kept))[np.append(0, ends + 1)[at]]
    valid = np.packbits(texts.is_valid().to_numpy(zero_copy_only=False), bitorder="little")
    buffers = [pa.py_buffer(x) for x in (valid, offsets, data[bytes_kept])]
    text = pa.Array.from_buffers(pa.large_string(), len(texts), buffers).cast(pa.string())
    n_words = np.diff(at)
    columns = [batch.column("row"), text, pa.array(n_words), pa.array(n_words - n_kept)]
    return pa.RecordBatch.from_arrays(columns, ["row", "text", "n_words", "n_removed"])


def _without_repeats(docs: DataFrame, window: int, others: list[str]) -> DataFrame:
    """Columns ``row`` (of ``others``), ``text``, ``n_words`` and ``n_removed``."""
    if window <= MINIMISER:
        raise ValueError(f"a window needs more than {MINIMISER} words")
    # A row without an id comes before all others.
    id_ = F.coalesce(docs["doc_id"].cast("long"), F.lit(-(1 << 63)))
    row = F.struct(*(docs[f"`{c}`"] for c in others)) if others else F.struct(F.lit(0).alias("none"))
    docs = docs.select(id_.alias("id"), F.xxhash64(docs["text"]).alias("text_id"), docs["text"], row.alias("row"))
    texts = docs.select("id", "text_id", "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + OVERLAP * size // BUCKET_BYTES
    sent = texts.where("text is not null").mapInArrow(_send(buckets, window, BATCH_BYTES), _SENT)
    found = sent.groupBy("bucket").applyInArrow(_count(window), "id long, text_id long, first long, after long")
    ranges = found.groupBy("id", "text_id").agg(F.collect_list(F.struct("first", "after")).alias("ranges"))
    joined = docs.join(ranges, ["id", "text_id"], "left").select(
        "row", "text", F.coalesce("ranges", F.array().cast("array<struct<first:long,after:long>>")).alias("ranges")
    )
    schema = StructType([joined.schema["row"]]).add("text", "string").add("n_words", "long").add("n_removed", "long")
    return joined.mapInArrow(by_text_size(_keep), schema)


def without_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows and columns of ``docs``, with repeated passages cut out of ``text``.

    A word goes if it lies in ``window`` consecutive words that also start earlier: in a row with a
    smaller ``doc_id``, or further up in the same text. Where windows stand is judged before anything is
    cut. Words end at white space and are compared as they are written; those kept are joined by single
    spaces. Null texts stay null, and texts without words become empty. Rows that repeat an id and its
    text count as one document and all stay as that one does. Of rows with one id and different texts,
    either may count as the earlier, the same in each run. A row without an id comes first.
    """
    others = [c for c in docs.columns if c != "text"]
    out = _without_repeats(docs, window, others)
    return out.select(*(out["text"] if c == "text" else out["row"].getField(c).alias(c) for c in docs.columns))


def repeated_word_counts(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the ``text`` that ``without_repeated_passages`` keeps."""
    out = _without_repeats(docs, window, ["doc_id"])
    return out.select("row.doc_id", "n_words", "n_removed", "text")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of ``documents`` and the SHA-256 of what is left of each text."""
    out = repeated_word_counts(read_table(spark, data_dir, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
