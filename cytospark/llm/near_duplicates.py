"""Near-duplicate documents by collisions of MinHash signatures in an inverted index.

Every text's set of word shingles gets a signature: the smallest value of each of 64 hash
functions. Two sets of similarity ``s`` agree at a share ``s`` of the 64 coordinates. Documents are
posted under each coordinate and its value, and pairs with enough collisions are candidates. Few
postings have to be merged for that: with the rarest values first, two signatures with at least
``min_collisions`` in common must meet within their first ``64 - min_collisions + 1`` entries.
Values that are frequent because many texts share a passage come last and are skipped, and a
document whose first entries are all its own leaves at once. Within what these postings connect,
collisions are counted, and only pairs with enough of them have their full shingle sets compared.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cytospark.llm.components import connected_components
from cytospark.llm.tables import by_text_size, packed, read_table, saved, texts_of, unpacked
from cytospark.llm.words import NON_SPACE, hash_words, mix, rolling

SIGNATURE = 64
#: Pairs of similarity 0.8 have fewer collisions than this less than once in a million.
MIN_COLLISIONS = 34
#: Shingles of the texts compared by one task. Larger groups are compared part by part.
PART_SHINGLES = 1_000_000
#: Signatures compared by one task, likewise.
PART_SIGNATURES = 100_000

_SKETCH = "doc_id long, n_shingles long, set_sum long, set_xor long, signature array<int>"


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, end to end, and the offset of each text's set.

    A text with fewer than ``words`` words has one shingle, the whole; one without words has none.
    """
    hashes, at = hash_words(texts, NON_SPACE)
    n_words = np.diff(at)
    n = np.where(n_words >= words, n_words - words + 1, 0)
    owner = np.repeat(np.arange(len(n)), n)
    first = np.cumsum(n) - n
    shingles = rolling(hashes, words)[np.arange(len(owner)) - np.repeat(first - at[:-1], n)]
    short = np.flatnonzero((n_words > 0) & (n_words < words))
    whole = [rolling(hashes[at[i] : at[i + 1]], int(n_words[i]))[0] for i in short]
    owner = np.concatenate((owner, short))
    shingles = np.concatenate((shingles, np.array(whole, np.uint64)))
    order = np.lexsort((shingles, owner))
    owner, shingles = owner[order], shingles[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (shingles[1:] != shingles[:-1])
    owner, shingles = owner[new], shingles[new]
    return shingles, np.searchsorted(owner, np.arange(len(n) + 1))


def signatures_of(shingles: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The signature of each set of hashes; sets stand end to end, begin at ``start`` and aren't empty."""
    factors = (mix(np.arange(1, SIGNATURE + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    flips = mix(np.arange(101, SIGNATURE + 101, dtype=np.uint64)).astype(np.uint32)
    lows = np.zeros((len(start), SIGNATURE), np.uint32)
    short = shingles.astype(np.uint32)
    for i in range(SIGNATURE if len(start) else 0):
        lows[:, i] = np.minimum.reduceat((short ^ flips[i]) * factors[i], start)
    return lows.view(np.int32)


def _sketch(words: int):
    """Set size, two sums that identify the set, and the signature of each text."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles, at = shingle_sets(batch.column("text"), words)
        full = np.flatnonzero(np.diff(at))
        size = np.diff(at)
        sums = np.zeros((2, len(size)), np.int64)
        if len(full):
            sums[0, full] = np.add.reduceat(mix(shingles), at[full]).view(np.int64)
            sums[1, full] = np.bitwise_xor.reduceat(shingles, at[full]).view(np.int64)
        ends = np.concatenate(([0], np.cumsum(np.where(size > 0, SIGNATURE, 0)))).astype(np.int32)
        signature = pa.ListArray.from_arrays(ends, signatures_of(shingles, at[full]).ravel())
        columns = [batch.column("doc_id"), size.astype(np.int64), sums[0], sums[1], signature]
        names = ["doc_id", "n_shingles", "set_sum", "set_xor", "signature"]
        return pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names)

    return by_text_size(work)


def candidate_links(signatures: DataFrame, min_collisions: int) -> DataFrame:
    """Links ``(a, b)`` that join all pairs of ``doc_id, signature`` rows with enough collisions.

    Each posting list links its members to its smallest one, so a list costs as many rows as it
    has members. A pair with enough collisions is always connected; other pairs may be too.
    """
    posted = signatures.select("doc_id", F.posexplode("signature").alias("i", "value"))
    posted = posted.select("doc_id", F.expr("i * 4294967296L + value").alias("entry"))
    shared = posted.groupBy("entry").agg(F.count("*").alias("n"), F.min("doc_id").alias("least")).where("n > 1")
    first = SIGNATURE - min_collisions + 1
    # Entries of one document only are the rarest and fill the first places.
    mine = posted.join(shared, "entry").groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("n", "entry"))).alias("entries")
    )
    free = F.greatest(F.lit(0), F.size("entries") - F.lit(SIGNATURE - first))
    kept = mine.select("doc_id", F.explode(F.slice("entries", F.lit(1), free)).alias("e")).select("doc_id", "e.entry")
    kept = saved(kept, "postings")
    least = kept.groupBy("entry").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    return kept.join(least, "entry").select(F.col("doc_id").alias("a"), "b").where("a <> b").distinct()


class Collisions:
    """Counts equal coordinates of signatures, for rows that have not joined a group yet.

    A row's postings are merged from the shortest on. Partners with enough collisions must be in the
    first ones, so the longest are skipped and only looked at for partners that the others gave.
    """

    def __init__(self, signatures: np.ndarray, min_collisions: int) -> None:
        self.min_collisions = min_collisions
        self.entries = np.empty(signatures.shape, np.int64)
        self.n_entries = 0
        for i, column in enumerate(signatures.T):
            values, self.entries[:, i] = np.unique(column, return_inverse=True)
            self.entries[:, i] += self.n_entries
            self.n_entries += len(values)
        self.waiting = np.ones(len(signatures), bool)
        self.n_waiting = len(signatures)
        self._post()

    def _post(self) -> None:
        self.posted = np.flatnonzero(self.waiting)
        entries = self.entries[self.posted].ravel()
        self.members = self.posted[np.argsort(entries, kind="stable") // self.entries.shape[1]]
        self.count = np.bincount(entries, minlength=self.n_entries)
        self.first = np.cumsum(self.count) - self.count

    def partners(self, row: int) -> np.ndarray:
        """Waiting rows with at least ``min_collisions`` coordinates equal to those of ``row``."""
        if 2 * self.n_waiting < len(self.posted):  # leave out rows that have joined a group
            self._post()
        mine = self.entries[row]
        merged = mine[np.argsort(self.count[mine], kind="stable")[: len(mine) - self.min_collisions + 1]]
        if self.count[merged].sum() < len(self.posted):
            near = np.concatenate([self.members[self.first[e] : self.first[e] + self.count[e]] for e in merged])
            near = np.unique(near[self.waiting[near]])
        else:
            near = self.posted[self.waiting[self.posted]]
        return near[(self.entries[near] == mine).sum(1) >= self.min_collisions]

    def join(self, rows: np.ndarray) -> None:
        self.waiting[rows] = False
        self.n_waiting -= len(rows)


def _links(ids: np.ndarray, collisions: Collisions, similar: Callable[[int, np.ndarray], np.ndarray] | None = None) -> pa.Table:
    """One link for each row that joins a group. ``similar`` picks from a row's partners those that count."""
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for start in range(len(ids)):
        if not collisions.waiting[start]:
            continue
        collisions.join(np.array([start]))
        queue = [start]
        while queue and collisions.n_waiting:
            row = queue.pop()
            found = collisions.partners(row)
            if similar and len(found):
                found = similar(row, found)
            collisions.join(found)
            queue.extend(found.tolist())
            a.append(ids[found])
            b.append(np.full(len(found), ids[row]))
    return pa.table({"a": pa.array(np.concatenate(a), pa.int64()), "b": pa.array(np.concatenate(b), pa.int64())})


def _matched(min_collisions: int):
    """Link signatures with enough collisions."""

    def work(table: pa.Table) -> pa.Table:
        signatures = table.column("signature").combine_chunks().flatten().to_numpy().reshape(-1, SIGNATURE)
        return _links(table.column("doc_id").to_numpy(), Collisions(signatures, min_collisions))

    return work


def _confirmed(words: int, percent: int, min_collisions: int):
    """Link texts with enough collisions whose full sets are similar enough."""

    def work(table: pa.Table) -> pa.Table:
        shingles, at = shingle_sets(table.column("text").combine_chunks(), words)
        size = np.diff(at)
        full = np.flatnonzero(size)  # an id that repeats may bring a text without words
        collisions = Collisions(signatures_of(shingles, at[full]), min_collisions)
        _, shingles = np.unique(shingles, return_inverse=True)
        seen = np.zeros(shingles.max(initial=0) + 1, bool)

        def similar(row: int, partners: np.ndarray) -> np.ndarray:
            row, others = full[row], full[partners]
            own = shingles[at[row] : at[row + 1]]
            seen[own] = True
            theirs = seen[np.concatenate([shingles[at[i] : at[i + 1]] for i in others])]
            both = np.add.reduceat(theirs, np.cumsum(size[others]) - size[others], dtype=np.int64)
            seen[own] = False
            return partners[100 * both >= percent * (size[row] + size[others] - both)]

        return _links(table.column("doc_id").to_numpy()[full], collisions, similar)

    return work


def _parts(members: DataFrame, weight: Column, bound: int) -> DataFrame:
    """Deal the ``doc_id`` of each ``component`` to parts of about ``bound`` in weight.

    Every two parts meet: a row comes once for each pair ``p, q`` that its own part is in.
    """
    parts = members.groupBy("component").agg(F.ceil(F.sum(weight) / bound).alias("parts"))
    dealt = members.join(parts, "component").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return met.withColumns({"p": F.least("part", "other"), "q": F.greatest("part", "other")}).drop("parts", "part", "other")


def matching_groups(signatures: DataFrame, min_collisions: int = MIN_COLLISIONS) -> DataFrame:
    """Groups of ``doc_id, signature`` rows that chains of pairs with enough collisions connect.

    Returns ``node, component`` for every row with such a partner.
    """
    near = connected_components(candidate_links(signatures, min_collisions)).withColumnRenamed("node", "doc_id")
    met = _parts(near, F.lit(1), PART_SIGNATURES).join(signatures, "doc_id").select("component", "p", "q", "doc_id", "signature")
    return connected_components(met.groupBy("component", "p", "q").applyInArrow(_matched(min_collisions), "a long, b long"))


def near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, min_collisions: int = MIN_COLLISIONS
) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles have a similarity of ``percent`` or more.

    Returns a row for each row of ``docs``: ``doc_id, n_shingles, component_id, kept``. Words end
    at white space and ``A`` to ``Z`` count as lower case. ``component_id`` is the smallest id
    that a chain of similar documents reaches, and ``kept`` marks the document with that id. Texts
    without words (null and empty ones too) have 0 shingles and are their own component, and so is
    a row without an id, whose ``component_id`` is null and which is kept. Rows that repeat an id
    and its text are returned as often as they come. Further columns of ``docs`` are not read.
    """
    sketch = saved(texts_of(docs).mapInArrow(_sketch(words), _SKETCH), "sketches")
    same_set = ["n_shingles", "set_sum", "set_xor"]
    usable = sketch.where("doc_id is not null and n_shingles > 0")
    # Equal sets share one representative, so that copies are compared once.
    sets = usable.groupBy(*same_set).agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.any_value("signature").alias("signature")
    )
    sets = saved(sets, "shingle-sets")
    groups = matching_groups(sets.select(F.col("first_id").alias("doc_id"), "signature"), min_collisions)
    sized = groups.join(sets, F.col("first_id") == F.col("node")).select(F.col("node").alias("doc_id"), "component", "n_shingles")
    met = _parts(sized, F.col("n_shingles"), PART_SHINGLES).drop("n_shingles").distinct()
    pairs = texts_of(docs).join(met, "doc_id")
    confirmed = pairs.groupBy("component", "p", "q").applyInArrow(_confirmed(words, percent, min_collisions), "a long, b long")
    found = connected_components(confirmed)
    # Only sets with copies or links need a look-up; all other documents stand alone.
    named = sets.join(found, F.col("first_id") == F.col("node"), "left").where("copies > 1 or component is not null")
    named = named.select(*same_set, F.coalesce("component", "first_id").alias("component_id"))
    out = sketch.drop("signature").join(named, same_set, "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id"))
    out = out.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce(component, "doc_id")).alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row of ``docs``, unchanged, for each group of near-duplicates: that with the smallest id.

    Of rows that repeat both id and text, one stays. An id names a document: if it comes with different
    texts, what one of them is like counts for all, and they stay or go together.
    """
    groups = near_duplicates(docs, words, percent)
    dropped = groups.where("not kept").select(F.col("doc_id").alias("dropped")).distinct()
    rows = packed(docs).join(dropped, F.col("doc_id") == F.col("dropped"), "left_anti")
    rows = rows.withColumn("text_id", F.xxhash64("text")).dropDuplicates(["doc_id", "text_id"])
    return unpacked(rows, docs)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents`` on four-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=4)
