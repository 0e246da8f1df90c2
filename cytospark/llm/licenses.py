"""License notices in texts, found by diagonal voting.

Every two consecutive words of every document are joined with the places of the same two words in a
few license notices. A match at word ``d`` of a document and word ``t`` of a notice votes for the
diagonal ``d - t``, the word where the notice would start. A complete notice puts all its votes on
one diagonal; one with words added or left out spreads them over neighbouring diagonals, which are
merged. What gathers enough of a notice's votes within about its length is compared with the notice:
the words that tell licenses apart have to be the same. Where found notices overlap, the one that fits
best stands; so the wording of a similar license, or one that grants nothing, isn't taken for another.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cytospark.llm.tables import read_table

#: Phrases that name a license, with the label of every place where they stand.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Notices that may be worded a little differently, with their more precise labels.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "licensed under the gnu general public license version 2": "gpl-2.0",
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "gnu lesser general public license": "lgpl",
    "licensed under cc by 4 0": "cc-by-4.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "permission is hereby granted free of charge to any person or organization obtaining a copy": "boost",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
}
#: Wordings close to a notice that refuse what it grants.
REFUSALS = [
    "permission is not granted free of charge to any person obtaining a copy",
    "permission is hereby not granted free of charge to any person obtaining a copy",
    "redistribution and use in source and binary forms with or without modification are not permitted",
    "redistribution and use in source and binary forms with or without modification is not permitted",
    "not subject to the terms of the mozilla public license",
    "not released under the mit license",
]
#: Share of a notice's word pairs that has to be found.
ENOUGH = 0.8
#: Words that may be missing or added between two parts of a notice.
SHIFT = 2
#: Words that make another license of a notice that names a version.
VARIANTS = ["sa", "nc", "nd", "lesser", "library", "affero"]
#: Words kept from each match on, enough for every notice that names a version.
AHEAD = 16


def _words(text: Column) -> Column:
    """Words of letters, digits and non-ASCII characters, in lower case."""
    pieces = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.filter(pieces, lambda w: w != "")


def _pairs(words: Column) -> Column:
    """A hash for each word and the next one; null for the last word."""
    return F.zip_with(words, F.slice(words, F.lit(2), F.greatest(F.size(words), F.lit(1))), lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b)))


def _variant(words: Column) -> Column:
    """What tells the license apart: words of ``VARIANTS``, and the last number other than 0."""
    numbers = F.filter(words, lambda w: w.rlike("^[1-9][0-9]*$"))
    return F.struct(F.filter(words, lambda w: w.isin(VARIANTS)).alias("names"), F.try_element_at(numbers, F.lit(-1)).alias("version"))


def license_notices(docs: DataFrame) -> DataFrame:
    """License phrases and notices in every text of ``docs``.

    Returns a row for each row of ``docs``: ``doc_id``; ``n_words``; ``n_base``, the number of
    places where a phrase of ``PHRASES`` stands word for word; ``first_word`` and ``last_word``,
    the smallest and largest start of these (words count from 0; null without any);
    ``base_labels``, the phrases' labels; ``labels``, these and the labels of notices found, both
    sorted and joined by commas; and ``score``, the largest share of a phrase or notice found (0 to
    1). Null and empty texts have no words. Ids may be null or repeat; other columns are not read.
    """
    spark = docs.sparkSession
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"])
    # Rows with the same id are told apart by their texts.
    key = F.xxhash64("doc_id", "text").alias("key")
    known = [(t, label, t in PHRASES) for t, label in (PHRASES | NOTICES | dict.fromkeys(REFUSALS)).items()]
    known = spark.createDataFrame(known, "notice string, label string, exact boolean").withColumn("words", _words(F.col("notice")))
    known = known.withColumn("pairs", F.size("words") - 1)
    variant = _variant(F.col("words"))
    known = known.withColumn("variant", F.when(~F.col("exact") & variant["version"].isNotNull(), variant))
    places = known.select("notice", "label", "exact", "pairs", "variant", F.posexplode(_pairs(F.col("words"))).alias("t", "pair"))
    places = places.where("pair is not null")

    worded = texts.select(key, _words(F.col("text")).alias("words"))
    # Only places where a notice's pair stands leave a row, with the words from there on.
    split = [n.split() for n in [*PHRASES, *NOTICES, *REFUSALS]]
    firsts, both = ({" ".join(w[i : i + n]) for w in split for i in range(len(w) - 1)} for n in (1, 2))
    word, after = (lambda d: F.get("words", d)), (lambda d: F.get("words", d + 1))
    at = F.filter(F.sequence(F.lit(0), F.size("words")), lambda d: word(d).isin(firsts) & F.concat_ws(" ", word(d), after(d)).isin(both))
    match = lambda d: F.struct(d.alias("d"), F.xxhash64(word(d), after(d)).alias("pair"), F.slice("words", d + 1, F.lit(AHEAD)).alias("ahead"))
    pairs = worded.select("key", "words", at.alias("at")).select("key", F.inline(F.transform("at", match)))
    # The notices above are all that is broadcast.
    votes = pairs.join(F.broadcast(places), "pair").withColumn("diagonal", F.col("d") - F.col("t"))
    # Equal rows of ``docs`` vote together, so a vote counts once.
    votes = votes.withColumn("ahead", F.when(F.col("variant").isNotNull(), F.col("ahead")))
    notice = "key", "notice", "label", "exact", "pairs", "variant"
    voted = votes.groupBy(*notice, "diagonal").agg(F.countDistinct("t").alias("votes"), F.min(F.struct("d", "ahead")).alias("first"), F.max("d").alias("d"))
    along = Window.partitionBy("key", "notice").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > F.when(F.col("exact"), 0).otherwise(SHIFT), F.lit(True))
    merged = voted.withColumn("group", F.sum(apart.cast("int")).over(along))
    spans = merged.groupBy(*notice, "group").agg(
        F.sum("votes").alias("votes"),
        F.max("votes").alias("straight"),
        F.min("diagonal").alias("start"),
        F.max("diagonal").alias("last"),
        F.min("first").alias("first"),
        F.max(F.struct("d", "diagonal")).alias("end"),
    )
    share = F.least(F.col("votes") / F.col("pairs"), F.lit(1.0))
    near = F.col("last") - F.col("start") <= F.col("pairs")
    spans = spans.withColumn("share", share).where((F.col("share") >= F.when(F.col("exact"), 1.0).otherwise(ENOUGH)) & near)
    # From the first match to where the notice's last word is or should be.
    span = F.slice(F.col("first.ahead"), F.lit(1), F.greatest(F.col("end.diagonal") + F.col("pairs") + 1 - F.col("first.d"), F.lit(0)))
    spans = spans.where(F.col("variant").isNull() | (F.col("straight") == F.col("pairs")) | (_variant(span) == F.col("variant")))

    # Of notices that overlap, the best match stands. Phrases don't compete.
    along = Window.partitionBy("key", "exact").orderBy("start", "notice")
    reach = F.max(F.col("start") + F.col("pairs")).over(along.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("apart", F.coalesce(F.col("start") > reach, F.lit(True)).cast("int"))
    spans = spans.withColumn("place", F.sum("apart").over(along.rowsBetween(Window.unboundedPreceding, 0)))
    fit = F.struct("share", "pairs")
    spans = spans.withColumn("best", F.max(fit).over(Window.partitionBy("key", "exact", "place")))
    spans = spans.where((F.col("exact") | (fit == F.col("best"))) & F.col("label").isNotNull())

    base = F.col("exact")
    found = spans.groupBy("key").agg(
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(F.when(base, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"),
        F.max("share").alias("score"),
    )
    counted = texts.select("doc_id", key, F.size(_words(F.col("text"))).cast("long").alias("n_words"))
    out = counted.join(found, "key", "left").drop("key")
    return out.fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})


def licenses_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in every document."""
    return license_notices(read_table(spark, data_dir, "documents"))
