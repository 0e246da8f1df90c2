"""Personal data in texts, found by labelers that vote.

Patterns propose spans. For each span three labelers vote: a check of its format, a look-up in lists
of known beginnings and endings, and the words around it. No span has a true label, so expectation
maximisation estimates how reliable each labeler is for each kind of data, from how often they
agree. The spans' probabilities then train the final classifier, which also sees the span's size.
Spans whose format is right are always reported; the classifier adds others.

Texts are only touched by Spark's own functions. What leaves the table is the number of spans for
every combination of votes, a few hundred rows at any input size.
"""

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cytospark.llm.tables import packed, read_table, unpacked

#: Characters before and after a span that the context labeler reads.
CONTEXT = 30


@dataclass(frozen=True)
class Kind:
    """How one kind of data is proposed and what its labelers look for (Java regular expressions)."""

    name: str
    needs: str  # plain text or pattern without which a text can be skipped
    pattern: str
    known: str
    context: str


#: In the order in which spans with the same start are listed. Possessive quantifiers (``++``) keep
#: the time linear in long runs. Known values: top-level domains, private address blocks, card
#: issuers' first digits, country calling codes, key prefixes and digest lengths.
KINDS = (
    Kind(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        r"(?i)\.(com|org|net|edu|gov|io|info|de|fr|es|uk|eu)$",
        r"(?i)mail|contact|write|kontakt|correo|courriel",
    ),
    Kind(
        "ip",
        "[0-9]\\.[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        r"^(10|127|172\.(1[6-9]|2[0-9]|3[01])|192\.168)\.",
        r"(?i)\bip\b|host|server|address|adresse|login",
    ),
    Kind(
        "card",
        "[0-9][ -]?[0-9]",
        r"[0-9](?:[\x20-]?[0-9])++",
        r"^(4|5[1-5]|2[2-7]|3[47]|6011|65)",
        r"(?i)card|visa|credit|karte|tarjeta|carte|payment",
    ),
    Kind(
        "phone",
        "\\+[0-9]",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        r"^\+(1|3[0-469]|4[013-9]|5[1-8]|6[0-6]|7|8[1246]|9[0-58])",
        r"(?i)phone|call|tel|fax|mobil|whatsapp",
    ),
    Kind(
        "secret",
        "[0-9]",
        r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{20,}+",
        r"^(AKIA|gh[pousr]_|sk-|xox[abp]-)|^([0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64})$",
        r"(?i)token|key|secret|passw|auth|credential",
    ),
)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit fits: every second digit from the right counts twice."""
    doubled = F.transform(
        F.split(F.reverse(digits), ""), lambda c, i: F.element_at(F.array(*map(F.lit, "0246813579")), c.cast("int") + 1).cast("int") * (i % 2) + c.cast("int") * (1 - i % 2)
    )
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def _right_format(kind: str, value: Column) -> Column:
    """The rules that a proposed span has to keep besides its pattern."""
    n = F.length(_digits(value))
    if kind == "ip":
        return F.forall(F.split(value, "\\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))
    if kind == "card":
        return F.when(n.between(14, 19), _luhn(_digits(value))).otherwise(False)
    if kind == "phone":
        return n.between(10, 15)
    if kind == "secret":
        return value.rlike("^[0-9a-f]+$") | (value.rlike("[a-z]") & value.rlike("[A-Z]"))
    return F.lit(True)


def _starts(gaps: Column, found: Column) -> Column:
    """Where each match starts: all gaps and matches before it, in code points."""
    steps = F.zip_with(gaps, found, lambda gap, value: F.struct(F.length(gap).alias("gap"), F.length(value).alias("size")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))

    def add(so_far: Column, step: Column) -> Column:
        begin = so_far["at"] + step["gap"]
        return F.struct((begin + step["size"]).alias("at"), F.concat(so_far["starts"], F.array(begin)).alias("starts"))

    return F.aggregate(steps, start, add, lambda done: done["starts"])


def _spans(kind: Kind, order: int, found: Column, gaps: Column, starts: Column) -> Column:
    """Each proposed span with its place, whether its format is right, and its labelers' votes."""

    def span(match: Column) -> Column:
        value, begin = match["value"], match["begin"]
        right = _right_format(kind.name, value)
        near = F.concat_ws(" ", F.substring(match["before"], -CONTEXT, CONTEXT), F.substring(match["after"], 1, CONTEXT))
        votes = [right, value.rlike(kind.known), near.rlike(kind.context)]
        size = F.least(F.floor(F.length(value) / 4), F.lit(12))
        return F.struct(
            begin.alias("start"),
            F.lit(order).alias("order"),
            (begin + F.length(value)).alias("end"),
            F.lit(kind.name).alias("kind"),
            (right if kind.name != "secret" else F.lit(False)).alias("certain"),
            F.concat_ws("|", F.lit(kind.name), *[v.cast("int").cast("string") for v in votes], size.cast("string")).alias("votes"),
        )

    # Gaps, and so starts, are one more than the matches.
    n = F.size(found)
    matches = F.arrays_zip(found, F.slice(gaps, F.lit(1), n), F.slice(gaps, F.lit(2), n), F.slice(starts, F.lit(1), n))
    return F.transform(matches.cast("array<struct<value:string,before:string,after:string,begin:int>>"), span)


def with_proposed_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_spans``: all proposed spans of ``text``, sorted by start and kind."""
    text = F.coalesce(docs["text"], F.lit(""))
    none = F.array().cast("array<string>")
    hits = {f"_found_{k.name}": F.when(text.rlike(k.needs), F.regexp_extract_all(text, F.lit(k.pattern), F.lit(0))).otherwise(none) for k in KINDS}
    out = docs.withColumns(hits)
    gaps = {f"_gaps_{k.name}": F.when(F.size(f"_found_{k.name}") > 0, F.split(text, k.pattern, -1)).otherwise(none) for k in KINDS}
    out = out.withColumns(gaps)
    out = out.withColumns({f"_starts_{k.name}": _starts(F.col(f"_gaps_{k.name}"), F.col(f"_found_{k.name}")) for k in KINDS})
    spans = [_spans(k, i, *(F.col(f"_{part}_{k.name}") for part in ("found", "gaps", "starts"))) for i, k in enumerate(KINDS)]
    return out.select(*docs.columns, F.array_sort(F.concat(*spans)).alias("_spans"))


def _estimate(counts: dict[tuple[str, ...], int], rounds: int = 25) -> dict[tuple[str, ...], float]:
    """Probability that spans with these votes are personal data, for one kind.

    ``counts`` has the number of spans for each combination of votes. Every labeler starts as right
    in four of five cases; the rounds re-estimate that, and the share of true spans.
    """
    voters = range(len(next(iter(counts))))
    share, rate = 0.5, {(v, truth): 0.8 if truth else 0.2 for v in voters for truth in (0, 1)}
    chance: dict[tuple[str, ...], float] = {}
    for _ in range(rounds):
        for votes in counts:
            odds = [1 - share, share]
            for truth in (0, 1):
                for v in voters:
                    odds[truth] *= rate[v, truth] if votes[v] == "1" else 1 - rate[v, truth]
            chance[votes] = odds[1] / sum(odds)
        total = sum(counts.values())
        true = sum(n * chance[votes] for votes, n in counts.items())
        share = (true + 1) / (total + 2)
        for v in voters:
            yes = sum(n * chance[votes] for votes, n in counts.items() if votes[v] == "1")
            both = sum(n for votes, n in counts.items() if votes[v] == "1")
            # Four imagined spans hold each rate near its start while there are few real ones.
            rate[v, 1] = (yes + 3.2) / (true + 4)
            rate[v, 0] = (both - yes + 0.8) / (total - true + 4)
    return chance


def learn_accepted(docs: DataFrame) -> list[str]:
    """The combinations of votes and size that the trained classifier takes for personal data."""
    # A plain explode would first filter on the size of the array, and so find all spans twice.
    votes = with_proposed_spans(docs.select("text")).select(F.explode_outer("_spans.votes").alias("votes"))
    rows = votes.groupBy("votes").count().where("votes is not null").collect()
    by_kind: dict[str, dict[tuple[str, ...], int]] = defaultdict(dict)
    for key, n in rows:
        kind, *features = key.split("|")
        by_kind[kind][tuple(features)] = n
    accepted = []
    for kind, counts in by_kind.items():
        votes: dict[tuple[str, ...], int] = defaultdict(int)
        for features, n in counts.items():
            votes[features[:-1]] += n
        chance = _estimate(votes)
        # Naive Bayes on votes and size, with the estimated probabilities as soft labels.
        seen: dict[tuple, list[float]] = defaultdict(lambda: [1.0, 1.0])
        for features, n in counts.items():
            true = n * chance[features[:-1]]
            for place in [*enumerate(features), "all"]:
                seen[place][0] += n - true
                seen[place][1] += true
        for features in counts:
            odds = seen["all"][1] / seen["all"][0]
            for place in enumerate(features):
                odds *= (seen[place][1] / seen["all"][1]) / (seen[place][0] / seen["all"][0])
            if odds > 1:
                accepted.append("|".join((kind, *features)))
    return sorted(accepted)


def with_private_spans(docs: DataFrame, accepted: list[str]) -> DataFrame:
    """``docs`` with ``_spans`` cut down to those of the right format or with accepted votes."""
    out = with_proposed_spans(docs)
    return out.withColumn("_spans", F.filter("_spans", lambda s: s["certain"] | s["votes"].isin(accepted)))


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def private_data(docs: DataFrame) -> DataFrame:
    """Personal data in every text of ``docs``.

    Returns a row for each row of ``docs``: ``doc_id``; ``n_email, n_ip, n_card, n_phone``, the
    spans of each kind with the right format; ``base_sha256``, a digest of the list of these; and
    ``spans``, all spans found, as ``kind:start:end`` joined by commas. Places count code points
    from 0, the end excluded. Null and empty texts have no spans. Ids may be null or repeat, and
    other columns are not read.
    """
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"])
    out = with_private_spans(texts, learn_accepted(texts))
    out = out.withColumn("_certain", F.filter("_spans", lambda s: s["certain"]))
    counts = [_count(F.col("_certain"), k.name).alias(f"n_{k.name}") for k in KINDS if k.name != "secret"]
    return out.select("doc_id", *counts, F.sha2(_listed("_certain"), 256).alias("base_sha256"), _listed("_spans").alias("spans"))


def masked(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind, such as ``[EMAIL]``.

    Spans that overlap are replaced together. All columns and all rows stay.
    """
    out = with_private_spans(packed(docs).drop("doc_id"), learn_accepted(docs))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def mask(so_far: Column, span: Column) -> Column:
        between = F.substring(F.col("text"), so_far["at"] + 1, span["start"] - so_far["at"])
        label = F.concat(so_far["done"], between, F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.struct(
            F.greatest(so_far["at"], span["end"]).alias("at"),
            F.when(span["start"] >= so_far["at"], label).otherwise(so_far["done"]).alias("done"),
        )

    rest = F.aggregate("_spans", start, mask, lambda s: F.concat(s["done"], F.substring(F.col("text"), s["at"] + 1, F.length("text"))))
    text = F.when(F.size("_spans") > 0, rest).otherwise(F.col("text"))
    return unpacked(out, docs, text)


def private_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return private_data(read_table(spark, data_dir, "documents"))
