"""Find and mask personal data by weak supervision.

Patterns propose spans of four kinds: e-mail and IP addresses, card and phone
numbers. A span that passes its kind's rule (number ranges, digit counts, check
digit) always counts. The rest, and looser spellings, are judged by votes: the
rule itself, a gazetteer of domains, issuers and dialling codes, the words
before the span, and the signs around it. Expectation-maximisation over the vote
patterns of the whole corpus estimates how reliable each voter is and how likely
each pattern is personal data; these soft labels train a logistic classifier,
which decides about the spans that no rule settles.

All work on texts and spans is DataFrame functions. Only the counts of distinct
vote patterns, at most a few hundred rows, reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import read_table, stored, text_only

KINDS = ["email", "ip", "card", "phone"]

# Proposals that the rule of each kind then checks. The look-behinds let a match begin only where a run of
# its signs begins (or the last match ended), and the possessive repeats never step back: both keep the time
# in proportion to the text and change no match.
BASE_PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++)(?:\.[0-9]++)(?:\.[0-9]++)",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Looser spellings: "name (at) host (dot) org", and national phone numbers such as (030) 555-0134.
WIDE_PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]{1,64}+\x20?[\[(]\x20?at\x20?[\])]\x20?[A-Za-z0-9-]{1,63}+"
             r"(?:(?:\.|\x20?[\[(]\x20?dot\x20?[\])]\x20?)[A-Za-z0-9-]{1,63}+){1,8}+",
    "phone": r"(?<![0-9+().-])(?<![0-9+]\x20)(?:\([0-9]{2,4}\)\x20?|[0-9]{2,4}[.-])[0-9]{3,4}[\x20.-][0-9]{3,4}(?![0-9.-])",
}
SIGNS = {"email": r"@|[\[(]\x20?at", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"[+(.-][0-9]"}

OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

# Common top-level domains, card issuer prefixes, and words that announce personal data or other numbers.
DOMAINS = r"(?i)(?:\.|dot\W*)(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu|us|cn)$"
ISSUERS = r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)"
CUES = {
    "email": r"(?i)(?:mail|contact|write|to|from|de|von)\W*$",
    "ip": r"(?i)(?:ip|address|host|server|client|from)\W*$",
    "card": r"(?i)(?:card|visa|mastercard|amex|credit|tarjeta|carte|karte)\W*(?:no\.?|number)?\W*$",
    "phone": r"(?i)(?:phone|tel|call|mobile|cell|fax|telefon|t[ée]l[ée]phone|tel[ée]fono)\W*$",
}
OTHER_NUMBERS = r"(?i)(?:version|v|isbn|order|invoice|id|no|nr|build|page|section)\W*$"

VOTERS = ["rule", "gazetteer", "context", "surroundings"]


def _proposals(kind: str, pattern: str, wide: bool) -> Column:
    """Matches in a text, each with the length of the gap before it and some text on both sides."""
    text = F.when(F.col("text").rlike(SIGNS[kind]), F.col("text"))
    pieces, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    sides = F.arrays_zip(found.alias("match"), F.slice(pieces, F.lit(1), F.size(found)).alias("left"),
                         F.slice(pieces, F.lit(2), F.size(found)).alias("right"))
    return F.coalesce(F.transform(sides, lambda x, i: F.struct(
        F.lit(KINDS.index(kind)).alias("kind"), F.lit(wide).alias("wide"), i.alias("number"),
        F.char_length(x["left"]).cast("long").alias("gap"), x["match"].alias("match"),
        F.substring(x["left"], -40, 40).alias("left"), F.substring(x["right"], 1, 1).alias("right"))),
        F.array().cast("array<struct<kind:int,wide:boolean,number:int,gap:bigint,match:string,left:string,right:string>>"))


def _vote(good: Column, bad: Column) -> Column:
    return F.when(good, 1).when(bad, -1).otherwise(0)


def _with_votes(spans: DataFrame) -> DataFrame:
    """Add ``base`` (passes the kind's rule) and one column per voter: 1, -1, or 0 for no opinion."""
    def by_kind(columns: list[Column]) -> Column:
        return F.element_at(F.array(*columns), F.col("kind") + 1)

    match, digits = F.col("match"), F.regexp_replace("match", "[^0-9]", "")
    many = F.char_length(digits)
    rule = by_kind([~F.col("wide"), match.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"),
                    F.when(many.between(16, 19), F.call_function("luhn_check", digits)).otherwise(False), many.between(8, 15) & ~F.col("wide")])
    known = by_kind([match.rlike(DOMAINS), ~match.rlike(r"^0*(?:0|127|2[2-5][0-9])\."), digits.rlike(ISSUERS),
                     match.rlike(r"^\+[1-9]|^\(0?[1-9]|^0[1-9]")])
    cue = by_kind([F.col("left").rlike(CUES[kind]) for kind in KINDS])
    glued = F.col("left").rlike(r"[A-Za-z0-9_/=]$") | F.col("right").rlike(r"^[A-Za-z0-9_/=]")
    return (spans.withColumn("base", rule).withColumn("rule", _vote(rule, ~rule))
            .withColumn("gazetteer", _vote(known, ~known))
            .withColumn("context", _vote(cue, F.col("left").rlike(OTHER_NUMBERS)))
            .withColumn("surroundings", _vote(~glued, glued)))


def find_spans(docs: DataFrame, keep: list[str]) -> DataFrame:
    """All proposals of all texts with their places and votes; texts without any have one row of nulls."""
    every = [_proposals(kind, pattern, wide) for wide, patterns in ((False, BASE_PATTERNS), (True, WIDE_PATTERNS))
             for kind, pattern in patterns.items()]
    rows = docs.select(*keep, F.explode_outer(F.concat(*every)).alias("p")).select(*keep, "p.*")
    in_order = Window.partitionBy("__row", "kind", "wide").orderBy("number")
    placed = rows.withColumn("end", F.sum(F.col("gap") + F.char_length("match")).over(in_order))
    return _with_votes(placed.withColumn("start", F.col("end") - F.char_length("match")))


def reliabilities(counts: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> list[float]:
    """Probability that each vote pattern marks personal data, by expectation-maximisation.

    Voters are taken as independent given the truth. The start is the majority
    vote; one pseudo-count per outcome keeps all probabilities inside 0 and 1.
    """
    truth = [1 / (1 + math.exp(-sum(votes))) for votes, _ in counts]
    for _ in range(rounds):
        total = sum(n for _, n in counts)
        share = (1 + sum(n * p for (_, n), p in zip(counts, truth))) / (2 + total)
        odds = [math.log(share / (1 - share))] * len(counts)
        for voter in range(len(VOTERS)):
            tally = {(side, vote): 1.0 for side in (0, 1) for vote in (-1, 0, 1)}
            for (votes, n), p in zip(counts, truth):
                tally[1, votes[voter]] += n * p
                tally[0, votes[voter]] += n * (1 - p)
            sums = [sum(tally[side, vote] for vote in (-1, 0, 1)) for side in (0, 1)]
            for k, (votes, _) in enumerate(counts):
                odds[k] += math.log(tally[1, votes[voter]] / sums[1] * sums[0] / tally[0, votes[voter]])
        truth = [1 / (1 + math.exp(-max(-30.0, min(30.0, x)))) for x in odds]
    return truth


def train_classifier(spans: DataFrame, rounds: int = 300) -> list[list[float]]:
    """Logistic weights per kind (bias, then one per voter), fitted to the soft labels of all proposals."""
    counted = spans.where("match is not null").groupBy("kind", *VOTERS).count().collect()
    weights = []
    for kind in range(len(KINDS)):
        counts = sorted((tuple(row[voter] for voter in VOTERS), row["count"]) for row in counted if row["kind"] == kind)
        labels, fitted = reliabilities(counts), [0.0] * (len(VOTERS) + 1)
        total = sum(n for _, n in counts) or 1
        for _ in range(rounds):
            slope = [0.01 * w for w in fitted]
            for (votes, n), label in zip(counts, labels):
                features = (1, *votes)
                guess = 1 / (1 + math.exp(-sum(w * x for w, x in zip(fitted, features))))
                slope = [s + n / total * (guess - label) * x for s, x in zip(slope, features)]
            fitted = [w - s for w, s in zip(fitted, slope)]
        weights.append(fitted)
    return weights


def accepted(spans: DataFrame) -> DataFrame:
    """The proposals with ``found``: true for all that pass their rule and those the classifier adds.

    An added span never overlaps one that passed its rule, nor an earlier added one.
    """
    weights = F.element_at(F.array(*[F.array(*map(F.lit, row)) for row in train_classifier(spans)]), F.col("kind") + 1)
    score = weights[0] + sum((weights[k + 1] * F.col(voter) for k, voter in enumerate(VOTERS)), F.lit(0.0))
    by_end = Window.partitionBy("__row").orderBy("start", "end", "kind", "wide")
    sure_end = F.max(F.when(F.col("base"), F.col("end"))).over(by_end.rowsBetween(Window.unboundedPreceding, -1))
    sure_start = F.min(F.when(F.col("base"), F.col("start"))).over(by_end.rowsBetween(1, Window.unboundedFollowing))
    added = (score > 0) & ~F.col("base") & (F.coalesce(sure_end, F.lit(0)) <= F.col("start")) \
        & F.coalesce(sure_start >= F.col("end"), F.lit(True))
    marked = spans.withColumn("added", added)
    last = F.max(F.when(F.col("added"), F.col("end"))).over(by_end.rowsBetween(Window.unboundedPreceding, -1))
    return marked.withColumn("found", F.col("base") | F.col("added") & (F.coalesce(last, F.lit(0)) <= F.col("start")))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: how many spans of each kind pass their rule, a digest of these, and all spans found.

    Spans are written ``kind:start:end`` in code points, end exclusive, by kind
    and start. Null and empty texts have none; repeated rows are reported separately.
    """
    rows = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("__row"))
    spans = accepted(stored(find_spans(rows, ["__row", "doc_id"]), "personal_data"))
    name = F.element_at(F.array(*map(F.lit, KINDS)), F.col("kind") + 1)
    span = F.struct("kind", "start", "end", F.concat_ws(":", name, "start", "end").alias("text"))
    listed = [F.array_join(F.array_sort(F.collect_list(F.when(F.col(chosen), span)))["text"], ",") for chosen in ("base", "found")]
    return spans.groupBy("__row", "doc_id").agg(
        *[F.count(F.when(F.col("base") & (F.col("kind") == k), 1)).alias(f"n_{kind}") for k, kind in enumerate(KINDS)],
        F.sha2(listed[0], 256).alias("base_sha256"), listed[1].alias("spans")).drop("__row")


@text_only
def masked(docs: DataFrame) -> DataFrame:
    """The documents with each span replaced by its kind in brackets, such as ``[email]``; other columns unchanged.

    Of overlapping spans, the one that begins first names the mask of both.
    """
    base = stored(docs.select("*", F.monotonically_increasing_id().alias("__row")), "personal_data")
    spans = accepted(stored(find_spans(base, ["__row"]), "personal_data")).where("found")
    by_start = Window.partitionBy("__row").orderBy("start", "end")
    covered = F.coalesce(F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    cuts = (spans.withColumn("covered", covered).where("end > covered")
            .groupBy("__row").agg(F.array_sort(F.collect_list(F.struct("start", "end", "kind", "covered"))).alias("__cuts")))
    joined = base.join(cuts, "__row", "left")
    mask = F.array(*[F.lit(f"[{kind}]") for kind in KINDS])
    parts = F.transform("__cuts", lambda x: F.concat(
        F.substring(F.col("text"), (x.covered + 1).cast("int"), F.greatest(x.start - x.covered, F.lit(0)).cast("int")),
        F.when(x.start >= x.covered, F.element_at(mask, x.kind + 1)).otherwise("")))
    tail = F.substring(F.col("text"), (F.element_at("__cuts", -1)["end"] + 1).cast("int"), F.lit(2 ** 31 - 1))
    text = F.when(F.col("__cuts").isNull(), F.col("text")).otherwise(F.concat(F.array_join(parts, ""), tail))
    return joined.select(*[text.alias("text") if name == "text" else F.col(f"`{name}`") for name in docs.columns])


def personal_data_report_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data_report(read_table(spark, sf_dir, "documents"))
