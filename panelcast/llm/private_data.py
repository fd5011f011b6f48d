"""Personal data in texts: e-mail and network addresses, card and phone numbers, for redaction.

Spans that pass an exact check, such as a card's check digit, are always reported. They also teach a model to find
others that no exact check covers: an address written "name (at) host (dot) org", a phone number without its
"+", a card number with unusual marks. Wide patterns propose such candidates, boosted trees score them by their format
and by what stands around them, but are not shown the mark that the exact check goes by. For each kind, the lowest
score at which nearly all accepted candidates of held-out texts pass the exact check is the threshold; a kind
without such a score adds nothing.

Everything runs as Spark expressions, one row for each text and without a shuffle. Positions are in characters, ends
exclusive. A null or empty text has no spans.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.storage import store
from panelcast.session import table_path

# Exact patterns. Starting only where a run of characters starts, and never giving characters back, changes no match
# and keeps the time in proportion to the text.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(PATTERNS)
# Wide patterns, which propose candidates.
AT, DOT = r"(?:@|\x20?[\[(]at[\])]\x20?)", r"(?:\.|\x20?[\[(]dot[\])]\x20?)"
ADDRESS_LIKE = rf"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++{AT}[A-Za-z0-9-]++(?:{DOT}[A-Za-z0-9-]++)*+"
NUMBER_LIKE = r"(?<![0-9])\(?[0-9](?:[\x20()./-]{0,3}[0-9])++"
CUES = "(?i)(mail|phone|tel|call|fax|mobile|contact|card|visa|credit|pay)[^a-z]{0,4}[a-z]{0,12}[^a-z]*$"
AROUND = 24  # characters before a span in which cues are looked for
BLOCK = 256


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _fold_sums(numbers: Column, start: Column) -> Column:
    grow = lambda s, x: F.struct((s["total"] + x).alias("total"), F.concat(s["sums"], F.array(s["total"] + x)).alias("sums"))
    return F.aggregate(numbers, F.struct(start.alias("total"), F.array().cast("array<int>").alias("sums")), grow, lambda s: s["sums"])


def running_sums(numbers: Column) -> Column:
    """Running sums of an array. A fold copies what it has gathered with each step, so long arrays go in blocks."""
    add = lambda part: F.aggregate(part, F.lit(0), lambda s, x: s + x)
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(numbers) - 1) / BLOCK).cast("int")), lambda b: F.slice(numbers, b * BLOCK + 1, BLOCK))
    return let(blocks, lambda parts: let(_fold_sums(F.transform(parts, add), F.lit(0)), lambda ends: F.flatten(
        F.transform(parts, lambda part, i: _fold_sums(part, F.when(i == 0, 0).otherwise(F.get(ends, i - 1)))))))


def spans(text: Column, pattern: str) -> Column:
    """Matches of a pattern from left to right: start, end, the match, and the text before and after it."""
    def place(found: Column) -> Column:
        gaps = F.split(text, pattern, -1)
        size = lambda m: F.coalesce(F.length(m), F.lit(0))
        whole = let(gaps, lambda g: F.zip_with(F.zip_with(g, found, lambda a, m: F.struct(a.alias("before"), m.alias("match"))),
                                               running_sums(F.zip_with(g, found, lambda a, m: size(a) + size(m))),
                                               lambda s, end: F.struct((end - size(s["match"])).alias("start"), end.alias("end"), s["match"].alias("match"),
                                                                       F.right(s["before"], F.lit(AROUND)).alias("before"))))
        return F.when(F.size(found) > 0, F.slice(whole, 1, F.size(found)))

    none = F.array().cast("array<struct<start:int,end:int,match:string,before:string>>")
    return F.coalesce(let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place), none)


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether the last digit of a number is its check digit."""
    def add(s: Column, i: Column) -> Column:
        d = F.substring(number, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return s + F.when(d > 9, d - 9).otherwise(d)
    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0


def passes(kind: str, match: Column) -> Column:
    """The exact check of each kind."""
    if kind == "ip":
        small = lambda p: let(F.ltrim(p, F.lit("0")), lambda v: (F.length(v) < 3) | ((F.length(v) == 3) & (v <= "255")))
        return F.forall(F.split(match, r"\."), small)
    if kind == "card":
        return let(digits(match), lambda d: F.when(F.length(d).between(16, 19), passes_luhn(d)).otherwise(False))
    if kind == "phone":
        return F.length(digits(match)).between(8, 15)
    return F.lit(True)


def overlaps(span: Column, others: Column) -> Column:
    """Whether a span shares a character with one of ``others``, which are sorted and apart (binary search)."""
    halve = lambda s, _: let(F.floor((s["low"] + s["high"]) / 2).cast("int"), lambda m: F.when(s["low"] >= s["high"], s).when(
        F.get(others, m)["end"] > span["start"], F.struct(s["low"].alias("low"), m.alias("high"))).otherwise(F.struct((m + 1).alias("low"), s["high"].alias("high"))))
    first = F.aggregate(F.sequence(F.lit(1), F.length(F.bin(F.size(others).cast("long")))),
                        F.struct(F.lit(0).alias("low"), F.size(others).alias("high")), halve, lambda s: s["low"])
    return F.coalesce(F.get(others, first)["start"] < span["end"], F.lit(False))


# ---------------------------------------------------------------- candidates and the model

FEATURES = ["is_email", "is_card", "digits", "letters", "marks", "groups", "first_group", "last_group", "check_digit", "brackets", "cue", "joined"]


def _candidate(kind: str, span: Column) -> Column:
    """A candidate of a kind with its features. Spelt-out marks count as the marks they stand for."""
    match = F.regexp_replace(F.regexp_replace(span["match"], AT, "."), DOT, ".") if kind == "email" else span["match"]

    def describe(m: Column) -> Column:
        parts, number = F.split(F.regexp_replace(m, "^[^A-Za-z0-9]+", ""), "[^A-Za-z0-9]+"), digits(m)
        letters = F.length(F.regexp_replace(m, "[^A-Za-z]", ""))
        values = {
            "is_email": F.lit(int(kind == "email")), "is_card": F.lit(int(kind == "card")), "digits": F.length(number), "letters": letters,
            "marks": F.length(m) - F.length(number) - letters, "groups": F.size(parts), "first_group": F.length(F.get(parts, F.lit(0))),
            "last_group": F.length(F.element_at(parts, -1)), "brackets": F.contains(m, F.lit("(")),
            "check_digit": F.when(F.length(number).between(13, 19), passes_luhn(number)).otherwise(False) if kind == "card" else F.lit(False),
            "cue": F.regexp_like(span["before"], F.lit(CUES)), "joined": F.regexp_like(span["before"], F.lit("[A-Za-z0-9_=\"'/]$"))}
        return F.struct(F.lit(kind).alias("kind"), span["start"].alias("start"), span["end"].alias("end"), *[values[f].cast("double").alias(f) for f in FEATURES])

    return let(match, describe)


def find_spans(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key``, the exact spans of each kind, and the candidates ``like_email``, ``like_card`` and ``like_phone``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    sound, feature = lambda kind: lambda s: passes(kind, s["match"]), lambda kind: lambda s: _candidate(kind, s)
    exact = [F.filter(spans(text, p), sound(k)).alias(k) for k, p in PATTERNS.items()]
    wide = docs.select(F.col(key).alias("key"), *exact, spans(text, ADDRESS_LIKE).alias("addresses"), spans(text, NUMBER_LIKE).alias("numbers"))
    long = lambda low, high: F.filter("numbers", lambda s: F.length(digits(s["match"])).between(low, high))
    like = {"email": F.col("addresses"), "card": long(13, 19), "phone": long(7, 15)}
    return wide.select("key", *KINDS, *[F.transform(c, feature(k)).alias(f"like_{k}") for k, c in like.items()])


def _tree_value(node, candidate: Column) -> Column:
    if not node.subtreeDepth():
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(candidate[FEATURES[split.featureIndex()]] <= split.threshold(), _tree_value(node.leftChild(), candidate)).otherwise(
        _tree_value(node.rightChild(), candidate))


class Redactor:
    """Boosted trees as one expression, and the least score that each kind of candidate needs."""

    def __init__(self, model=None, thresholds: dict[str, float] | None = None):
        self.model, self.thresholds = model, thresholds or {}

    def score(self, candidate: Column) -> Column:
        total = F.lit(0.0)
        for tree, weight in zip(self.model.trees, self.model.treeWeights):
            total = total + weight * _tree_value(tree._call_java("rootNode"), candidate)
        return 1 / (1 + F.exp(-2 * total))


def fit_redactor(found: DataFrame, precision: float = 0.95, least: int = 20, trees: int = 20) -> Redactor:
    """Learn from the rows of ``find_spans``: half of the texts train the trees, the other half sets thresholds.

    A kind's threshold is the lowest score from which on ``precision`` of the candidates pass the exact check, if at
    least ``least`` do.
    """
    rows = None
    for kind in ("email", "card", "phone"):
        own = found.select("key", kind, F.explode(f"like_{kind}").alias("c")).select(
            (F.pmod(F.xxhash64("key", "c"), F.lit(2)) == 0).alias("trains"), "c", overlaps(F.col("c"), F.col(kind)).cast("double").alias("label"))
        rows = own if rows is None else rows.unionByName(own)
    rows = store(rows, "span-candidates")
    training = rows.where("trains").select("label", array_to_vector(F.array(*[F.col(f"c.{f}") for f in FEATURES])).alias("features"))
    if training.select("label").distinct().count() < 2:
        return Redactor()
    redactor = Redactor(GBTClassifier(maxIter=trees, maxDepth=4, seed=1).fit(training))
    scored = rows.where("not trains").select("c.kind", F.round(redactor.score(F.col("c")), 3).alias("score"), "label")
    above: dict[str, tuple[int, int]] = {}
    for r in scored.groupBy("kind", "score").agg(F.count("label").alias("n"), F.sum("label").alias("right")).orderBy(F.desc("score")).collect():
        n, right = above.get(r.kind, (0, 0))
        above[r.kind] = n, right = n + r.n, right + r.right
        if right >= least and right >= precision * n:
            redactor.thresholds[r.kind] = r.score
    return redactor


def redaction_spans(found: DataFrame, redactor: Redactor) -> DataFrame:
    """``key``, the exact spans by kind, and ``added``: accepted candidates that touch no exact span nor each other."""
    plain = lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    taken = list(KINDS)
    for kind in ("email", "card", "phone"):
        if kind in redactor.thresholds:
            good = lambda c: F.when(F.exists(F.array(*[overlaps(c, F.col(k)) for k in taken]), lambda x: x), False).otherwise(
                F.round(redactor.score(c), 3) >= redactor.thresholds[kind])
            found = found.withColumn(f"more_{kind}", F.transform(F.filter(f"like_{kind}", good), plain))
            taken.append(f"more_{kind}")
    return found.select("key", *KINDS, F.concat(none, *taken[len(KINDS):]).alias("added"))


def private_spans(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Personal data of every text: ``key``, the number of exact spans of each kind, ``base_sha256`` of them, and all
    ``spans`` as text, ``kind:start:end`` by kind and place.

    The model and its thresholds come from the candidates of all texts. Rows that repeat are reported each.
    """
    redactor = fit_redactor(find_spans(docs, key))
    write = lambda kind: lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"])
    extra = lambda kind: F.filter("added", lambda s: s["kind"] == kind)
    place = lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))
    base = F.concat(*[F.transform(k, write(k)) for k in KINDS])
    every = F.concat(*[F.transform(F.array_sort(F.concat(F.transform(k, place), F.transform(extra(k), place))), write(k)) for k in KINDS])
    return redaction_spans(find_spans(docs, key), redactor).select(
        F.col("key").alias(key), *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"), F.array_join(every, ",").alias("spans"))


def document_private_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in all documents under ``root``."""
    return private_spans(spark.read.parquet(table_path(root, "documents")))
