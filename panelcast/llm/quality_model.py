"""A quality classifier made of rules.

Shallow trees are grown on statistics of labelled texts. Every path from a root is a conjunction of
thresholds; a logistic regression with a lasso penalty weighs these rules and drops most of them. What is
left compiles to one Spark expression over the statistics, so scoring needs neither the trees nor Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.storage import store
from panelcast.session import table_path

WHITE_SPACE = " \t\n\x0b\f\r"

# A condition is (statistic, whether the value is above the threshold, threshold); a rule holds if all of its do.
Condition = tuple[str, bool, float]
Rule = frozenset[Condition]


def statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash`` and the statistics of each text. A null text is an empty one."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    counted = lambda characters: F.length(text) - F.length(F.translate(text, characters, ""))
    words, lines = F.split(text, r"[\x20\x09-\x0D]+"), F.split(text, "\n")
    several = lambda x: F.transform(F.array(x), lambda a: F.struct(F.size(a).alias("n"), F.size(F.array_distinct(a)).alias("kinds")))[0]
    row = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.length(text).alias("chars"), several(words).alias("words"), several(lines).alias("lines"),
        counted(WHITE_SPACE).alias("blanks"), counted("ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("capitals"), counted("0123456789").alias("digits"),
        counted(".,;:").alias("stops"), counted("!?").alias("calls"), counted("#*$%&~^@").alias("symbols"), counted("|<>{}[]=_/\\").alias("markup"))
    a_word = lambda c: (F.col(c) / F.greatest(F.col("words.n"), F.lit(1))).alias(f"{c}_a_word")
    return row.select(
        "doc_id", "text_hash", F.log1p("words.n").alias("log_words"), ((F.col("chars") - F.col("blanks")) / F.greatest("words.n", F.lit(1))).alias("word_length"),
        (F.col("words.kinds") / F.col("words.n")).alias("distinct_words"), (F.col("lines.kinds") / F.col("lines.n")).alias("distinct_lines"),
        (F.col("lines.n") / F.greatest("words.n", F.lit(1))).alias("lines_a_word"), *map(a_word, ("capitals", "digits", "stops", "calls", "symbols", "markup")))


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules and a base, on the logit scale."""

    base: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        """Probability of the positive class, from columns named as the statistics."""
        total = F.lit(self.base)
        for rule, weight in self.weights.items():
            total = total + F.when(holds(rule), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def holds(rule: Rule) -> Column:
    """Whether a row meets all conditions of a rule."""
    out = F.lit(True)
    for name, above, threshold in sorted(rule):
        out = out & ((F.col(name) > threshold) if above else (F.col(name) <= threshold))
    return out


def tree_rules(tree, names: list[str]) -> set[Rule]:
    """The path to each node of a fitted tree but its root."""
    found, open_nodes = set(), [(tree._call_java("rootNode"), {})]
    while open_nodes:
        node, path = open_nodes.pop()
        if path:
            found.add(frozenset((name, above, value) for (name, above), value in path.items()))
        if node.subtreeDepth():
            split = node.split()
            name, value = names[split.featureIndex()], split.threshold()
            for above, child in ((False, node.leftChild()), (True, node.rightChild())):
                # Of two thresholds on one side, only the tighter one matters.
                tighter = (max if above else min)(value, path.get((name, above), value))
                open_nodes.append((child, path | {(name, above): tighter}))
    return found


def fit_rules(rows: DataFrame, label: str, names: list[str], trees: int = 20, depth: int = 3, penalty: float = 0.001) -> RuleEnsemble:
    """Learn a rule ensemble from rows with a 0/1 ``label`` and the statistics ``names``.

    With one class or no rows there is nothing to tell apart, and every text gets the same score.
    """
    n, positive = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum(label), F.lit(0))).first()
    if positive in (0, n):
        return RuleEnsemble(0.0 if not n else 5.0 if positive else -5.0, {})
    vectors = rows.select(F.col(label).cast("double").alias("label"), array_to_vector(F.array(*[F.col(c).cast("double") for c in names])).alias("features"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, subsamplingRate=0.5, featureSubsetStrategy="onethird", seed=1).fit(vectors)
    rules = sorted(set().union(*(tree_rules(t, names) for t in forest.trees)), key=sorted)
    fired = rows.select(F.col(label).cast("double").alias("label"), array_to_vector(F.array(*[holds(r).cast("double") for r in rules])).alias("features"))
    lasso = LogisticRegression(regParam=penalty, elasticNetParam=1.0, standardization=False, maxIter=60).fit(fired.persist())
    fired.unpersist()
    return RuleEnsemble(lasso.intercept, {r: w for r, w in zip(rules, lasso.coefficients.toArray().tolist()) if w})


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training, for a third of all ids."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 200_000) -> DataFrame:
    """Score every text for quality, with a model learnt from ``labels`` (doc_id, quality).

    Labels of held-out documents and null labels aren't used. Of the others, about ``sample_rows`` train the model,
    picked by a hash of the id. Only the text counts for a score. Returns ``doc_id``, ``held_out``, ``score``,
    ``predicted`` and ``text_hash``; rows that repeat are scored each, and other columns are left out.
    """
    rows = store(statistics(docs), "statistics")
    names = rows.columns[2:]
    usable = labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").cast("int").alias("_label"))
    share = min(1.0, sample_rows / max(1, usable.count()))
    picked = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    model = fit_rules(store(rows.join(picked, "doc_id"), "training"), "_label", names)
    scored = rows.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score().alias("score"), "text_hash")
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "text_hash")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all documents under ``root``."""
    return score_quality(*[spark.read.parquet(table_path(root, t)) for t in ("documents", "labels")])
