"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements and one bit per failed
rule; which documents a policy keeps, and what each of its rules contributes, then follow from the bits
alone. A change of policy never reads the texts again.

Words are runs of characters other than ASCII white space. All expressions are Spark's own.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.session import table_path

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

# The bit of a rule is its place in this list; new rules go to the end, so stored ledgers stay valid.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "capitals": "2 * n_capitals > word_chars",
    "exclamations": "10 * n_exclamations > 3 * n_words",
}
BASE = ("few_words", "repeated_words")

# Versioned policies: the rules whose failure drops a document.
POLICIES: dict[str, tuple[str, ...]] = {"base": BASE, "v1": tuple(RULES)}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once however often the body names it."""
    return F.transform(F.array(value), body)[0]


def count_of(text: Column, characters: str) -> Column:
    """How many of ``text``'s characters are among ``characters``."""
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def repeated_window_words(words: Column) -> Column:
    """Words that lie in a three-word window which the text has twice or more.

    Windows are compared by 64-bit hashes. Sorting (hash, position) pairs brings equal windows together.
    """
    def covered(windows: Column) -> Column:
        again = F.filter(windows, lambda w, k: (F.get(windows, k - 1)["h"] == w["h"]) | (F.get(windows, k + 1)["h"] == w["h"]))
        return F.size(F.array_distinct(F.flatten(F.transform(again, lambda w: F.array(w["i"], w["i"] + 1, w["i"] + 2)))))

    def windows(hashes: Column) -> Column:
        every = F.transform(hashes, lambda h, i: F.struct(F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)).alias("h"), i.alias("i")))
        return F.sort_array(F.slice(every, 1, F.greatest(F.size(hashes) - 2, F.lit(0))))

    return let(let(F.transform(words, lambda w: F.xxhash64(w)), windows), covered).cast("long")


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the measurements of each text. A null text has no words."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    filled = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, WHITE_SPACE, "")) > 0)
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    found = let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_window_words(w).alias("n_repeat_words")))
    lines = let(filled, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    return docs.select(
        "doc_id", found.alias("_w"), lines.alias("_l"),
        F.length(F.translate(text, WHITE_SPACE, "")).cast("long").alias("word_chars"),
        count_of(text, SYMBOLS).alias("n_symbols"), count_of(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("n_capitals"),
        count_of(text, "!").alias("n_exclamations"),
    ).select("doc_id", "_w.n_words", "word_chars", "n_symbols", "_l.n_dup_lines", "_w.n_repeat_words", "_l.n_lines", "n_capitals", "n_exclamations")


def mask(rules: Sequence[str]) -> int:
    """The bits of ``rules``."""
    return sum(1 << list(RULES).index(r) for r in rules)


def ledger(docs: DataFrame) -> DataFrame:
    """One row per document: its measurements and ``failures``, a bit for each failed rule."""
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)) for k, rule in enumerate(RULES.values())]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return measure(docs).withColumn("failures", total.cast("long"))


def apply_policy(rows: DataFrame, rules: Sequence[str], name: str = "kept") -> DataFrame:
    """Add a column that says whether a document passes all of ``rules``."""
    return rows.withColumn(name, F.col("failures").bitwiseAND(F.lit(mask(rules))) == 0)


def ablation(rows: DataFrame, rules: Sequence[str]) -> DataFrame:
    """For each rule of a policy: how many documents fail it, and how many fail it alone.

    The latter are those that the policy would keep without the rule. Documents are first counted by
    their combination of bits, of which there are few.
    """
    counts = rows.groupBy(F.col("failures").bitwiseAND(F.lit(mask(rules))).alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    each = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask([r])).cast("long").alias("bit")) for r in rules]))
    return (counts.select("bits", "n", each.alias("r")).groupBy("r.rule")
            .agg(F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n"))), F.lit(0)).alias("n_failed"),
                 F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n"))), F.lit(0)).alias("n_failed_alone")))


def rule_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The ledger of all documents under ``root``, with the verdicts of the base and current policies."""
    rows = ledger(spark.read.parquet(table_path(root, "documents")))
    judged = apply_policy(apply_policy(rows, POLICIES["base"], "base_passed"), POLICIES["v1"])
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~F.col("base_passed")).alias("base_failed"), "kept", "failures", "n_lines", "n_capitals", "n_exclamations")
