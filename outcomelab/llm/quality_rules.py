"""Quality rules over documents, kept as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger stores what was measured
and one bit per failed rule, so that a policy (a named set of rules) is applied
later with a bitwise test, and the effect of leaving a rule out is computed from
counts per bit pattern without reading a text again.

Words are runs of characters other than ASCII white space.

Defined cases: a null or empty text has no words and fails ``few_words``; a null
id is kept as it is; repeated rows are judged one by one; an empty table gives an
empty ledger.  The input row travels in the struct ``document``, so its columns
never clash with those of the ledger.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outcomelab.session import read_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

#: Rule name and the SQL condition under which a document fails it; the position is the rule's bit.
RULES = (
    ("few_words", "n_words < 50"),
    ("repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    ("symbols", "100 * n_symbols > 25 * n_words"),
    ("repeated_lines", "100 * n_dup_lines > 50 * n_lines"),
    ("long_words", "word_chars > 20 * n_words"),
)


@dataclass(frozen=True)
class Policy:
    """A version of the acceptance policy: a document is rejected when it fails one of its rules."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        names = [name for name, _ in RULES]
        return sum(1 << names.index(rule) for rule in self.rules)


BASE_POLICY = Policy(1, ("few_words", "repeated_phrases"))
FULL_POLICY = Policy(2, tuple(name for name, _ in RULES))


def _repeated_window_words(words: str, hashes: str) -> Column:
    """Words covered by three-word windows that occur twice or more, given the hash of each window.

    The sort that finds the positions only runs for texts in which some hash repeats.
    """
    return F.expr(f"""
        CASE WHEN size(array_distinct({hashes})) = size({hashes}) THEN 0L
        ELSE aggregate(
            transform(
                array(sort_array(transform({hashes}, (h, i) -> struct(h AS h, i AS i)))),
                s -> transform(
                    array(sort_array(transform(
                        filter(s, (x, k) -> coalesce(x.h = get(s, k - 1).h, false)
                                            OR coalesce(x.h = get(s, k + 1).h, false)),
                        x -> x.i))),
                    p -> aggregate(
                        transform(p, (x, k) -> least(3, coalesce(get(p, k + 1) - x, 3))),
                        0L, (total, x) -> total + x))[0]),
            0L, (total, x) -> total + x)
        END""")


def build_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``document`` (the input row), the measurements and ``failed_bits`` (bit i: rule i failed)."""
    body = F.coalesce(F.col(text), F.lit(""))
    split = docs.select(
        F.struct("*").alias("document"),
        F.array_remove(F.split(body, WHITE_SPACE), "").alias("words"),
        F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.length(body).alias("n_chars"),
        F.length(F.regexp_replace(body, f"[{SYMBOLS}]+", "")).alias("n_plain"),
    )
    hashed = split.select(
        "document",
        F.size("words").cast("long").alias("n_words"),
        F.size("lines").cast("long").alias("n_lines"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.col("n_chars") - F.col("n_plain")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr("""CASE WHEN size(words) < 3 THEN array()
                  ELSE transform(sequence(0, size(words) - 3),
                                 i -> xxhash64(words[i], words[i + 1], words[i + 2])) END""").alias("windows"),
    )
    measured = hashed.withColumn("n_repeat_words", _repeated_window_words("windows", "windows")).drop("windows")
    bits = [F.when(F.expr(condition), F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
            for i, (_, condition) in enumerate(RULES)]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed_bits", failed)


def accepted(policy: Policy) -> Column:
    """Whether a ledger row passes every rule of the policy."""
    return F.col("failed_bits").bitwiseAND(F.lit(policy.mask)) == 0


def ablation(ledger: DataFrame, policy: Policy = FULL_POLICY) -> DataFrame:
    """Per rule of the policy: documents that fail it, and those that only it rejects.

    The ledger is first counted per bit pattern; there are at most 2 ** rules of them.
    """
    patterns = ledger.groupBy(F.col("failed_bits").bitwiseAND(F.lit(policy.mask)).alias("bits")).count()
    names = [name for name, _ in RULES]
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << names.index(r)).cast("long").alias("bit"))
                      for r in policy.rules])
    each = patterns.select("bits", "count", F.inline(rules))
    return each.groupBy("rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("count")).otherwise(0)).alias("n_only_this"),
    )


def keep_good(docs: DataFrame, policy: Policy = FULL_POLICY) -> DataFrame:
    """The documents that the policy accepts, with their columns as they were.

    Rejected rows vanish in a generator: a filter would move below the ledger and evaluate the rules again.
    """
    return build_ledger(docs).select(F.inline(F.when(accepted(policy), F.array("document"))))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements and verdicts for every document."""
    ledger = build_ledger(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return ledger.select(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~accepted(BASE_POLICY)).alias("base_failed"), accepted(FULL_POLICY).alias("kept"), "failed_bits")
