"""Quality rules for texts, checked in the order that rejects soonest."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starlens.llm.texts import SPACE_CLASS, WORD_PATTERN, identified_text, read_table, staged

SYMBOLS = r"[#*$%&|<>]"


@dataclass(frozen=True)
class Rule:
    """``fails`` is an SQL condition over the text and its base counts, true
    for texts to reject; ``work`` estimates the characters it looks at."""

    name: str
    fails: str
    work: str = "1"


RULES = (
    # markup, tables of signs and decorated words
    Rule("symbols", "5 * n_symbols > n_words"),
    Rule("repeated_lines", "n_dup_lines >= 3 and 10 * n_dup_lines > 3 * size(split(text, '\\n'))",
         "length(text)"),
    Rule("word_length", "word_chars < 2 * n_words or word_chars > 25 * n_words"),
    # capitals that no lower-case letter follows, in half of the text
    Rule("shouting", "2 * length(regexp_replace(text, '\\\\P{Lu}+', '')) > word_chars", "2 * length(text)"),
    Rule("few_distinct_words", "10 * size(array_distinct(words)) < n_words", "3 * length(text)"),
)


def base_counts(docs: DataFrame) -> DataFrame:
    """Per document the text, its words and the counts that rules build on.

    Words are runs of anything but ASCII white space. ``n_repeat_words`` is
    the number of words inside windows of three words that the text holds
    twice or more. All of it is computed within the row: windows are sorted by
    hash with their positions, so equal ones are neighbours. Null text has no
    words. Repeated rows are kept each, further columns are ignored.
    """
    rows = identified_text(docs).withColumn(
        "words", F.regexp_extract_all("text", F.lit(WORD_PATTERN), F.lit(0)))
    rows = rows.withColumn("windows", F.expr(
        "if(size(words) < 3, array(), transform(slice(words, 1, greatest(size(words) - 2, 1)),"
        " (w, i) -> xxhash64(w, get(words, i + 1), get(words, i + 2))))"))
    rows = rows.withColumn("lines", F.expr(
        f"filter(split(text, '\\n'), x -> length(regexp_replace(x, '{SPACE_CLASS}+', '')) > 0)"
        .replace("\\x", "\\\\x")))
    rows = rows.withColumn("ordered", F.expr(
        "if(size(array_distinct(windows)) = size(windows), array(),"
        " sort_array(transform(windows, (h, i) -> struct(h, i))))"))
    repeated = F.expr(
        "size(array_distinct(flatten(transform(filter(ordered, (x, k) ->"
        " x.h <=> get(ordered, k - 1).h or x.h <=> get(ordered, k + 1).h),"
        " x -> array(x.i, x.i + 1, x.i + 2)))))")
    return rows.select(
        "doc_id", "text", "words", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", SYMBOLS.replace("[", "[^") + "+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("ordered") == 0, 0).otherwise(repeated).cast("long").alias("n_repeat_words"))


def base_fails() -> Column:
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def order_rules(counts: DataFrame, rules: tuple[Rule, ...], sample_rows: int = 2000) -> list[Rule]:
    """Rules by rejections per character looked at, best first.

    Both are means over a sample of about ``sample_rows`` documents chosen by
    a hash of ``doc_id``. The order changes how soon a text is rejected, never
    whether it is.
    """
    total = max(1, counts.count())
    share = min(1.0, sample_rows / total)
    sample = counts.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
    # Conditions stay out of where(): the optimizer would copy the counts'
    # expressions into it and evaluate them again for every word.
    measures = [F.avg(F.when(~base_fails(), F.expr(f"double({part})"))).alias(f"{kind}_{rule.name}")
                for rule in rules for kind, part in (("rejects", rule.fails), ("work", rule.work))]
    seen = sample.agg(*measures).first()
    return sorted(rules, key=lambda r: -(seen[f"rejects_{r.name}"] or 0) / max(1, seen[f"work_{r.name}"] or 1))


def rate(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Each document's base counts, whether those fail, and the first rule
    that rejects it.

    A text that fails on its base counts is not shown to the rules, and one
    that a rule rejects is not shown to the later ones. Texts without words
    fail. An empty table gives an empty result. The result is written once, so
    filters on it don't evaluate the rules again.
    """
    counts = base_counts(docs)
    cascade = F.when(F.col("base_failed"), F.lit("base"))
    for rule in order_rules(counts, rules):
        cascade = cascade.when(F.expr(rule.fails), F.lit(rule.name))
    rated = counts.withColumn("base_failed", base_fails()).withColumn("rejected_by", cascade)
    return staged(rated.drop("text", "words"), "rated-texts")


def rated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its counts and the verdict of the rules."""
    rated = rate(read_table(spark, folder, "documents"))
    return rated.withColumn("kept", F.col("rejected_by").isNull())
