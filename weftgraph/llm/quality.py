"""Document quality rules: a threshold table compiled into one projection.

Every measure is a built-in expression over the whole text, so scoring a
corpus is a single scan without shuffles or user functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weftgraph.llm.tables import let, read_table, text_or_empty

SPACE = " \t\n\u000b\f\r"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

# Frequent function words by language code.
STOP_WORDS = {
    "en": "the of and to in a is that for it as was with be by on not he his are this at from or an have".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an er".split(),
    "fr": "de la le et les des en un une du dans est que pour qui sur par au il ne pas plus avec ce".split(),
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o".split(),
}


@dataclass(frozen=True)
class Rule:
    """A document passes while ``low <= measure <= high``; None leaves a side open.
    With ``where``, the rule holds only for documents of which that column is true."""

    measure: str
    low: float | None = None
    high: float | None = None
    where: str | None = None


# Limits that ordinary prose stays well inside of.
RULES = (
    Rule("n_words", low=20),
    Rule("mean_word_chars", low=2, high=15),
    Rule("symbols_per_word", high=0.3),
    Rule("stop_word_share", low=0.02, where="has_stop_list"),
    Rule("duplicate_line_share", high=0.5),
    Rule("repeated_word_share", high=0.3),
)


def _repeated_words(words: Column) -> Column:
    """Words covered by windows of ``REPEAT_WINDOW`` words that occur again in
    the same text. Windows are compared by 64-bit hashes."""
    size = REPEAT_WINDOW

    def windows(hashes: Column) -> Column:
        return F.when(F.size(hashes) >= size, F.transform(
            F.sequence(F.lit(0), F.size(hashes) - size),
            lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(size)]))).otherwise(F.array().cast("array<bigint>"))

    def covered(ordered: Column) -> Column:
        again = F.filter(ordered, lambda w, i: F.coalesce(F.get(ordered, i - 1)["hash"] == w["hash"], F.lit(False))
                         | F.coalesce(F.get(ordered, i + 1)["hash"] == w["hash"], F.lit(False)))
        starts = F.sort_array(F.transform(again, lambda w: w["at"]))
        state = "struct<words: bigint, last: bigint>"
        return F.aggregate(
            starts, F.struct(F.lit(0), F.lit(-size)).cast(state),
            lambda s, at: F.struct(s["words"] + F.least(F.lit(size), at - s["last"]), at).cast(state))["words"]

    def count(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0).cast("bigint")).otherwise(
            let(ordered, covered))

    return let(let(F.transform(words, lambda w: F.xxhash64(w)), windows), count)


def _has_stop_list(docs: DataFrame, text: Column, lang_col: str) -> Column:
    """Whether a text can be in a language of ``STOP_WORDS``: it is mainly in Latin
    letters, and its language, if known, is one of them."""
    letters, others = (F.length(F.regexp_replace(text, drop, "")) for drop in (r"\P{L}+", r"[\P{L}\p{IsLatin}]+"))
    foreign = (F.octet_length(text) > F.length(text)) & (2 * others > letters)  # ASCII has Latin letters only
    if lang_col not in docs.columns:
        return ~foreign
    code = F.lower(F.regexp_extract(F.col(lang_col).cast("string"), "^[A-Za-z]*", 0))
    return ~foreign & F.coalesce(code.isin("", *STOP_WORDS), F.lit(True))


def with_measures(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``docs`` with counts and ratios of each whole text; null counts as empty.
    ``has_stop_list`` tells whether stop words can be expected; the column of
    language codes may be missing.

    Ratios of a text without words are null. Existing columns of the same
    names are replaced.
    """
    text = text_or_empty(text_col)
    stop = sorted({w for words in STOP_WORDS.values() for w in words})
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(SPACE))) > 0)
    counted = (docs.withColumn("__words", F.array_remove(F.split(text, "[ \\t-\\r]+"), ""))
               .withColumn("__lines", lines)
               .withColumn("n_words", F.size("__words").cast("long"))
               .withColumn("word_chars", F.length(F.translate(text, SPACE, "")).cast("long"))
               .withColumn("n_symbols", (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"))
               .withColumn("n_lines", F.size("__lines").cast("long"))
               .withColumn("n_dup_lines", (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"))
               .withColumn("n_stop_words", F.size(F.filter("__words", lambda w: F.lower(w).isin(stop))).cast("long"))
               .withColumn("has_stop_list", _has_stop_list(docs, text, lang_col))
               .withColumn("n_repeat_words", _repeated_words(F.col("__words")))
               .drop("__words", "__lines"))
    words = F.nullif(F.col("n_words"), F.lit(0))
    return counted.withColumns({
        "mean_word_chars": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "stop_word_share": F.col("n_stop_words") / words,
        "duplicate_line_share": F.col("n_dup_lines") / F.nullif(F.col("n_lines"), F.lit(0)),
        "repeated_word_share": F.col("n_repeat_words") / words,
    })


def verdict(rules: tuple[Rule, ...] = RULES) -> Column:
    """The rule table as one boolean expression over the measures; a measure
    that is null (a text without words) fails."""
    passed = F.lit(True)
    for rule in rules:
        exempt = F.lit(False) if rule.where is None else ~F.col(rule.where)
        if rule.low is not None:
            passed = passed & (exempt | (F.col(rule.measure) >= rule.low))
        if rule.high is not None:
            passed = passed & (exempt | (F.col(rule.measure) <= rule.high))
    return F.coalesce(passed, F.lit(False))


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text",
          lang_col: str = "lang") -> DataFrame:
    """``docs`` with measures, ``base_failed`` (under 20 words, or over 30 in
    100 words inside repeated passages) and ``kept``."""
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (with_measures(docs, text_col, lang_col).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & verdict(rules)))


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text",
              lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` that pass, with their columns unchanged."""
    lang = [F.col(lang_col).alias("__lang")] if lang_col in docs.columns else []
    judged = judge(docs.select(F.struct("*").alias("__row"), F.col(text_col).alias("__text"), *lang), rules, "__text",
                   "__lang")
    return judged.where("kept").select("__row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return judge(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                              "base_failed", "kept", "n_stop_words", "mean_word_chars", "symbols_per_word",
                              "stop_word_share", "duplicate_line_share", "repeated_word_share")
