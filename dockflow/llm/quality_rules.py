"""Quality rules whose limits adapt to each language and source.

Each document is measured once.  Mergeable quantile sketches of the measures give every
(language, source) its median and lower spread, and a document is rejected where it lies far
above what is usual there.  The fewer documents a group has, the more it leans on the limits of its language,
from the same sketches merged.  Everything is a Spark SQL expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.session import saved

SPACE = "[ \\t-\\r]+"
#: Rates that junk raises, with the smallest spread that counts as one.
RATES = {"symbol_rate": 0.01, "upper_rate": 0.02, "dup_line_rate": 0.06, "repeat_rate": 0.06, "word_length": 0.5}
REACH = 8  # spreads above the median that are still usual
HALF_TRUST = 200  # documents at which a group's own limits count as much as its language's


def ordered_windows() -> Column:
    """The hashes of ``_windows`` with their places, in order of hash, where any occurs twice."""
    return F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), F.array_sort(
        F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))


def covered_words() -> Column:
    """Words inside 3-word windows that occur at least twice, from ``_ordered``."""
    near = lambda j: F.get("_ordered", j).h
    again = F.filter("_ordered", lambda x, j: F.coalesce(x.h == near(j - 1), F.lit(False))
                     | F.coalesce(x.h == near(j + 1), F.lit(False)))
    return F.aggregate(
        F.array_sort(F.transform(again, lambda x: x.i)), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, i: F.struct((a.n + i + 3 - F.greatest(a.end, i)).alias("n"), (i + 3).alias("end"))).n


def measures(docs: DataFrame) -> DataFrame:
    """Add word, symbol, line and repetition counts of ``text`` and the rates made of them.

    Null and empty texts count as having no words.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike("[^ \\t-\\r]"))
    words = docs.select(
        "*", F.array_remove(F.split(text, SPACE), "").alias("_words"), lines.alias("_lines"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit("\\p{Lu}")).alias("_upper"))
    last = F.size("_words") - 3
    windows = F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(
        F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2))))
    counted = words.select(
        *docs.columns, "n_symbols", "_upper", F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.size("_lines").alias("_n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("_windows"))
    rate = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    counted = counted.withColumn("_ordered", ordered_windows())
    return counted.withColumn("n_repeat_words", F.coalesce(covered_words(), F.lit(0)).cast("long")).select(
        *docs.columns, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        rate("n_symbols", "n_words").alias("symbol_rate"), rate("_upper", "word_chars").alias("upper_rate"),
        rate("n_dup_lines", "_n_lines").alias("dup_line_rate"),
        rate("n_repeat_words", "n_words").alias("repeat_rate"), rate("word_chars", "n_words").alias("word_length"))


def base_failed() -> Column:
    """Too few words, or more than half of them inside repeated passages."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def limits(measured: DataFrame) -> DataFrame:
    """One row per (lang, source), nulls included, with the highest usual value of each rate."""
    usable = measured.where(~base_failed())
    sketches = usable.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(r).alias(r) for r in RATES))
    sketches = saved(sketches, "sketches")

    def highest(rate: str, least: float) -> Column:
        middle, low = (F.kll_sketch_get_quantile_double(rate, F.lit(q)) for q in (0.5, 0.1))
        return (middle + REACH * F.greatest(middle - low, F.lit(least))).alias(rate)

    wide = sketches.groupBy("lang").agg(*(F.kll_merge_agg_double(r).alias(r) for r in RATES)).select(
        F.col("lang").alias("_lang"), *(highest(*x) for x in RATES.items()))
    own = sketches.select("lang", "source", "n", *(highest(*x) for x in RATES.items()))
    trust = F.col("n") / (F.col("n") + HALF_TRUST)  # small groups lean on their language
    return own.join(wide, F.col("lang").eqNullSafe(F.col("_lang"))).select(
        "lang", "source", *((trust * own[r] + (1 - trust) * wide[r]).alias(f"most_{r}") for r in RATES))


def judge(measured: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to saved measures (see ``measures``)."""
    most = saved(limits(measured), "limits").withColumnsRenamed({"lang": "_lang", "source": "_source"})
    joined = measured.join(most, measured.lang.eqNullSafe(F.col("_lang"))
                           & measured.source.eqNullSafe(F.col("_source")), "left")
    usual = F.lit(True)
    for rate in RATES:
        usual = usual & F.coalesce(F.col(rate) <= F.col(f"most_{rate}"), F.lit(True))
    return joined.select(*(measured[c] for c in measured.columns), base_failed().alias("base_failed"),
                         (~base_failed() & usual).alias("kept"))
