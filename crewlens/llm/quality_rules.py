"""Drop documents that stand out from others of their language and source.

Fixed cutoffs for symbols, word length or repeated lines fit one corpus only.
Here every language and source has its own: quantile sketches of each measure are
built next to the data, mixed with those of wider groups the more the fewer rows there are, and turned
into bounds that are joined back to the documents.  All of it runs as Spark's own
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.llm.common import staged

#: Words of a window that counts as repeated when it occurs twice in a text.
REPEAT_WINDOW = 8
#: Base rules: fewest words, and the largest share of words in repeated windows.
LEAST_WORDS, MOST_REPEATED = 20, 0.30
#: Rows of its own at which a group counts as much as the wider group around it.
EVEN_ROWS = 25
#: Interquartile ranges allowed beyond the outer quartiles.
REACH = 3.0
#: Measures, each with the least distance to its quartiles that is never held against a document.
MEASURES = {"symbols_per_word": 0.25, "chars_per_word": 2.0, "dup_line_share": 0.30}

#: Measures that depend on how a language is written; other languages say nothing about them.
OF_LANGUAGE = frozenset(["chars_per_word"])

_SPACE = r"\x20\x09-\x0D"


def _with_repeats(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words in windows of eight that occur twice or more in ``_words``.

    Each array stands in a column of its own, so it is computed once.  Windows
    are hashed by doubling: two words, four, eight.  Only texts in which some
    window repeats go on to find where.
    """
    rest = F.lit(1 << 30)  # a slice ends with its array

    def doubled(name: str, apart: int) -> Column:
        return F.zip_with(name, F.slice(name, F.lit(apart + 1), rest), lambda a, b: F.xxhash64(a, b))

    none = F.array(F.lit(None).cast("long"))
    docs = (docs
            .withColumn("_1", F.when(F.size("_words") > REPEAT_WINDOW, F.transform("_words", lambda w: F.xxhash64(w))))
            .withColumn("_2", doubled("_1", 1)).withColumn("_4", doubled("_2", 2))
            .withColumn("_8", F.slice(doubled("_4", 4), F.lit(1), F.size("_words") - (REPEAT_WINDOW - 1)))
            .withColumn("_some", F.when(F.size(F.array_distinct("_8")) < F.size("_8"), F.col("_8")))
            .withColumn("_sorted", F.array_sort(F.transform("_some", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
            .withColumn("_hashes", F.col("_sorted.h"))
            .withColumn("_beside", F.zip_with(
                F.concat(none, "_hashes"), F.concat(F.slice("_hashes", F.lit(2), rest), none),
                lambda before, after: F.struct(before.alias("before"), after.alias("after"))))
            .withColumn("_at", F.array_sort(F.filter(F.zip_with(
                "_sorted", "_beside", lambda own, by: F.when(
                    (own["h"] == by["before"]) | (own["h"] == by["after"]), own["i"])), lambda i: i.isNotNull())))
            .withColumn("_steps", F.zip_with(  # the last place has no next one: eight words
                "_at", F.slice("_at", F.lit(2), rest), lambda a, b: F.least(b - a, F.lit(REPEAT_WINDOW)))))
    total = F.aggregate("_steps", F.lit(0), lambda words, step: words + step)
    return (docs.withColumn("n_repeat_words", F.coalesce(total, F.lit(0)).cast("long"))
            .drop("_1", "_2", "_4", "_8", "_some", "_sorted", "_hashes", "_beside", "_at", "_steps"))


def text_measures(docs: DataFrame, text_col: str) -> DataFrame:
    """Add word, symbol and repetition counts of each whole text; a null text has no words."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))
    docs = (docs.withColumn("_words", F.regexp_extract_all(text, F.lit(f"[^{_SPACE}]+"), F.lit(0)))
            .withColumn("_lines", lines))
    return (_with_repeats(docs)
            .withColumn("n_words", F.size("_words").cast("long"))
            .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
            .withColumn("n_symbols", F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"))
            .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
            .withColumn("n_lines", F.size("_lines").cast("long"))
            .drop("_words", "_lines"))


def _quartiles(measured: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Rows and outer quartiles of each measure per group, from merged quantile sketches, as struct ``name``."""
    merged = measured.groupBy(*keys).agg(
        F.sum("rows").alias("rows"), *[F.kll_merge_agg_double(m).alias(m) for m in MEASURES])
    quartiles = [F.struct(F.kll_sketch_get_quantile_double(m, F.lit(0.25)).alias("low"),
                          F.kll_sketch_get_quantile_double(m, F.lit(0.75)).alias("high")).alias(m) for m in MEASURES]
    return merged.where(F.col("rows") > 0).select(*keys, F.struct("rows", *quartiles).alias(name))


def _bounds(measure: str, everything: dict) -> Column:
    """Lower and upper bound of a measure for a group, from the quartiles in ``own`` and ``wider``.

    Few rows draw the quartiles towards those of the wider group and let more
    distance pass; both effects fade steadily as the group grows.
    """
    own_rows, wider_rows = F.col("own.rows"), F.col("wider.rows")

    def mixed(inner: Column, outer: Column, rows: Column) -> Column:
        return (rows * inner + EVEN_ROWS * outer) / (rows + EVEN_ROWS)

    quartiles = []
    for end in ("low", "high"):
        wider = F.col("wider")[measure][end]
        if measure not in OF_LANGUAGE:
            wider = mixed(wider, F.lit(everything[measure][end]), wider_rows)
        quartiles.append(mixed(F.col("own")[measure][end], wider, own_rows))
    low, high = quartiles
    widest_rows = wider_rows if measure in OF_LANGUAGE else F.lit(everything["rows"])
    few = 1 + EVEN_ROWS / (own_rows + EVEN_ROWS) + EVEN_ROWS / widest_rows
    reach = few * F.greatest(REACH * (high - low), F.lit(MEASURES[measure]))
    return F.struct((low - reach).alias("low"), (high + reach).alias("high")).alias(measure)


def adaptive_quality(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Judge every document by base rules and by the bounds of its language and source.

    Returns the id, language, source, the counts, ``base_failed`` and ``kept``.
    A document fails if a measure lies more than three interquartile ranges (and
    a fixed least distance) outside the quartiles of its group.  The fewer rows a
    group has, the more its language and all documents count, and the wider the
    bounds are; word lengths are compared within a language only.  Null languages and sources form groups of
    their own; repeated rows are judged alike.
    """
    counted = text_measures(docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"),
                                        F.col(source_col).alias("source"), F.col(text_col).alias("text")),
                            "text").drop("text")
    words = F.greatest("n_words", F.lit(1))
    counted = staged(spark, counted.withColumns({
        "symbols_per_word": F.col("n_symbols") / words,
        "chars_per_word": F.col("word_chars") / words,
        "dup_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "base_failed": (F.col("n_words") < LEAST_WORDS)
        | (100 * F.col("n_repeat_words") > 100 * MOST_REPEATED * F.col("n_words"))}), "quality")

    sketches = staged(spark, counted.where(~F.col("base_failed")).groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("rows"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES]), "sketches")
    everything = _quartiles(sketches, [], "all").first()  # one row, or none if no document passes the base rules
    groups = (_quartiles(sketches, ["lang", "source"], "own").alias("o")
              .join(_quartiles(sketches, ["lang"], "wider").alias("w"), F.expr("o.lang <=> w.lang"))
              .select("o.lang", "o.source", "own", "wider"))
    bounds = ([_bounds(m, everything["all"].asDict(recursive=True)) for m in MEASURES] if everything else
              [F.struct(F.lit(None).cast("double").alias("low"), F.lit(None).cast("double").alias("high")).alias(m)
               for m in MEASURES])
    groups = groups.select("lang", "source", F.struct(*bounds).alias("bounds"))
    inside = F.lit(True)
    for measure in MEASURES:
        bound = F.col("bounds")[measure]
        inside = inside & F.coalesce(F.col(measure).between(bound["low"], bound["high"]), F.lit(True))
    return (counted.alias("d").join(groups.alias("b"), F.expr("d.lang <=> b.lang and d.source <=> b.source"), "left")
            .select(F.col("id").alias(id_col), F.col("d.lang").alias(lang_col), F.col("d.source").alias(source_col),
                    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & inside).alias("kept")))


__all__ = ["adaptive_quality", "text_measures"]
