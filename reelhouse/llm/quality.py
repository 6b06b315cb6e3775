"""Quality rules whose limits adapt to each language and source.

Every document gets a profile: counts of words, symbols, repeated lines and
repeated five-word windows. The shares derived from it are summarised per
language and source in KLL quantile sketches, which merge across partitions,
and source sketches merge into one per language, to which sources lean the more
the fewer documents they have. A share beyond its group's upper fence marks a document as junk.

Defined results: a null text has no words and fails; an empty table gives an
empty result; null languages or sources form groups of their own; repeated
rows are judged alike, each on its own; extra columns pass through untouched,
whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.staging import staged

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

#: Shares that the adaptive limits apply to, each with the tolerance that a
#: document always has above its group's upper quartile: one odd symbol or
#: line must not condemn a text in a spotless source.
TOLERANCES = {"symbol_share": 0.05, "dup_line_share": 0.2, "repeat_share": 0.1}
FENCE = 3.0
#: A source with so many documents goes half by its own quantiles and half by its language's.
HALFWAY = 200


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _windows(words: Column) -> Column:
    """A 64-bit hash for each window of five words, in order; none for shorter texts."""
    def hashes(h: Column) -> Column:
        return F.transform(
            F.slice(h, 1, F.greatest(F.size(h) - (WINDOW - 1), F.lit(0))),
            lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, WINDOW)]),
        )
    return _bind(F.transform(words, lambda w: F.xxhash64(w)), hashes)


def _covered(windows: Column) -> Column:
    """How many words lie in windows that occur more than once."""
    def repeated(pairs: Column) -> Column:
        return F.filter(pairs, lambda p, i: F.coalesce(p.h == F.get(pairs, i + 1).h, F.lit(False))
                        | F.coalesce(p.h == F.get(pairs, i - 1).h, F.lit(False)))
    ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("p"))))
    starts = F.array_sort(F.transform(_bind(ordered, repeated), lambda p: p.p))
    return F.aggregate(
        starts,
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW).alias("last")),
        lambda a, p: F.struct((a.n + F.least(F.lit(WINDOW), p - a.last)).alias("n"), p.alias("last")),
        lambda a: a.n,
    )


def _word_counts(words: Column) -> Column:
    windows = _bind(_windows(words), lambda w: F.when(
        F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long")).otherwise(_covered(w)))
    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.aggregate(words, F.lit(0).cast("long"), lambda n, w: n + F.char_length(w)).alias("word_chars"),
        windows.alias("n_repeat_words"),
    )


def _words_said_again(lines: Column) -> Column:
    """The words of two copies of the first repeated line, if it is long enough to hold a window."""
    def count(ordered: Column) -> Column:
        again = F.element_at(F.filter(ordered, lambda x, i: F.coalesce(x == F.get(ordered, i + 1), F.lit(False))), 1)
        return F.size(F.filter(F.split(again, SPACES), lambda w: w != ""))
    words = _bind(_bind(F.array_sort(lines), count), lambda n: F.when(n >= WINDOW, 2 * n).otherwise(0))
    return F.when(F.size(lines) > F.size(F.array_distinct(lines)), words).otherwise(0).cast("long")


def profile(text: Column) -> Column:
    """A struct of counts over one whole text.

    n_words and word_chars (code points in words); n_symbols; n_lines (lines
    that hold a word) and n_dup_lines (those equal to an earlier one);
    n_repeat_words, the words inside five-word windows that occur twice or
    more; n_line_words, those of them that the first repeated line accounts for. Windows are compared by 64-bit hashes.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, SPACES), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    line_counts = _bind(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _words_said_again(x).alias("n_line_words")))
    both = F.struct(_bind(words, _word_counts).alias("w"), line_counts.alias("l"),
                    F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"))
    return _bind(both, lambda b: F.struct(
        b.w.n_words.alias("n_words"), b.w.word_chars.alias("word_chars"), b.n_symbols.alias("n_symbols"),
        b.l.n_lines.alias("n_lines"), b.l.n_dup_lines.alias("n_dup_lines"),
        b.w.n_repeat_words.alias("n_repeat_words"), b.l.n_line_words.alias("n_line_words")))


def _shares(p: Column) -> dict[str, Column]:
    """What the limits apply to. One line said twice, with its words, is no sign of junk and is always taken off."""
    return {
        "symbol_share": p.n_symbols / F.greatest(p.word_chars, F.lit(1)),
        "dup_line_share": F.greatest(p.n_dup_lines - 1, F.lit(0)) / F.greatest(p.n_lines, F.lit(1)),
        "repeat_share": F.greatest(p.n_repeat_words - p.n_line_words, F.lit(0)) / F.greatest(p.n_words, F.lit(1)),
    }


def adaptive_limits(shares: DataFrame, halfway: int = HALFWAY, fence: float = FENCE) -> DataFrame:
    """Upper limits per language and source, from mergeable quantile sketches.

    ``shares`` holds lang, source and one column per share. A limit is the
    upper quartile plus ``fence`` times the spread between the median and the
    upper quartile, and at least the upper quartile plus its tolerance. Quantiles
    are weighted means of the source's own, with n / (n + ``halfway``) for n
    documents, and the language's, so that one more document moves them little.
    """
    names = list(TOLERANCES)
    by_source = shares.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(c).alias(c) for c in names])
    by_lang = by_source.groupBy("lang").agg(*[F.kll_merge_agg_double(c).alias(f"{c}_all") for c in names])

    def limit(name: str) -> Column:
        def quantile(rank: float) -> Column:
            own, all_sources = (F.kll_sketch_get_quantile_double(c, F.lit(rank)) for c in (name, f"{name}_all"))
            return all_sources + (own - all_sources) * F.col("n") / (F.col("n") + halfway)

        quartile, median = quantile(0.75), quantile(0.5)
        return quartile + F.greatest(fence * (quartile - median), F.lit(TOLERANCES[name]))

    joined = by_source.alias("s").join(by_lang.alias("l"), F.col("s.lang").eqNullSafe(F.col("l.lang")))
    return joined.select("s.lang", "s.source", *[limit(c).alias(f"max_{c}") for c in names])


def judge(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """One row per document: ``row`` (all its columns), ``profile``, ``base_failed`` and ``kept``.

    base_failed: under 10 words, or over 20 % of the words in repeated
    windows. kept: not base_failed, and no share over its group's limit.
    """
    profiled = staged(docs.select(F.struct("*").alias("row"), profile(F.col(text)).alias("profile")), "profiles")
    p = F.col("profile")
    failed = (p.n_words < MIN_WORDS) | (100 * p.n_repeat_words > MAX_REPEAT_PERCENT * p.n_words)
    judged = profiled.select("row", "profile", failed.alias("base_failed"),
                             F.col("row")[lang].alias("lang"), F.col("row")[source].alias("source"),
                             *[c.alias(n) for n, c in _shares(p).items()])
    limits = adaptive_limits(judged.where(~F.col("base_failed")).select("lang", "source", *TOLERANCES))
    within = F.lit(True)
    for name in TOLERANCES:
        within = within & (F.col(name) <= F.coalesce(F.col(f"max_{name}"), F.lit(float("inf"))))
    on = F.col("d.lang").eqNullSafe(F.col("m.lang")) & F.col("d.source").eqNullSafe(F.col("m.source"))
    return judged.alias("d").join(limits.alias("m"), on, "left").select(
        "row", "profile", "base_failed", (~F.col("base_failed") & within).alias("kept"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns."""
    return judge(docs).where("kept").select("row.*")


def report(docs: DataFrame) -> DataFrame:
    """The counts and both verdicts for each document."""
    return judge(docs.select("doc_id", "text", "lang", "source")).select(
        "row.doc_id", "profile.n_words", "profile.word_chars", "profile.n_symbols", "profile.n_dup_lines",
        "profile.n_repeat_words", "base_failed", "kept", "row.lang", "row.source")
