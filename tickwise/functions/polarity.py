"""Headline polarity against a sentiment lexicon, as column expressions.

Rules: lower-case the title and split it into maximal runs of Unicode
letters.  Every token that is a *polarity* word contributes its value,
multiplied by an *intensifier*'s value when the token directly before it is
one, and by a *negator*'s value when the token directly before the word, or
before that intensifier, is a negator.  Each contribution is clamped to
[-1, 1]; the title scores the mean of its contributions, 0 when it has none,
and NULL when the title is NULL.

A lexicon of ordinary size becomes one literal map word -> (kind, value), so
scoring runs row by row inside the JVM.  A larger one stays a table that the
words are joined with.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LITERAL_WORDS = 5_000       # a map is searched word by word, so longer ones are slower than a join
TOKEN = r"\p{L}+"


@dataclass(frozen=True)
class Lexicon:
    table: DataFrame            # word, entry: struct<kind: string, value: double>
    literal: Column | None      # the same as a map, if it is short


def load_lexicon(lexicon: DataFrame, literal_words: int = LITERAL_WORDS) -> Lexicon:
    """Read a (word, kind, value) table of any size; of a repeated word the smallest entry counts."""
    entry = F.struct("kind", F.col("value").cast("double").alias("value"))
    table = lexicon.where(F.col("word").isNotNull()).groupBy("word").agg(F.min(entry).alias("entry"))
    rows = table.limit(literal_words + 1).collect()
    if len(rows) > literal_words:
        return Lexicon(table, None)
    pairs = []
    for r in sorted(rows, key=lambda r: r["word"]):
        pairs += [F.lit(r["word"]), F.struct(F.lit(r["entry"]["kind"]).alias("kind"),
                                             F.lit(r["entry"]["value"]).alias("value"))]
    return Lexicon(table, F.create_map(*pairs).cast("map<string,struct<kind:string,value:double>>"))


def find_entries(df: DataFrame, words: Column, lex: Lexicon) -> tuple[DataFrame, Column]:
    """``df`` with a column that maps each row's ``words`` to their lexicon entries.

    Without a literal map, rows with the same words are looked up once, and
    ``df`` gets the columns ``_words`` and ``_entries``.
    """
    if lex.literal is not None:
        return df, lex.literal
    keyed = df.withColumn("_words", F.array_sort(F.array_distinct(words)))
    sought = keyed.select("_words").distinct().select("_words", F.explode("_words").alias("word"))
    found = sought.join(lex.table, "word").groupBy("_words").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "entry"))).alias("_entries"))
    return keyed.join(found, "_words", "left"), F.col("_entries")


def tokens(title: Column) -> Column:
    return F.regexp_extract_all(F.lower(title), F.lit(TOKEN), 0)


def lookups(toks: Column, entries: Column) -> Column:
    """Per token its lexicon entry (NULL when the word is not in the lexicon)."""
    return F.transform(toks, lambda t: F.try_element_at(entries, t))


def _mean(values: Column, empty: Column) -> Column:
    """Mean of a double array in one pass; ``empty`` when it has no element."""
    acc0 = F.struct(F.lit(0.0).alias("s"), F.lit(0).alias("c"))
    return F.aggregate(values, acc0,
                       lambda a, v: F.struct((a["s"] + v).alias("s"), (a["c"] + 1).alias("c")),
                       lambda a: F.when(a["c"] == 0, empty).otherwise(a["s"] / a["c"]))


def score_lookups(lk: Column) -> Column:
    """Polarity of a title from its token lookups (a column or lambda variable)."""
    def contribution(e, i):
        p1, p2 = F.get(lk, i - 1), F.get(lk, i - 2)
        boost = F.when(p1["kind"] == "intensifier", p1["value"]).otherwise(F.lit(1.0))
        neg = (F.when(p1["kind"] == "negator", p1["value"])
               .when((p1["kind"] == "intensifier") & (p2["kind"] == "negator"), p2["value"])
               .otherwise(F.lit(1.0)))
        raw = e["value"] * boost * neg
        return F.when(e["kind"] == "polarity", F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw)))

    parts = F.filter(F.transform(lk, contribution), lambda s: s.isNotNull())
    return _mean(parts, F.lit(0.0))


def with_polarity(df: DataFrame, title: str, lex: Lexicon, out: str = "polarity") -> DataFrame:
    """Add the polarity of column ``title``; tokens are looked up in a
    separate projection so they are computed once."""
    found, entries = find_entries(df, tokens(F.col(title)), lex)
    staged = found.withColumn("_lk", lookups(tokens(F.col(title)), entries))
    scored = staged.withColumn(out, F.when(F.col(title).isNull(), F.lit(None).cast("double"))
                               .otherwise(score_lookups(F.col("_lk"))))
    return scored.select(*df.columns, out)


def usable_titles(items: Column, first: int) -> Column:
    """The titles among a feed's ``first`` items that aren't NULL or empty."""
    titles = F.transform(F.slice(F.coalesce(items, F.array()), 1, first), lambda x: x["title"])
    return F.filter(titles, lambda t: t.isNotNull() & (t != ""))


def mean_polarity(titles: Column, entries: Column) -> Column:
    """Mean polarity of an array of titles, NULL when there is none."""
    looked = F.transform(titles, lambda t: lookups(tokens(t), entries))
    return _mean(F.transform(looked, score_lookups), F.lit(None).cast("double"))
