"""Find equal texts by deterministic block naming.

Every text is cut into blocks of a fixed size.  Equal blocks at the same place
are sorted next to each other and get one whole number as their name.  Then the
names of neighbouring blocks are named in pairs, level by level, until each
text has a single name.  Blocks and pairs are compared by value, never by a
hash alone, so texts with the same name are equal.

Only DataFrame operations are used.  The texts are shuffled once, in blocks;
all later levels move a few numbers for each block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.session import materialize

BLOCK_CHARS = 4096
FREQUENT_ROWS = 256         # a key with fewer rows is never treated as frequent
FREQUENT_KEYS = 1024        # keys named apart; any other key has less than 1/1024 of the rows
NO_NAME = -(1 << 63)        # partner of a last block without a neighbour


def single_spaced(text: str = "text") -> Column:
    """The text with each run of ASCII white space as one space; NULL becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def _named(rows: DataFrame, values: list[str]) -> DataFrame:
    """Replace ``values`` by ``name``, a number that rows of equal values and ``pos`` share.

    It is the smallest ``row`` that has them.  The most frequent values are named
    first, from pre-aggregated rows, and joined back as a small table, so that
    their rows needn't meet in one task.
    """
    key = [*values, "pos"]
    code = F.xxhash64(*key).alias("code")
    common = (rows.groupBy(code).count().where(F.col("count") >= FREQUENT_ROWS)
              .orderBy(F.desc("count")).limit(FREQUENT_KEYS).select("code"))
    known = (rows.select(*key, "row", code).join(F.broadcast(common), "code").groupBy(*key)
             .agg((-1 - F.min("row")).alias("known")))
    others = [c for c in rows.columns if c not in values]
    found = rows.join(F.broadcast(known), key, "left").select(
        *others, "known", *[F.when(F.col("known").isNull(), F.col(v)).alias(v) for v in values])
    same = Window.partitionBy(*key, F.when(F.col("known").isNotNull(), F.col("row"))).orderBy("row")
    return found.select(*others, F.coalesce("known", F.first("row").over(same)).alias("name"))


def _single_names(docs: DataFrame) -> DataFrame:
    """(row, document, depth, name) of each text; texts are equal if both depth and name are.

    ``document`` holds the other columns.  ``n`` counts a text's names on a level.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), single_spaced().alias("text"),
                        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("document"))
    blocks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{BLOCK_CHARS}}}|^$"), F.lit(0))
    cut = texts.select("row", "document", blocks.alias("blocks")).select(
        "row", "document", F.size("blocks").alias("n"), F.posexplode("blocks").alias("pos", "block"))
    first = F.when(F.col("pos") == 0, F.col("document")).alias("document")
    level = materialize(_named(cut.select("row", first, "n", "pos", "block"), ["block"]))
    done = level.where("n = 1").select("row", "document", F.lit(0).alias("depth"), "name")
    longest, depth = level.agg(F.max("n")).first()[0] or 0, 0
    while longest > 1:
        longest, depth = (longest + 1) // 2, depth + 1
        even = F.col("pos") % 2 == 0
        pairs = level.where("n > 1").groupBy("row", F.shiftright("pos", 1).alias("pos")).agg(
            F.first("document", True).alias("document"), F.shiftright(F.max("n") + 1, 1).alias("n"),
            F.max(F.when(even, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(~even, F.col("name"))), F.lit(NO_NAME)).alias("right"))
        level = materialize(_named(pairs, ["left", "right"]))
        done = done.union(level.where("n = 1").select("row", "document", F.lit(depth).alias("depth"), "name"))
    return done


def find_exact_copies(docs: DataFrame) -> DataFrame:
    """Group the documents whose texts are equal up to the length of white space.

    Returns each row of ``docs`` without its text, and with ``keep_id`` (doc_id
    of the row that stays: the smallest, a NULL one only if there is no other),
    ``group_size`` and ``kept``.  Columns of these names are replaced.  A NULL
    text equals an empty one.  Rows may repeat or share a doc_id; exactly one
    of each group is kept.  An empty table gives an empty one.
    """
    ids = _single_names(docs)
    doc_id = F.col("document.doc_id")
    groups = ids.groupBy("depth", "name").agg(
        F.min(F.struct(doc_id.isNull(), doc_id.alias("id"), "row")).alias("first"), F.count(F.lit(1)).alias("group_size"))
    large = (groups.where(F.col("group_size") >= FREQUENT_ROWS).orderBy(F.desc("group_size")).limit(FREQUENT_KEYS))
    key = ["depth", "name"]     # rows of large groups stay where they are
    found = ids.join(F.broadcast(large), key).unionByName(
        ids.join(F.broadcast(large.select(key)), key, "left_anti").join(groups, key))
    added = {"keep_id": F.col("first.id"), "group_size": F.col("group_size"), "kept": F.col("row") == F.col("first.row")}
    return found.select(*[F.col("document").getField(c).alias(c) for c in docs.columns if c not in ("text", *added)],
                        *[value.alias(name) for name, value in added.items()])
