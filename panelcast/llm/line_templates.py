"""Lines that recur across documents: a fixed-depth template tree finds them, all occurrences but the first go.

A line is a list of fields, split at white space. Every field with a digit is
variable. The tree sorts lines by their number of fields, then by their leading
fields. The fields behind those are cut into branches (one for each field, if
the line is short). Where lines of a leaf mostly agree on a branch, it is part
of the leaf's template; other branches are variable. A line that agrees with
most of the template belongs to it, so "This was posted by Ana for our readers"
and "This was posted by Ben for our readers" are one template.

A leaf can hold more templates than that one, however many other lines share it.
Lines that agree on all but a few parts of their branches have a path in common,
and a path counts by its number of documents alone.

Ordinary sentences agree on a few words too, the more often the more documents
there are. So a template with variable words counts only if it lies in more
documents than chance explains: one in ten for each word that is fixed, in a
corpus of ten million documents or as many more as there are.

Everything is a built-in expression. Texts are not shuffled until the end: the
tree works on hashes. Only hashes of lines are stored; the few lines whose leaf is
common are split once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.session import materialize

VARIABLE = "<*>"
#: A field that holds a digit. Matches start at fields only, so long fields take linear time.
WITH_DIGIT = r"(?<!\S)[^\s\d]*+\d\S*+"
#: Most lines hold none of these, nor two spaces in a row, and are compared as they are.
UNEVEN = r"[\t\x0B\f\r\d]"
LEADING = 2
#: Share of a leaf's lines that must agree on a branch of its template.
AGREE = 0.5
#: Share of a line's branches that must agree with the template.
FIT = 0.6
#: Lines of so many fields don't repeat by chance, so two documents are enough.
LONG = 20
#: Branches that the fields behind the leading ones are cut into; parts that paths are made of, and how many of them a path leaves out at most.
BRANCHES, PARTS, LEFT_OUT = 16, 8, 2
#: Documents that chance is reckoned for, beside those given.
AT_EASE = 10_000_000
#: Leaves fall into so many cells. The cells in use are small enough for every task to hold.
CELLS = 2**20


def _enough(n: Column, at_least: int) -> Column:
    """How many documents make a line of n fields a recurring one."""
    return F.when(n >= LONG, min(at_least, 2)).otherwise(at_least)


def _beyond_chance(n: Column, fixed: Column, at_least: int, documents: int) -> Column:
    """How many of `documents` must hold a template of n fields, `fixed` of which don't vary."""
    return F.greatest(_enough(n, at_least), (documents + AT_EASE) / F.pow(F.lit(10.0), fixed))


def _cut(i: Column, of: Column, parts: Column) -> Column:
    """Where the i-th of so many parts of a list starts."""
    return F.call_function("div", i * of, parts).cast("int")


def _branches(fields: Column, n: Column) -> Column:
    """The hashes of the branches behind the leading ones of n fields."""
    rest = n - LEADING
    count = F.least(rest, F.lit(BRANCHES))
    branch = lambda i: F.hash(F.slice(fields, _cut(i, rest, count) + LEADING + 1, _cut(i + 1, rest, count) - _cut(i, rest, count)))
    return F.transform(F.sequence(F.lit(0), count - 1), branch)


def _lines(documents: DataFrame) -> DataFrame:
    """row, id, at (line number), n (fields) and key (template with only digits variable) of each line, and its leaf if it is long enough for the tree; also its fields."""
    lines = documents.select("row", "id", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    even = F.regexp_replace(F.trim(F.regexp_replace("line", r"\s++", " ")), WITH_DIGIT, VARIABLE)
    lines = lines.withColumn("line", F.when(F.col("line").rlike(UNEVEN) | F.contains("line", F.lit("  ")), even).otherwise(F.trim("line")))
    lines = lines.withColumn("fields", F.split("line", " ")).withColumn("n", F.size("fields"))
    written = F.col("line") != ""
    leaf = F.when(written & (F.col("n") >= LEADING + 2), F.xxhash64("n", F.slice("fields", 1, LEADING)))
    return lines.select("row", "id", "at", "n", F.when(written, F.xxhash64("line")).alias("key"), leaf.alias("leaf"), "fields")


def _in_common_leaves(documents: DataFrame, lines: DataFrame, at_least: int, count: int) -> DataFrame:
    """row, id, at, n, leaf, branches, words (fields without a digit) and in_leaf (lines of the leaf) of the lines of `documents` whose leaf lies in enough of them.

    Leaves whose lines are all the same are left out, as comparing whole lines finds those.
    """
    leaves = lines.where("leaf is not null").groupBy("leaf", "n", "row").agg(F.count("*").alias("lines"), F.min("key").alias("low"), F.max("key").alias("high"))
    leaves = leaves.groupBy("leaf", "n").agg(F.sum("lines").alias("in_leaf"), F.count("*").alias("documents"), F.min("low").alias("low"), F.max("high").alias("high"))
    enough = F.col("documents") >= _beyond_chance(F.col("n"), F.col("n") - 1, at_least, count)
    leaves = materialize(leaves.where(enough & (F.col("low") != F.col("high"))).select("leaf", "in_leaf"), "leaves")
    # Most lines stop at the cells, before their branches are cut and they are shuffled. With a semi join, or keys that
    # can be NULL, Spark would split each line again for a filter.
    cell = F.coalesce(F.pmod("leaf", F.lit(CELLS)).cast("int"), F.lit(-1))
    near = _lines(documents).withColumns({"cell": cell, "leaf": F.coalesce("leaf", F.lit(0))}).join(F.broadcast(leaves.select(cell.alias("cell")).distinct()), "cell")
    words = F.size(F.array_remove("fields", VARIABLE))
    return near.select("row", "id", "at", "n", "leaf", _branches(F.col("fields"), F.col("n")).alias("branches"), words.alias("words")).join(leaves, "leaf")


def _in_templates(lines: DataFrame, at_least: int, documents: int) -> DataFrame:
    """row, id, at, key and needed (documents) of the lines that belong to their leaf's template."""
    branches = lines.select("leaf", "in_leaf", F.posexplode("branches").alias("position", "branch"))
    common = branches.groupBy("leaf", "in_leaf", "position", "branch").agg(F.count("*").alias("found")).where(F.col("found") >= AGREE * F.col("in_leaf"))
    # Two branches can each have half of the lines.
    common = common.groupBy("leaf", "position").agg(F.max_by("branch", F.struct("found", "branch")).alias("branch"))
    template = common.groupBy("leaf").agg(F.map_from_entries(F.collect_list(F.struct("position", "branch"))).alias("template"))
    count = F.size("branches")
    own = F.transform("branches", lambda b, i: F.coalesce(F.col("template")[i] == b, F.lit(False)))
    fits = lines.join(template, "leaf").withColumn("agrees", F.size(F.filter(own, lambda same: same)))
    # Words of the branches that the template leaves open are not fixed.
    open_words = F.ceil((count - F.size("template")) * (F.col("n") - LEADING) / count)
    needed = _beyond_chance(F.col("n"), F.col("words") - open_words, at_least, documents)
    return fits.where(F.col("agrees") >= FIT * count).select("row", "id", "at", F.xxhash64("leaf", F.lit(VARIABLE)).alias("key"), needed.alias("needed"))


def _on_paths(lines: DataFrame, at_least: int, documents: int) -> DataFrame:
    """row, id, at, key and needed (documents) of each path that lines take and may share with another document."""
    count = F.size("branches")
    parts = F.least(count, F.lit(PARTS))
    part = lambda i: F.xxhash64(i, F.slice("branches", _cut(i, count, parts) + 1, _cut(i + 1, count, parts) - _cut(i, count, parts)))
    left_out = F.least(F.floor(0.3 * F.col("n") + 1e-9), F.lit(LEFT_OUT)).cast("int")
    open_words = F.ceil(left_out * (F.col("n") - LEADING) / parts)
    needed = _beyond_chance(F.col("n"), F.col("words") - open_words, at_least, documents)
    lines = lines.select("row", "id", "at", "leaf", needed.alias("needed"), left_out.alias("left_out"), F.transform(F.sequence(F.lit(0), parts - 1), part).alias("parts"))

    # Parts fall into one group more than a path leaves out parts. Lines on one path share every group that the path leaves whole.
    groups, size = F.col("left_out") + 1, F.size("parts")
    group = lambda i: F.xxhash64("leaf", i, F.slice("parts", _cut(i, size, groups) + 1, _cut(i + 1, size, groups) - _cut(i, size, groups)))
    grouped = lines.select("row", "at", "needed", F.posexplode(F.transform(F.sequence(F.lit(0), "left_out"), group)).alias("place", "group"))
    shared = grouped.groupBy("group").agg(F.min("row").alias("low"), F.max("row").alias("high"), F.count("*").alias("lines"), F.min("needed").alias("needed"))
    shared = grouped.join(shared.where("low <> high and lines >= needed").select("group"), "group")
    lines = lines.join(shared.groupBy("row", "at").agg(F.bit_or(F.pow(F.lit(2), F.col("place")).cast("int")).alias("shared")), ["row", "at"])

    # Each bit of `without` stands for a part that the path leaves out.
    ways = lines.sparkSession.range(1, 2**PARTS, 1, 1).select(F.col("id").alias("without"), F.bit_count("id").alias("left_out")).where(F.col("left_out") <= LEFT_OUT)
    bits = lambda i: (F.pow(F.lit(2), _cut(i + 1, size, groups)) - F.pow(F.lit(2), _cut(i, size, groups))).cast("long")
    open_to = lambda i: F.when((F.lit(i) > F.col("left_out")) | (F.col("shared").bitwiseAND(1 << i) != 0), F.lit(-1)).otherwise(bits(F.lit(i)))
    lines = lines.select("*", *(open_to(i).alias(f"open_{i}") for i in range(LEFT_OUT + 1)))
    paths = lines.join(F.broadcast(ways), "left_out").where(F.col("without") < F.pow(F.lit(2), size))
    for i in range(LEFT_OUT + 1):
        paths = paths.where(F.col("without").bitwiseAND(F.col(f"open_{i}")) != 0)
    kept = [F.when(F.col("without").bitwiseAND(1 << i) == 0, F.get("parts", F.lit(i))) for i in range(PARTS)]
    return paths.select("row", "id", "at", F.xxhash64("leaf", "without", *kept).alias("key"), "needed")


def _said_before(keyed: DataFrame) -> DataFrame:
    """row and at of all lines but the first of each key that lies in as many documents as needed."""
    found = keyed.groupBy("key", "row").agg(F.max("needed").alias("needed"))
    found = found.groupBy("key").agg(F.count("*").alias("documents"), F.max("needed").alias("needed")).where("documents >= needed")
    again = materialize(keyed.drop("needed").join(found.select("key"), "key"), "again")
    place = F.struct("id", "row", "at")
    return again.join(again.groupBy("key").agg(F.min(place).alias("first")), "key").where(~place.eqNullSafe(F.col("first"))).select("row", "at")


def recurring_lines(documents: DataFrame, at_least: int = 3) -> DataFrame:
    """row and dropped (line numbers, from 0) of the rows of `documents`(row, id, text) with lines to drop."""
    lines = materialize(_lines(documents).drop("fields"), "lines")
    count = documents.count()
    common = materialize(_in_common_leaves(documents, lines, at_least, count), "common_leaves")
    whole = lines.where("key is not null").select("row", "id", "at", "key", _enough(F.col("n"), at_least).alias("needed"))
    again = _said_before(whole).unionByName(_said_before(_in_templates(common, at_least, count)))
    again = again.unionByName(_said_before(materialize(_on_paths(common, at_least, count), "paths")))
    return again.groupBy("row").agg(F.collect_set("at").alias("dropped"))


def drop_recurring_lines(documents: DataFrame, at_least: int = 3, id: str = "doc_id", text: str = "text") -> DataFrame:
    """`documents` without the lines whose template lies in `at_least` documents or more, or in two if it is long.

    Templates of few fixed words need more documents, see above. The first
    occurrence, by id and line, stays, so nothing is lost altogether.
    Returns all columns as they were, `text` with the other lines in order.
    Blank lines stay. A text whose lines all go is empty; a NULL text stays
    NULL. Rows without id come first. Rows that repeat both id and text count
    as one document and are treated alike.
    """
    row = F.xxhash64(F.col(id), F.col(text))
    dropped = materialize(recurring_lines(documents.select(row.alias("row"), F.col(id).alias("id"), F.col(text).alias("text")), at_least), "dropped")
    # As a struct, the columns can have any names.
    rows = documents.select(row.alias("row"), F.struct("*").alias("document")).join(dropped, "row", "left")
    lines = F.split(F.col("document")[text], "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "dropped")
    # The lambda holds the split text, so that it is split once, not for each line.
    kept = F.transform(F.array(F.struct(lines.alias("lines"), left.alias("left"))), lambda x: F.transform(x["left"], lambda i: F.get(x["lines"], i)))[0]
    new = F.when(F.col("dropped").isNull(), F.col("document")[text]).otherwise(F.array_join(kept, "\n"))
    return rows.select(*((new if c == text else F.col("document")[c]).alias(c) for c in documents.columns))
