"""Find credentials in texts, and tell live-looking ones from examples that everyone copies.

Patterns find the candidates. How many repositories and owners hold a candidate's value, over all
texts, then decides what it is: placeholders and documentation examples are copied widely, a real
credential stays with its owner. Spans of values that look live are added as kind ``live``.

An assigned value can be any password, so short ones and plain words count too, unless they are made
up of placeholder words only. A bare run of hexadecimal digits must be varied to look live.

Everything runs on built-in functions. Positions count code points from 0, ends are exclusive.

* A null or empty text has no candidates; repeated rows are each reported.
* Rows with a null owner or repository count for none.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.llm.spread import attached
from cellflow.llm.words import named
from cellflow.sources.catalog import read_table, staged

_ASSIGNED = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE = "[A-Za-z0-9+/_.=-]+"
#: Kinds of candidates in the order of equal starts: pattern, group of the value, its least length.
KINDS = {
    "assign": (rf"""(?i:password|passwd|secret|token|api_?key){_ASSIGNED}({_VALUE})""", 6),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]{24,})", 24),
}
#: A value held by more owners than this is an example.
MOST_OWNERS = 2
#: So is one in more repositories than this, even if they all have one owner.
MOST_REPOSITORIES = 10
#: A live-looking run of hexadecimal digits has at least so many different ones.
LIVE_VARIETY = 8
#: Words that stand for a value, or name where code takes it from.
PLACEHOLDERS = (
    "access account api app args auth change config default demo dummy empty enter env environ example false field foo bar get getenv hash here hidden input insert key "
    "me my name nil none null object optional os params pass passwd password placeholder process redacted replace request required sample secret self set settings string "
    "test text the this token true type undefined user username value with xxx your"
).split()
_PLACEHOLDER = rf"(?i)^[._/+=-]*(?:(?:{'|'.join(sorted(PLACEHOLDERS, key=len, reverse=True))})[._/+=-]*){{1,12}}$|^(.)\1*$|(?-i:EXAMPLE(?:KEY)?)$"


#: Items of an array that are added up one after another before a new block begins.
_BLOCK = 128


def given(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For an array of whole numbers from 0 on: each one combined with all before it, such as running sums.

    Appending to an array copies it, so the time for one long array would grow with its square. Blocks are
    kept short, and what lies before each of them is combined first.
    """

    def along(items: Column, start: Column) -> Column:
        return F.aggregate(items, F.array(start), lambda done, x: F.concat(done, F.array(combine(F.element_at(done, -1), x))))

    def joined(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), combine))
        before = F.slice(along(totals, F.lit(0)), 1, F.size(blocks))
        each = F.transform(F.arrays_zip(blocks.alias("block"), before.alias("before")), lambda b: F.slice(along(b["block"], b["before"]), 2, _BLOCK))
        return F.flatten(each)

    def cut(items: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(items) - 1, F.lit(0)), F.lit(_BLOCK))
        return F.transform(starts, lambda at: F.slice(items, at + 1, _BLOCK))

    return given(given(values, cut), joined)


def _candidates(text: Column, kind: str) -> Column:
    """Candidates of one kind: an array of (kind_no, start, end, value_start, value_end, value).

    Each match is taken together with the gap before it, so running sums of lengths give positions.
    ``\\G`` ties a match to the end of the one before, which keeps the search linear.
    """
    pattern, least = KINDS[kind]
    number = list(KINDS).index(kind)
    parts = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(rf"\G([\s\S]*?)({pattern})"), F.lit(1)).alias("gap"),
        F.regexp_extract_all(text, F.lit(rf"\G([\s\S]*?)({pattern})"), F.lit(2)).alias("match"),
        F.regexp_extract_all(text, F.lit(rf"\G([\s\S]*?)({pattern})"), F.lit(3)).alias("value"),
    )
    sizes = F.transform(parts, lambda p: F.struct((F.length(p["gap"]) + F.length(p["match"])).alias("step"), F.length(p["match"]).alias("match"), F.length(p["value"]).alias("size"), p["value"].alias("value")))

    def placed(p: Column, end: Column) -> Column:
        return F.struct((end - p["match"]).alias("start"), F.lit(number).alias("kind"), end.alias("end"), (end - p["size"]).alias("value_start"), p["value"].alias("value"))

    def found(all_sizes: Column) -> Column:
        ends = running(F.transform(all_sizes, lambda p: p["step"]), lambda a, b: a + b)
        return F.filter(F.zip_with(all_sizes, ends, placed), lambda one: one["end"] - one["value_start"] >= least)

    return F.when(text.rlike(pattern), given(sizes, found)).otherwise(F.array().cast("array<struct<start:int,kind:int,end:int,value_start:int,value:string>>"))


def has_candidate(text: Column) -> Column:
    """Whether a text has anything that looks like a credential; false for null."""
    return F.coalesce(F.greatest(*(text.rlike(pattern) for pattern, _ in KINDS.values())), F.lit(False))


def candidates(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``found``, all candidates of a row by start, then kind."""
    text = F.coalesce(named(text_col).cast("string"), F.lit(""))
    return texts.withColumn("found", F.array_sort(F.concat(*(_candidates(text, kind) for kind in KINDS))))


def classified(texts: DataFrame, id_col: str, text_col: str, repository_col: str, owner_col: str) -> DataFrame:
    """One row (row, id, found, live) per text.

    ``found`` holds its candidates, ``live`` the positions (start, end) of values that look live:
    no placeholders, and seen with at most ``MOST_OWNERS`` owners and in at most ``MOST_REPOSITORIES``
    repositories in the whole corpus.
    """
    spark = texts.sparkSession
    # Only ids and candidates are kept from here on, never the texts.
    rows = staged(
        spark,
        candidates(texts, text_col).select(
            F.monotonically_increasing_id().alias("row"), named(id_col).alias("id"), named(repository_col).cast("string").alias("repository"), named(owner_col).cast("string").alias("owner"), "found"
        ),
        "secrets",
    )
    values = rows.where(F.size("found") > 0).select("row", "repository", "owner", F.explode("found").alias("one")).select("*", F.sha2("one.value", 256).alias("value_hash"))
    holders = (
        values.groupBy("value_hash", "owner", "repository")
        .agg(F.lit(1).alias("n"))
        .groupBy("value_hash", "owner")
        .agg(F.count("repository").alias("repositories"))
        .groupBy("value_hash")
        .agg(F.count("owner").alias("owners"), F.sum("repositories").alias("repositories"))
    )
    varied = F.size(F.array_distinct(F.split("one.value", ""))) >= LIVE_VARIETY
    mixed = varied & F.col("one.value").rlike("[0-9]") & F.col("one.value").rlike("[a-f]")
    looks_live = ~F.col("one.value").rlike(_PLACEHOLDER) & ((F.col("one.kind") != list(KINDS).index("hex")) | mixed)
    owned = holders.where((F.col("owners") <= MOST_OWNERS) & (F.col("repositories") <= MOST_REPOSITORIES))
    live = (
        attached(values.where(looks_live), owned, "value_hash", "row", "inner")
        .groupBy("row")
        .agg(F.sort_array(F.collect_set(F.struct(F.col("one.value_start").alias("start"), F.col("one.end").alias("end")))).alias("live"))
    )
    return rows.join(live, "row", "left").select("row", "id", "found", "live")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["name"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates and live-looking credentials of every document; its source counts as the owner."""
    rows = classified(read_table(spark, tables_dir, "documents"), "doc_id", "text", "doc_id", "source")
    names = F.array(*map(F.lit, KINDS))
    base = F.transform("found", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), F.element_at(names, s["kind"] + 1).alias("name"), s["end"].alias("end")))
    live = F.transform("live", lambda s: F.struct(s["start"].alias("start"), F.lit(len(KINDS)).alias("kind"), F.lit("live").alias("name"), s["end"].alias("end")))
    number = {kind: i for i, kind in enumerate(KINDS)}

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == number[kind])).cast("long")

    return rows.select(
        F.col("id").alias("doc_id"),
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(_joined(base), 256).alias("base_sha256"),
        _joined(F.array_sort(F.concat(base, F.coalesce(live, F.array().cast("array<struct<start:int,kind:int,name:string,end:int>>"))))).alias("spans"),
    )
