"""The corpus pipeline: from raw documents to token ids, in five stages.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps, with their columns; the last
returns token ids. ``run`` writes the result of every stage to the shared folder and reads it again
for the next, so a lost executor costs one stage at most. What a stage has read is deleted once it is written.

1. toxicity: documents that score as toxic go.
2. near_duplicates: of each group of similar documents, that with the smallest id stays.
3. decontamination: documents that hold benchmark items go.
4. secrets: live-looking credentials are replaced in the texts.
5. tokens: texts become token ids.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.llm import bpe, decontaminate, jaccard, secrets, toxicity
from cellflow.llm.words import named
from cellflow.sources.catalog import drop_staged, read_table, staged, staged_result

REDACTED = "[secret]"
#: A document that holds a shorter benchmark item stays: a few words in a row occur anywhere.
LEAST_ITEM_WORDS = 5


def _carried(docs: DataFrame, *used: str) -> DataFrame:
    """All columns of the documents in one, ``document``, and those a stage uses beside it.

    What a stage adds can then have any name without touching a column of the documents.
    """
    return docs.select(F.struct(*map(named, docs.columns)).alias("document"), *used)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a model of the labels scores below the toxic threshold."""
    labels = read_table(spark, tables_dir, "labels").where(~toxicity.is_held_out())
    model = toxicity.train(read_table(spark, tables_dir, "documents"), labels)
    return toxicity.score(_carried(docs, "text"), model, keep=["document"]).where(F.col("score") < toxicity.TOXIC_AT).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of similar ones; documents without an id stay."""
    classes = staged(spark, jaccard.similar_documents(docs).where("id is not null and n_links > 0"), "duplicate-classes")
    kept = docs.join(classes.where("id <> class_id").select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_anti")
    # A row that repeats the id that stays is a duplicate too.
    repeated = staged(spark, classes.where("id = class_id").groupBy(F.col("id").alias("doc_id")).count().where("count > 1").select("doc_id"), "repeated-ids")
    if not repeated.isEmpty():
        kept = kept.join(repeated, "doc_id", "left_anti").unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    return kept.select(*map(named, docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any benchmark item of at least ``LEAST_ITEM_WORDS`` words."""
    found = decontaminate.with_leaks(_carried(docs, "text"), read_table(spark, tables_dir, "benchmark"), keep=["document"], least_words=LEAST_ITEM_WORDS)
    return found.where(F.size("leaks") == 0).select("document.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, live-looking credentials replaced by ``REDACTED``."""
    keyed = _carried(docs, "doc_id", "text", "source").withColumn("key", F.xxhash64("doc_id", "text"))
    live = secrets.classified(keyed, "key", "text", "doc_id", "source").where("live is not null").groupBy(F.col("id").alias("key")).agg(F.min("live").alias("live"))
    # Only the few texts with candidates are shuffled for the join.
    suspect = secrets.has_candidate(F.col("text"))
    done = keyed.where(suspect).join(live, "key", "left").withColumn("clean", F.when(F.col("live").isNotNull(), without_spans("text", "live")))
    changed = F.col("document").withField("text", F.col("clean")).withField("n_chars", F.length("clean").cast("long"))
    document = F.when(F.col("clean").isNull(), F.col("document")).otherwise(changed)
    return done.select(document.alias("document")).select("document.*").union(docs.where(~suspect))


#: Spans whose gaps are cut from one section of the text. Cutting from the whole text takes longer the longer it is.
SECTION_SPANS = 128


def without_spans(text: str, spans: str) -> Column:
    """The text with ``REDACTED`` in place of each of its sorted spans (start, end); spans can overlap."""

    def gaps(spans_: Column) -> Column:
        """Where the text is redacted up to before each span and at last, and where the span starts."""
        reach = F.concat(F.array(F.lit(0)), secrets.running(F.transform(spans_, lambda s: s["end"]), lambda a, b: F.greatest(a, b)))
        return F.zip_with(reach, F.transform(spans_, lambda s: s["start"]), lambda at, start: F.struct(at.alias("at"), start.alias("start")))

    def cleaned(gaps_: Column) -> Column:
        last = F.size(gaps_) - 1
        blocks = F.transform(F.sequence(F.lit(0), last, F.lit(SECTION_SPANS)), lambda i: F.slice(gaps_, i + 1, F.least(F.lit(SECTION_SPANS), last - i)))
        rest = F.substring(text, F.element_at(gaps_, -1)["at"] + 1, F.length(text))
        return F.concat(F.array_join(F.transform(blocks, section), ""), rest)

    def section(block: Column) -> Column:
        begin = F.get(block, F.lit(0))["at"]
        own = F.struct(begin.alias("begin"), F.substring(text, begin + 1, F.get(block, F.size(block) - 1)["start"] - begin).alias("text"))

        def gap(g: Column, own_: Column) -> Column:
            kept = F.substring(own_["text"], g["at"] - own_["begin"] + 1, g["start"] - g["at"])
            return F.when(g["start"] >= g["at"], F.concat(kept, F.lit(REDACTED))).otherwise("")

        return secrets.given(own, lambda own_: F.array_join(F.transform(block, lambda g: gap(g, own_)), ""))

    return secrets.given(secrets.given(F.col(spans), gaps), cleaned)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Per document: doc_id, n_tokens and token_ids, packed as little-endian unsigned 32-bit integers."""
    return bpe.encode(docs, bpe.read_vocabulary()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        last, docs = docs, staged_result(spark, partial(stage, spark, docs, tables_dir), name)
        drop_staged(last)
    return docs
