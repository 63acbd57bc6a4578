"""From raw documents to a training mix: filter, deduplicate, decontaminate and mix a corpus.

Each stage takes (spark, docs, sf_dir), works on all documents that the stage before it kept and returns
the columns of ``documents``. ``run`` writes each stage's result as Parquet to the shared checkpoint
folder, so a failed stage can start again from there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.decontamination import find_benchmark_passages
from ledgerflow.llm.exchange import row_id, saved
from ledgerflow.llm.mixing import mix_sources
from ledgerflow.llm.quality_rules import apply_quality_rules
from ledgerflow.llm.repeated_passages import remove_repeated_passages
from ledgerflow.llm.simhash import near_duplicates
from ledgerflow.sources.lake import table_scan


def carried(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """The text and ``columns`` for an operator to work on; all else in ``doc``, where no result can overwrite it."""
    return docs.select("text", *columns, F.struct(*[c for c in docs.columns if c != "text"]).alias("doc"))


def returned(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Carried rows with the columns of ``docs``."""
    return rows.select(*[F.col("text") if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, such as empty and null texts."""
    labels = table_scan(spark, sf_dir, "labels")
    return returned(apply_quality_rules(carried(docs, "doc_id", "lang"), labels).where("kept"), docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group; null ids count as the largest.

    Of rows equal in id and text one stays. Texts without words are one group.
    """
    first = near_duplicates(docs.select("doc_id", "text")).where("first").select("row").distinct()
    rows = carried(docs, row_id("doc_id", "text").alias("row"))
    return returned(rows.join(first, "row", "left_semi").dropDuplicates(["row"]), docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has out of the text, whose line breaks and other words stay.

    Documents of which nothing is left are dropped, and so are texts without words. Where documents have
    ``n_chars``, it is counted anew.
    """
    cut = returned(remove_repeated_passages(carried(docs, "doc_id"), keep_layout=True).where("n_removed < n_words"), docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item; other texts under the same id, or without one, stay."""
    rows = carried(docs, row_id("doc_id", "text").alias("row"))
    leaks = find_benchmark_passages(rows, table_scan(spark, sf_dir, "benchmark"), id_col="row").select("row").distinct()
    return returned(rows.join(leaks, "row", "left_anti"), docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it, which may be never. A null source is one of its own."""
    rows = carried(docs, "source", row_id(*docs.columns).alias("key"))
    # Equal rows share their key: one of them stands for all and takes the sum of their copies.
    copies = mix_sources(rows, id_col="key").groupBy("key").agg(F.sum("copies").cast("int").alias("copies")).where("copies > 0")
    taken = rows.dropDuplicates(["key"]).join(copies, "key")
    return returned(taken.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))), docs)


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` below ``sf_dir``."""
    docs = table_scan(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
