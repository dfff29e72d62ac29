"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns the documents it keeps, the
last one the packed pieces. ``run`` writes every stage's result as Parquet into
the cluster's shared folder and reads it again for the next, so a lost executor
never costs more than part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesprep.llm import decontaminate, language, packing, quality, simhash
from salesprep.llm.common import saved, table, without
from salesprep.sources.sinks import work_path


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a recognizable language; texts without a letter go."""
    model = language.learned(language.training_part(docs), "doc_id", "text", "lang")
    return docs.where(model.column("text")["lang_pred"] != language.UNKNOWN)


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    labels = quality.training_part(table(spark, folder, "labels"))
    model = quality.learned(docs, labels, "quality")
    return docs.where(model.column("text") >= quality.THRESHOLD)


def numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with a key of their own in ``__row``, whatever their ids.

    Ids can be missing or repeated. The rows are stored, as a number has to mean
    the same document each time it is read.
    """
    path = work_path(spark, "corpus/numbered")
    docs.withColumn("__row", F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id, if any has one."""
    own = numbered(spark, docs)
    order = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "__row")
    groups = saved(simhash.near_duplicates(own.select(order.alias("place"), "text"), "place"))
    copies = groups.where("place <> component_id").select("place.__row")
    return without(own, copies, "__row").drop("__row")


def uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't repeat benchmark passages."""
    # the text alone decides, so its hash stands for documents without an id or with a repeated one
    own = docs.withColumn("__text", F.md5("text"))
    found = decontaminate.contamination(own, table(spark, folder, "benchmark"), "__text")
    return without(own, found.where(decontaminate.contaminated()), "__text").drop("__text")


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as token pieces, packed into sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_duplicates", one_of_each),
    ("decontamination", uncontaminated),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        path = work_path(spark, f"corpus/{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
