"""From raw documents to training batches: filter, remove copies, mix sources, pack.

Each stage takes (spark, docs, root) and returns a DataFrame, which is stored as Parquet and read
again by the next. All stages but the last return the columns of `documents`. Rows without a
doc_id cannot be told apart and pass the duplicate stages; empty input gives empty output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludoteca.llm.exact_duplicates import exact_duplicates
from ludoteca.llm.jobs import GOOD, pack_by_tokens
from ludoteca.llm.mixing import mix_sources
from ludoteca.llm.near_duplicates import near_duplicates
from ludoteca.llm.quality import learn_quality, score_quality
from ludoteca.llm.skew import free_name
from ludoteca.session import checkpoint_dir


def _kept(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The rows of `docs` whose id `verdicts` keeps, once for each id and text, and all rows without an id."""
    known = docs.join(verdicts.filter("kept").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return known.select(*docs.columns).unionByName(docs.filter("doc_id is null"))


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labels, doesn't reject."""
    model = learn_quality(docs, spark.read.parquet(f"{root.rstrip('/')}/labels.parquet"))
    score = free_name(docs, "quality")
    return score_quality(docs, model, score_col=score).filter(F.col(score) >= GOOD).select(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group that is equal but for white space."""
    return _kept(docs, exact_duplicates(docs))


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return _kept(docs, near_duplicates(docs))


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeated or left out at random so that each source has its target weight."""
    return mix_sources(docs).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with the batch that each belongs to."""
    return pack_by_tokens(docs)


STAGES = [
    ("quality", good_documents),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("source mix", mixed_sources),
    ("batches", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under `root`; each result is stored below the checkpoint folder."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
