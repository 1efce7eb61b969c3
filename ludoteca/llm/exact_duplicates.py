"""Exact duplicates of documents, white space aside, with built-in functions only.

Documents are grouped by a 128-bit hash of their normalised text. The texts behind each hash
are compared byte by byte, so two texts that share a hash by chance stay apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludoteca.llm.skew import spread_join
from ludoteca.session import checkpointed


def content_hash(text: Column) -> Column:
    return F.unhex(F.md5(text))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     digest: Callable[[Column], Column] = content_hash) -> DataFrame:
    """(id_col, keep_id, group_size, kept, text_sha256) for every row of `docs`.

    Texts are equal when they are identical without ASCII white space; NULL counts as empty, so
    NULL, empty and blank texts are equal. Of equal texts the longest original stays, then the
    smallest id: keep_id names it and kept marks it. Rows repeated under one id count one by one in
    group_size and are marked alike. `digest` is the 128-bit hash; any function gives right results.
    """
    bare = F.regexp_replace(F.coalesce(text_col, F.lit("")), r"[\x20\x09-\x0D]+", "")
    texts = (docs.select(F.col(id_col).alias("id"), F.length(F.coalesce(text_col, F.lit(""))).alias("length"),
                         bare.alias("bare")).withColumn("content", digest(F.col("bare"))))
    # Copies collapse in each task before the shuffle, so a text repeated often costs little.
    clashes = checkpointed(texts.select("content", "bare").distinct().groupBy("content").count()
                           .filter("count > 1").select("content", F.lit(True).alias("clash")))
    if not clashes.isEmpty():
        whole = F.concat("content", F.encode("bare", "utf-8"))
        texts = (spread_join(texts, clashes, "content", "id")
                 .withColumn("content", F.when(F.col("clash"), whole).otherwise(F.col("content"))))
    rows = checkpointed(texts.select("id", "length", "content", F.sha2("bare", 256).alias("text_sha256")))
    groups = (rows.groupBy("content").agg(F.min(F.struct(-F.col("length"), "id")).alias("best"),
                                          F.count("*").alias("size"))
              .filter("size > 1").select("content", F.col("best.id").alias("keep"), "size", F.lit(True).alias("shared")))
    keep = F.when(F.col("shared"), F.col("keep")).otherwise(F.col("id"))
    return spread_join(rows, groups, "content", "id").select(
        F.col("id").alias(id_col), keep.alias("keep_id"), F.coalesce("size", F.lit(1)).alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"), "text_sha256")
