"""Folds and bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SHARES = 64


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def labelled_sample(documents: DataFrame, labels: DataFrame, per_label: int) -> pd.DataFrame:
    """At most ``per_label`` texts of each label, as columns text and label.

    ``documents`` has doc_id and text, ``labels`` doc_id and label; null
    labels and texts are left out.  Ids are picked first, by their hash, so
    that only the picked texts are read, shuffled or sent.
    """
    order = [F.xxhash64("doc_id"), "doc_id"]
    picked = documents.where("text IS NOT NULL").select("doc_id").join(
        labels.where("label IS NOT NULL").select("doc_id", "label"), "doc_id").withColumn("share", F.hash("doc_id") % _SHARES)
    # A label's documents are ranked in shares first, so that no task ranks all of a frequent label.
    for group in (["label", "share"], ["label"]):
        picked = picked.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= per_label)
    picked = picked.select("doc_id", "label")
    ids = picked.toArrow().to_pandas().drop_duplicates("doc_id")  # per_label rows a label at most
    texts = documents.where(F.col("doc_id").isin(ids["doc_id"].tolist())).select("doc_id", "text").toArrow().to_pandas()
    return (texts.drop_duplicates("doc_id").merge(ids, on="doc_id").dropna()
            .sort_values("doc_id")[["text", "label"]].reset_index(drop=True))
