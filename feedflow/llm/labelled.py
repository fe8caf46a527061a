"""A bounded sample of labelled documents, on which text classifiers are fitted."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, max_chars: int, id_col: str = "doc_id", text_col: str = "text") -> pa.Table:
    """Up to ``rows`` labelled documents as ``text`` and ``label``, brought to the caller.

    Rows are chosen by the hash of their id, so the same tables give the same sample in the
    same order. Rows without an id or a label are left out, and so are documents of more than
    ``max_chars`` characters: both bounds together limit the memory that fitting takes.
    """
    chosen = (
        labels.select(F.col(id_col).alias("id"), F.col(label).cast("int").alias("label"))
        .dropna()
        .dropDuplicates(["id"])
        .orderBy(F.xxhash64("id"), "id")
        .limit(rows)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).where(F.length("text") <= max_chars)
    sample = texts.join(F.broadcast(chosen), "id").select("id", "text", "label").toArrow()
    return sample.sort_by([("id", "ascending"), ("text", "ascending")]).select(["text", "label"])
