"""Remove byte strings that an earlier document has too.

Strings of ``WINDOW_BYTES`` bytes are compared by fingerprints around shared anchors (see ``repeats``);
suffixes are not sorted as such.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedflow.llm.repeats import Stretch, starts_of, with_repeats
from feedflow.llm.textbatch import blocks, covered

WINDOW_BYTES = 50
#: Bytes of an anchor.
DIGIT_BYTES = 24


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW_BYTES) -> DataFrame:
    """``id_col``, ``kept`` (the bytes that stay), ``n_bytes`` before, ``n_removed`` and ``n_spans``.

    A byte goes if it lies in a string of ``window`` bytes that also starts in a document with a
    smaller id. Strings are judged on the input and never cross documents; ``n_spans`` counts the
    maximal stretches removed. What stays may end inside a character, so it is binary. One row per
    input row; null texts are empty. Documents without an id are left whole, and rows with one id
    count as the same document. Other columns are ignored.
    """
    found = with_repeats(docs, Stretch(window, min(DIGIT_BYTES, window), words=False, within=False), id_col, text_col)

    def run(batches):
        for batch in (b for b in batches if b.num_rows):
            kept, counts = [], []
            for block in blocks(batch["text"]):
                runs = batch["runs"].slice(block.first, block.n_docs)
                copy = batch["copy"].slice(block.first, block.n_docs).is_valid().to_numpy(zero_copy_only=False)
                sizes = np.diff(block.offsets)
                gone = np.repeat(copy & (sizes >= window), sizes)
                for k in np.flatnonzero(runs.is_valid().to_numpy(zero_copy_only=False)):
                    first, last = block.offsets[k : k + 2]
                    starts = starts_of(runs[k].values.to_numpy(), batch["base"][block.first + k].as_py())
                    gone[first:last] = covered(starts[starts + window <= last - first], window, last - first)
                spans, _ = block.spans(gone)
                data, ends = block.data[~gone].tobytes(), np.concatenate([[0], np.cumsum(~gone)])[block.offsets]
                kept += [data[a:b] for a, b in zip(ends[:-1], ends[1:])]
                counts.append((np.diff(block.offsets), block.per_doc(gone), np.bincount(block.doc_of(spans), minlength=block.n_docs)))
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(kept, pa.binary()), *(pa.array(np.concatenate(c)) for c in zip(*counts))], ["doc", "kept", "n_bytes", "n_removed", "n_spans"])

    cut = found.mapInArrow(run, "doc long, kept binary, n_bytes long, n_removed long, n_spans long")
    return cut.withColumn("doc", F.col("doc").cast(docs.schema[id_col].dataType)).withColumnRenamed("doc", id_col)
