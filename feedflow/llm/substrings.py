"""Remove word passages that the corpus already has elsewhere.

Windows of ``WINDOW_WORDS`` words are compared by fingerprints around shared anchors (see
``repeats``); no suffix tree is built. Windows that overlap or touch merge into maximal repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedflow.llm.repeats import Stretch, starts_of, with_repeats
from feedflow.llm.textbatch import blocks, covered

WINDOW_WORDS = 20
#: Words of an anchor.
PREFIX_WORDS = 5


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """``id_col``, ``text_col`` without repeated passages, ``n_words`` before, ``n_removed`` of them, and ``md5`` of the text before.

    A word goes if it lies in a window of ``window`` words that also starts earlier: in a document
    with a smaller id, or before in the same one. All windows are judged on the input. A word goes
    with the white space before it; all else stays as it is. One row per input row; null texts
    stay null. Documents without an id are left whole, and rows with one id count as the same
    document: equal rows once, different texts one after the other. Other columns are ignored.
    """
    found = with_repeats(docs, Stretch(window, min(PREFIX_WORDS, window), words=True, within=True), id_col, text_col)

    def run(batches):
        for batch in (b for b in batches if b.num_rows):
            texts, n_words, n_removed = [], [], []
            for block in blocks(batch["text"]):
                words = block.words()
                runs = batch["runs"].slice(block.first, block.n_docs)
                copy = batch["copy"].slice(block.first, block.n_docs).is_valid().to_numpy(zero_copy_only=False)
                gone = (copy & (words.counts >= window))[words.docs]
                for k in np.flatnonzero(runs.is_valid().to_numpy(zero_copy_only=False)):
                    first, n = words.offsets[k], words.counts[k]
                    starts = starts_of(runs[k].values.to_numpy(), batch["base"][block.first + k].as_py())
                    gone[first : first + n] = covered(starts[starts + window <= n], window, n)
                # A word and the white space before it, back to the word before or the text's start.
                before = np.maximum(np.concatenate([[0], words.ends[:-1]])[: len(words)], block.offsets[words.docs])
                steps = np.zeros(len(block.data) + 1, np.int32)
                np.add.at(steps, before[gone], 1)
                np.add.at(steps, words.ends[gone], -1)
                stays = np.cumsum(steps[:-1]) == 0
                kept, ends = block.data[stays].tobytes(), np.concatenate([[0], np.cumsum(stays)])[block.offsets]
                texts += [kept[a:b] for a, b in zip(ends[:-1], ends[1:])]
                n_words.append(words.counts)
                n_removed.append(np.bincount(words.docs[gone], minlength=block.n_docs))
            text = pa.array(texts, pa.binary(), mask=batch["text"].is_null().to_numpy(zero_copy_only=False)).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch["doc"], text, pa.array(np.concatenate(n_words)), pa.array(np.concatenate(n_removed)), batch["md5"]], ["doc", "text", "n_words", "n_removed", "md5"])

    kept = found.withColumn("md5", F.md5("text")).mapInArrow(run, "doc long, text string, n_words long, n_removed long, md5 string")
    return kept.select(F.col("doc").cast(docs.schema[id_col].dataType).alias(id_col), F.col("text").alias(text_col), "n_words", "n_removed", "md5")
