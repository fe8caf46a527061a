"""Byte-level BPE: documents to token ids and back.

A rank file and a split pattern define the tokenizer. A text is first split into
pre-tokens by the pattern; each is then merged by rank on its own.

A document that fits one chunk is encoded where it lies. A longer one is cut into
chunks that overlap, and these are spread over the cluster:

1. each chunk is pre-tokenised from its own start, wherever that falls;
2. where a chunk's pre-token boundaries meet those of the chunk before it inside
   their overlap, the two agree from there on, so the text can be cut there;
3. the pieces between the cuts are encoded apart, and their ids joined in order.

A document whose chunks never meet (one run of letters longer than the overlap)
is encoded in one piece. Decoding joins the bytes of the tokens.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedflow.session import ship_package

#: Splits a text before merging: contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

CHUNK_CHARS = 1 << 15
OVERLAP_CHARS = 1 << 10
#: A match that ends this close to a chunk's end could go on behind it.
_UNSURE_CHARS = 3


@functools.cache
def tokenizer(rank_file: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The tokenizer of a rank file (a base64 token and its rank in each line), once per process."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(rank_file, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def boundaries(text: str, pattern: str, first: int, last: int) -> list[int]:
    """Ends of the pre-tokens of ``text`` within [first, last) that stand between a word and white space.

    Behind white space the split depends on what comes next, so no cut is made there.
    """
    last = min(last, len(text) - _UNSURE_CHARS)
    found = []
    for match in regex.compile(pattern).finditer(text):
        if match.end() >= last:
            break
        if match.end() >= first and not text[match.end() - 1].isspace() and text[match.end()] in " \n\t\r":
            found.append(match.end())
    return found


def _encode_all(tok: tiktoken.Encoding, texts: Iterable[str | None]) -> pa.Array:
    ids = [tok.encode_to_numpy(t or "", disallowed_special=()) for t in texts]
    ends = np.cumsum([0, *map(len, ids)])
    flat = np.concatenate(ids) if ids else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat.astype(np.int32)))


def _decode_all(tok: tiktoken.Encoding, ids: pa.Array) -> pa.Array:
    return pa.array([tok.decode_bytes(i or []) for i in ids.to_pylist()], pa.binary())


def _slices(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, batch.num_rows, rows):
            yield batch.slice(i, rows)


def encode(
    docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text", chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS, decoded: bool = False
) -> DataFrame:
    """Token ids of every document: ``id_col`` and ``ids`` (array of int).

    One row per input row. A null or empty text has no ids. Rows that repeat an id
    stay apart. Other columns are ignored. ``overlap`` must be less than ``chunk``.
    With ``decoded``, the ids are also turned back into bytes, as by ``decode``; documents of one
    chunk then pass a single Python worker.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()

    def whole(batches):
        tok = tokenizer(rank_file)
        for b in _slices(batches):
            columns = [b["id"], _encode_all(tok, b["text"].to_pylist())]
            yield pa.RecordBatch.from_arrays(columns + [_decode_all(tok, columns[1])] * decoded, ["id", "ids", "decoded"][: 2 + decoded])

    def cut(batches):
        for b in _slices(batches, 20):
            for key, row, text in zip(b["id"], b["row"].to_pylist(), b["text"].to_pylist()):
                starts = range(0, len(text), chunk)
                yield pa.RecordBatch.from_pydict(
                    {
                        "id": pa.array([key.as_py()] * len(starts), b["id"].type),
                        "row": pa.array([row] * len(starts), pa.int64()),
                        "part": pa.array(range(len(starts)), pa.int32()),
                        "text": [text[s : s + chunk + overlap] for s in starts],
                    }
                )

    def pretokenise(batches):
        for b in _slices(batches, 20):
            texts = b["text"].to_pylist()
            heads = [boundaries(t, SPLIT_PATTERN, 0, overlap) for t in texts]
            tails = [[e - chunk for e in boundaries(t, SPLIT_PATTERN, chunk, chunk + overlap)] for t in texts]
            columns = [*b.columns, pa.array(heads, pa.list_(pa.int32())), pa.array(tails, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, [*b.schema.names, "heads", "tails"])

    def encode_pieces(batches):
        tok = tokenizer(rank_file)
        for b in _slices(batches, 20):
            pieces = [t[s : chunk + e if e is not None else None] for t, s, e in zip(*(b[c].to_pylist() for c in ("text", "begin", "end")))]
            yield pa.RecordBatch.from_arrays([b["id"], b["row"], b["part"], _encode_all(tok, pieces)], ["id", "row", "part", "ids"])

    fits = F.coalesce(F.length("text"), F.lit(0)) <= chunk
    schema = f"id {kind}, ids array<int>" + ", decoded binary" * decoded
    short = docs.where(fits).mapInArrow(whole, schema)

    # Rows are told apart by id and text, equal rows by their number.
    text_hash = F.xxhash64("text")
    long = docs.where(~fits).select("id", F.xxhash64(text_hash, F.row_number().over(Window.partitionBy("id", text_hash).orderBy("id"))).alias("row"), "text")
    in_order, of_doc = Window.partitionBy("id", "row").orderBy("part"), Window.partitionBy("id", "row")
    cuts = (
        long.mapInArrow(cut, f"id {kind}, row long, part int, text string")
        .repartition("id", "row", "part")
        .mapInArrow(pretokenise, f"id {kind}, row long, part int, text string, heads array<int>, tails array<int>")
        .withColumn("begin", F.when(F.col("part") > 0, F.array_min(F.array_intersect(F.lag("tails").over(in_order), "heads"))).otherwise(0))
        .withColumn("met", F.count("begin").over(of_doc) == F.count("part").over(of_doc))
        .withColumn("end", F.lead("begin").over(in_order))
    )
    in_pieces = (
        cuts.where("met")
        .select("id", "row", "part", "text", "begin", "end")
        .repartition("id", "row", "part")
        .mapInArrow(encode_pieces, f"id {kind}, row long, part int, ids array<int>")
        .groupBy("id", "row")
        .agg(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("part", "ids"))), lambda p: p["ids"])).alias("ids"))
    )
    never_met = (
        cuts.where("NOT met")
        .groupBy("id", "row")
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("part", F.substring("text", 1, chunk).alias("text")))), lambda p: p["text"]), "").alias("text"))
    )
    in_pieces = in_pieces.select("id", "ids")
    in_pieces = decode(in_pieces, rank_file, "id") if decoded else in_pieces
    return short.unionByName(in_pieces).unionByName(never_met.select("id", "text").mapInArrow(whole, schema)).withColumnRenamed("id", id_col)


def decode(tokens: DataFrame, rank_file: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The bytes that token ids stand for, next to the ids: ``id_col``, ``ids_col`` and ``decoded``.

    A null list of ids decodes to no bytes.
    """
    ship_package(tokens.sparkSession)
    tokens = tokens.select(id_col, ids_col)

    def run(batches):
        tok = tokenizer(rank_file)
        for b in _slices(batches):
            yield pa.RecordBatch.from_arrays([*b.columns, _decode_all(tok, b[ids_col])], [*b.schema.names, "decoded"])

    return tokens.mapInArrow(run, f"`{id_col}` {tokens.schema[id_col].dataType.simpleString()}, `{ids_col}` array<int>, decoded binary")
