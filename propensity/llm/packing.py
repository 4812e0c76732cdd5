"""Pack tokenised documents into training sequences of a fixed length.

A document longer than a sequence is cut into full sequences and one rest.
The rests are packed first-fit decreasing: each goes into the first open
sequence with room, found in a tournament tree over the free lengths.  Packing
runs independently in random groups of documents, so no task sees them all.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensity.llm.shingles import chunks
from propensity.llm.tables import stored

#: Texts are tokenised in slices of about so many bytes, which bounds a task's memory.
SLICE_BYTES = 2_000_000
#: How byte-level BPE splits a text before merging (Unicode classes).
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"
PIECES = "start long, length long, ids_crc32 long, doc_tokens long"


@cache
def _whole_text_tokenizer(folder: str):
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks already use every core
    return Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))


@cache
def _word_tokenizer(folder: str):
    import tiktoken

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def encode(texts: list[str], folder: str) -> list[np.ndarray]:
    """Token ids of every text, equal to the library's result for the whole text.

    A blank before a visible character always starts a token, so texts are cut
    there and each distinct word of the batch is encoded once.  Texts with
    blanks before other white space, or with the special token, are encoded whole.
    """
    if not texts:
        return []
    parts = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
    words = parts.flatten().dictionary_encode()
    codes, offsets = words.indices.to_numpy(), parts.offsets.to_numpy()
    first = offsets[:-1]  # only the first word of a text has no blank before it
    distinct = words.dictionary.to_pylist()
    uncut = np.fromiter((not w or w[0].isspace() for w in distinct), bool, len(distinct))[codes]
    uncut[first] = False
    whole = set((np.searchsorted(offsets, np.flatnonzero(uncut), side="right") - 1).tolist())
    whole.update(i for i, t in enumerate(texts) if SPECIAL in t)
    encoder = _word_tokenizer(folder).encode_ordinary
    known = [encoder(" " + w) for w in distinct]
    codes = codes.copy()
    codes[first] = len(known) + np.arange(len(first))
    known += [encoder(t.split(" ", 1)[0]) for t in texts]
    lengths = np.fromiter(map(len, known), np.int32, len(known))
    begins = np.cumsum(lengths, dtype=np.int32) - lengths
    ids = np.fromiter(chain.from_iterable(known), "<u4", int(lengths.sum()))
    each = lengths[codes]
    ends = np.cumsum(each, dtype=np.int64)
    places = np.repeat(begins[codes] - (ends - each), each)
    places += np.arange(len(places))
    out = np.split(ids[places], ends[offsets[1:-1] - 1])
    for i in whole:
        out[i] = np.array(_whole_text_tokenizer(folder).encode(texts[i], add_special_tokens=False).ids, "<u4")
    return out


def tokenised(batches: Iterator[pa.RecordBatch], folder: str, size: int, end_id: int) -> Iterator[pa.RecordBatch]:
    """Pieces (key, start, length, checksum, document length) of every document."""
    for batch in (part for whole in batches for part in chunks(whole, 1, SLICE_BYTES)):
        keys, texts = batch.column(0), [t or "" for t in batch.column(1).to_pylist()]
        rows: list[tuple[int, int, int, int, int]] = []
        for k, ids in enumerate(encode(texts, folder)):
            ids = np.append(ids, np.uint32(end_id)).astype("<u4", copy=False)
            for start in range(0, len(ids), size):
                piece = ids[start : start + size]
                rows.append((k, start, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
        columns = np.array(rows, np.int64).reshape(-1, 5).T
        names = ["start", "length", "ids_crc32", "doc_tokens"]
        yield pa.RecordBatch.from_arrays(
            [keys.take(pa.array(columns[0])), *map(pa.array, columns[1:])], names=[batch.schema.names[0], *names]
        )


def first_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every length (1 to ``size``); a length of ``size`` has its own bin."""
    order = np.argsort(-lengths, kind="stable").tolist()
    leaves = 1 << max(0, int(len(order) - 1).bit_length())
    free = [size] * (2 * leaves)  # node i holds the most room in any bin below it
    bins, offsets = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
    for item in order:
        need, node = int(lengths[item]), 1
        while node < leaves:
            node *= 2
            if free[node] < need:
                node += 1
        bins[item], offsets[item] = node - leaves, size - free[node]
        free[node] -= need
        while node > 1:
            node //= 2
            most = max(free[2 * node], free[2 * node + 1])
            if free[node] == most:
                break
            free[node] = most
    return bins, offsets


def pack_documents(
    docs: DataFrame,
    tokenizer_dir: str,
    key: str = "doc_id",
    text: str = "text",
    size: int = 2048,
    end_id: int = 1,
    group_documents: int = 8192,
) -> DataFrame:
    """Pieces of all documents with their place: key, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    Every document ends with ``end_id``, so an empty or null text has one token.
    Repeated keys are packed as separate documents.  A group holds about
    ``group_documents`` rests, however many documents there are.
    """
    kind = docs.schema[key].dataType.simpleString()
    pieces = stored(
        docs.select(key, text).mapInArrow(
            lambda batches: tokenised(batches, tokenizer_dir, size, end_id), f"`{key}` {kind}, {PIECES}"
        ),
        "token-pieces",
    )
    groups = max(1, round(pieces.where(F.col("length") < size).count() / group_documents))
    grouped = pieces.withColumn("packing_group", F.pmod(F.xxhash64(F.lit("packing"), key, "start"), F.lit(groups)))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values([key, "start", "ids_crc32"], kind="stable")
        bins, rows["offset"] = first_fit_decreasing(rows["length"].to_numpy(), size)
        rows["sequence_id"] = bins + rows["packing_group"].to_numpy() * (1 << 32)
        return rows[[key, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]]

    return grouped.groupBy("packing_group").applyInPandas(
        pack, f"`{key}` {kind}, {PIECES}, sequence_id long, offset long"
    )
