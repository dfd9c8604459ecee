"""Token ids in flat binary files.

Each shard is three files: ``.ids``, the ids of all its documents one after the
other as unsigned integers, of 16 bits where all ids of the vocabulary fit and
of 32 otherwise; ``.offsets``, signed 64-bit integers, the
place of each document's first id in the shard, and the end; ``.docs``, signed
64-bit integers, the document ids.  Shards hold ascending ranges of document
ids.  Their bases in the corpus are the prefix sums of the shards' sizes.

A null text gives only the end id.  Null document ids come first and read back
as null.  Rows that share an id stand next to each other.  Without rows there
are no shards and reading gives no rows.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.pieces import PieceEncoder, in_batches
from shelfwise.session import cut_lineage

NO_ID = np.iinfo("i8").min


@lru_cache(maxsize=4)
def _encoder(spec: str) -> PieceEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer, pre_tokenizers

    tokenizer, by_blanks = Tokenizer.from_str(spec), Tokenizer.from_str(spec)
    for each in (tokenizer, by_blanks):
        each.no_truncation()
        each.no_padding()
    # a blank stands as Ġ among the bytes
    by_blanks.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False), pre_tokenizers.Split("Ġ", "merged_with_next")])
    specials = [t.content for t in tokenizer.get_added_tokens_decoder().values()]

    def encode_all(texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype="<u4").tobytes()
                for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    size = np.zeros(tokenizer.get_vocab_size(), dtype="i8")  # a character of a token stands for a byte
    for token, i in tokenizer.get_vocab().items():
        size[i] = len(token)

    def encode_pieces(pieces: list[str], tokenizer: Tokenizer = tokenizer) -> list[bytes]:
        """Ids of pieces that start with white space and end without, encoded in one string."""
        ids = np.array(tokenizer.encode_batch_fast(["".join(pieces)], add_special_tokens=False)[0].ids, dtype="<u4")
        ends = np.cumsum([len(p.encode()) for p in pieces])
        cuts = 4 * (np.searchsorted(np.cumsum(size[ids]), ends) + 1)
        raw = ids.tobytes()
        return [raw[a:b] for a, b in zip([0, *cuts[:-1].tolist()], cuts.tolist())]
    return PieceEncoder(encode_all, specials, encode_pieces, encode_words=partial(encode_pieces, tokenizer=by_blanks))


@lru_cache(maxsize=4)
def id_type(spec: str) -> str:
    """The narrowest unsigned type that holds all ids of the vocabulary."""
    parsed = json.loads(spec)
    largest = max([*parsed["model"]["vocab"].values(), *[t["id"] for t in parsed["added_tokens"]]])
    return "<u2" if largest < 1 << 16 else "<u4"


def write(docs: DataFrame, folder: str, spec: str, end_id: int) -> DataFrame:
    """Write the token ids of ``doc_id, text`` under ``folder``; return the shards.

    ``folder`` is a path or address that all executors can write to.  Every
    attempt of a task writes files of its own, and only those of the attempt
    that succeeded are in the returned table ``shard, path, n_docs, n_ids, base``.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def shard(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        task = TaskContext.get()
        path = f"{root}/{task.partitionId():06d}-{task.taskAttemptId()}"
        encoder, kind = _encoder(spec), id_type(spec)
        doc_ids, sizes = [], []
        with store.open_output_stream(f"{path}.ids") as out:
            for batch in batches:
                doc_ids.append(batch["doc_id"].fillna(NO_ID).to_numpy("i8"))
                for texts in in_batches(batch["text"]):
                    for ids in encoder(texts):
                        out.write(np.frombuffer(ids + end, dtype="<u4").astype(kind).tobytes())
                        sizes.append(len(ids) // 4 + 1)
        if sizes:
            with store.open_output_stream(f"{path}.offsets") as out:
                out.write(np.cumsum([0, *sizes], dtype="<i8").tobytes())
            with store.open_output_stream(f"{path}.docs") as out:
                out.write(np.concatenate(doc_ids).astype("<i8").tobytes())
            yield pd.DataFrame({"shard": [task.partitionId()], "path": [path], "n_docs": [len(sizes)],
                                "n_ids": [sum(sizes)]})

    ordered = (docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    shards = cut_lineage(ordered.mapInPandas(shard, "shard long, path string, n_docs long, n_ids long"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # a row per shard
    return shards.withColumn("base", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def _mapped(store: fs.FileSystem, path: str, kind: str) -> np.ndarray:
    """A file's integers, memory-mapped where the file system allows it."""
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype=kind, mode="r")
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read(), dtype=kind)


def digests(shards: DataFrame, folder: str, spec: str) -> DataFrame:
    """Read shards back: ``doc_id, start, n_tokens, ids_crc32`` for every document."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = fs.FileSystem.from_uri(folder)
        kind = id_type(spec)
        for row in (r for batch in batches for r in batch.itertuples()):
            ids = _mapped(store, f"{row.path}.ids", kind)
            offsets = _mapped(store, f"{row.path}.offsets", "<i8")
            doc_ids = np.array(_mapped(store, f"{row.path}.docs", "<i8"))
            yield pd.DataFrame({
                "doc_id": pd.array(doc_ids, dtype="Int64").copy() if (doc_ids != NO_ID).all()
                else pd.array([None if i == NO_ID else i for i in doc_ids.tolist()], dtype="Int64"),
                "start": row.base + offsets[:-1], "n_tokens": np.diff(offsets),
                "ids_crc32": [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]})

    spread = shards.repartition("shard").select("path", "base")
    return spread.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
