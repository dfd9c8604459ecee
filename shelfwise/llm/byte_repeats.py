"""Removing repeated byte strings with induced suffix sorting.

As in induced sorting, only chosen suffixes are compared directly, and the order
of the others follows from them.  The chosen ones (anchors) start where the hash
of the next ``SEED`` bytes is smallest within a string of ``length`` bytes; equal
strings have their anchor at the same place.

1. Anchors are named by their seed and sorted by name in groups that Spark
   shuffles through disk.  Names that occur once are final.  Among equal names,
   anchors whose whole surroundings are equal are repeats of the first.
2. Only names with different surroundings recur.  Their suffix tuples (name,
   bytes around the anchor) are sorted again, with the lengths of common
   prefixes between neighbours; the strings that start before an anchor are
   then ordered byte by byte from the order at the anchor.

Seeds and surroundings are compared by 64-bit hashes within a group, the tuples
of the second step by their bytes.  Documents are ordered by id, null last, and
then by a hash of the text; strings never cross documents.  Only rows equal in
both are taken for copies of one document.  Null and short texts lose nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm import blocks as B

LENGTH = 100
SEED = 32
PLACE_BITS = np.uint64(30)
ANCHOR = np.dtype([("name", "<u8"), ("place", "<u4"), ("before", "u1"), ("after", "u1")])


def byte_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every ``length`` consecutive bytes, put together from runs of doubling length."""
    runs, size = data.astype("u8") + np.uint64(1), 1
    out, done = None, 0
    while True:
        if length & size:
            n = len(data) - length + 1
            part = runs[done:done + n]
            out = part.copy() if out is None else B.mixed(out) + part
            done += size
        if done == length:
            return B.mixed(out)
        runs = B.mixed(runs[:-size] * B.MIX + runs[size:])
        size *= 2


def anchors(ids: np.ndarray, texts: list[bytes], length: int) -> dict[str, np.ndarray] | None:
    """Anchors of all strings of ``length`` bytes in a block of texts, in text order.

    ``owner`` is the text, ``place`` the anchor's place in it; the strings with
    that anchor start from ``before`` bytes before it to ``after`` bytes before it.
    """
    data = np.frombuffer(b"".join(texts), dtype="u1")
    sizes = np.array([len(t) for t in texts], dtype="i8")
    at = B.inside(sizes, length)
    if not len(at):
        return None
    seeds = byte_hashes(data, SEED)
    low = (seeds >> PLACE_BITS << PLACE_BITS) | np.arange(len(seeds), dtype="u8")
    width, reach = length - SEED + 1, 1
    while 2 * reach <= width:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    if reach < width:
        low = np.minimum(low[:reach - width], low[width - reach:])
    anchor = (low[at] & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype("i8")
    owner = np.repeat(np.arange(len(texts)), sizes)[at]
    heads = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0))
    tails = np.append(heads[1:], len(at)) - 1
    first, last, anchor, owner = at[heads], at[tails], anchor[heads], owner[heads]
    strings = byte_hashes(data, length)
    before, after = anchor - first, anchor - last
    around = B.mixed(B.mixed(strings[first]) + strings[last] + (before * 256 + after).astype("u8"))
    return {"name": seeds[anchor], "around": around, "owner": owner, "before": before, "after": after,
            "place": anchor - (np.cumsum(sizes) - sizes)[owner]}


def firsts(keys: np.ndarray, texts: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether each entry is the earliest of its key, or the same place in a copy of that text."""
    order = np.lexsort((places, texts, keys))
    heads = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
    first = np.repeat(order[heads], np.diff(heads, append=len(order)))
    out = np.empty(len(keys), dtype=bool)
    out[order] = (texts[order] == texts[first]) & (places[order] == places[first])
    return out


def induced_repeats(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """Strings around the anchors of a group that also start earlier: ``doc``, ``mark`` and string ``start``."""
    rows = rows.sort_values(["doc", "mark", "place"], kind="stable").drop_duplicates(["doc", "mark", "place"])
    names, doc, mark, place = (rows[c].to_numpy() for c in ("name", "doc", "mark", "place"))
    before, after = (rows[c].to_numpy("i8") for c in ("before", "after"))
    left = length - SEED
    around = np.frombuffer(b"".join(rows["bytes"]), dtype="u1").reshape(len(rows), left + length)
    # order of the suffixes at the anchors, with common prefixes of neighbours
    right = np.ascontiguousarray(around[:, left:])
    words = np.pad(right, ((0, 0), (0, -length % 8))).view(">u8")  # eight bytes at a time, in byte order
    order = np.lexsort((*words.T[::-1], names))
    differs = right[order[1:]] != right[order[:-1]]
    common = np.where(differs.any(axis=1), differs.argmax(axis=1), length)
    common[names[order[1:]] != names[order[:-1]]] = -1
    behind = np.zeros(len(rows), dtype="i8")  # classes of equal bytes before the anchor
    found = []
    for back in range(left + 1):
        if back:
            behind = np.unique(behind * 256 + around[:, left - back], return_inverse=True)[1]
        ahead = np.empty(len(rows), dtype="i8")
        ahead[order] = np.cumsum(np.r_[0, common < length - back])
        own = np.flatnonzero((after <= back) & (back <= before))
        _, first, kind = np.unique(behind[own] * len(rows) + ahead[own], return_index=True, return_inverse=True)
        again = own[first[kind] != np.arange(len(own))]
        found.append((doc[again], mark[again], place[again] - back))
    return pd.DataFrame({c: np.concatenate(values) for c, values in zip(("doc", "mark", "start"), zip(*found))})


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc, mark, spans``: by id and hash of a text, lists of byte runs covered by strings that also start earlier."""
    texts = B.raw_texts(docs)
    groups = B.shuffle_groups(docs)

    def name(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for number, (ids, raws) in enumerate(B.blocks(batches)):
            found = anchors(ids, raws, length)
            if found is None:
                continue
            owner = found["owner"]
            key = B.mixed(found["name"] + B.mixed(found["around"]))
            marks = B.text_marks(raws)
            known = ~firsts(key, B.key_ranks(ids, marks)[owner], found["place"])  # repeats within the block
            block = TaskContext.get().partitionId() << 24 | number
            group = np.where(known, groups + block % groups, (found["name"] % np.uint64(groups)).astype("i8"))
            order = np.argsort(group, kind="stable")
            cuts = np.flatnonzero(np.diff(group[order], prepend=-1, append=-1))
            for a, b in zip(cuts[:-1], cuts[1:]):
                at = order[a:b]
                heads = np.flatnonzero(np.diff(owner[at], prepend=-1))
                yield pd.DataFrame({
                    "group": [int(group[at[0]] % groups)], "block": [block], "known": [bool(known[at[0]])],
                    "names": [b"" if known[at[0]] else found["name"][at].tobytes()],
                    "around": [b"" if known[at[0]] else found["around"][at].tobytes()],
                    "ids": [np.diff(ids[owner[at[heads]]], prepend=0).tobytes()],
                    "marks": [marks[owner[at[heads]]].tobytes()],
                    "counts": [B.pack(np.diff(heads, append=len(at)))], "places": [B.pack(found["place"][at])],
                    "reach": [np.stack([found["before"][at], found["after"][at]]).astype("u1").tobytes()]})

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        """Repeats among equal names, and the anchors that the second step has to sort."""
        counts = [B.unpack(c) for c in rows["counts"]]
        doc_ids, doc_marks = [np.cumsum(np.frombuffer(i, dtype="i8")) for i in rows["ids"]], [np.frombuffer(m, dtype="i8") for m in rows["marks"]]
        ranks = np.split(B.key_ranks(np.concatenate(doc_ids), np.concatenate(doc_marks)), np.cumsum([len(c) for c in counts])[:-1])
        ids, marks, texts = ([np.repeat(v, c) for v, c in zip(column, counts)] for column in (doc_ids, doc_marks, ranks))
        sizes = [len(i) for i in ids]
        places = [B.unpack(p).astype("i8") for p in rows["places"]]
        reach = [np.frombuffer(r, dtype="u1").reshape(2, -1) for r in rows["reach"]]
        repeated, unsettled = [np.ones(n, dtype=bool) for n in sizes], [np.zeros(n, dtype=bool) for n in sizes]
        names = [np.frombuffer(n, dtype="u8") for n in rows["names"]]
        part = [k for k, known in enumerate(rows["known"]) if not known]
        if part:
            all_names = np.concatenate([names[k] for k in part])
            around = np.frombuffer(b"".join(rows["around"].iloc[k] for k in part), dtype="u8")
            first = firsts(B.mixed(all_names + B.mixed(around)), np.concatenate([texts[k] for k in part]),
                           np.concatenate([places[k] for k in part]))
            _, kind = np.unique(all_names, return_inverse=True)
            several = first & (np.bincount(kind, first)[kind] > 1)
            ends = np.cumsum([sizes[k] for k in part])[:-1]
            for k, again, more in zip(part, np.split(~first, ends), np.split(several, ends)):
                repeated[k], unsettled[k] = again, more
        out = []
        for k, block in enumerate(rows["block"]):
            r, u = repeated[k], unsettled[k]
            if r.any() or u.any():
                again = np.stack([places[k][r] - reach[k][0][r], places[k][r] - reach[k][1][r] + length])
                more = np.zeros(int(u.sum()), dtype=ANCHOR)
                if len(more):
                    more["name"], more["place"] = names[k][u], places[k][u]
                    more["before"], more["after"] = reach[k][0][u], reach[k][1][u]
                out.append((block, ids[k][r].tobytes(), marks[k][r].tobytes(), B.pack(again.ravel()), ids[k][u].tobytes(),
                            marks[k][u].tobytes(), more.tobytes()))
        return pd.DataFrame(out, columns=["block", "ids", "marks", "runs", "open_ids", "open_marks", "open"])

    def by_document(rows: pd.DataFrame) -> pd.DataFrame:
        ids, marks, open_ids, open_marks = (np.concatenate([np.frombuffer(i, dtype="i8") for i in rows[c]])
                                            for c in ("ids", "marks", "open_ids", "open_marks"))
        runs = np.concatenate([B.unpack(r).reshape(2, -1).astype("i8") for r in rows["runs"]], axis=1)
        more = np.concatenate([np.frombuffer(o, dtype=ANCHOR) for o in rows["open"]])
        all_ids, all_marks = np.concatenate([ids, open_ids]), np.concatenate([marks, open_marks])
        text = B.key_ranks(all_ids, all_marks)
        _, example = np.unique(text, return_index=True)
        text, open_text = text[:len(ids)], text[len(ids):]
        order, late = np.lexsort((runs[0], text)), np.argsort(open_text, kind="stable")
        text, runs, open_text, more = text[order], runs[:, order], open_text[late], more[late]
        out = []
        for k, (doc, mark) in enumerate(zip(all_ids[example].tolist(), all_marks[example].tolist())):
            a, b = np.searchsorted(text, k), np.searchsorted(text, k, side="right")
            c, d = np.searchsorted(open_text, k), np.searchsorted(open_text, k, side="right")
            out.append((doc, mark, np.ascontiguousarray(join_runs(runs[:, a:b])).tobytes(), more[c:d].tobytes()))
        return pd.DataFrame(out, columns=["doc", "mark", "spans", "open"])

    named = (texts.mapInPandas(name, "group long, block long, known boolean, names binary, around binary, ids binary, "
                                     "marks binary, counts binary, places binary, reach binary")
             .groupBy("group").applyInPandas(settle, "block long, ids binary, marks binary, runs binary, "
                                                    "open_ids binary, open_marks binary, open binary"))
    settled = B.stored(named.groupBy("block").applyInPandas(by_document, "doc long, mark long, spans binary, open binary"), "anchors")

    def tuples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        left = length - SEED
        for batch in batches:
            for doc, mark, raw, more in zip(batch["doc"], batch["mark"], batch["raw"], batch["open"]):
                rows = np.frombuffer(more, dtype=ANCHOR)
                padded = bytes(left) + raw + bytes(length)
                places = rows["place"].astype("i8")
                yield pd.DataFrame({"group": (rows["name"] % np.uint64(groups)).astype("i8"), "name": rows["name"].view("i8"),
                                    "doc": doc, "mark": mark, "place": places, "before": rows["before"].astype("i4"),
                                    "after": rows["after"].astype("i4"),
                                    "bytes": [padded[p:p + left + length] for p in places.tolist()]})

    def windows(rows: pd.DataFrame) -> pd.DataFrame:
        found = induced_repeats(rows, length).sort_values(["doc", "mark", "start"])
        doc, mark, start = (found[c].to_numpy() for c in ("doc", "mark", "start"))
        heads = np.flatnonzero((np.diff(doc, prepend=~doc[:1]) != 0) | (np.diff(mark, prepend=~mark[:1]) != 0))
        return pd.DataFrame({"doc": doc[heads], "mark": mark[heads], "spans": [B.cover(s, length).tobytes()
                                                          for s in np.split(start, heads[1:])] if len(doc) else []})

    recurring = (settled.where(F.length("open") > 0).select("doc", "mark", "open")
                 .join(texts.withColumn("mark", F.xxhash64("raw")), ["doc", "mark"])
                 .mapInPandas(tuples, "group long, name long, doc long, mark long, place long, before int, after int, bytes binary")
                 .groupBy("group").applyInPandas(windows, "doc long, mark long, spans binary"))
    return (settled.select("doc", "mark", "spans").where(F.length("spans") > 0).union(recurring)
            .groupBy("doc", "mark").agg(F.collect_list("spans").alias("spans")))


def join_runs(runs: np.ndarray) -> np.ndarray:
    """Runs ``(start, end)`` as rows, with touching ones joined; ``runs`` has sorted starts and their ends."""
    if not runs.shape[1]:
        return np.empty((0, 2), dtype="i8")
    ends = np.maximum.accumulate(runs[1])
    cuts = np.flatnonzero(runs[0][1:] > ends[:-1])
    return np.stack([runs[0][np.r_[0, cuts + 1]], ends[np.r_[cuts, len(ends) - 1]]], axis=1)


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, kept, n_bytes, n_removed, n_spans``: ``kept`` is what is left of each text, in bytes."""
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for raws, spans in batches:
            out = []
            for raw, found in zip(raws, spans):
                parts, at, n = [], 0, 0
                if found is not None:
                    runs = np.concatenate([np.frombuffer(f, dtype="i8").reshape(-1, 2) for f in found])
                    runs = join_runs(runs[np.argsort(runs[:, 0], kind="stable")].T)
                    n = len(runs)
                    for a, b in runs.tolist():
                        parts.append(raw[at:a])
                        at = b
                kept = b"".join([*parts, raw[at:]])
                out.append((kept, len(raw), len(raw) - len(kept), n))
            yield pd.DataFrame(out, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    cut_out = F.pandas_udf(cut, "kept binary, n_bytes long, n_removed long, n_spans long")
    spans = repeated_spans(docs, length).withColumnsRenamed({"doc": "_doc", "mark": "_mark"})
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    joined = (docs.select("doc_id", "text", B.doc_key().alias("_doc"), F.xxhash64(raw).alias("_mark"))
              .join(spans, ["_doc", "_mark"], "left"))
    return joined.select("doc_id", cut_out(raw, F.col("spans")).alias("c")).select("doc_id", "c.*")
