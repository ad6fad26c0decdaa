"""Removal of long repeated passages, byte for byte, with suffix arrays.

Every string of 400 bytes that starts at two places of the corpus is a repeat, and all bytes
inside repeats go. Strings that could be equal are brought together first, as a suffix array
over everything would need one task:

1. The key of a 400-byte string is the smallest hash of the short strings in it, so equal
   strings have equal keys. Neighbouring starts mostly share theirs; such a run of starts, with
   the text that it spans, is a chunk.
2. Equal chunks are repeats as they stand. Of each text under a key with different chunks, one
   copy goes to a shard of bounded size.
3. Each shard sorts its suffixes by Larsson-Sadakane refinement and measures the common
   prefixes of neighbours by Kasai's rule. A key with more chunks than a shard takes is spread
   over several, whose sorted strings are then merged by binary search.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.texts import byte_hashes, map_texts, read_table, stored

LENGTH = 400
#: Length of the short strings whose smallest hash is the key.
GRAM = 64
#: Starts in one chunk at most; text that repeats with a short period has long runs.
LONGEST_RUN = 2000
#: Chunks in a shard, on average, each of one and a half lengths; longer ones count for more. Sorting
#: takes some 100 times a shard's bytes, in every Python worker.
SHARD_CHUNKS = 1000

ROW = ["row1", "row2"]  # what identifies a document: two hashes of its id and text


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    return np.minimum(values[: len(values) - (width - span)], values[width - span :])


def chunks(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """Runs of starts that share a key: row, key, mark (a digest of the text), first, last, and
    ``periodic``, whether the run's text can hold one string twice."""

    def cut(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> dict:
        width, n = length - gram + 1, len(data) - length + 1
        if n <= 0:
            return {k: [] for k in ("row1", "row2", "key", "mark", "first", "last", "periodic")}
        hashes = byte_hashes(data, gram)
        keys = _sliding_minimum(hashes, width)
        stop = offsets[1:] - length  # last start in each text
        begin = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        begin = begin[begin <= stop[np.searchsorted(offsets, begin, "right") - 1]]
        begin = np.union1d(begin, offsets[:-1][stop >= offsets[:-1]])
        own = np.searchsorted(offsets, begin, "right") - 1
        last = np.minimum(np.append(begin[1:], len(data)) - 1, stop[own])
        long = last - begin >= LONGEST_RUN
        more = [np.arange(a + LONGEST_RUN, b + 1, LONGEST_RUN) for a, b in zip(begin[long], last[long], strict=True)]
        first = np.sort(np.concatenate([begin, *more]))
        own = np.searchsorted(offsets, first, "right") - 1
        last = np.minimum(np.append(first[1:], len(data)) - 1, stop[own])
        view = memoryview(np.ascontiguousarray(data))
        ranges = list(zip(first.tolist(), last.tolist(), strict=True))
        grams, wanted = hashes.tobytes(), [k.to_bytes(8, "little") for k in keys[first].tolist()]
        return {
            "row1": rows.column("row1").to_numpy()[own], "row2": rows.column("row2").to_numpy()[own],
            "key": keys[first].view(np.int64),
            "mark": [hashlib.md5(view[a : b + length], usedforsecurity=False).digest() for a, b in ranges],
            "first": first - offsets[own], "last": last - offsets[own],
            "periodic": [grams.count(k, 8 * a, 8 * (b + width)) > 1 for k, (a, b) in zip(wanted, ranges, strict=True)],
        }

    return map_texts(docs, cut, "row1 long, row2 int, key long, mark binary, first int, last int, periodic boolean")


#: Bytes that one number holds, with room for a mark of the text's end.
HEAD = 7


def heads(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The next seven bytes from each position on as one number, and where each text begins.

    Each text has one more position, its end, which comes before all bytes.
    """
    offsets = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))
    symbols = np.frombuffer(b"\0".join(texts) + bytes(1 + HEAD), np.uint8).astype(np.uint64) + np.uint64(1)
    symbols[offsets[1:] - 1] = 0
    symbols[offsets[-1] :] = 0
    out, going = np.zeros(offsets[-1], np.uint64), np.ones(offsets[-1], bool)
    for k in range(HEAD):
        following = symbols[k : k + len(out)]
        going &= following > 0
        out = (out << np.uint64(9)) | following * going
    return out, offsets


def suffix_array(head: np.ndarray) -> np.ndarray:
    """Order of all suffixes of the texts behind ``heads``, each ending with its text.

    Larsson-Sadakane: order by the first bytes, then double the depth, sorting anew only
    groups that are still equal. Ends of texts differ, by the texts' order; so what is equal
    to the depth reached does not reach beyond its text.
    """
    n = len(head)
    order = np.argsort(head, kind="stable")
    rank = np.empty(n, np.int64)  # place of the first suffix of each one's group

    def number(places: np.ndarray, own: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank the suffixes ``own`` at these places by groups; return those in groups of two and more."""
        begin = np.flatnonzero(new)
        sizes = np.diff(np.append(begin, len(new)))
        rank[own] = np.repeat(places[begin], sizes)
        still = np.repeat(sizes > 1, sizes)
        return places[still], own[still]

    ordered = head[order]
    new = (ordered & np.uint64(511)) == 0  # reaches its text's end
    new[1:] |= ordered[1:] != ordered[:-1]
    new[:1] = True
    (places, own), depth = number(np.arange(n), order, new), HEAD
    while places.size:
        keys = rank[own] * n + rank[own + depth]
        sorting = np.argsort(keys)
        own, keys = own[sorting], keys[sorting]
        order[places] = own
        new = np.ones(len(own), bool)
        new[1:] = keys[1:] != keys[:-1]
        (places, own), depth = number(places, own, new), 2 * depth
    return order


def common_prefixes(head: np.ndarray, order: np.ndarray, offsets: np.ndarray, counts: np.ndarray, cap: int) -> np.ndarray:
    """Common prefix, up to ``cap``, of the first ``counts`` suffixes of each text with those before them.

    Kasai: a suffix shares at most one byte less than the suffix one byte earlier did. All
    texts advance together, and compare seven bytes at once.
    """
    ends = np.repeat(offsets[1:] - 1, np.diff(offsets))
    before = np.full(len(head), -1)
    before[order[1:]] = order[:-1]
    shared, length = np.zeros(len(head), np.int64), np.zeros(len(counts), np.int64)
    top = np.uint64(9 * (HEAD - 1))
    for step in range(int(counts.max(initial=0))):
        live = np.flatnonzero(counts > step)
        i = offsets[live] + step
        j = before[i]
        room = np.where(j >= 0, np.minimum(np.minimum(ends[i] - i, ends[j] - j), cap), 0)
        same = np.minimum(np.maximum(length[live] - 1, 0), room)
        for width in (HEAD, 1):
            going = np.flatnonzero(same < room)
            while going.size:
                x, y = head[i[going] + same[going]], head[j[going] + same[going]]
                going = going[x == y if width == HEAD else (x >> top) == (y >> top)]
                same[going] += width
                going = going[same[going] < room[going]]
        length[live] = shared[i] = np.minimum(same, room)
    return shared


def _ranges(flags: np.ndarray) -> list[dict]:
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.astype(np.int8), [0]))))
    return [{"a": int(a), "b": int(b) - 1} for a, b in zip(edges[::2], edges[1::2], strict=True)]


_FOUND = "key long, mark binary, spans array<struct<a:int,b:int>>, slice int, part int, strings binary, starts binary"


def _search_shard(length: int):
    """Repeated strings among a shard's chunks; those of a key in several shards also by their hashes."""

    def search(table: pa.Table) -> pa.Table:
        texts = table.column("text").to_pylist()
        head, offsets = heads(texts)
        counts = np.array([len(t) - length + 1 for t in texts])
        order = suffix_array(head)
        shared = common_prefixes(head, order, offsets, counts, length)
        again = np.flatnonzero(shared[order] >= length)
        twice = np.zeros(len(head), bool)
        twice[order[again]] = twice[order[again - 1]] = True
        out = defaultdict(list)
        parts = table.column("parts").to_pylist()
        strings = byte_hashes(np.frombuffer(b"\0".join(texts), np.uint8), length) if max(parts) > 1 else None
        for row, (a, n, p) in enumerate(zip(offsets[:-1], counts, parts, strict=True)):
            common = {k: table.column(k)[row].as_py() for k in ("key", "mark", "part")}
            spans = _ranges(twice[a : a + n])
            values = [common | {"spans": spans}] if spans else []
            if p > 1:
                slices = (strings[a : a + n] >> np.uint64(20)) % np.uint64(p)
                for s in np.unique(slices):
                    at = np.flatnonzero(slices == s)
                    values.append(common | {
                        "slice": int(s), "strings": strings[a + at].tobytes(), "starts": at.astype(np.int32).tobytes()
                    })
            for found in values:
                for k in _FIELDS:
                    out[k].append(found.get(k))
        return _as_found(out)

    return search


_FIELDS = ("key", "mark", "spans", "slice", "part", "strings", "starts")


def _as_found(out: dict) -> pa.Table:
    span = pa.struct([("a", pa.int32()), ("b", pa.int32())])
    kinds = {
        "key": pa.int64(), "mark": pa.binary(), "spans": pa.list_(span), "slice": pa.int32(), "part": pa.int32(),
        "strings": pa.binary(), "starts": pa.binary(),
    }
    return pa.table({k: pa.array(out.get(k, []), kind) for k, kind in kinds.items()})


def _merge_shards(table: pa.Table) -> pa.Table:
    """Strings of one key and slice that occur in more than one shard."""
    strings = [np.frombuffer(x, np.uint64) for x in table.column("strings").to_pylist()]
    parts = np.repeat(table.column("part").to_numpy(), [len(x) for x in strings])
    together = np.concatenate(strings)
    found = np.zeros(len(together), bool)
    shards = {p: np.sort(together[parts == p]) for p in np.unique(parts)}
    low, high = np.full(len(together), 2**31), np.full(len(together), -1)
    for p, own in shards.items():
        near = np.minimum(np.searchsorted(own, together), len(own) - 1)
        held = own[near] == together
        low[held], high[held] = np.minimum(low[held], p), np.maximum(high[held], p)
    found = low < high
    out, at = defaultdict(list), 0
    for row, own in enumerate(strings):
        starts = np.frombuffer(table.column("starts")[row].as_py(), np.int32)[found[at : at + len(own)]]
        at += len(own)
        if len(starts):
            flags = np.zeros(starts.max() + 1, bool)
            flags[starts] = True
            for k, v in {"key": table.column("key")[row].as_py(), "mark": table.column("mark")[row].as_py(), "spans": _ranges(flags)}.items():
                out[k].append(v)
    for k in ("slice", "part", "strings", "starts"):
        out[k] = [None] * len(out["key"])
    return _as_found(out)


def repeated_spans(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """Per document (``row1``, ``row2``) the ranges of starts of strings that start elsewhere too."""
    runs = chunks(docs, length, gram)  # read twice, as finding them again costs less than keeping them
    kinds = runs.groupBy("key", "mark").agg(
        F.count("*").alias("copies"), F.max("periodic").alias("periodic"),
        F.min(F.struct(*ROW, "first", "last")).alias("sample"),
    )
    # A sample is never null; with the same columns on both sides, Spark finds the kinds once.
    size = F.col("sample.last") - F.col("sample.first") + length
    keys = kinds.groupBy("key").agg(F.count("*").alias("variants"), F.sum(size).alias("bytes"), F.max(F.col("periodic") | (F.col("copies") > 1) | F.col("sample").isNull()).alias("some"))
    kinds = stored(kinds.join(keys.where("variants > 1 OR some"), "key").drop("some"))
    whole = kinds.where("copies > 1").select(
        "key", "mark", F.array(F.struct(F.lit(0).alias("a"), (F.col("sample.last") - F.col("sample.first")).alias("b"))).alias("spans")
    )

    compared = kinds.where("variants > 1 OR periodic")
    shard_bytes = SHARD_CHUNKS * length * 3 // 2
    shards = 1 + (compared.agg(F.sum(size)).first()[0] or 0) // shard_bytes
    parts = (1 + F.col("bytes") / shard_bytes).cast("int")
    wanted = compared.select(
        "sample.row1", "sample.row2",
        F.struct("key", "mark", "sample.first", "sample.last", parts.alias("parts")).alias("chunk"),
    ).groupBy(*ROW).agg(F.collect_list("chunk").alias("chunks"))

    def slices(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> dict:
        out = defaultdict(list)
        for at, own in zip(offsets[:-1], rows.column("chunks").to_pylist(), strict=True):
            for c in own:
                out["text"].append(data[at + c["first"] : at + c["last"] + length].tobytes())
                for k in ("key", "mark", "parts"):
                    out[k].append(c[k])
        return {k: out[k] for k in ("key", "mark", "parts", "text")}

    texts = map_texts(docs.join(wanted, ROW), slices, "key long, mark binary, parts int, text binary")
    spread = texts.select(
        "*", F.pmod(F.xxhash64("mark"), F.col("parts")).cast("int").alias("part"),
        F.when(F.col("parts") > 1, F.col("key")).otherwise(F.pmod("key", F.lit(shards))).alias("shard"),
    )
    found = stored(spread.groupBy("shard", "part", F.col("parts") > 1).applyInArrow(_search_shard(length), _FOUND))
    across = found.where("strings IS NOT NULL").groupBy("key", "slice").applyInArrow(_merge_shards, _FOUND)
    spans = whole.union(found.union(across).where(F.size("spans") > 0).select("key", "mark", "spans"))
    return (
        runs.join(stored(spans), ["key", "mark"])
        .select(*ROW, F.transform("spans", lambda s: F.struct((s["a"] + F.col("first")).alias("a"), (s["b"] + F.col("first")).alias("b"))).alias("spans"))
        .groupBy(*ROW).agg(F.flatten(F.collect_list("spans")).alias("spans"))
    )


def remove_repeats(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """Cut every byte inside a ``length``-byte string that starts anywhere else in the corpus.

    Takes ``doc_id`` and ``text``; a null text is empty. Returns doc_id, ``kept`` (the bytes
    that stay, which can end inside a character), n_bytes, n_removed and n_spans (runs of
    removed bytes). Rows that are repeated are copies of each other.
    """
    docs = docs.select(
        F.xxhash64("doc_id", "text").alias("row1"), F.hash("doc_id", "text").alias("row2"),
        F.col("doc_id").cast("long").alias("doc_id"), "text",
    )
    spans = repeated_spans(docs.select(*ROW, "text"), length, gram)

    def cut(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> dict:
        edges = np.zeros(len(data) + 1, np.int64)
        lists = rows.column("spans")
        owner = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()) * lists.is_valid().to_numpy(zero_copy_only=False))
        both = lists.flatten()
        np.add.at(edges, both.field("a").to_numpy() + offsets[owner], 1)
        np.add.at(edges, both.field("b").to_numpy() + offsets[owner] + length, -1)
        gone = np.cumsum(edges[:-1]) > 0
        out = defaultdict(list)
        for a, b in zip(offsets[:-1], offsets[1:], strict=True):
            own = gone[a:b]
            out["kept"].append(data[a:b][~own].tobytes())
            out["n_bytes"].append(b - a)
            out["n_removed"].append(np.count_nonzero(own))
            out["n_spans"].append(np.count_nonzero(own[1:] & ~own[:-1]) + int(own[:1].any()))
        return {"doc_id": rows.column("doc_id"), **{k: out[k] for k in ("kept", "n_bytes", "n_removed", "n_spans")}}

    return map_texts(
        docs.join(spans, ROW, "left").select("doc_id", "text", "spans"), cut,
        "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long",
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once repeated passages are cut.

    ``text`` is the rest as text. Where a cut went through a character, U+FFFD stands for its other
    bytes; ``kept_sha256`` is of the bytes themselves.
    """
    found = remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )
