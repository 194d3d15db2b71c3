"""Passages that a document with a smaller id holds too, found by sorting suffixes and removed.

A passage is any run of 50 bytes. Equal passages must meet to be compared, so
each is dealt out by its anchor, the 24-byte substring with the smallest hash:
equal passages have equal anchors. Neighbouring passages mostly share one and
travel together as a stretch of text. Anchors that occur only once are told
apart first, by their hashes alone, so text that nothing repeats never travels.

Where stretches with one anchor differ, their suffixes are sorted deep-shallow:
multikey quicksort orders them to a shallow depth, and blind tries order the
groups that share a longer prefix.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soakwin.llm.common import documents, in_slices, written

SPAN = 50  # bytes of a passage
ANCHOR = 24
LONGEST = 200  # passages in a stretch; its bytes are counted in one byte
SHALLOW = 24  # bytes ordered by multikey quicksort
SLICE_BYTES = 4 << 20  # text of the documents that are handled together
BUCKET_BYTES = 8 << 20  # text for each bucket of anchors
COMMON = 1 << 16  # an anchor with more stretches has its passages dealt out one by one
NO_ID = np.iinfo(np.int64).max

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def scrambled(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * MULTIPLIER
    return (x ^ x >> np.uint64(29)) * MULTIPLIER


BYTE_HASH = scrambled(np.arange(1, 257, dtype=np.uint64))


def anchors(body: np.ndarray) -> np.ndarray:
    """For every passage of ``body`` the smallest hash of its substrings of ``ANCHOR`` bytes."""
    out = np.empty(max(0, len(body) - SPAN + 1), np.uint64)
    with np.errstate(over="ignore"):
        for lo in range(0, len(out), 1 << 15):  # so much stays in a core's cache
            hashes, power, width, halves = BYTE_HASH[body[lo:lo + (1 << 15) + SPAN - 1]], MULTIPLIER, 1, {}
            while 2 * width <= ANCHOR:
                hashes = hashes[:-width] * power + hashes[width:]
                width, power = 2 * width, power * power
                halves[width] = hashes, power
            for part in sorted(halves, reverse=True):
                if part <= ANCHOR - width:
                    hashes = hashes[:len(hashes) - part] * halves[part][1] + halves[part][0][width:]
                    width += part
            least, width = hashes, 1
            places = SPAN - ANCHOR + 1
            while 2 * width <= places:
                least, width = np.minimum(least[:-width], least[width:]), 2 * width
            rest = places - width
            out[lo:lo + (1 << 15)] = np.minimum(least[:len(least) - rest], least[rest:])
    return out


def stretches(body: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of passages with one anchor, none across documents: first passage, one past the last, document, key.

    ``ends`` holds where each document of ``body`` ends.
    """
    least = anchors(body)
    last, begins = len(least), np.concatenate([np.zeros(1, np.int64), ends[:-1]])
    outside = np.maximum(begins, ends - SPAN + 1)  # from here on a passage would leave its document
    cut = np.ones(last, bool)
    np.not_equal(least[1:], least[:-1], out=cut[1:])
    for places in (begins, outside):
        cut[places[places < last]] = True
    starts = np.flatnonzero(cut)
    stops, doc = np.append(starts[1:], last)[:len(starts)], np.searchsorted(ends, starts, "right")
    inside = starts < outside[doc]
    starts, stops, doc = starts[inside], stops[inside], doc[inside]
    pieces = -(-(stops - starts) // LONGEST)
    if len(starts) and pieces.max() > 1:  # text that repeats itself keeps its anchor for long
        step = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts, stops, doc = np.repeat(starts, pieces) + LONGEST * step, np.repeat(stops, pieces), np.repeat(doc, pieces)
        stops = np.minimum(stops, starts + LONGEST)
    return starts, stops, doc, scrambled(least[starts])


def words_at(body: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number that sorts like them."""
    return np.ndarray((len(body) - 7,), ">u8", body, 0, (1,))[places].astype(np.uint64)


class BlindTrie:
    """Orders strings of one length; a node knows only where its strings differ first, not what they share before."""

    def __init__(self, text: bytes, member: int):
        self.root: list = [None, text, [member]]  # a leaf: None, its string, its members; a node: place, children, None

    def add(self, text: bytes, member: int) -> None:
        node, path = self.root, []
        while node[0] is not None:
            path.append(node)
            node = node[1].get(text[node[0]]) or next(iter(node[1].values()))
        if node[1] == text:
            node[2].append(member)
            return
        other = node[1]
        differ = next(i for i, (x, y) in enumerate(zip(text, other)) if x != y)
        leaf = [None, text, [member]]
        above = None
        for node in path:
            if node[0] >= differ:
                break
            above = node
        node = above[1][text[above[0]]] if above else self.root
        if node[0] == differ:
            node[1][text[differ]] = leaf
        else:
            split = [differ, {other[differ]: node, text[differ]: leaf}, None]
            if above:
                above[1][text[above[0]]] = split
            else:
                self.root = split

    def ordered(self):
        """The members of equal strings, in the strings' order."""
        stack = [self.root]
        while stack:
            node = stack.pop()
            if node[0] is None:
                yield node[2]
            else:
                stack += [node[1][c] for c in sorted(node[1], reverse=True)]


def sorted_suffixes(body: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of the suffixes at ``places`` by their first ``SPAN`` bytes, and a mark where each new string begins.

    At least ``SPAN`` bytes follow every place.
    """
    order, tied, group = np.arange(len(places)), np.arange(len(places)), np.zeros(len(places), np.int64)
    new = np.zeros(len(places), bool)
    new[:1] = True
    for depth in range(0, SHALLOW, 8):  # a key of the quicksort is eight bytes
        if not len(tied):
            return order, new
        key = words_at(body, places[order[tied]] + depth)
        by_key = np.lexsort((key, group[tied])) if depth else np.argsort(key)
        order[tied], key = order[tied][by_key], key[by_key]
        new[tied[1:]] |= key[1:] != key[:-1]
        group = np.cumsum(new)
        sizes = np.bincount(group)
        tied = np.flatnonzero(sizes[group] > 1)
    # What is left shares a long prefix. Groups that agree to the end are in order already.
    firsts = np.flatnonzero(new)[group[tied] - 1]
    same = np.ones(len(tied), bool)
    for depth in (*range(SHALLOW, SPAN - 8, 8), SPAN - 8):
        same &= words_at(body, places[order[tied]] + depth) == words_at(body, places[order[firsts]] + depth)
    text = body.tobytes()
    for first in np.unique(firsts[~same]).tolist():
        size = int(sizes[group[first]])
        members = order[first:first + size].tolist()
        suffixes = [text[p + SHALLOW:p + SPAN] for p in places[members].tolist()]
        trie = BlindTrie(suffixes[0], members[0])
        for suffix, member in zip(suffixes[1:], members[1:]):
            trie.add(suffix, member)
        at = first
        for equal in trie.ordered():
            order[at:at + len(equal)] = equal
            new[at] = True
            at += len(equal)
    return order, new


def earliest_holders(texts: list[bytes], held_by: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every passage of distinct stretches the smallest id of a document that holds it; how many each stretch has."""
    body = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    begins, counts = np.cumsum(lengths) - lengths, lengths - SPAN + 1
    earliest = np.repeat(held_by, counts)
    _, anchor, times = np.unique(anchors(body)[begins], return_inverse=True, return_counts=True)
    some = np.flatnonzero(times[anchor] > 1)
    if len(some):
        n, at = counts[some], np.cumsum(counts) - counts
        step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        order, new = sorted_suffixes(body, np.repeat(begins[some], n) + step)
        firsts = np.flatnonzero(new)
        least = np.minimum.reduceat(np.repeat(held_by[some], n)[order], firsts)
        earliest[(np.repeat(at[some], n) + step)[order]] = np.repeat(least, np.diff(np.append(firsts, len(order))))
    return earliest, counts


def compressed(data: bytes | np.ndarray, level: int = 3) -> bytes:
    return pa.Codec("zstd", level).compress(data if isinstance(data, bytes) else data.tobytes(), asbytes=True)


def opened(data: bytes, kind: type = np.uint8) -> np.ndarray:
    return np.frombuffer(pa.CompressedInputStream(pa.BufferReader(data), "zstd").read(), kind)


SLICE = "slice long, size long, ids array<bigint>, ends binary, body binary"
PARTS = "slice long, bucket int, sizes binary, docs binary, body binary"


def _slices(batches):
    """Documents in slices of compressed text, numbered alike whenever a task runs again."""
    base = TaskContext.get().partitionId() << 32
    for n, part in enumerate(in_slices(batches, "text", SLICE_BYTES)):
        texts = part.column("text").to_pylist()
        ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
        yield pa.RecordBatch.from_arrays(
            [pa.array([base + n]), pa.array(ends[-1:]), pa.array([part.column("id").to_pylist()], pa.list_(pa.int64())), pa.array([ends.tobytes()]),
             pa.array([compressed(b"".join(texts), 7)])], ["slice", "size", "ids", "ends", "body"])


def _opened(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, ends and ids of a slice; missing ids are the largest."""
    ends = np.frombuffer(row["ends"], np.int64)
    return opened(row["body"]), ends, np.array([NO_ID if i is None else i for i in row["ids"]], np.int64)


def _rows(schema: list[str], rows: list[tuple]) -> pa.Table:
    kinds = {"slice": pa.int64(), "bucket": pa.int32()}
    return pa.table([pa.array(column, kinds.get(name, pa.binary())) for name, column in zip(schema, zip(*rows) if rows else [()] * len(schema))],
                    schema)


def _in_buckets(keys: np.ndarray, bits: int):
    """(bucket, from, to) of sorted keys: the first bits of a key are its bucket."""
    buckets, starts = np.unique(keys >> np.uint64(64 - bits), return_index=True)
    return zip(buckets.tolist(), starts.tolist(), [*starts[1:].tolist(), len(keys)])


def repeated_anchors(slices: DataFrame, bits: int, common: int) -> DataFrame:
    """(slice, bucket, marks): for each anchor of a slice, by key, whether it occurs once (0), again (1) or very often (2)."""

    def keys(batches):
        for batch in batches:
            for row in batch.to_pylist():
                body, ends, _ = _opened(row)
                found, times = np.unique(stretches(body, ends)[3], return_counts=True)
                # Five bytes tell a bucket's anchors apart well enough: a chance match costs time only.
                short = (found << np.uint64(bits)).astype(">u8").view(np.uint8).reshape(-1, 8)[:, :5]
                times = np.minimum(times, 255).astype(np.uint8)
                yield from _rows(["bucket", "slice", "anchors", "times"], [
                    (b, row["slice"], short[lo:hi].tobytes(), times[lo:hi].tobytes()) for b, lo, hi in _in_buckets(found, bits)]).to_batches()

    def mark(table: pa.Table) -> pa.Table:
        sent = [np.frombuffer(x, np.uint8).reshape(-1, 5) for x in table.column("anchors").to_pylist()]
        wide = np.zeros((sum(map(len, sent)), 8), np.uint8)
        wide[:, 3:] = np.concatenate(sent)
        _, anchor = np.unique(wide.view(">u8").ravel().astype(np.uint64), return_inverse=True)
        times = np.bincount(anchor, np.frombuffer(b"".join(table.column("times").to_pylist()), np.uint8))[anchor]
        marks = (times > 1).astype(np.uint8) + (times > common)
        cut = np.cumsum([len(x) for x in sent])[:-1]
        return pa.table([table.column("slice"), table.column("bucket"), pa.array([m.tobytes() for m in np.split(marks, cut)], pa.binary())],
                        ["slice", "bucket", "marks"])

    return slices.mapInArrow(keys, "bucket int, slice long, anchors binary, times binary").groupBy("bucket").applyInArrow(
        mark, "slice long, bucket int, marks binary")


def repeated_stretches(slices: DataFrame, marks: DataFrame, bits: int) -> DataFrame:
    """Each slice's distinct stretches with repeated anchors, by bucket, and in bucket -1 where they stand."""

    def gather(left: pa.Table, right: pa.Table) -> pa.Table:
        schema = ["slice", "bucket", "sizes", "docs", "body"]
        rows = sorted(right.to_pylist(), key=lambda r: r["bucket"])
        if not rows:
            return _rows(schema, [])
        row = left.to_pylist()[0]
        body, ends, ids = _opened(row)
        starts, stops, doc, key = stretches(body, ends)
        mark = np.frombuffer(b"".join(r["marks"] for r in rows), np.uint8)[np.unique(key, return_inverse=True)[1]]
        if (hot := mark == 2).any():
            # Its passages go one by one, each by its own hash, so that no bucket takes all of them.
            n = (stops - starts)[hot]
            each = np.repeat(starts[hot], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            own = np.zeros(len(each), np.uint64)
            for depth in (*range(0, SPAN - 8, 8), SPAN - 8):
                own = scrambled(own ^ words_at(body, each + depth))
            starts, stops, doc, key = (np.concatenate([x[mark == 1], y]) for x, y in (
                (starts, each), (stops, each + 1), (doc, np.repeat(doc[hot], n)), (key, own)))
        else:
            starts, stops, doc, key = (x[mark == 1] for x in (starts, stops, doc, key))
        # By bucket, then by id: of equal stretches the first one has the smallest id.
        order = np.lexsort((ids[doc], key >> np.uint64(64 - bits)))
        starts, stops, doc, key = (x[order] for x in (starts, stops, doc, key))
        text, known = body.tobytes(), {}
        which = np.array([known.setdefault(text[a:b], len(known)) for a, b in zip(starts.tolist(), (stops + SPAN - 1).tolist())], np.uint32)
        firsts = np.unique(which, return_index=True)[1]
        texts, held_by, key = list(known), ids[doc[firsts]], key[firsts]
        out = [(row["slice"], -1, *map(compressed, ((stops - starts).astype(np.uint8), starts.astype(np.uint32), which)))]
        for bucket, lo, hi in _in_buckets(key, bits):
            some = texts[lo:hi]
            out.append((row["slice"], bucket, *map(compressed, (bytes(map(len, some)), held_by[lo:hi], b"".join(some)))))
        return _rows(schema, out)

    return slices.groupBy("slice").cogroup(marks.groupBy("slice")).applyInArrow(gather, PARTS)


def _answered(table: pa.Table) -> pa.Table:
    """For the stretches of a bucket who held each passage first: pieces of a stretch, their lengths, the ids."""
    rows, known, which = table.to_pylist(), {}, []
    for row in rows:
        lengths, text = opened(row["sizes"]).astype(np.int64), opened(row["body"]).tobytes()
        ends = np.cumsum(lengths)
        which.append(np.array([known.setdefault(text[a:b], len(known)) for a, b in zip((ends - lengths).tolist(), ends.tolist())], np.int64))
    held_by = np.full(len(known), NO_ID)
    np.minimum.at(held_by, np.concatenate(which), np.concatenate([opened(r["docs"], np.int64) for r in rows]))
    earliest, counts = earliest_holders(list(known), held_by)
    begins = np.cumsum(counts) - counts
    new = np.ones(len(earliest), bool)
    new[1:] = earliest[1:] != earliest[:-1]
    new[begins] = True
    piece = np.flatnonzero(new)
    length = np.diff(np.append(piece, len(earliest))).astype(np.uint8)
    first, ids = np.searchsorted(piece, begins), earliest[piece]
    pieces = np.diff(np.append(first, len(piece)))
    out = []
    for row, some in zip(rows, which):
        n = pieces[some]
        at = np.repeat(first[some] - np.cumsum(n) + n, n) + np.arange(n.sum())
        out.append((row["slice"], row["bucket"], *map(compressed, (n.astype(np.uint8), ids[at], length[at]))))
    return _rows(["slice", "bucket", "sizes", "docs", "body"], out)


def _removed(left: pa.Table, right: pa.Table) -> pa.Table:
    """The documents of a slice without the passages that others held first."""
    row = left.to_pylist()[0]
    body, ends, ids = _opened(row)
    cover = np.zeros(len(body) + 1, np.int64)
    rows = sorted(right.to_pylist(), key=lambda r: r["bucket"])
    if len(rows) > 1:
        starts, which = (opened(rows[0][c], np.uint32).astype(np.int64) for c in ("docs", "body"))
        pieces, holder, length = (np.concatenate([opened(r[c], kind) for r in rows[1:]]).astype(np.int64)
                                  for c, kind in (("sizes", np.uint8), ("docs", np.int64), ("body", np.uint8)))
        first = np.cumsum(pieces) - pieces
        within = np.cumsum(length) - length  # passages before each piece, less those before its stretch
        within -= np.repeat(within[first], pieces)
        n = pieces[which]
        at = np.repeat(first[which] - np.cumsum(n) + n, n) + np.arange(n.sum())
        begin = np.repeat(starts, n) + within[at]
        earlier = holder[at] < ids[np.searchsorted(ends, begin, "right")]
        begin, length = begin[earlier], length[at][earlier]
        cover += np.bincount(begin, minlength=len(cover)) - np.bincount(begin + length + SPAN - 1, minlength=len(cover))
    gone = np.cumsum(cover[:-1]) > 0
    begins = np.concatenate([np.zeros(1, np.int64), ends[:-1]])
    opens, closes = gone.copy(), gone.copy()
    opens[1:] &= ~gone[:-1]
    closes[:-1] &= ~gone[1:]
    opens[begins[begins < len(gone)]] = gone[begins[begins < len(gone)]]
    closes[ends[ends > 0] - 1] = gone[ends[ends > 0] - 1]
    opens, closes = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    doc = np.searchsorted(ends, opens, "right")
    span = pa.StructArray.from_arrays([pa.array(opens - begins[doc]), pa.array(closes - begins[doc])], ["start", "end"])
    spans = pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, np.arange(len(ends) + 1)), pa.int32()), span)
    left_over = np.concatenate([np.zeros(1, np.int64), np.cumsum(~gone)])
    kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [
        None, pa.py_buffer(left_over[np.concatenate([[0], ends])]), pa.py_buffer(body[~gone].tobytes())]).cast(pa.binary())
    return pa.table([pa.array(row["ids"], pa.int64()), pa.array(ends - begins), spans, kept], ["doc_id", "n_bytes", "removed", "kept"])


def without_repeated_passages(docs: DataFrame, row_id: str = "doc_id", text: str = "text", common: int = COMMON) -> DataFrame:
    """(doc_id, n_bytes, removed, kept): each text's UTF-8 bytes without passages that a smaller id holds too.

    ``removed`` lists the gaps (start, end) in the text's bytes; ``kept`` is
    binary, as a gap can begin inside a character. A missing text is empty. A
    row without an id comes after all others. Rows with the same id, or both
    without one, don't take passages from each other. Other columns aren't read.
    """
    texts = docs.select(F.col(row_id).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    slices = written(texts.mapInArrow(_slices, SLICE), "text-slices")
    size = slices.agg(F.sum("size")).first()[0] or 0
    bits = max(4, (size // BUCKET_BYTES).bit_length())
    parts = written(repeated_stretches(slices, repeated_anchors(slices, bits, common), bits), "repeated-stretches")
    answers = parts.where("bucket >= 0").groupBy("bucket").applyInArrow(_answered, PARTS)
    return slices.groupBy("slice").cogroup(answers.union(parts.where("bucket < 0")).groupBy("slice")).applyInArrow(
        _removed, "doc_id long, n_bytes long, removed array<struct<start: bigint, end: bigint>>, kept binary")


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages of 50 bytes that earlier documents hold are gone."""
    return without_repeated_passages(documents(spark, data_dir)).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
