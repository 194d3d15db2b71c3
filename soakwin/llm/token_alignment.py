"""Which tokens of two tokenizers cover the same bytes of a text.

Tokens of both end together at some bytes; these cuts divide the text into
groups. They are found by divide and conquer: bisecting finds a cut near the
middle, then both halves are divided further, until an interval has no cut.
Both tokenizers always cut before a space that stands between other characters,
so each distinct word is aligned once for many texts.

Where two tokens end together they are linked, and links are counted over all
documents to tell usual pairs from chance ones.
"""

from __future__ import annotations

import hashlib
import os
import re
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soakwin.llm.common import documents, in_slices, worker_cache, written

BYTE_LEVEL = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
SLICE_BYTES = 3 << 20  # of text aligned at once; a distinct word is looked at once in each slice

WIDE_GAP = re.compile(r" (?:\s|$)")
# Before a space that neither follows a space nor precedes white space.
WORD_CUT = re.compile(r"(?<=[^ ])(?= \S)")


def cut_words(text: str) -> list[str]:
    """A space and the text, cut where no token of either tokenizer crosses; every word begins with its space."""
    return WORD_CUT.split(" " + text) if WIDE_GAP.search(text) or text[0].isspace() else [" " + w for w in text.split(" ")]


def aligned(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``a`` and ``b``, rising ends of two kinds of tokens, hold the same numbers: one past each such token, in both.

    All intervals of one depth are divided at once. Each looks for a common
    end from its middle outwards, bisecting ``b``; one that has none stays whole.
    """
    cuts, low, high = [np.empty(0, np.int64)], np.zeros(min(1, len(a)), np.int64), np.full(min(1, len(a)), len(a))
    while len(low):
        middle, found, step = (low + high) // 2, np.full(len(low), -1), 0
        left = np.arange(len(low))
        while len(left):
            i = middle[left] + (step + 1) // 2 * (-1 if step % 2 else 1)
            inside = (i >= low[left]) & (i < high[left])
            ends = a[np.where(inside, i, low[left])]
            hit = inside & (b[np.minimum(np.searchsorted(b, ends), len(b) - 1)] == ends)
            found[left[hit]] = i[hit]
            step += 1
            left = left[~hit & (step <= high[left] - low[left])]
        low, high, found = (x[found >= 0] for x in (low, high, found))
        cuts.append(found)
        low, high = np.concatenate([low, found + 1]), np.concatenate([found, high])
        low, high = low[low < high], high[low < high]
    cut = np.sort(np.concatenate(cuts))
    return cut + 1, np.searchsorted(b, a[cut]) + 1


@cache
def byte_characters() -> dict[str, int]:
    """The byte behind each character of byte-level vocabularies: printable ones stand for themselves, the others follow 255."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


class Aligner:
    """Aligns texts by a byte-level tokenizer file (A) and a sentence-piece model (B)."""

    def __init__(self, byte_level: str, pieces: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_file(byte_level), SentencePieceProcessor(model_file=pieces)
        self.a.encode_special_tokens = True  # their strings in a text are plain text
        special = {i: t.content.encode() for i, t in self.a.get_added_tokens_decoder().items()}
        of = byte_characters()
        self.a_bytes = [special[i] if i in special else bytes(of[c] for c in self.a.id_to_token(i)) for i in range(self.a.get_vocab_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i in range(self.b.get_piece_size()) for p in [self.b.id_to_piece(i)]]
        self.lengths = [np.array([len(x) for x in of]) for of in (self.a_bytes, self.b_bytes)]
        self.texts = [pa.array([str(i) for i in range(len(of))]) for of in (self.a_bytes, self.b_bytes)]

    def _ids(self, words: list[str]) -> list[list[list[int]]]:
        """Ids of A and of B for each word."""
        a = [x.ids for lo in range(0, len(words), 1 << 14) for x in self.a.encode_batch_fast(words[lo:lo + (1 << 14)], add_special_tokens=False)]
        return [a, self.b.encode([w[1:] for w in words], num_threads=1)]  # the model puts a space before a text

    def align(self, texts: list[str | None]) -> list[pa.Array]:
        """For all texts: how many tokens of A, of B, groups, the groups' text, the links' ids; nothing where bytes are lost."""
        cut = [cut_words(text) if text else [] for text in texts]
        coded = pa.array([w for words in cut for w in words], pa.string()).dictionary_encode()
        words, at = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        ids = self._ids(words)
        whole = np.array([b"".join(map(self.a_bytes.__getitem__, a)) == b"".join(map(self.b_bytes.__getitem__, b)) == w.encode()
                          for w, a, b in zip(words, *ids)], bool)
        # Texts with a word that isn't whole have no tokens.
        counts = np.fromiter(map(len, cut), np.int64, len(cut))
        lost = _sums(~whole[at], counts) > 0
        at, counts = at[np.repeat(~lost, counts)], np.where(lost, 0, counts)
        at = (np.cumsum(whole) - 1)[at]
        if not len(at):
            return [*[pa.array(np.zeros(len(texts), np.int64))] * 3, pa.array([""] * len(texts)), pa.array([b""] * len(texts))]

        # All words form one long text, in which every word's end is a cut.
        per_word = [np.array([len(x) for x, ok in zip(some, whole) if ok]) for some in ids]
        flat = [np.fromiter((i for x, ok in zip(some, whole) if ok for i in x), np.int64) for some in ids]
        cuts = aligned(*(np.cumsum(length[i]) for length, i in zip(self.lengths, flat)))
        groups = pc.binary_join_element_wise(*(_joined(text.take(pa.array(i)), np.diff(c, prepend=0), ",")
                                               for text, i, c in zip(self.texts, flat, cuts)), pa.scalar("|", pa.large_string()))
        n_groups = np.diff(np.searchsorted(cuts[0], np.cumsum(per_word[0])) + 1, prepend=0)
        links = np.stack([i[c - 1] for i, c in zip(flat, cuts)], axis=1).astype(np.uint32)
        first, n = (np.cumsum(n_groups) - n_groups)[at], n_groups[at]
        links = links[np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())]
        per_text = _sums(n, counts)
        linked = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [
            None, pa.py_buffer(8 * np.concatenate([np.zeros(1, np.int64), np.cumsum(per_text)])), pa.py_buffer(links.tobytes())])
        return [*(pa.array(_sums(x[at], counts)) for x in per_word), pa.array(per_text),
                _joined(_joined(groups, n_groups, ";").take(pa.array(at)), counts, ";"), linked.cast(pa.binary())]


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of runs of so many values."""
    total = np.concatenate([np.zeros(1, np.int64), np.cumsum(values, dtype=np.int64)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


def _joined(texts: pa.Array, counts: np.ndarray, between: str) -> pa.Array:
    """Runs of so many texts, each joined into one."""
    ends = pa.array(np.concatenate([np.zeros(1, np.int64), np.cumsum(counts)]), pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(ends, texts.cast(pa.large_string())), pa.scalar(between, pa.large_string()))


def align_documents(docs: DataFrame, byte_level: str, pieces: str, row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, groups_sha256, links): both tokenizers' tokens of each text and how they group.

    ``links`` holds, for each place where two tokens end together, their two
    ids as unsigned 32-bit integers. Texts that are missing or empty, or whose
    tokens don't give their bytes back, have no tokens. Missing and repeated
    ids are kept as they are; other columns aren't read.
    """

    def align(batches):
        cache = worker_cache()
        if (byte_level, pieces) not in cache:
            cache[byte_level, pieces] = Aligner(byte_level, pieces)
        for part in in_slices(batches, "text", SLICE_BYTES):
            *sizes, groups, links = cache[byte_level, pieces].align(part.column("text").to_pylist())
            digests = pa.array([hashlib.sha256(x.encode()).hexdigest() if x else "" for x in groups.to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *sizes, digests, links], ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"])

    return docs.select(F.col(row_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        align, "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links binary")


def as_pairs(links: list[bytes]) -> np.ndarray:
    """Each link as one number: the id of B above that of A."""
    ids = np.frombuffer(b"".join(links), np.uint32).reshape(-1, 2).astype(np.int64)
    return ids[:, 1] << 32 | ids[:, 0]


def count_links(alignment: DataFrame) -> DataFrame:
    """(pair, uses): how many links hold each pair of ids, over all documents.

    Of two tokens that end together one is an ending of the other, so there
    are at most as many pairs as the two vocabularies' entries have bytes.
    """

    def count(batches):
        pairs, uses = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            found, times = np.unique(as_pairs(batch.column("links").to_pylist()), return_counts=True)
            pairs, at = np.unique(np.concatenate([pairs, found]), return_inverse=True)
            uses = np.bincount(at, np.concatenate([uses, times]), len(pairs)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(uses)], ["pair", "uses"])

    return alignment.select("links").mapInArrow(count, "pair long, uses long").groupBy("pair").agg(F.sum("uses").alias("uses"))


def score_links(alignment: DataFrame) -> DataFrame:
    """Add ``n_links``, ``n_best`` and ``count_sum`` to a written table of alignments.

    ``n_best`` counts links whose pair is the most frequent one of its B
    token, ties included; ``count_sum`` adds up the pairs' counts.
    """
    counted = count_links(alignment).toArrow()  # bounded by the vocabularies
    order = np.argsort(counted.column("pair").to_numpy())
    pairs, uses = (counted.column(c).to_numpy()[order] for c in ("pair", "uses"))
    firsts = np.unique(pairs >> 32, return_index=True)[1]
    best = uses == np.repeat(np.maximum.reduceat(uses, firsts), np.diff(np.append(firsts, len(pairs)))) if len(pairs) else uses

    def score(batches):
        for batch in batches:
            links = batch.column("links").to_pylist()
            at = np.searchsorted(pairs, as_pairs(links))
            ends = np.cumsum([0, *(len(x) // 8 for x in links)])
            sums = [np.concatenate([np.zeros(1, np.int64), np.cumsum(x[at], dtype=np.int64)])[ends] for x in (best, uses)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *(pa.array(np.diff(x)) for x in (ends, *sums))],
                                             [*batch.schema.names[:-1], "n_links", "n_best", "count_sum"])

    kept = alignment.select(*(c for c in alignment.columns if c != "links"), "links")
    schema = kept.drop("links").schema.add("n_links", "long").add("n_best", "long").add("count_sum", "long")
    return kept.mapInArrow(score, schema)


def aligned_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Both tokenizers' tokens of every document, their groups, and how usual their links are."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    alignment = align_documents(documents(spark, data_dir), os.path.join(folder, BYTE_LEVEL), os.path.join(folder, PIECES))
    return score_links(written(alignment, "alignment")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
