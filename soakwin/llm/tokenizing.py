"""Token ids of whole texts, encoding each distinct word once per worker."""

from __future__ import annotations

import os
import re
from array import array
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from soakwin.llm.common import worker_cache

END_ID = 2
CACHED_WORDS = 100_000
SLICE_BYTES = 4 << 20  # of text encoded at once; a distinct word is looked up once in each slice

# White space, a space, then white space or the end: here a tokenizer that puts
# a space before its word looks past that space, so such texts aren't cut.
WIDE_GAP = r"[\s\x0b\x1c-\x1f\x{85}\x{a0}\p{Z}] (?:[\s\x0b\x1c-\x1f\x{85}\x{a0}\p{Z}]|$)"


class Encoder:
    """Encodes Arrow arrays of texts with a tokenizer file of the tokenizers library.

    Tokens never cross from one word to the next, so texts are cut at spaces
    and each distinct piece is encoded once for many texts. The first
    ``CACHED_WORDS`` pieces are remembered for good. ``spaced`` says
    that a word's token begins with the space before it; otherwise white space
    leaves no token. The ids are those of encoding each text as a whole, in
    which the names of special tokens stand for these.
    """

    def __init__(self, path: str, spaced: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        from tokenizers import Tokenizer

        self.tokenizer, self.spaced = Tokenizer.from_file(path), spaced
        # A text that names a special token isn't cut.
        self.special = "(?i)" + "|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values())
        self.known: dict[str, int] = {}
        self.ids, self.used = np.empty(1 << 20, np.uint32), 0
        self.starts, self.lengths, self.pieces = np.empty(1 << 18, np.int32), np.empty(1 << 18, np.int32), 0
        self.remembered = 0, 0  # ids and pieces

    def _encode(self, texts: list[str]) -> list[array]:
        """Ids of each text, some at a time: the library's own results are large."""
        return [array("I", x.ids) for lo in range(0, len(texts), 16384)
                for x in self.tokenizer.encode_batch_fast(texts[lo:lo + 16384], add_special_tokens=False)]

    def _indexed(self, words: pa.Array) -> np.ndarray:
        """Where each word stands in the tables, encoding those not met before."""
        coded = words.dictionary_encode()
        words = coded.dictionary.to_pylist()
        places = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(places < 0)
        if len(missing):
            new = [words[i] for i in missing.tolist()]
            found = self._encode(new)
            lengths = np.fromiter(map(len, found), np.int32, len(new))
            at, n = self.pieces, int(lengths.sum())
            while self.used + n > len(self.ids):
                self.ids = np.concatenate([self.ids, np.empty_like(self.ids)])
            while at + len(new) > len(self.starts):
                self.starts, self.lengths = (np.concatenate([x, np.empty_like(x)]) for x in (self.starts, self.lengths))
            self.ids[self.used:self.used + n] = np.fromiter(chain.from_iterable(found), np.uint32, n)
            self.starts[at:at + len(new)] = self.used + np.cumsum(lengths) - lengths
            self.lengths[at:at + len(new)] = lengths
            self.used, self.pieces = self.used + n, at + len(new)
            if len(self.known) < CACHED_WORDS:
                self.known.update(zip(new, range(at, self.pieces)))
                self.remembered = self.used, self.pieces
            places[missing] = np.arange(at, at + len(new))
        return places[coded.indices.to_numpy(zero_copy_only=False)]

    def _stems_and_tails(self, words: pa.Array) -> np.ndarray:
        """Two places for each word: commas and full stops after its last letter are tokens of their own."""
        stems = pc.utf8_rtrim(words, ".,")
        stems = pc.if_else(pc.utf8_is_alpha(pc.utf8_slice_codeunits(stems, -1)), stems, words)
        cut = pc.subtract(pc.binary_length(words), pc.binary_length(stems)).to_numpy(zero_copy_only=False)
        tails = np.full(len(words), "", object)
        some = np.flatnonzero(cut)
        tails[some] = [w[-n:] for w, n in zip(words.take(pa.array(some)).to_pylist(), cut[some].tolist())]
        return self._indexed(pa.concat_arrays([stems, pa.array(tails, pa.string())])).reshape(2, -1).T

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, each closed by the end id, and how many each text has."""
        self.used, self.pieces = self.remembered
        texts = pc.fill_null(texts, "")
        uncut = pc.match_substring_regex(texts, self.special)
        if self.spaced:
            uncut = pc.or_(uncut, pc.match_substring_regex(texts, WIDE_GAP))
        cut, whole = pc.if_else(uncut, "", texts), np.flatnonzero(uncut.to_numpy(zero_copy_only=False))
        if self.spaced:
            pieces = pc.split_pattern(cut, " ")
            per_text = pieces.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            words = pieces.flatten()
            first = np.zeros(len(words), bool)
            first[np.cumsum(per_text) - per_text] = True
            words = pc.if_else(pa.array(first), words, pc.binary_join_element_wise("", words, " "))
        else:
            # These tokenizers ignore case, so a word in two cases is one.
            pieces = pc.ascii_split_whitespace(pc.ascii_lower(cut))
            per_text = pieces.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            words = pieces.flatten()
        coded = words.dictionary_encode()
        at = self._stems_and_tails(coded.dictionary)[coded.indices.to_numpy(zero_copy_only=False)].ravel()
        lengths, starts = self.lengths[at], self.starts[at]
        ends = np.cumsum(lengths, dtype=np.int32)
        source = np.repeat(starts - ends + lengths, lengths)
        source += np.arange(len(source), dtype=np.int32)
        flat = self.ids[source]
        # Ids before each text's end: the end ids go there.
        closed = np.concatenate([np.zeros(1, np.int32), ends])[2 * np.cumsum(per_text)].astype(np.int64)
        if len(whole):
            parts = np.split(flat, closed[:-1])
            for i, ids in zip(whole, self._encode([texts[int(i)].as_py() for i in whole])):
                parts[i] = np.array(ids, np.uint32)
            flat, closed = np.concatenate(parts), np.cumsum([len(p) for p in parts])
        return np.insert(flat, closed, END_ID), np.diff(closed, prepend=0) + 1


def encoder(path: str, spaced: bool) -> Encoder:
    """This worker's encoder for a tokenizer file."""
    cache = worker_cache()
    if (path, spaced) not in cache:
        cache[path, spaced] = Encoder(path, spaced)
    return cache[path, spaced]


def id_type(path: str) -> str:
    """The numpy type that holds the ids of a tokenizer file: two bytes where they suffice."""
    from tokenizers import Tokenizer

    return "<u2" if Tokenizer.from_file(path).get_vocab_size() <= 1 << 16 else "<u4"
