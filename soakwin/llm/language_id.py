"""The language of a text: first its family, then a vote of linear classifiers within it."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soakwin.llm.common import documents, in_slices

UNKNOWN = "und"
FEATURES = 1 << 12
SAMPLE_PER_LANGUAGE = 1000
EPOCHS = 12

# ISO 639-1 codes of closely related languages; one not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv", "yi"),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "tt", "ug", "uz"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "si", "ur"),
    "uralic": ("et", "fi", "hu"),
}


def family_of(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members), language)


# A-Z and a-z keep their letter; white space, digits and signs become a space.
_LETTERS = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint8)


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hashed feature for each run of three bytes of the lower-cased texts, and where each text's begin.

    Runs of three spaces count as feature 0, which no classifier weighs.
    """
    joined = pc.binary_join_element_wise("", pc.utf8_lower(pc.fill_null(texts, "")), "   ", "")
    sizes = pc.binary_length(joined).to_numpy(zero_copy_only=False).astype(np.int64)
    data = _LETTERS[np.frombuffer(pc.binary_join(pa.ListArray.from_arrays([0, len(joined)], joined), "")[0].as_buffer(), np.uint8)]
    code = data[:-2].astype(np.uint32) << 16 | data[1:-1].astype(np.uint32) << 8 | data[2:]
    hashed = (code * np.uint32(2654435761) >> np.uint32(32 - FEATURES.bit_length() + 1)).astype(np.int32)
    hashed[hashed == 0] = 1
    hashed[code == 0x202020] = 0
    return np.concatenate([hashed, np.zeros(2, np.int32)]), np.cumsum(sizes) - sizes


def linear_svm(x: np.ndarray, y: np.ndarray, c: float = 1.0) -> np.ndarray:
    """Weights of the linear support vector machine for labels 1 and -1, by dual coordinate descent."""
    w, alpha, norms = np.zeros(x.shape[1], np.float64), np.zeros(len(x)), (x * x).sum(axis=1)
    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in order.permutation(len(x)):
            if norms[i] > 0:
                new = min(c, max(0.0, alpha[i] - (y[i] * (x[i] @ w) - 1) / norms[i]))
                w += (new - alpha[i]) * y[i] * x[i]
                alpha[i] = new
    return w


@dataclass(frozen=True)
class LanguageModel:
    """``contests`` name what each row of ``weights`` decides between: two families or two languages of one."""

    languages: tuple[str, ...]
    contests: tuple[tuple[str, str], ...]
    weights: np.ndarray  # (contests, FEATURES)

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and score of each text."""
        found, at = grams(texts)
        counted = np.maximum(1, np.add.reduceat((found != 0).astype(np.int32), at))
        lettered = np.add.reduceat((found != 0).astype(np.int32), at) > 0
        margin = {}
        for contest, w in zip(self.contests, self.weights):
            # Texts are scaled to mean squared feature length, as in training.
            margin[contest] = np.add.reduceat(w[found], at) / counted
        families = sorted({family_of(lang) for lang in self.languages})
        family, sure = self._winner(families, margin, len(texts))
        names, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        for i, name in enumerate(families):
            here = np.flatnonzero((family == i) & lettered)
            members = sorted(lang for lang in self.languages if family_of(lang) == name)
            best, within = self._winner(members, {k: v[here] for k, v in margin.items()}, len(here))
            names[here] = np.array(members, object)[best]
            score[here] = np.minimum(sure[here], within)
        return names.tolist(), score

    @staticmethod
    def _winner(names: list[str], margin: dict, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Who wins most contests, ties by summed margin, and how sure its closest one was."""
        votes, sums, closest = (np.zeros((len(names), n)) for _ in range(3))
        closest += np.inf
        for (i, a), (j, b) in combinations(enumerate(names), 2):
            m = margin[a, b]
            votes[i] += m > 0
            votes[j] += m <= 0
            sums[i] += m
            sums[j] -= m
            closest[i], closest[j] = np.minimum(closest[i], m), np.minimum(closest[j], -m)
        best = np.argmax(votes + np.tanh(sums) / 4, axis=0) if n else np.zeros(0, int)
        return best, 1 / (1 + np.exp(-np.clip(2 * closest[best, np.arange(n)], -50, 50)))


def _counts(batches):
    for part in in_slices(batches, "text"):
        found, at = grams(part.column("text"))
        rows = [np.bincount(f, minlength=FEATURES).astype(np.float32) for f in np.split(found, at[1:])]
        yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array([r.tobytes() for r in rows], pa.binary())], ["lang", "counts"])


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from a sample of (lang, text) rows, about ``per_language`` different texts of each language.

    The sample is chosen by a hash of the text, so it does not depend on how
    the table is partitioned, and its size not on the table's. Copies of a text
    count once. Each pair of
    families, and each pair of languages of one family, gets its classifier.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    texts = labelled.select("lang", F.xxhash64("text")).distinct()
    sizes = {r.lang: r["count"] for r in texts.groupBy("lang").count().collect()}
    share = F.element_at(F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n)))), F.col("lang")) \
        if sizes else F.lit(0.0)
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30))
    rows = chosen.select("lang", "text").distinct().mapInArrow(_counts, "lang string, counts binary").collect() if sizes else []
    rows.sort(key=lambda r: (r.lang, bytes(r.counts)))
    x = np.stack([np.frombuffer(r.counts, np.float32) for r in rows]) if rows else np.zeros((0, FEATURES), np.float32)
    x[:, 0] = 0
    x = x / np.maximum(1, x.sum(axis=1, keepdims=True)) * SCALE
    lang = np.array([r.lang for r in rows], object)
    languages = tuple(sorted(set(lang)))
    family = np.array([family_of(v) for v in lang], object)
    contests = [(a, b, family) for a, b in combinations(sorted(set(family)), 2)]
    for name in sorted(set(family)):
        contests += [(a, b, lang) for a, b in combinations(sorted(v for v in languages if family_of(v) == name), 2)]
    weights = []
    for a, b, of in contests:
        rows_ab = (of == a) | (of == b)
        weights.append(linear_svm(x[rows_ab], np.where(of[rows_ab] == a, 1.0, -1.0)) * SCALE)
    return LanguageModel(languages, tuple((a, b) for a, b, _ in contests), np.array(weights, np.float32).reshape(-1, FEATURES))


# Shares of three-byte runs are small numbers; this brings a text's features to a length of about one.
SCALE = 12.0


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1), read from the text alone.

    A text that is missing or has no letter gets ``und`` and score 0; so does
    every text if the model knows no language. Result columns replace input
    columns of the same name.
    """
    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    body = kept.index(text)

    def predict(batches):
        for batch in batches:
            renamed = pa.RecordBatch.from_arrays(batch.columns, [str(i) for i in range(batch.num_columns)])
            for part in in_slices([renamed], str(body)):
                names, score = _predict(model, part.column(body))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(names, pa.string()), pa.array(score)],
                                                 [*kept, "lang_pred", "score"])

    schema = docs.select(*kept).withColumn("lang_pred", F.lit("")).withColumn("score", F.lit(0.0)).schema
    return docs.select(*kept).mapInArrow(predict, schema)


def _predict(model: LanguageModel, texts: pa.Array) -> tuple[list[str], np.ndarray]:
    names, score = model.predict(texts) if model.languages else ([UNKNOWN] * len(texts), np.zeros(len(texts)))
    letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
    return [n if ok else UNKNOWN for n, ok in zip(names, letters)], np.where(letters, score, 0.0)


def held_out(row_id: str = "doc_id"):
    """Rows kept from training: a quarter of the ids."""
    return F.coalesce(F.crc32(F.col(row_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from those that are not held out."""
    docs = documents(spark, data_dir)
    model = train(docs.where(~held_out()).select("lang", "text"))
    return identify(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")
