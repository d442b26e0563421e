"""Language identification with one bit-sliced Bloom filter for all languages."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from larder.llm.encoding import plain
from larder.llm.shingles import mix
from larder.session import small_batches

UNKNOWN = "und"
_BLOCK = 1 << 18
#: So many n-grams of a language are held before they are counted.
_HELD = 1 << 20


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def letter_grams(text: str, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` characters, after reducing what lies between letters to one space.

    A text with fewer characters is filled up with spaces, so that any letter gives a run.
    """
    found = []
    for at in range(0, len(text), _BLOCK):
        chars = np.frombuffer(f" {text[at : at + _BLOCK + width - 1].lower()} ".encode("utf-32-le", "replace"), np.uint32)
        letter = _letters()[chars]
        keep = letter.copy()
        keep[1:] |= letter[:-1]
        keep[0] = True
        chars = np.where(letter, chars, 32)[keep].astype(np.uint64)
        if letter.any():
            chars = np.append(chars, np.full(max(0, width - len(chars)), 32, np.uint64))
            grams = chars[: len(chars) - width + 1]
            for k in range(1, width):
                grams = grams * np.uint64(0x110000) + chars[k : len(chars) - width + 1 + k]
            found.append(mix(grams))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


class LanguageFilters:
    """Bloom filters of several languages, side by side: bit l of every cell belongs to language l.

    One look-up per hash function and an AND return the set of all languages
    that hold an n-gram, as a bit mask.
    """

    def __init__(self, grams: dict[str, np.ndarray], width: int, hashes: int = 3, cells_per_gram: int = 12):
        self.languages, self.width, self.hashes = sorted(grams), width, hashes
        most = max((len(g) for g in grams.values()), default=1)
        self.bits = max(10, int(np.ceil(np.log2(cells_per_gram * most))))
        self.cells = np.zeros((-(-len(grams) // 64) or 1, 1 << self.bits), np.uint64)
        for number, language in enumerate(self.languages):
            for cell in self._cells(grams[language]):
                self.cells[number // 64, cell] |= np.uint64(1) << np.uint64(number % 64)
        fill = [np.mean((self.cells[n // 64] >> np.uint64(n % 64)) & np.uint64(1)) for n in range(len(grams))]
        self.false_rate = np.array(fill) ** hashes

    def _cells(self, grams: np.ndarray):
        for k in range(self.hashes):
            yield ((grams * np.uint64(2 * k + 1)) >> np.uint64(64 - self.bits)) if k else grams >> np.uint64(64 - self.bits)
            grams = mix(grams + np.uint64(k + 1))

    def shares(self, text: str) -> np.ndarray | None:
        """Per language, the share of the text's n-grams that it holds, less what false positives add; None without letters."""
        grams = letter_grams(text, self.width)
        if not len(grams):
            return None
        cells = list(self._cells(grams))
        share = np.zeros(len(self.languages))
        for word, row in enumerate(self.cells):
            mask = row[cells[0]]
            for cell in cells[1:]:
                mask = mask & row[cell]
            for number in range(64 * word, min(64 * word + 64, len(share))):
                share[number] = np.count_nonzero(mask & (np.uint64(1) << np.uint64(number % 64))) / len(grams)
        return np.clip((share - self.false_rate) / (1 - self.false_rate), 0, 1)


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang", sample_by: str = "doc_id",
                  per_language: int = 4000, grams: int = 40_000, width: int = 4, strays: float = 0.3) -> LanguageFilters:
    """Learn filters from labelled rows: the most frequent n-grams of each language.

    An n-gram whose rate in a language is below ``strays`` of its highest rate
    in any is left out there: texts quote other languages.

    At most about ``per_language`` texts of each language are read, chosen by a
    hash of ``sample_by``; at most ``grams`` n-grams of each reach the driver.
    """
    small_batches(docs.sparkSession)
    known = docs.filter(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(lang).cast("string").alias("lang"), F.col(sample_by).alias("key"), F.col(text).cast("string").alias("text")
    )
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageFilters({}, width)
    share = F.lit(None).cast("double")
    for language, size in sizes.items():
        share = F.when(F.col("lang") == language, F.lit(min(1.0, per_language / size))).otherwise(share)
    draw = F.pmod(F.xxhash64("key", F.lit(17)), F.lit(1 << 30)) / float(1 << 30)

    def counted(language, parts):
        names, counts = np.unique(np.concatenate(parts), return_counts=True)
        return pa.RecordBatch.from_arrays(
            [pa.array([language] * len(names), pa.string()), pa.array(names.view(np.int64)), pa.array(counts)], ["lang", "gram", "count"]
        )

    def count(batches):
        seen: dict[str, list] = {}
        for batch in batches:
            for language, value in zip(batch.column(0), batch.column(1).cast(pa.binary()), strict=True):
                parts = seen.setdefault(language.as_py(), [])
                parts.append(letter_grams(plain(value.as_py()), width))
                if sum(map(len, parts)) >= _HELD:
                    yield counted(language.as_py(), seen.pop(language.as_py()))
        for language, parts in seen.items():
            yield counted(language, parts)

    counts = known.filter(draw < share).select("lang", "text").mapInArrow(count, "lang string, gram long, count long")
    counts = counts.groupBy("lang", "gram").agg(F.sum("count").alias("count")).filter("count > 1")
    rates = counts.groupBy("lang").agg(F.sum("count").alias("total"))
    counts = counts.join(F.broadcast(rates), "lang").withColumn("rate", F.col("count") / F.col("total"))  # one row a language
    counts = counts.withColumn("most", F.max("rate").over(Window.partitionBy("gram"))).filter(F.col("rate") >= strays * F.col("most"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "gram"))
    rows = counts.withColumn("place", place).filter(F.col("place") <= grams).select("lang", "gram").toPandas()
    found = {language: rows["gram"][rows["lang"] == language].to_numpy(np.int64).view(np.uint64) for language in sizes}
    return LanguageFilters(found, width)


def identify_languages(docs: DataFrame, filters: LanguageFilters, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` (a learned language) and ``score`` (0 to 1, the share of n-grams it holds).

    Null texts, texts without letters, and all texts if no language was learned
    are ``und`` with score 0.  Existing columns of these two names are replaced.
    """
    small_batches(docs.sparkSession)
    filters = docs.sparkSession.sparkContext.broadcast(filters)  # a few bits for each learned n-gram

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for value in texts.cast(pa.binary()):  # one text at a time is decoded
            shares = filters.value.shares(plain(value.as_py())) if filters.value.languages else None
            best = None if shares is None else int(shares.argmax())
            names.append(UNKNOWN if best is None else filters.value.languages[best])
            scores.append(0.0 if best is None else float(shares[best]))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    guess = docs.drop("lang_pred", "score").withColumn("_guess", predict(F.col(text).cast("string")))
    return guess.withColumns({"lang_pred": F.col("_guess.lang"), "score": F.col("_guess.score")}).drop("_guess")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a quarter, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))
