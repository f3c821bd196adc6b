"""Text quality by an interpolated modified Kneser-Ney model of words.

The model is trained on trusted texts.  A word is predicted from the one
before it, backed off to how many different words it follows, and that to
its spelling, which a Kneser-Ney model of byte n-grams gives for any word.
Counts, discounts and probabilities are aggregations and joins.

Word pairs seen once are given up whole to the shorter context.  So the
model keeps only pairs that repeat, and the rest follows from word counts.
Every task holds the entries counted most often, up to a fixed number, and
scores its texts where they are.  The rarer entries stay a table.  A filter of
fixed size tells which words and pairs of a text may be among them, and only
those are joined to it.

A document is rejected when its perplexity lies far outside what trusted
texts of its language show, or when its word pairs repeat far more often.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.llm.common import WORD, small_batches, staged, text_or_empty

ORDER = 4
GAP = "\n" * (ORDER - 1)  # what the spelling model looks back on, so that no word reaches into the next
# Added to the chance that two word pairs are equal, so that texts without repeats have a logarithm.
RARE = 1e-5
SHARED_TEXTS = 50
HELD_ENTRIES = 4_000_000
FILTER_BITS = 1 << 27


def key_filter(keys: DataFrame) -> np.ndarray:
    """A fixed number of bits, set at the place of every key (column ``key``); other keys may share a place."""
    place = F.shiftright("key", 31).bitwiseXOR(F.col("key")).bitwiseAND(F.lit(FILTER_BITS - 1)) + 1
    places = keys.select(F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("bit")).repartition("bucket")
    rows = places.groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits")).toArrow()
    bits = np.zeros((FILTER_BITS >> 15, 1 << 12), np.uint8)
    for bucket, part in zip(rows["bucket"].to_pylist(), rows["bits"]):
        bits[bucket - 1] = np.frombuffer(part.as_buffer(), np.uint8)
    return bits.ravel()


def may_hold(bits: np.ndarray | None, keys: np.ndarray) -> np.ndarray:
    """Which keys have their place set; none without a filter."""
    if bits is None:
        return np.zeros(len(keys), bool)
    place = (keys >> 31 ^ keys) & (FILTER_BITS - 1)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def texts_of(docs: DataFrame, ids: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The column ``text`` of all documents with one of the ids (column ``__id``); few other texts are shuffled."""
    shared = docs.sparkSession.sparkContext.broadcast(key_filter(ids.select(F.xxhash64("__id").alias("key"))))

    @F.arrow_udf("boolean")
    def likely(keys: pa.Array) -> pa.Array:
        return pa.array(may_hold(shared.value, keys.to_numpy()))

    texts = docs.select(F.col(id_col).alias("__doc"), F.col(text_col).alias("text")).where(likely(F.xxhash64(id_col)))
    return texts.join(ids.hint("merge"), F.col("__doc") == F.col("__id"), "left_semi").select("text")


def byte_grams(data: bytes, order: int = ORDER) -> np.ndarray:
    """The n-gram ending at each byte, packed in an integer; the text is led in by line feeds."""
    symbols = np.frombuffer(b"\n" * (order - 1) + data, np.uint8).astype(np.uint32)
    grams = symbols[order - 1:].copy()
    for back in range(1, order):
        grams |= symbols[order - 1 - back:len(symbols) - back] << np.uint32(8 * back)
    return grams


def spelled(text: str) -> bytes:
    """The words of a text and an empty one for its end, each followed by a gap."""
    words = text.encode().split()
    return GAP.encode().join([*words, b"", b""]) if words else b""


def counted_grams(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Counts of all n-grams of the highest order in spelled texts, summed in each task before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", 4 << 20):
            grams = [byte_grams(spelled(t)) for t in batch.column(0).to_pylist()]
            values, counts = np.unique(np.concatenate(grams), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.astype(np.int64)), pa.array(counts)], names=["gram", "n"])

    grams = docs.select(text_or_empty(text_col).alias("text")).mapInArrow(count, "gram long, n long")
    return grams.groupBy("gram").agg(F.sum("n").alias("n"))


def kneser_ney(grams: DataFrame, order: int = ORDER) -> DataFrame:
    """Interpolated probabilities and back-off weights from n-gram counts.

    Returns ``length``, ``gram``, ``p`` (for every seen n-gram) and ``rest``
    (the share that an n-gram, as a context, leaves to the shorter one).
    Lower orders count the different bytes seen before an n-gram.
    """
    counts = {order: staged(grams, "gram-counts")}
    for n in range(order - 1, 0, -1):
        counts[n] = staged(counts[n + 1].groupBy(F.col("gram").bitwiseAND(F.lit((1 << 8 * n) - 1)).alias("gram"))
                           .agg(F.count(F.lit(1)).alias("n")), f"gram-counts-{n}")
    lower, tables = None, []
    for n in range(1, order + 1):
        seen = counts[n].agg(*[F.count_if(F.col("n") == k).alias(f"n{k}") for k in (1, 2, 3, 4)]).first()
        discount = discounts(*seen)
        taken = F.least(F.col("n").cast("double"), F.element_at(F.array(*[F.lit(d) for d in discount]), F.least("n", F.lit(3)).cast("int")))
        rows = counts[n].withColumn("context", F.shiftright("gram", 8))
        contexts = rows.groupBy("context").agg(F.sum("n").alias("total"), F.sum(taken).alias("freed"))
        contexts = contexts.select("context", "total", (F.col("freed") / F.col("total")).alias("rest"))
        rows = rows.join(contexts, "context").withColumn("own", (F.col("n") - taken) / F.col("total"))
        if lower is None:  # a byte that was never seen shares what is left with all 256
            rows = rows.withColumn("p", F.col("own") + F.col("rest") / 256)
        else:
            shorter = lower.select(F.col("gram").alias("short"), F.col("p").alias("below"))
            rows = rows.join(shorter, F.col("gram").bitwiseAND(F.lit((1 << 8 * (n - 1)) - 1)) == F.col("short"))
            rows = rows.withColumn("p", F.col("own") + F.col("rest") * F.col("below"))
        lower = staged(rows.select("gram", "p"), f"gram-probabilities-{n}")
        tables.append(lower.select(F.lit(n).alias("length"), "gram", "p", F.lit(None).cast("double").alias("rest")))
        tables.append(contexts.select(F.lit(n - 1).alias("length"), F.col("context").alias("gram"), F.lit(None).cast("double").alias("p"), "rest"))
    return staged(reduce(DataFrame.unionByName, tables), "gram-model")


def discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, float, float]:
    """What is taken off counts of 1, 2 and more; 0.5, 1 and 1.5 where too few counts exist to estimate it."""
    if not (n1 and n2 and n3 and n4):
        return 0.5, 1.0, 1.5
    y = n1 / (n1 + 2 * n2)
    return tuple(min(max(k - (k + 1) * y * b / a, 0.1), float(k)) for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))


class Spelling:
    """The byte model as sorted arrays."""

    def __init__(self, rows: pd.DataFrame, order: int = ORDER):
        self.order, self.p, self.rest = order, {}, {}
        for n in range(1, order + 1):
            for kind, table, length in (("p", self.p, n), ("rest", self.rest, n - 1)):
                part = rows[(rows["length"] == length) & rows[kind].notna()].sort_values("gram")
                table[n] = part["gram"].to_numpy(np.uint32), np.log(np.maximum(part[kind].to_numpy(), 1e-300))

    def log_probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Log-probability at each position."""
        result, open_ = np.zeros(len(grams)), np.arange(len(grams))
        for n in range(self.order, 0, -1):
            keys = grams[open_] & np.uint32((1 << 8 * n) - 1)
            seen, value = found(self.p[n], keys)
            result[open_[seen]] += value[seen]
            open_, keys = open_[~seen], keys[~seen]
            known, rest = found(self.rest[n], keys >> np.uint32(8))
            result[open_] += np.where(known, rest, 0)
        result[open_] -= np.log(256)
        return result

    def words(self, names: list[str]) -> np.ndarray:
        """Log-probability of each word and its end."""
        spelled = [(name + GAP).encode() for name in names]
        sums = np.concatenate(([0.0], np.cumsum(self.log_probabilities(byte_grams(b"".join(spelled), self.order)))))
        return np.diff(sums[np.concatenate(([0], np.cumsum([len(w) for w in spelled], dtype=np.int64)))])


def found(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys a sorted table holds, and their values (any for the others)."""
    held, values = table
    if not len(held):
        return np.zeros(len(keys), bool), np.zeros(len(keys))
    at = np.minimum(np.searchsorted(held, keys), len(held) - 1)
    return held[at] == keys, values[at]


class TextWords:
    """The words of some texts in a row, as numbers of the different words in ``names``.

    An empty word stands for the end of a text and comes before its first
    word.  Texts without words have none.
    """

    def __init__(self, texts: pa.Array):
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        words, text = split.flatten(), pc.list_parent_indices(split).to_numpy()
        full = pc.greater(pc.binary_length(words), 0)
        coded = words.filter(full).dictionary_encode()
        text = text[full.to_numpy(zero_copy_only=False)]
        names = pa.concat_arrays([coded.dictionary, pa.array([""], coded.dictionary.type)]).to_numpy(zero_copy_only=False)
        self.names = names.tolist()
        # Of a few million different words one in thousands shares its 32 bits with another and counts as the same.
        self.keys = (pd.util.hash_array(names, categorize=False) >> np.uint64(32)).astype(np.int64)
        starts = np.flatnonzero(np.diff(text, prepend=-1))
        self.word = np.insert(coded.indices.to_numpy(), starts, len(names) - 1)
        self.text = np.insert(text, starts, text[starts])
        before = np.roll(self.word, 1)
        starts = starts + np.arange(len(starts))
        before[starts] = np.roll(before[starts], -1)  # an end comes after its own text's last word
        self.pairs = (self.keys[before] << 32) | self.keys[self.word]


def counted_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text", 4 << 20):
        pairs, counts = np.unique(TextWords(batch.column("text")).pairs, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], names=["pair", "n"])


def counted_words(texts: DataFrame, spelling) -> DataFrame:
    """Count and spelling of every word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", 4 << 20):
            words = TextWords(batch.column("text"))
            if len(words.word):
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (words.keys, np.bincount(words.word, minlength=len(words.names)),
                                                                        spelling.value.words(words.names))], names=["word", "n", "spelling"])

    return texts.mapInArrow(count, "word long, n long, spelling double").groupBy("word").agg(F.sum("n").alias("total"), F.max("spelling").alias("spelling"))


def taken_off(count: str, discount: tuple[float, float, float]) -> Column:
    return F.element_at(F.array(*[F.lit(d) for d in discount]), F.least(count, F.lit(3)).cast("int"))


class WordModel:
    """What words and repeated word pairs add to a text's log-probability, as sorted arrays.

    Entries that aren't held are the table ``rarer``, None if there are none:
    ``key`` (a word or a pair) and what it ``adds`` to a text scored without it.
    """

    def __init__(self, words: pa.Table, pairs: pa.Table, unknown: float, spelling: Spelling, rarer: DataFrame | None = None):
        self.words, self.pairs = [(t["key"].to_numpy(), t["adds"].to_numpy()) for t in (words.sort_by("key"), pairs.sort_by("key"))]
        self.unknown, self.spelling, self.rarer = unknown, spelling, rarer
        self.filter = key_filter(rarer) if rarer else None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"rarer": None}  # tasks can't read tables

    def measures(self, texts: pa.Array) -> pa.Array:
        """``log_perplexity`` (per byte) and ``log_repeats`` of each text; null without words.

        Repeats are the chance that two word pairs drawn from the text are equal, which doesn't depend on its length.
        ``size`` is the number of bytes, and ``open`` has the words and pairs that may be among the rarer entries.
        """
        words, count = TextWords(texts), len(texts)
        known, value = found(self.words, words.keys)
        new = np.flatnonzero(~known)
        value = value.copy()
        value[new] = self.unknown + self.spelling.words([words.names[i] for i in new])
        seen, more = found(self.pairs, words.pairs)
        sizes = np.array([len(name.encode()) for name in words.names]) + len(GAP)
        total = np.bincount(words.text, value[words.word] + np.where(seen, more, 0), count)
        size, pairs = np.bincount(words.text, sizes[words.word], count), np.bincount(words.text, minlength=count)
        order = np.lexsort((words.pairs, words.text))
        pair, text = words.pairs[order], words.text[order]
        first = np.flatnonzero(np.concatenate(([True], (pair[1:] != pair[:-1]) | (text[1:] != text[:-1])))[:len(pair)])
        n = np.diff(np.append(first, len(pair)))
        same = np.bincount(text[first], n * (n - 1.0), count) / np.maximum(pairs * (pairs - 1.0), 1)
        empty = pairs == 0
        return pa.StructArray.from_arrays([pa.array(-total / np.maximum(size, 1), mask=empty), pa.array(np.log(same + RARE), mask=empty),
                                           pa.array(size), self.open(words, known, seen, count)], names=["log_perplexity", "log_repeats", "size", "open"])

    def open(self, words: TextWords, known: np.ndarray, seen: np.ndarray, count: int) -> pa.Array:
        word = np.flatnonzero((~known & may_hold(self.filter, words.keys))[words.word])
        pair = np.flatnonzero(~seen & may_hold(self.filter, words.pairs))
        text = words.text[np.concatenate((word, pair))]
        keys = np.concatenate((words.keys[words.word[word]], words.pairs[pair]))[np.argsort(text, kind="stable")]
        ends = np.cumsum(np.bincount(text, minlength=count))
        return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)).astype(np.int32)), pa.array(keys))


def least_held(counts: DataFrame, held: int) -> int:
    """The smallest count ``n`` such that at most ``held`` rows have it or a larger one."""
    rows = counts.groupBy("n").agg(F.count(F.lit(1)).alias("rows")).toPandas().sort_values("n", ascending=False)
    fits = rows["n"][rows["rows"].cumsum() <= held]
    return int(fits.min()) if len(fits) else int(rows["n"].max()) + 1


def word_model(good: DataFrame, held: int = HELD_ENTRIES) -> WordModel | None:
    """Train on the column ``text`` of a table, which is read three times; None if it has no words."""
    context = good.sparkSession.sparkContext
    spelling = Spelling(kneser_ney(counted_grams(good)).toArrow().to_pandas())
    words = staged(counted_words(good, context.broadcast(spelling)), "word-counts")
    pairs = good.mapInArrow(counted_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).where("n > 1")
    pairs = staged(pairs.select("pair", F.shiftright("pair", 32).bitwiseAND(F.lit(0xFFFFFFFF)).alias("before"),
                                F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)).alias("word"), "n"), "repeated-pairs")
    total = words.agg(F.sum("total")).first()[0]
    if not total:
        return None
    *seen, repeated = pairs.agg(*[F.count_if(F.col("n") == k) for k in (2, 3, 4)], F.coalesce(F.sum("n"), F.lit(0))).first()
    taken = taken_off("n", (1.0, *discounts(total - repeated, *seen)[1:]))
    # A pair seen once leaves everything to the shorter context, so all but repeated pairs cancel out of these sums.
    after = pairs.groupBy("word").agg(F.sum(F.col("n") - 1).alias("again"))
    kept = pairs.groupBy(F.col("before").alias("word")).agg(F.sum(F.col("n") - taken).alias("kept"))
    words = staged(words.join(after, "word", "left").join(kept, "word", "left").select(
        "word", "total", "spelling", (F.col("total") - F.coalesce("again", F.lit(0))).alias("follows"),
        (F.col("total") - F.coalesce("kept", F.lit(0.0))).alias("freed")), "word-follows")
    off = taken_off("follows", discounts(*words.agg(*[F.count_if(F.col("follows") == k) for k in (1, 2, 3, 4)]).first()))
    follows, free = words.agg(F.sum("follows"), F.sum(off)).first()
    unknown = float(np.log(free / follows))
    words = staged(words.select("word", "freed", F.log(F.col("freed") / F.col("total")).alias("rest"), F.col("total").alias("n"),
                                (F.col("spelling") + unknown).alias("spelled"),
                                ((F.col("follows") - off) / follows + F.exp(F.col("spelling") + unknown)).alias("p")), "word-model")
    values = pairs.join(words.select(F.col("word").alias("before"), "freed"), "before").join(words.select("word", "p"), "word")
    # A word comes as often before another as after one, so what it leaves to shorter contexts counts with the word itself.
    singles = words.select(F.col("word").alias("key"), "n", (F.log("p") + F.col("rest")).alias("adds"), "spelled")
    doubles = staged(values.select(F.col("pair").alias("key"), "n", F.log1p((F.col("n") - taken) / (F.col("freed") * F.col("p"))).cast("float").alias("adds")), "pair-entries")
    least = least_held(words.select("n").unionAll(pairs.select("n")), held)
    rarer = None
    if least > 1:  # a word that isn't held is scored by its spelling
        rarer = singles.select("key", "n", (F.col("adds") - F.col("spelled")).alias("adds")).unionAll(doubles).where(F.col("n") < least)
        rarer = staged(rarer.select("key", "adds"), "rarer-entries")
    return WordModel(*[entries.where(F.col("n") >= least).select("key", "adds").toArrow() for entries in (singles, doubles)], unknown, spelling, rarer)


def text_measures(spark, model: WordModel, text: str | Column) -> Column:
    """Scores of every text by the entries that tasks hold (see ``WordModel.measures``)."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<log_perplexity:double,log_repeats:double,size:double,open:array<bigint>>")
    def measure(column: pa.Array) -> pa.Array:
        return pa.concat_arrays([shared.value.measures(column.slice(at, 400)) for at in range(0, max(len(column), 1), 400)])

    return measure(text_or_empty(text))


def with_rarer(scores: DataFrame, rarer: DataFrame) -> DataFrame:
    """Add what the rarer entries say to the ``log_perplexity`` of scored texts."""
    scores = staged(scores.withColumn("row", F.monotonically_increasing_id()), "open-scores")
    more = scores.select("row", F.explode("open").alias("key")).join(rarer, "key").groupBy("row").agg(F.sum("adds").alias("more"))
    return scores.join(more, "row", "left").withColumn("log_perplexity", F.col("log_perplexity") - F.coalesce("more", F.lit(0.0)) / F.col("size"))


def language_limits(sample: DataFrame, measures: dict[str, str], margin: float) -> tuple[DataFrame, dict[str, float | None]]:
    """Limits of each language (``__lang``) and of all, from the scores of good texts; ``measures`` names the limit of each score.

    A limit is the median plus ``margin`` times its distance to the upper
    quartile, which single outliers don't move.  Few texts say little about
    their language, so its quartiles count by their number against
    ``SHARED_TEXTS`` texts with those of all languages.
    """
    quartiles = [F.percentile_approx(m, F.array(F.lit(0.5), F.lit(0.75)), F.lit(10_000)).alias(m) for m in measures]
    whole = sample.agg(*quartiles).first()

    def limit(middle, upper):
        return middle + margin * (upper - middle)

    overall = {name: limit(*whole[m]) if whole[m] else None for m, name in measures.items()}
    own = F.col("__texts") / (F.col("__texts") + SHARED_TEXTS)
    shrunk = [(own * limit(F.col(m)[0], F.col(m)[1]) + (1 - own) * F.lit(overall[name]).cast("double")).alias(name) for m, name in measures.items()]
    by_lang = sample.groupBy(F.col("lang").alias("__lang")).agg(F.count(F.lit(1)).alias("__texts"), *quartiles)
    return by_lang.select("__lang", *shrunk), overall


def quality_scores(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                   margin: float = 7.0, held_entries: int = HELD_ENTRIES) -> DataFrame:
    """Perplexity and repetition of every document and whether it is accepted.

    Args:
        trusted: ids of documents of known good quality.  All of them show
            how much good texts of each language repeat themselves.  Four
            fifths train the model.  The others show what perplexity good
            texts have, since it is lower for texts that the model has seen.
        margin: either limit is their median plus so many times its
            distance to the upper quartile (see ``language_limits``).
        held_entries: at most so many words and word pairs of the model are
            held by every task; the rarer ones are joined to the texts.  The
            scores don't depend on it.

    Returns id, language, ``log_perplexity`` and its ``limit``, ``log_repeats``
    (of the chance that two word pairs of the text are equal) and its
    ``repeats_limit``, and ``accepted``.  A language without trusted texts
    takes the limits of all languages; a missing language counts as one.
    Texts without any word are rejected.  Without trusted texts every other document is accepted.
    Repeated rows are scored one by one.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    known = trusted.select(F.col(id_col).alias("__id")).distinct()
    held_out = F.pmod(F.xxhash64("__id"), F.lit(5)) == 0
    good = staged(texts_of(docs, known.where(~held_out), id_col, text_col), "trusted-texts")
    model = word_model(good, held_entries)
    measured = text_measures(spark, model, text_col) if model else F.when(F.regexp_count(text_or_empty(text_col), F.lit(WORD)) > 0, F.struct(
        F.lit(0.0).alias("log_perplexity"), F.lit(0.0).alias("log_repeats")))
    scores = docs.select(F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"), measured.alias("measured")).select("id", "lang", "measured.*")
    if model and model.rarer:
        scores = with_rarer(scores, model.rarer)
    scores = staged(scores.select("id", "lang", "log_perplexity", "log_repeats"), "perplexity")
    good_scores = staged(scores.join(known.hint("merge"), F.col("id") == F.col("__id"), "left_semi"), "trusted-scores")
    unseen = good_scores.where(F.pmod(F.xxhash64("id"), F.lit(5)) == 0)
    measures = {"log_perplexity": "limit", "log_repeats": "repeats_limit"}
    by_lang, overall = language_limits(good_scores, {"log_repeats": "repeats_limit"}, margin)
    unseen_by_lang, unseen_overall = language_limits(unseen, {"log_perplexity": "limit"}, margin)
    by_lang = by_lang.join(unseen_by_lang.withColumnRenamed("__lang", "__unseen"), F.col("__lang").eqNullSafe(F.col("__unseen")), "left")
    overall |= unseen_overall
    joined = scores.join(by_lang, F.col("lang").eqNullSafe(F.col("__lang")), "left")
    accepted = F.col("log_perplexity").isNotNull()
    for measure, name in measures.items():
        joined = joined.withColumn(name, F.coalesce(name, F.lit(overall[name]).cast("double")))
        accepted = accepted & F.coalesce(F.col(measure) <= F.col(name), F.lit(True))
    return joined.select(F.col("id").alias(id_col), F.col("lang").alias(lang_col), "log_perplexity", "limit", "log_repeats", "repeats_limit",
                         accepted.alias("accepted"))
