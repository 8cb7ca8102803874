"""Tell the language of a text with one character model per language.

A text is read as its words, runs of letters in lower case with a space on
both sides. Each language has an interpolated Kneser-Ney model of the
characters of such words. The statistics are counted with Spark: words first,
then the n-grams of the much shorter list of different words. The
probabilities of all languages lie in one array sorted by the n-grams' hashes,
and a text gets the language whose model needs the fewest bits a character.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickwatch.llm.text_arrays import byte_table, mix, span_hashes, text_blocks, utf8, with_text_columns, word_spans
from tickwatch.session import work_dir

#: Longest n-gram, in characters.
ORDER = 5
#: ASCII letters and all bytes of other characters. Which of those are letters is told for different words only.
ROUGH_WORD_BYTES = byte_table([(0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)])
LETTERS = regex.compile(r"\p{L}+")
NO_LANGUAGE = "und"
#: The chance of each letter where a model knows nothing: there are about so many letters.
ANY_LETTER = 1 / 140_000
#: Scores are softmax values of the bits a character, times whichever of these fits the labels best.
SHARPNESS = [2.0 ** i for i in range(8)]
#: So many different words a task holds at a time.
HELD_WORDS = 300_000
#: A text is rejected if fewer than this part of the known texts are as unusual, and by this many spreads at least.
REJECTED, LEAST_SPREADS = 0.001, 4.0


def letter_words(rough: bytes) -> list[str]:
    """The runs of letters in a rough word, in lower case."""
    return LETTERS.findall(rough.decode(errors="replace").lower())


def _longer(hashes: np.ndarray, chars: np.ndarray) -> np.ndarray:
    """Hashes of n-grams with one more character at the end."""
    return mix(hashes * np.uint64(0x9E3779B97F4A7C15) + chars + np.uint64(1))


def gram_hashes(grams: list[str]) -> np.ndarray:
    """A 64-bit hash of each n-gram."""
    chars = np.array(grams, f"<U{ORDER}").view(np.uint32).reshape(len(grams), ORDER).astype(np.uint64)
    hashes = np.zeros(len(grams), np.uint64)
    for column in chars.T:
        hashes = np.where(column > 0, _longer(hashes, column), hashes)
    return hashes


@dataclass(frozen=True)
class LanguageModel:
    """Sorted n-gram hashes with, per language, two numbers each, and how texts usually score.

    ``own`` is the n-gram's discounted chance after its context, ``left`` what
    it leaves to shorter n-grams when it is the context itself. The last row of
    both stands for all unknown n-grams.
    """

    languages: list[str]
    hashes: np.ndarray
    own: np.ndarray
    left: np.ndarray
    sharpness: float = 1.0
    mean: np.ndarray | float = 0.0
    spread: np.ndarray | float = 1.0
    limit: float = float("inf")

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at, len(self.hashes))

    def costs(self, words: list[str]) -> np.ndarray:
        """Bits that each word costs in each language; the last column counts its characters and its end."""
        if not words:
            return np.zeros((0, len(self.languages) + 1))
        chars = np.frombuffer("".join(f" {w} " for w in words).encode("utf-32-le"), np.uint32).astype(np.uint64)
        lengths = np.array([len(w) + 2 for w in words])
        starts = np.cumsum(lengths) - lengths
        offset = np.arange(len(chars)) - np.repeat(starts, lengths)
        unknown = len(self.hashes)
        hashes, chance = np.zeros(len(chars), np.uint64), np.full((len(chars), len(self.languages)), ANY_LETTER)
        context = np.full(len(chars), self._find(gram_hashes([""]))[0])
        for order in range(1, ORDER + 1):
            hashes = _longer(np.r_[np.uint64(0), hashes[:-1]] if order > 1 else hashes, chars)
            inside = offset >= order - 1
            entry = np.where(inside, self._find(hashes), unknown)
            chance = np.where(inside[:, None], self.own[entry] + self.left[context] * chance, chance)
            context = np.r_[unknown, entry[:-1]]
        bits = -np.log2(chance)
        bits[starts] = 0
        return np.c_[np.add.reduceat(bits, starts), lengths - 1]

    def judge(self, costs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For rows of summed ``costs``: the best language's place, its score, its bits a character, and whether to reject it."""
        n = np.maximum(costs[:, -1], 1)
        bits = costs[:, :-1] / n[:, None]
        best = bits.argmin(axis=1)
        least = bits[np.arange(len(bits)), best]
        score = 1 / np.exp2(-self.sharpness * (bits - least[:, None])).sum(axis=1)
        unusual = (least - np.broadcast_to(self.mean, len(self.languages))[best]) * np.sqrt(n)
        return best, score, least, unusual / np.broadcast_to(self.spread, len(self.languages))[best] > self.limit


def _rough_words(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The different rough words of some texts, and for each occurrence its word and its text."""
    data, offsets = utf8(texts)
    starts, ends, rows = word_spans(data, offsets, ROUGH_WORD_BYTES)
    _, first, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
    return [data[a:b].tobytes() for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)], which, rows


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, word, n`` of every task's texts, in parts of bounded size."""
    held: Counter[tuple[str, bytes]] = Counter()

    def counted() -> pa.RecordBatch:
        rows = [(lang, word, n) for (lang, rough), n in held.items() for word in letter_words(rough)]
        held.clear()
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows) if rows else ([], [], []),
                                                                         (pa.string(), pa.string(), pa.int64()), strict=True)],
                                          names=["lang", "word", "n"])

    for batch in batches:
        for block in text_blocks(batch, "text"):
            words, which, rows = _rough_words(block.column("text"))
            langs = block.column("lang").dictionary_encode()
            names, code = langs.dictionary.to_pylist(), langs.indices.to_numpy()
            pairs, n = np.unique(which * len(names) + code[rows], return_counts=True)
            for pair, times in zip(pairs.tolist(), n.tolist(), strict=True):
                held[names[pair % len(names)], words[pair // len(names)]] += times
            if len(held) > HELD_WORDS:
                yield counted()
    yield counted()


def kneser_ney(words: DataFrame, max_grams: int) -> tuple[DataFrame, DataFrame]:
    """``lang, gram, own`` and ``lang, gram, left`` of the interpolated model of each language's ``words`` (lang, word, n).

    The longest n-grams, and those that start a word, count as often as they
    occur; all others by the number of different characters before them. If
    there are more than ``max_grams`` in all, the rarest are left out, and
    their share goes to shorter ones.
    """
    spark = words.sparkSession
    path = work_dir(spark, "languages")
    padded = words.select("lang", "n", F.concat(F.lit(" "), "word", F.lit(" ")).alias("w"))
    longest = F.transform(F.sequence(F.lit(2), F.char_length("w")),
                          lambda end: F.substring("w", F.greatest(F.lit(1), end - (ORDER - 1)), F.least(end, F.lit(ORDER))))
    padded.select("lang", "n", F.explode(longest).alias("gram")).groupBy("lang", "gram").agg(F.sum("n").alias("n")) \
        .write.parquet(f"{path}/longest")
    occurring = spark.read.parquet(f"{path}/longest")
    ends = F.transform(F.sequence(F.lit(2), F.char_length("gram")), lambda n: F.right("gram", n))
    followed = (occurring.select("lang", F.explode(ends).alias("longer")).distinct()
                .groupBy("lang", F.expr("substring(longer, 2)").alias("gram")).agg(F.count("*").alias("n")))
    counts = occurring.union(followed).withColumn("order", F.char_length("gram"))
    counts.withColumn("context", F.expr("left(gram, order - 1)")).write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")

    once, twice = F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
    discounts = counts.groupBy("lang", "order").agg(
        F.greatest(F.lit(0.1), F.least(F.lit(0.9), F.coalesce(F.try_divide(once, once + 2 * twice), F.lit(0.5)))).alias("discount"))
    totals = counts.groupBy("lang", "context").agg(F.sum("n").alias("total"))
    size = F.floor(4 * F.log2("n"))
    least, room = 0, max_grams
    for row in counts.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():  # a few hundred sizes at most
        room -= row["count"]
        if room < 0:
            least = row["size"] + 1
            break
    # One row per language and order; the model has a column per language, so they fit in memory.
    own = (counts.where(size >= least).join(F.broadcast(discounts), ["lang", "order"]).join(totals, ["lang", "context"])
           .select("lang", "gram", "context", ((F.col("n") - F.col("discount")) / F.col("total")).alias("own")))
    own.write.parquet(f"{path}/own")
    own = spark.read.parquet(f"{path}/own")
    left = own.groupBy("lang", F.col("context").alias("gram")).agg((1 - F.sum("own")).alias("left"))
    return own.select("lang", "gram", "own"), left


def _costs(model: LanguageModel) -> Callable[[], Callable[[pa.Array], np.ndarray]]:
    """Makes a function, once per task, that sums up the costs of the words of each text."""
    def prepare() -> Callable[[pa.Array], np.ndarray]:
        known: dict[bytes, np.ndarray] = {}

        def of(texts: pa.Array) -> np.ndarray:
            words, which, rows = _rough_words(texts)
            if len(known) > HELD_WORDS:
                known.clear()
            new = [w for w in words if w not in known]
            parts = [letter_words(w) for w in new]
            each = model.costs([p for some in parts for p in some])
            ends = np.cumsum([len(some) for some in parts])
            sums = np.r_[np.zeros((1, each.shape[1])), np.cumsum(each, axis=0)]
            for word, some, end in zip(new, parts, ends.tolist(), strict=True):
                known[word] = each[end - 1] if len(some) == 1 else sums[end] - sums[end - len(some)]
            table = np.array([known[w] for w in words]).reshape(len(words), each.shape[1])
            return np.array([np.bincount(rows, column[which], len(texts)) for column in table.T]).reshape(-1, len(texts)).T

        return of

    return prepare


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", max_grams: int = 1_000_000) -> LanguageModel:
    """The character models of the languages that label ``docs``, at most ``max_grams`` n-grams together, not calibrated yet."""
    known = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text is not null")
    words = known.mapInArrow(_count_words, "lang string, word string, n bigint").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    own, left = (table.toArrow() for table in kneser_ney(words, max_grams))
    languages = sorted(left["lang"].unique().to_pylist())
    if not languages:
        return LanguageModel([], np.zeros(1, np.uint64), np.zeros((2, 0)), np.ones((2, 0)))
    found = [gram_hashes(table["gram"].to_pylist()) for table in (own, left)]
    hashes = np.unique(np.concatenate(found))
    values = [np.zeros((len(hashes) + 1, len(languages)), np.float32), np.ones((len(hashes) + 1, len(languages)), np.float32)]
    for table, at, matrix, name in zip((own, left), found, values, ("own", "left"), strict=True):
        matrix[np.searchsorted(hashes, at), np.searchsorted(languages, table["lang"].to_pylist())] = table[name].to_numpy()
    return LanguageModel(languages, hashes, *values)


def language_costs(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``costs`` in place of the text: its bits in each language and its length. They are written once,
    since reading the texts takes the most time and both calibration and judgement need the costs."""
    spark = docs.sparkSession
    shared, path = spark.sparkContext.broadcast(model), f"{work_dir(spark, 'languages')}/costs"
    with_text_columns(docs, text_col, "costs array<double>", lambda: _listed(shared.value)).drop(text_col).write.parquet(path)
    return spark.read.parquet(path)


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", max_grams: int = 1_000_000) -> LanguageModel:
    """Learn the languages that label ``docs``; rows without a label or a text teach nothing.

    All rows count for the models, which hold at most ``max_grams`` n-grams
    together, for the scores, and for the limit beyond which a text is like
    none of the languages.
    """
    model = learn_languages(docs, text_col, lang_col, max_grams)
    return calibrated(model, language_costs(docs.select(text_col, lang_col), model, text_col), lang_col)


def _listed(model: LanguageModel) -> Callable[[pa.Array], list]:
    of = _costs(model)()
    return lambda texts: [list(of(texts))]


def _cost_rows(batch: pa.RecordBatch) -> np.ndarray:
    """The batch's column ``costs`` as a matrix."""
    return batch.column("costs").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _quantile(values: DataFrame, part: float, n: int) -> float:
    """The exact quantile of the ``n`` numbers in column ``value``, interpolated between neighbours.

    A sketch finds two values close around it; only what lies between them is sorted here.
    """
    apart = 2e-5 + 2 / n
    low, high = values.agg(F.percentile_approx("value", [max(0.0, part - apart), min(1.0, part + apart)], 100_000)).first()[0]
    near = values.where(F.col("value") <= high).groupBy(F.when(F.col("value") >= low, F.col("value")).alias("value")).count()
    rows = near.orderBy(F.asc_nulls_first("value")).collect()
    up_to, rank = np.cumsum([row["count"] for row in rows]), part * (n - 1)
    below, above = (rows[min(np.searchsorted(up_to, int(at), side="right"), len(rows) - 1)]["value"] for at in (rank, np.ceil(rank)))
    return below + (above - below) * (rank - int(rank))


def calibrated(model: LanguageModel, costs: DataFrame, lang_col: str = "lang") -> LanguageModel:
    """``model`` with the sharpness that gives the labels of all rows of ``costs`` the highest chance, and the usual
    costs of each language. Rows without a label or letters teach nothing."""
    languages = model.languages
    if not languages:
        return model
    labelled = costs.select(F.col(lang_col).alias("lang"), "costs").where(F.col("lang").isin(languages) & (F.element_at("costs", -1) > 0))

    def read(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        rows, label = _cost_rows(batch), np.searchsorted(languages, batch.column("lang").to_pylist())
        bits = rows[:, :-1] / rows[:, -1:]
        return label, rows[:, -1], bits[np.arange(len(bits)), label], bits

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            label, n, own, bits = read(batch)
            over = bits - own[:, None]
            losses = [np.logaddexp2.reduce(-sharpness * over, axis=1) for sharpness in SHARPNESS]
            sums = [np.bincount(label, x, len(languages)) for x in (np.ones(len(n)), n, n * own, n * own ** 2, *losses)]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(languages))), *map(pa.array, sums)], names=["place", *names])

    names = ["texts", "chars", "bits", "squares", *(f"loss{i}" for i in range(len(SHARPNESS)))]
    parts = labelled.mapInArrow(add_up, "place long, " + ", ".join(f"{name} double" for name in names))
    # One row per language.
    sums = parts.groupBy("place").agg(*[F.sum(name).alias(name) for name in names]).where("texts > 0").collect()
    if not sums:
        return model
    mean, spread = np.zeros(len(languages)), np.ones(len(languages))
    for row in sums:
        mean[row.place] = row.bits / row.chars
        spread[row.place] = max(1e-6, np.sqrt(max(0.0, row.squares - row.bits ** 2 / row.chars) / row.texts))

    def how_unusual(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                label, n, own, _ = read(batch)
                yield pa.RecordBatch.from_arrays([pa.array((own - mean[label]) * np.sqrt(n) / spread[label])], names=["unusual"])

    limit = _quantile(labelled.mapInArrow(how_unusual, "value double"), 1 - REJECTED, int(sum(row.texts for row in sums)))
    losses = [sum(row[f"loss{i}"] for row in sums) for i in range(len(SHARPNESS))]
    return replace(model, sharpness=SHARPNESS[int(np.argmin(losses))], mean=mean, spread=spread, limit=max(LEAST_SPREADS, limit))


VERDICT = "language string, score double, bits double, rejected boolean"


def _verdict(model: LanguageModel, costs: np.ndarray) -> list[pa.Array]:
    """The columns of ``VERDICT`` for rows of summed ``costs``."""
    nothing = costs[:, -1] == 0 if model.languages and len(costs) else np.ones(len(costs), bool)
    if nothing.all():
        return [pa.array([NO_LANGUAGE] * len(costs), pa.string()), pa.array(np.zeros(len(costs))), pa.nulls(len(costs), pa.float64()),
                pa.array(nothing)]
    names = np.array([*model.languages, NO_LANGUAGE], object)
    best, score, bits, rejected = model.judge(costs)
    return [pa.array(names[np.where(nothing, len(names) - 1, best)], pa.string()), pa.array(np.where(nothing, 0.0, score)),
            pa.array(bits, mask=nothing), pa.array(rejected | nothing)]


def judge_costs(costs: DataFrame, model: LanguageModel) -> DataFrame:
    """What ``tell_language`` finds, from the rows of ``language_costs``."""
    none = np.zeros(0)
    judge = replace(model, hashes=none, own=none, left=none)  # the n-grams are not needed any more
    kept = [f for f in costs.schema.fields if f.name != "costs"]
    schema = StructType(kept + StructType.fromDDL(VERDICT).fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), *_verdict(judge, _cost_rows(batch))], names=schema.names)

    return costs.mapInArrow(run, schema)


def tell_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``language``, ``score``, ``bits`` and ``rejected``.

    ``language`` has the lowest cost a character, of equal ones the first by
    name; ``score`` is its chance against the others. ``rejected`` says that
    the text is less usual for the language than nearly all texts the model
    was fitted on, so it is likely in none of them. A text without letters,
    null included, is rejected as ``und`` with score 0 and no bits, and so is
    any text if no language was learned. Other columns of these names are
    replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def prepare() -> Callable[[pa.Array], list]:
        model = shared.value
        of = _costs(model)()
        return lambda texts: _verdict(model, of(texts))

    return with_text_columns(docs, text_col, VERDICT, prepare)
