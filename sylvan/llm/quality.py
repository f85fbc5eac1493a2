"""A quality classifier: perplexity under a language model of trusted text, and repetition.

The model is an interpolated modified Kneser-Ney model of the letters in words, six letters
long.  One pass counts the grams of all documents, and of the trusted ones among them; both
tables grow with the corpus and stay in Spark, where joins on the grams' heads and tails turn
counts into probabilities.  A second pass adds up each document's letters: workers hold a
bounded number of the most frequent grams, and a join finds the rest.

The model judges each word by itself, so it finds nothing wrong with an ordinary word or phrase
that is repeated over and over.  The number of words for each new one shows that.

A document is rejected if its perplexity or its repetition exceeds a quantile of the trusted
documents in its language.  Text that a model has learned looks better to it than equally good new text, so the
quantile is taken over trusted documents that were kept out of the training.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sylvan.llm.ragged import SpanCache, positions
from sylvan.llm.words import blocks, hash_words, mix
from sylvan.session import work_dir

ORDER = 6
BITS = 6
# At most this many grams, the most frequent, are sent to every worker.
FREQUENT = 1 << 20
# Slots of the filter that tells keys which are certainly not trusted; it takes 8 MB, whatever their number.
SLOTS = 1 << 26
# A task hands on its counts whenever it holds this many different words.
WORDS_HELD = 500_000
# A word counts as repeated if it is among this many words before it, so long texts may come back to their words.
NEAR = 50
# Trusted documents' quantile that a document may reach, and the slack on top of it.
QUANTILE, SLACK = 0.995, 1.25


def letter_classes() -> np.ndarray:
    """The class of each byte: 0 for the edge of a word, small letters and common marks by themselves."""
    classes = np.full(256, 1)
    classes[ord(" ")] = 0
    classes[ord("A") : ord("Z") + 1] = 2
    classes[ord("0") : ord("9") + 1] = 3
    for i, c in enumerate(b"abcdefghijklmnopqrstuvwxyz.,'-!?\"()|:;*"):
        classes[c] = 4 + i
    classes[128:] = 43 + np.arange(128) % 21
    return classes


CLASSES = letter_classes()


def grams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The six-letter grams that end at each letter of each word and at its end; grams per word."""
    edge = b" " * (ORDER - 1)
    letters = CLASSES[np.frombuffer(edge + b"".join([w + b" " + edge for w in words]), np.uint8)]
    packed = np.zeros(len(letters), np.int64)
    for back in range(ORDER):
        packed[back:] += letters[: len(letters) - back] << (BITS * back)
    size = np.array([len(w) + 1 for w in words], np.int64)
    starts = np.cumsum(size + ORDER - 1) - size
    return packed[positions(starts, size)], size


def _summed(good: Counter, others: Counter) -> pa.RecordBatch:
    words = list(good | others)
    packed, size = grams(words)
    keys, at = np.unique(packed, return_inverse=True)
    sums = [
        np.bincount(at, np.repeat(np.array([found[w] for w in words], np.int64), size), len(keys)).astype(np.int64)
        for found in (good, others)
    ]
    return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(sums[0]), pa.array(sums[0] + sums[1])], ["gram", "n", "seen"])


def slot_of(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(SLOTS))


def key_flags(keys: DataFrame) -> np.ndarray:
    """One bit per slot: set if one of ``keys``, a table of one column, has that slot."""
    slot = slot_of(F.col(keys.columns[0])) + 1
    bits = F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")
    flags = np.zeros(SLOTS // 8, np.uint8)
    for row in keys.groupBy(F.bitmap_bucket_number(slot).alias("at")).agg(bits).collect():
        part = np.frombuffer(row["bits"], np.uint8)
        flags[(row["at"] - 1) * len(part) : row["at"] * len(part)] = part
    return flags


def flagged(flags: np.ndarray, slots: pa.Array) -> np.ndarray:
    at = slots.to_numpy()
    return (flags[at >> 3] >> (at & 7) & 1).astype(bool)


def task_counts(texts: DataFrame, text: str, trusted: str, slot: str | None = None, flags: Broadcast | None = None) -> DataFrame:
    """Each task's grams with their occurrences in the texts marked as trusted (``n``) and in all (``seen``).

    With ``flags``, texts whose ``slot`` is flagged are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter(), Counter()
        for block in blocks(batches, text):
            if slot:
                block = block.filter(pa.array(~flagged(flags.value, block.column(slot))))
            values = block.column(text).cast(pa.large_binary()).to_pylist()
            for value, good in zip(values, block.column(trusted).to_pylist()):
                found[not good].update((value or b"").split())
            if len(found[0]) + len(found[1]) > WORDS_HELD:
                yield _summed(*found)
                found = Counter(), Counter()
        if found[0] or found[1]:
            yield _summed(*found)

    columns = [text, trusted, slot] if slot else [text, trusted]
    return texts.select(*columns).mapInArrow(run, "gram bigint, n bigint, seen bigint")


def gram_counts(texts: DataFrame, key: str, text: str, learned: DataFrame) -> DataFrame:
    """Every gram's occurrences in the texts whose key is in ``learned`` (``n``) and in all (``seen``).

    Only texts that may be among them are shuffled to meet the keys; the plan is the same at every size.
    """
    flags = learned.sparkSession.sparkContext.broadcast(key_flags(learned))
    sifted = texts.select(key, text, slot_of(F.col(key)).alias("_slot"), F.lit(False).alias("_learned"))
    maybe = F.arrow_udf(lambda slots: pa.array(flagged(flags.value, slots)), "boolean")("_slot")
    keys = learned.select(F.col(learned.columns[0]).alias("_known")).hint("merge")
    met = sifted.where(maybe).join(keys, F.col(key) == F.col("_known"), "left").withColumn("_learned", F.col("_known").isNotNull())
    rows = task_counts(sifted, text, "_learned", "_slot", flags).union(task_counts(met, text, "_learned"))
    return rows.groupBy("gram").agg(F.sum("n").alias("n"), F.sum("seen").alias("seen"))


def _discounts(n: list[int]) -> list[float]:
    """What modified Kneser-Ney smoothing takes off counts of one, two, and three or more.

    ``n`` says how many grams have a count of one, two, three and four.
    """
    if not all(n):
        return [0.5, 1.0, 1.5]
    y = n[0] / (n[0] + 2 * n[1])
    return [min(max(i - (i + 1) * y * n[i] / n[i - 1], 0.1), i) for i in (1, 2, 3)]


def gram_chances(counts: DataFrame) -> DataFrame:
    """``gram``, ``seen`` and ``chance``: the log-probability of a gram's last letter after the others.

    ``counts`` is what ``gram_counts`` returns.  Grams that no trusted text has get the chance
    of their longest known tail.  Without any trusted text all letters are equally likely.
    """
    work_dir(counts.sparkSession)
    levels = {ORDER: counts.withColumn("c", F.col("n")).checkpoint()}
    for order in range(ORDER - 1, 0, -1):
        # A shorter gram counts the different letters before it; at a word's start there is
        # none, so its occurrences count.
        tail = F.col("gram").bitwiseAND((1 << BITS * order) - 1)
        starts = (F.shiftright("gram", BITS * (order - 1)) == 0) & F.lit(order > 1)
        shorter = levels[order + 1].groupBy(tail.alias("gram")).agg(F.sum("n").alias("n"), F.count_if(F.col("n") > 0).alias("kinds"))
        levels[order] = shorter.withColumn("c", F.when(starts, F.col("n")).otherwise(F.col("kinds"))).drop("kinds").checkpoint()
    chances = None
    for order in range(1, ORDER + 1):
        rare = levels[order].agg(*[F.count_if(F.col("c") == i).alias(f"n{i}") for i in (1, 2, 3, 4)]).first()
        taken = F.get(F.array(F.lit(0.0), *map(F.lit, _discounts(list(rare)))), F.least(F.col("c"), F.lit(3)).cast("int"))
        after = Window.partitionBy(F.shiftright("gram", BITS))  # One gram for each next letter: 64 rows at most.
        level = levels[order].withColumns(
            {"own": F.col("c") - taken, "total": F.sum("c").over(after), "freed": F.sum(taken).over(after)}
        )
        if chances is None:
            level = level.withColumn("lower", F.lit(1 / (1 << BITS)))
        else:
            tail = F.col("gram").bitwiseAND((1 << BITS * (order - 1)) - 1)
            level = level.withColumn("tail", tail).join(chances, "tail")
        mixed = F.when(F.col("total") > 0, (F.col("own") + F.col("freed") * F.col("lower")) / F.col("total"))
        chance = F.coalesce(mixed, "lower")
        if order < ORDER:
            chances = level.select(F.col("gram").alias("tail"), chance.alias("lower"))
    return level.select("gram", "seen", F.log(chance).alias("chance"))


def frequent_from(sized: DataFrame) -> int:
    """The fewest binary digits (``_size``) a count may have if at most ``FREQUENT`` grams shall qualify."""
    least, held = 65, 0
    for size, n in sorted(sized.groupBy("_size").count().collect(), reverse=True):  # 64 rows at most.
        held += n
        if held > FREQUENT:
            break
        least = size
    return least


def repetition(texts: pa.Array) -> np.ndarray:
    """Each text's words for each new one, which is not among the ``NEAR`` words before it: 1 without repeats."""
    words = hash_words(texts)
    owner = words.text_of_word()
    keys = mix(words.hashes + mix(owner.astype(np.uint64)))
    order = np.argsort(keys, kind="stable")
    again = order[1:][(np.diff(keys[order]) == 0) & (np.diff(order) <= NEAR)]
    size = np.diff(words.starts)
    return size / np.maximum(size - np.bincount(owner[again], minlength=len(size)), 1)


def perplexities(df: DataFrame, chances: DataFrame, key: str, text: str, mark: str) -> DataFrame:
    """Each text's perplexity per letter, and its repetition: ``key``, ``mark``, ``perplexity``, ``repetition``.

    Texts without words have no row.
    ``mark`` is a column of 64-bit hashes that tells rows with the same key apart.
    """
    chances = chances.withColumn("_size", F.length(F.bin("seen"))).checkpoint()
    least = frequent_from(chances)
    frequent = chances.where(F.col("_size") >= least).select("gram", "chance").toArrow().sort_by("gram")
    shared = df.sparkSession.sparkContext.broadcast([frequent.column(i).to_numpy() for i in (0, 1)])

    def work_out(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """For each word a row (-1, sum of known chances, letters), then a row for each rare gram."""
        packed, size = grams(words)
        known, chance = shared.value
        at = np.minimum(np.searchsorted(known, packed), max(len(known) - 1, 0))
        held = known[at] == packed if len(known) else np.zeros(len(packed), bool)
        word = np.repeat(np.arange(len(words)), size)
        rows = np.zeros((len(words) + int((~held).sum()), 3))
        rare = np.bincount(word[~held], minlength=len(words))
        heads = np.cumsum(rare + 1) - rare - 1
        rest = np.ones(len(rows), bool)
        rest[heads] = False
        rows[rest, 0] = packed[~held]
        rows[heads, 0] = -1
        if held.any():
            rows[heads, 1] = np.bincount(word[held], chance[at[held]], len(words))
        rows[heads, 2] = size
        return rows, rare + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = SpanCache(work_out)
        for block in blocks(batches, text):
            rows, sizes = cache.lists(block.column(text).cast(pa.large_binary()).to_pylist())
            owner = np.repeat(np.arange(len(sizes)), sizes)
            sums = [np.bincount(owner, rows[:, i], len(sizes)) for i in (1, 2)]
            full = np.flatnonzero(sums[1])
            rare = rows[:, 0] >= 0
            pairs, times = np.unique((owner[rare] << BITS * ORDER) + rows[rare, 0].astype(np.int64), return_counts=True)
            # A document's own row has a gram below zero, which no table holds.
            own = -1 - (block.column(mark).to_numpy()[full] >> 1 & (1 << 62) - 1)
            at = pa.array(np.concatenate((full, pairs >> BITS * ORDER)))
            none = np.zeros(len(pairs))
            yield pa.RecordBatch.from_arrays(
                [
                    block.column(key).take(at),
                    block.column(mark).take(at),
                    pa.array(np.concatenate((own, pairs & (1 << BITS * ORDER) - 1))),
                    pa.array(np.concatenate((np.zeros(len(full), np.int64), times))),
                    pa.array(np.concatenate((sums[0][full], none))),
                    pa.array(np.concatenate((sums[1][full], none)).astype(np.int64)),
                    pa.array(np.concatenate((repetition(block.column(text))[full], none))),
                ],
                [key, mark, "gram", "times", "known", "letters", "repeated"],
            )

    kind = df.schema[key].dataType.simpleString()
    parts = df.select(key, mark, text).mapInArrow(
        run, f"`{key}` {kind}, `{mark}` bigint, gram bigint, times bigint, known double, letters bigint, repeated double"
    )
    rare = chances.where(F.col("_size") < least).select("gram", "chance")
    total = F.sum(F.col("known") + F.col("times") * F.coalesce("chance", F.lit(0.0)))
    summed = parts.join(rare, "gram", "left").groupBy(key, mark).agg(
        (-total / F.sum("letters")).alias("loss"), F.max("repeated").alias("repetition")
    )
    return summed.select(key, mark, F.exp("loss").alias("perplexity"), "repetition")


ADDED = ["perplexity", "most", "repetition", "most_repetition", "keep"]


def classify(
    df: DataFrame,
    trusted: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    language: str = "lang",
    held_out: float = 0.25,
) -> DataFrame:
    """Append ``perplexity``, ``most`` (the language's threshold), ``repetition``, ``most_repetition`` and ``keep``.

    ``trusted`` lists the keys of trusted documents.  The share ``held_out`` of them, chosen by
    key, sets the thresholds and the rest trains the model; at 0 all of them do both.  Languages
    without any take the threshold over all languages.  Texts without words are not kept.  If no trusted document is
    left to set a threshold, all other documents are kept.  Columns that already have one of these names are replaced.
    Rows may share a key, or have none.
    """
    known = trusted.select(F.col(key).alias("_known")).distinct()
    marked = df.drop(*ADDED).withColumn("_mark", F.xxhash64(text))
    texts = marked.select(F.col(key).alias("_key"), "_mark", F.col(language).alias("_language"), F.col(text).alias("_text"))
    aside = F.pmod(F.xxhash64("_known"), F.lit(1000)) < int(held_out * 1000)
    learned = known.where(~aside).checkpoint()
    chances = gram_chances(gram_counts(texts, "_key", "_text", learned))
    scores = perplexities(texts, chances, "_key", "_text", "_mark").checkpoint()
    same = F.col("_key").eqNullSafe(F.col("_id")) & (F.col("_mark") == F.col("_hash"))
    named = scores.select(F.col("_key").alias("_id"), F.col("_mark").alias("_hash"), "perplexity", "repetition")
    judges = texts.join(known.where(aside if held_out else F.lit(True)), F.col("_key") == F.col("_known"))
    sample = judges.select("_key", "_mark", "_language").join(named, same)
    most = [F.percentile_approx(c, QUANTILE, 10_000) * SLACK for c in ("perplexity", "repetition")]
    limits = sample.groupBy("_language").agg(most[0].alias("_most"), most[1].alias("_most_repetition")).checkpoint()
    overall = sample.agg(*most).first()
    same = F.col(key).eqNullSafe(F.col("_id")) & (F.col("_mark") == F.col("_hash"))
    within = (F.col("perplexity") <= F.col("most")) & (F.col("repetition") <= F.col("most_repetition"))
    keep = F.col("perplexity").isNotNull() & F.coalesce(within, F.lit(True))
    return (
        marked.join(named, same, "left")
        .join(limits, F.col(language).eqNullSafe(F.col("_language")), "left")
        .withColumn("most", F.coalesce("_most", F.lit(overall[0]).cast("double")))
        .withColumn("most_repetition", F.coalesce("_most_repetition", F.lit(overall[1]).cast("double")))
        .withColumn("keep", keep)
        .select(*[c for c in marked.columns if c != "_mark"], *ADDED)
    )
