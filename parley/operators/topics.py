"""Topics of the archive, and how they rise and fall over months and channels."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parley.functions.time import month_start
from parley.operators.search import words_of

#: Words in more than this share of messages tell nothing about a topic.
COMMON = 0.1
#: The most frequent other words; the model holds one number for each of them and topic.
VOCABULARY = 20_000
#: Messages lie in this many even groups, of which a pass of learning reads only its own.
GROUPS = 20
#: Texts whose topics are found together, so that their numbers stay in a core's cache.
BLOCK = 1_000
#: A pass moves the model by ``(DELAY + pass) ** -DECAY`` of the way to what its messages say.
DELAY, DECAY = 1024, 0.51


@dataclass
class TopicModel:
    vocabulary: list[str]
    #: How often each word (row) came from each topic (column).
    weights: np.ndarray
    #: How much a text has of each topic before its words are seen.
    prior: np.ndarray


def topic_texts(messages: DataFrame) -> DataFrame:
    """``(channel, month, words, group)`` of each different message with a time.

    Code between fences, links, single characters and numbers tell no topic.
    Written in folders by ``group``, the texts are read once in ``GROUPS`` passes.
    """
    prose = F.regexp_replace("readable", r"(?s)```.*?(```|\z)|https?://\S+", " ")
    telling = lambda word: (F.length(word) > 1) & ~word.rlike(r"^\p{N}+\z")
    message = ["channel", "ts", "readable"]
    return (
        messages.select(*message).distinct()
        .select(
            "channel", month_start("ts").alias("month"), F.filter(words_of(prose), telling).alias("words"),
            F.pmod(F.xxhash64(*message), F.lit(GROUPS)).cast("int").alias("group"),
        )
        .filter("month is not null")
    )


def _vocabulary(texts: DataFrame) -> list[str]:
    """The most frequent words that occur in two texts or more, but not in too many."""
    count = F.count(F.lit(1))
    most = COMMON * texts.count()
    texts_with = texts.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(count.alias("texts"))
    all_places = texts.select(F.explode("words").alias("word")).groupBy("word").agg(count.alias("n"))
    telling = texts_with.filter((F.col("texts") >= 2) & (F.col("texts") <= most)).join(all_places, "word")
    return [r["word"] for r in telling.orderBy(F.desc("n"), "word").limit(VOCABULARY).select("word").collect()]


def _digamma(x: np.ndarray) -> np.ndarray:
    """The logarithmic derivative of the gamma function, for positive numbers."""
    y, u = x + 6, x * (x + 5)
    square = 1 / (y * y)
    series = 0.5 / y + square * (1 / 12 - square * (1 / 120 - square / 252))
    return np.log(y) - series - (2 * x + 5) * (1 / u + 1 / (u + 4) + 1 / (u + 6))


def _trigamma(x: np.ndarray) -> np.ndarray:
    y = x + 6
    return sum(1 / (x + i) ** 2 for i in range(6)) + 1 / y + 1 / (2 * y**2) + 1 / (6 * y**3) - 1 / (30 * y**5)


def _amounts(likely: np.ndarray, lengths: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """How much each text has of every topic, given a row of ``likely`` for each of its words.

    Variational inference; a text is done when a round changes it by no more than a thousandth.
    Where topics resemble each other, rounds alone take thousands of small steps, so after
    every two of them the texts go on in their direction (squared extrapolation).
    """
    found = np.empty((len(lengths), len(prior)))
    rows, start = np.arange(len(lengths)), np.ones_like(found)

    def improved(amounts: np.ndarray) -> np.ndarray:
        topics = np.exp(_digamma(amounts))
        chance = np.einsum("wt,wt->w", likely, np.repeat(topics, lengths, axis=0))
        return prior + topics * np.add.reduceat(likely / chance[:, None], np.cumsum(lengths) - lengths, axis=0)

    while len(rows):
        once = improved(start)
        twice = improved(once)
        going = np.abs(twice - once).mean(axis=1) > 1e-3
        step, bend = once - start, twice - 2 * once + start
        far = np.sqrt((step**2).sum(axis=1) / np.maximum((bend**2).sum(axis=1), 1e-300)).clip(1)[:, None]
        # No amount is below the prior, and none may jump there.
        start = np.maximum(start + 2 * far * step + far**2 * bend, prior + 0.1 * (twice - prior))
        # Texts that are done leave in larger numbers, as each time copies the others.
        if 4 * going.sum() <= 3 * len(rows):
            found[rows[~going]] = twice[~going]
            likely = likely[np.repeat(going, lengths)]
            rows, lengths, start = rows[going], lengths[going], start[going]
    return found


def _mixed(texts: pa.Array, vocabulary: list[str], likely: np.ndarray, prior: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """``(rows, lengths, words, amounts)`` for blocks of the texts that have words of the vocabulary."""
    number = pc.index_in(texts.flatten(), value_set=pa.array(vocabulary, texts.type.value_type))
    known = number.is_valid()
    words = number.filter(known).to_numpy()
    count = np.bincount(pc.list_parent_indices(texts).filter(known).to_numpy(), minlength=len(texts))
    rows = np.flatnonzero(count)
    ends = np.cumsum(count[rows])
    for i in range(0, len(rows), BLOCK):
        block = rows[i : i + BLOCK]
        own = words[ends[i] - count[rows[i]] : ends[i + len(block) - 1]]
        yield block, count[block], own, _amounts(likely[own], count[block], prior)


def _likelihoods(weights: np.ndarray) -> np.ndarray:
    return np.exp(_digamma(weights) - _digamma(weights.sum(axis=0)))


def _evidence(texts: DataFrame, model: TopicModel) -> tuple[np.ndarray, np.ndarray, int]:
    """How often each word came from each topic, the summed logarithms of the texts' topics, and the number of texts."""
    vocabulary, prior, likely = model.vocabulary, model.prior, _likelihoods(model.weights)
    size, k = likely.shape

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # After the words come a row for the topics and one for the texts.
        total = np.zeros((size + 2, k))
        for batch in batches:
            for _, lengths, words, amounts in _mixed(batch.column(0), vocabulary, likely, prior):
                logs = _digamma(amounts)
                topics = np.repeat(np.exp(logs), lengths, axis=0)
                topics *= likely[words]
                topics /= topics.sum(axis=1, keepdims=True)
                for t in range(k):
                    total[:size, t] += np.bincount(words, topics[:, t], minlength=size)
                total[size] += (logs - _digamma(amounts.sum(axis=1, keepdims=True))).sum(axis=0)
                total[size + 1] += len(lengths)
        seen = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(seen), *map(pa.array, total[seen].T)], ["row", *names])

    names = [f"t{t}" for t in range(k)]
    parts = texts.select("words").mapInArrow(learn, ", ".join(["row long", *(f"{n} double" for n in names)]))
    # As many rows as the model has, which the driver holds.
    found = parts.groupBy("row").agg(*(F.sum(n).alias(n) for n in names)).toArrow()
    total = np.zeros((size + 2, k))
    total[found["row"].to_numpy()] = np.column_stack([found[n].to_numpy() for n in names])
    return total[:size], total[size], int(total[size + 1, 0])


def _moved_prior(prior: np.ndarray, logs: np.ndarray, n: int, rate: float) -> np.ndarray:
    """The prior after a Newton step towards the one that suits ``n`` texts best."""
    slope = n * (_digamma(prior.sum()) - _digamma(prior)) + logs
    bend, common = -n * _trigamma(prior), n * _trigamma(prior.sum())
    step = -(slope - (slope / bend).sum() / (1 / common + (1 / bend).sum())) / bend
    moved = prior + rate * step
    return moved if (moved > 0).all() else prior


def fit_topics(texts: DataFrame, topics: int = 12, passes: int = 20, sample: float = 0.05, seed: int = 1) -> TopicModel:
    """Learn topics as groups of words that occur together (latent Dirichlet allocation).

    Each pass reads the next ``sample`` of the messages, in whole groups, and starts again
    after the last; all vocabulary counts are over all of them.
    """
    vocabulary = _vocabulary(texts)
    weights = np.random.default_rng(seed).gamma(100, 1 / 100, (len(vocabulary), topics))
    model = TopicModel(vocabulary, weights, np.full(topics, 1 / topics))
    each = min(GROUPS, max(1, round(sample * GROUPS)))
    for i in range(passes):
        groups = [(i * each + g) % GROUPS for g in range(each)]
        words, logs, n = _evidence(texts.filter(F.col("group").isin(groups)), model)
        if n:
            rate = (DELAY + i + 1) ** -DECAY
            weights = (1 - rate) * model.weights + rate * (words * GROUPS / each + 1 / topics)
            model = TopicModel(vocabulary, weights, _moved_prior(model.prior, logs, n, rate))
    return model


def topic_words(model: TopicModel, n: int = 8) -> DataFrame:
    """``(topic, words)``: the ``n`` words that weigh most in each topic."""
    best = np.argsort(-model.weights, axis=0, kind="stable")[:n]
    rows = [(t, [model.vocabulary[i] for i in best[:, t]]) for t in range(best.shape[1])]
    return SparkSession.active().createDataFrame(rows, "topic int, words array<string>")


def strongest_topics(model: TopicModel, texts: DataFrame) -> DataFrame:
    """``(month, channel, topic)`` of each text that has a word of the vocabulary."""
    vocabulary, prior, likely = model.vocabulary, model.prior, _likelihoods(model.weights)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, _, _, amounts in _mixed(batch.column(2), vocabulary, likely, prior):
                of = batch.select([0, 1]).take(pa.array(rows))
                strongest = pa.array(amounts.argmax(axis=1), pa.int32())
                yield pa.RecordBatch.from_arrays([*of.columns, strongest], ["month", "channel", "topic"])

    return texts.select("month", "channel", "words").mapInArrow(find, "month date, channel string, topic int")


def topic_shares(model: TopicModel, texts: DataFrame) -> DataFrame:
    """``(month, channel, topic, messages, share, change)``: each topic's part of a channel's month.

    A message counts for its strongest topic; one without any word of the
    vocabulary has none and is left out.  ``change`` is the share minus that of
    the channel's month before, where it has messages.  Topics that appear in
    neither month have no row.
    """
    counts = strongest_topics(model, texts).groupBy("month", "channel", "topic").agg(F.count(F.lit(1)).alias("n"))
    # All topics of a channel's month, those without messages too, so that a topic that vanishes shows its fall.
    counted = counts.groupBy("month", "channel").agg(
        F.map_from_entries(F.collect_list(F.struct("topic", "n"))).alias("found"), F.sum("n").alias("all")
    )
    topics = F.sequence(F.lit(0), F.lit(len(model.prior) - 1))
    each = counted.select("month", "channel", "found", "all", F.explode(topics).alias("topic"))
    messages = F.coalesce(F.try_element_at("found", F.col("topic").cast("long")), F.lit(0))
    history = Window.partitionBy("channel", "topic").orderBy("month")
    follows = F.lag("month").over(history) == F.add_months("month", -1)
    return (
        each.select("month", "channel", "topic", messages.alias("messages"), (messages / F.col("all")).alias("share"))
        .withColumn("change", F.when(follows, F.col("share") - F.lag("share").over(history)))
        .filter("messages > 0 or change < 0")
    )
