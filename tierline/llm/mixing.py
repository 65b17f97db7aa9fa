"""Mix sources to target weights using only DataFrame operations.

1. Each source's documents are shuffled, concatenated and split into fixed-size blocks of words.
2. Each output shard samples a source for each of its slots. The sampling is multinomial,
   conditioned on each source's total, so that small sources also meet their target.
3. A source's slots are numbered across the shards. Each pass over its blocks is an epoch, and
   each epoch uses its own pseudorandom permutation to map slots to blocks.
4. Slots are joined to blocks on the block index.

Only metadata is shuffled until the text is requested, and no task holds an entire source.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tierline.functions.names import quote_identifiers, unique_column_name
from tierline.llm.corpus import Corpus
from tierline.llm.texts import WHITE_SPACE, WORD
from tierline.operators.skew import lookup_join
from tierline.session import shuffle_partitions
from tierline.staging import materialize

Weights = Mapping[str | None, float] | Sequence[float]

_PERMUTATION_ROUNDS = 48
_SLOTS_PER_ROW = 1 << 14
_BUCKETS_PER_PARTITION = 8


@dataclass(frozen=True)
class Mix:
    """A sampled mix. The ``origin`` join key wraps the source in a struct for null-safe joins.

    pieces: ``shard, position, origin, epoch, doc_id, start, length``. Each row is a span of words
        from one document. Read a shard in order of ``position``, which all pieces of a block
        share, and then by ``offset`` within the block.
    """

    corpus: DataFrame
    sizes: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return ``doc_id, size, source_size, target, taken`` per document, counting repeats."""
        sampled_words = self.pieces.groupBy("doc_id").agg(
            F.sum("length").alias("taken")
        )
        sources = self.sources.select("origin", "source_size", "target")
        with_targets = lookup_join(
            self.sizes, sources, ["origin"], scatter_by=["doc_id"]
        )
        with_usage = with_targets.join(sampled_words, "doc_id", "left").fillna(
            0, "taken"
        )
        return with_usage.select("doc_id", "size", "source_size", "target", "taken")

    def documents(self) -> DataFrame:
        """Return one row per sampled document and epoch, with only the sampled words as text."""
        spans_col = unique_column_name("runs", self.corpus.columns)
        spans = F.sort_array(F.collect_list(F.struct("start", "length")))
        is_whole = F.sum("length") == F.max("size")
        doc_spans = self.pieces.groupBy("doc_id", "epoch").agg(
            F.when(~is_whole, spans).alias(spans_col)
        )

        def extract_spans(words: Column) -> Column:
            parts = F.transform(
                spans_col, lambda span: F.slice(words, span.start + 1, span.length)
            )
            return F.array_join(F.flatten(parts), "")

        # Wrap the words in a single-element array so the regex runs once rather than per span.
        words = F.array(F.regexp_extract_all("text", F.lit(f"{WORD}{WHITE_SPACE}*"), 0))
        text = F.when(F.isnull(spans_col), F.col("text")).otherwise(
            F.transform(words, extract_spans)[0]
        )
        sampled = self.corpus.join(doc_spans.select("doc_id", spans_col), "doc_id")
        return sampled.withColumn("text", text).select(
            *quote_identifiers(self.corpus.columns)
        )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 16_384,
    seed: int = 0,
) -> Mix:
    """Sample ``share`` times the corpus word count, weighted by ``source``.

    Each target is capped at ``max_epochs`` times its source's size, and the excess is redistributed
    by weight until no target exceeds its cap. Every source contributes its target, rounded to a
    whole word, and no word is sampled more than ``max_epochs`` times. The result is deterministic
    for a given seed, regardless of partitioning.

    weights: a mapping from source to weight, where missing sources get 0; or a list, which is
        assigned cyclically to the sources in code point order, nulls last.

    Null is treated as a regular source. Null and empty texts have no words and are never sampled;
    long texts span multiple blocks. Rows with a null id are dropped, and duplicate ids keep only
    the greatest text. Other columns pass through. Empty input returns an empty mix.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        min(weight_values, default=-1) < 0
        or share < 0
        or min(max_epochs, block_words, shard_blocks) < 1
    ):
        raise ValueError(
            "Weights are needed, none may be negative, and sizes must be positive"
        )
    corpus = Corpus.of(documents).documents
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    origin = F.struct(F.col("source").cast("string").alias("source"))
    sizes = materialize(
        corpus.select("doc_id", origin.alias("origin"), size.alias("size"))
    )
    sources = materialize(_compute_targets(sizes, weights, share, max_epochs))

    slots = _assign_blocks_to_slots(
        _allocate_shard_slots(sources, block_words, shard_blocks, seed),
        block_words,
        seed,
    )
    # Slots are exploded from one row per source, so Spark would underestimate and broadcast them.
    pieces = slots.hint("merge").join(
        _blocks(sizes, block_words, seed), ["origin", "block"]
    )
    # Truncate the block in each source's last slot to the remaining target.
    length = F.least("length", F.col("words_left") - F.col("offset"))
    pieces = pieces.withColumn("length", length).filter("length > 0")
    return Mix(corpus, sizes, sources, pieces.drop("block", "words_left"))


def permute_index(index: Column, count: Column, key: Column) -> Column:
    """Map an index through a pseudorandom permutation of ``0 .. count - 1`` (swap-or-not)."""

    def swap_or_not(current: Column, round_number: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_number), count) - current, count)
        should_swap = F.xxhash64(key, round_number, F.greatest(current, partner)) < 0
        return F.when(should_swap, partner).otherwise(current)

    rounds = F.sequence(F.lit(1), F.lit(_PERMUTATION_ROUNDS))
    return F.aggregate(rounds, index.cast("long"), swap_or_not)


def _compute_targets(
    sizes: DataFrame, weights: Weights, share: float, max_epochs: int
) -> DataFrame:
    """Return ``origin, source_size, target``. The global windows see only one row per source.

    The capped sources are those with the lowest cap-to-weight ratio. Capping any prefix of that
    order gives a rate of words per unit weight for the rest, and the correct prefix maximises it.
    """
    sources = sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("weight", _source_weight(weights))
    cap = max_epochs * F.col("source_size")
    weight = F.col("weight")
    by_cap_ratio = Window.orderBy(F.try_divide(cap, weight).asc_nulls_last(), "origin")
    budget = share * F.sum("source_size").over(Window.partitionBy())
    cumulative = by_cap_ratio.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    uncapped_weight = (
        F.sum(weight).over(Window.partitionBy())
        - F.sum(weight).over(cumulative)
        + weight
    )
    rate = F.when(
        weight > 0, (budget - _exclusive_cumsum(cap, by_cap_ratio)) / uncapped_weight
    )
    max_rate = F.coalesce(F.max("rate").over(Window.partitionBy()), F.lit(0.0))
    target = F.least(cap.cast("double"), weight * max_rate).alias("target")
    return sources.withColumn("rate", rate).select("origin", "source_size", target)


def _source_weight(weights: Weights) -> Column:
    source = F.col("origin.source")
    if not isinstance(weights, Mapping):
        source_index = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return F.lit([float(weight) for weight in weights])[source_index % len(weights)]
    keys = F.transform(
        F.lit(list(weights)).cast("array<string>"), lambda name: F.array(name)
    )
    weight_map = F.map_from_arrays(
        keys, F.lit([float(weight) for weight in weights.values()])
    )
    return F.coalesce(weight_map[F.array(source)], F.lit(0.0))


def _blocks(sizes: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Return the document pieces that make up each block of each source.

    A source's running total is computed in two stages: across hash buckets of documents (the
    ``shelf`` column), then within each bucket.
    """
    num_buckets = _BUCKETS_PER_PARTITION * shuffle_partitions(sizes.sparkSession)
    doc_hash = F.xxhash64("doc_id", F.lit(seed))
    size = F.col("size")
    bucket = F.shiftright(doc_hash, 64 - num_buckets.bit_length())
    bucketed = sizes.filter(size > 0).withColumn("shelf", bucket)
    bucket_totals = bucketed.groupBy("origin", "shelf").agg(F.sum("size").alias("size"))
    bucket_start = _exclusive_cumsum(
        size, Window.partitionBy("origin").orderBy("shelf")
    )
    bucket_starts = bucket_totals.select(
        "origin", "shelf", bucket_start.alias("shelf_start")
    )
    offset_in_bucket = _exclusive_cumsum(
        size, Window.partitionBy("origin", "shelf").orderBy(doc_hash, "doc_id")
    )
    with_offsets = bucketed.join(bucket_starts, ["origin", "shelf"])
    with_offsets = with_offsets.withColumn(
        "first_word", F.col("shelf_start") + offset_in_bucket
    )

    doc_start = F.col("first_word")
    block_start = F.col("block") * block_words
    block_ids = F.sequence(
        _int_div(doc_start, block_words), _int_div(doc_start + size - 1, block_words)
    )
    begin = F.greatest(doc_start, block_start)
    end = F.least(doc_start + size, block_start + block_words)
    return with_offsets.withColumn("block", F.explode(block_ids)).select(
        "origin",
        "block",
        (begin - block_start).alias("offset"),
        "doc_id",
        "size",
        (begin - doc_start).alias("start"),
        (end - begin).alias("length"),
    )


def _allocate_shard_slots(
    sources: DataFrame, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Count the slots allocated to each source in each shard.

    This samples without replacement. Each source adds one entry (``ticket``) per required slot to
    a pool of size ``urn``. The pool is permuted and split into shards of ``shard_blocks`` entries.
    """
    target = F.col("goal")
    size = F.col("source_size")
    slots = F.col("slots")
    required_slots = _int_div(target, size) * _blocks_needed(
        size, block_words
    ) + _blocks_needed(target % size, block_words)
    quotas = sources.withColumn("goal", F.round("target").cast("long")).filter(
        target > 0
    )
    quotas = quotas.withColumn("slots", required_slots).withColumns(
        {
            "first_ticket": _exclusive_cumsum(slots, Window.orderBy("origin")),
            "urn": F.sum(slots).over(Window.partitionBy()),
        }
    )
    chunk_start = F.col("bundle")
    chunk_starts = F.explode(F.sequence(F.lit(0), slots - 1, F.lit(_SLOTS_PER_ROW)))
    slot_indices = F.explode(
        F.sequence(chunk_start, F.least(chunk_start + _SLOTS_PER_ROW, slots) - 1)
    )
    permuted_index = permute_index(
        F.col("first_ticket") + F.col("ticket"), F.col("urn"), F.lit(seed)
    )
    return (
        quotas.withColumn("bundle", chunk_starts)
        .repartition(shuffle_partitions(sources.sparkSession), "origin", "bundle")
        .withColumn("ticket", slot_indices)
        .withColumn("shard", _int_div(permuted_index, shard_blocks))
        .groupBy("origin", "source_size", "goal", "shard")
        .count()
    )


def _assign_blocks_to_slots(
    slot_counts: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Assign a block to each slot. A source's partial block, if any, comes last in each epoch."""
    count, size, slot, epoch = (
        F.col(name) for name in ("count", "source_size", "slot", "epoch")
    )
    first_slot = _exclusive_cumsum(count, Window.partitionBy("origin").orderBy("shard"))
    num_blocks = _blocks_needed(size, block_words)
    num_full_blocks = _int_div(size, block_words)
    epoch_slot = slot % num_blocks
    key = F.xxhash64("origin", epoch, F.lit(seed))
    block = F.when(
        epoch_slot < num_full_blocks, permute_index(epoch_slot, num_full_blocks, key)
    ).otherwise(epoch_slot)
    return (
        slot_counts.withColumn("first", first_slot)
        .repartition(shuffle_partitions(slot_counts.sparkSession), "origin", "shard")
        .withColumn("slot", F.explode(F.sequence("first", F.col("first") + count - 1)))
        .withColumn("epoch", _int_div(slot, num_blocks))
        .select(
            "shard",
            F.xxhash64("origin", slot, F.lit(seed)).alias("position"),
            "origin",
            "epoch",
            block.alias("block"),
            (F.col("goal") - epoch * size - epoch_slot * block_words).alias(
                "words_left"
            ),
        )
    )


def _exclusive_cumsum(value: Column, window: WindowSpec) -> Column:
    """Return the cumulative sum over the window, excluding the current row."""
    cumulative = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(value).over(cumulative) - value


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _blocks_needed(num_words: Column, block_words: int) -> Column:
    """Return the number of blocks needed to hold ``num_words`` words."""
    return _int_div(num_words + block_words - 1, block_words)
