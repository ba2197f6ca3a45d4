"""Weighted mixing of data sources in fixed-size token blocks. A token is a word.

1. Concatenate each source's documents in pseudorandom order and split them into blocks.
2. Sample how many slots each source fills in each output shard. The counts are multinomial,
   conditioned on each source's total, so sampling variance never moves a source off its target.
3. Map each source's slots, in shard order, through a pseudorandom permutation of its block indexes,
   using a new permutation for each epoch (pass over the source).
4. Join slots to blocks on the block index.

Planning uses only ids and sizes. Text is not shuffled until `build_mixed_documents` or
`build_mixed_blocks` joins it in. All randomness comes from seeded hashes, so results are
deterministic across reruns and task retries.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatlens.llm.columns import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    index_range,
    let,
    sanitize_text,
    int_div,
    tie_break_hash,
)
from seatlens.operators.skew import salted_join
from seatlens.sources.scratch import materialize

# Approximate documents per hash bucket (`run`), so that no task has to sort an entire source.
RUN_DOCUMENTS = 4096
# Slots per batch. Batches are repartitioned, then each is exploded into at most this many rows.
SLOTS_AT_ONCE = 16_384
PERMUTATION_ROUNDS = 48


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of `scale` times the input tokens, each used up to `max_passes` times."""

    block_tokens: int = 1024
    shard_blocks: int = 4096
    max_passes: int = 3
    scale: float = 1.0
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.block_tokens, self.shard_blocks, self.max_passes) < 1
            or self.scale < 0
        ):
            raise ValueError(
                "sizes and passes must be at least 1, and scale at least 0"
            )


@dataclass(frozen=True)
class MixPlan:
    """Assignment of document spans to output blocks.

    `documents` has doc_id, source, size, source_size and target. `spans` has one row per document
    span in a block: shard, slot, source, epoch (zero-based), doc_id, the span's `start` in the
    document, its `offset` in the block, and its `length`.
    """

    documents: DataFrame
    spans: DataFrame

    def taken(self) -> DataFrame:
        """Return `documents` with `taken`, the sampled token count of each, including repeats."""
        totals = self.spans.groupBy("doc_id").agg(F.sum("length").alias("taken"))
        return self.documents.join(totals, "doc_id", "left").fillna(0, ["taken"])


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign weights by cycling `pattern` over the sources, in code point order with nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.lit([float(value) for value in pattern])[source_index % len(pattern)]
    return docs.select("source").distinct().withColumn("weight", weight)


def plan_mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> MixPlan:
    """Plan a mix of `docs` (doc_id, source, text) according to `weights` (source, weight).

    Tokens are allocated to sources in proportion to weight. Each target is capped at `max_passes`
    times the source size, and the excess is redistributed to the other sources. Targets are met to
    the nearest token, so a source's last block in each epoch and its final block may be partial.

    Null is treated as a regular source. Sources without a positive weight contribute nothing, and
    multiple weights for a source are summed. Null or empty texts have size 0, and long texts span
    multiple blocks. Rows with a null id are dropped, and the rest are deduplicated by id, keeping
    the largest. Other columns are ignored, and empty input gives an empty mix.
    """
    sizes = materialize(
        docs.filter(F.col("doc_id").isNotNull())
        .select(
            "doc_id",
            F.struct(_token_count().alias("size"), _source_join_key()).alias("row"),
        )
        .groupBy("doc_id")
        .agg(F.max("row").alias("row"))
        .select("doc_id", "row.*")
    )
    sources = materialize(_compute_source_targets(sizes, weights, settings))
    source_stats = sources.select(
        "origin", "source_no", "source_size", "target", "runs"
    )
    documents = salted_join(sizes, source_stats, ["origin"], sizes=sources)

    # Use sort-merge joins: both DataFrames grow with the data, but Spark would estimate their size
    # from the few rows they are exploded from.
    counts = _allocate_shard_counts(sources, settings).hint("merge")
    slots = _assign_slots(counts, sources, settings).hint("merge")
    end = F.least(F.col("offset") + F.col("length"), "room")
    spans = (
        slots.join(_pack_blocks(documents, settings), ["source_no", "block"])
        .withColumn("length", end - F.col("offset"))
        .filter(F.col("length") > 0)
    )
    return MixPlan(
        documents.select("doc_id", "origin.source", "size", "source_size", "target"),
        spans.select(
            "shard",
            "slot",
            "origin.source",
            "epoch",
            "doc_id",
            "start",
            "offset",
            "length",
        ),
    )


def build_mixed_documents(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return one row per sampled document and epoch, containing the sampled text.

    Fully sampled documents are unchanged. For partially sampled ones, `text` is the selected spans
    concatenated in order with their original whitespace. Other columns are preserved.
    """
    epoch_spans = plan.spans.groupBy("doc_id", "epoch").agg(
        F.sort_array(F.collect_list(F.struct("start", "length"))).alias("stretches"),
        F.sum("length").alias("taken"),
    )
    partial_text = let(
        _extract_tokens(WORD_PATTERN + WHITESPACE_PATTERN),
        lambda tokens: F.concat_ws(
            "",
            F.flatten(F.transform("stretches", lambda span: _slice_span(tokens, span))),
        ),
    )
    text = F.when(F.col("taken") == F.col("size"), F.col("row.text")).otherwise(
        partial_text
    )
    sampled_docs = _deduplicate_by_id(docs).join(epoch_spans, "doc_id")
    return sampled_docs.select(
        F.col("row").withField("text", text).alias("row")
    ).select("row.*")


def build_mixed_blocks(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return one row per output block: shard, slot, source and `tokens`."""
    span_struct = F.struct("shard", "slot", "source", "offset", "start", "length")
    doc_spans = plan.spans.groupBy("doc_id").agg(
        F.collect_list(span_struct).alias("stretches")
    )
    spans_with_tokens = let(
        _extract_tokens(WORD_PATTERN),
        lambda tokens: F.transform(
            "stretches",
            lambda span: span.withField("tokens", _slice_span(tokens, span)),
        ),
    )
    sorted_spans = F.sort_array(F.collect_list(F.struct("offset", "tokens")))
    return (
        _deduplicate_by_id(docs.select("doc_id", "source", "text"))
        .join(doc_spans, "doc_id")
        .select(F.inline(spans_with_tokens))
        .groupBy("shard", "slot", "source")
        .agg(F.flatten(sorted_spans["tokens"]).alias("tokens"))
    )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map `index` through the pseudorandom permutation of 0 .. size - 1 determined by `key`.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which needs no lookup table or
    sort.
    """

    def swap_or_not(position: Column, round_no: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_no), size) - position, size)
        should_swap = F.xxhash64(key, round_no, F.greatest(position, partner)) < 0
        return F.when(should_swap, partner).otherwise(position)

    rounds = F.sequence(F.lit(1), F.lit(PERMUTATION_ROUNDS))
    return F.aggregate(rounds, index.cast("long"), swap_or_not)


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute each source's token target and block `quota`, sorting only one row per source."""
    positive_weights = weights.filter(F.col("weight") > 0).select(
        _source_join_key(), F.col("weight").cast("double")
    )
    sources = (
        sizes.unionByName(positive_weights, allowMissingColumns=True)
        .groupBy("origin")
        .agg(
            F.sum("size").alias("source_size"),
            F.count("size").alias("_rows"),
            F.coalesce(F.sum("weight"), F.lit(0.0)).alias("weight"),
        )
        .filter(F.col("_rows") > 0)
    )
    size = F.col("source_size")
    weight = F.col("weight")
    global_window = Window.partitionBy()
    cap = size * settings.max_passes
    # Water-filling: sources reach their caps in this order. For any prefix assumed to be capped,
    # the remaining tokens per unit of weight are at most the true level, and equal it for the
    # correct prefix.
    fill_window = Window.orderBy(F.try_divide(cap, weight).asc_nulls_last(), "origin")
    remaining_tokens = F.sum(size).over(global_window) * F.lit(
        float(settings.scale)
    ) - _exclusive_prefix_sum(cap, fill_window)
    remaining_weight = F.greatest(
        F.sum(weight).over(global_window) - _exclusive_prefix_sum(weight, fill_window),
        weight,
    )
    level = F.when(weight > 0, remaining_tokens / remaining_weight)
    uncapped_target = weight * F.coalesce(
        F.max("level").over(global_window), F.lit(0.0)
    )

    tokens = F.col("tokens")
    divisor = F.greatest(size, F.lit(1))
    source_window = Window.orderBy("origin")
    quota = int_div(tokens, divisor) * F.col("blocks") + _block_count(
        tokens % divisor, settings
    )
    return (
        sources.withColumn("level", level)
        .withColumn("target", F.least(cap.cast("double"), uncapped_target))
        .withColumn("tokens", F.round("target").cast("long"))
        .withColumn("blocks", _block_count(size, settings))
        .withColumn("quota", quota)
        .withColumns(
            {
                "source_no": F.row_number().over(source_window),
                "first_ticket": _exclusive_prefix_sum(F.col("quota"), source_window),
                "all_slots": F.sum("quota").over(global_window),
                "runs": F.ceil(F.col("_rows") / RUN_DOCUMENTS),
            }
        )
    )


def _pack_blocks(documents: DataFrame, settings: MixSettings) -> DataFrame:
    """Return the spans (doc_id, start, offset, length) packed into each (source_no, block)."""
    size = F.col("size")
    block_size = settings.block_tokens
    doc_hash = F.xxhash64("doc_id", F.lit(settings.seed))
    bucketed_docs = documents.filter(size > 0).select(
        "doc_id",
        "source_no",
        "size",
        doc_hash.alias("lot"),
        F.pmod(doc_hash, F.col("runs")).alias("run"),
    )
    bucket_starts = (
        bucketed_docs.groupBy("source_no", "run")
        .agg(F.sum("size").alias("size"))
        .select(
            "source_no",
            "run",
            _exclusive_prefix_sum(
                size, Window.partitionBy("source_no").orderBy("run")
            ).alias("run_start"),
        )
    )
    offset_in_bucket = _exclusive_prefix_sum(
        size, Window.partitionBy("source_no", "run").orderBy("lot", "doc_id")
    )
    doc_start = F.col("first")
    block_start = F.col("block") * block_size
    span_start = F.greatest(doc_start, block_start)
    span_end = F.least(doc_start + size, block_start + block_size)
    block_indexes = F.sequence(
        int_div(doc_start, block_size), int_div(doc_start + size - 1, block_size)
    )
    return (
        bucketed_docs.join(bucket_starts, ["source_no", "run"])
        .withColumn("first", F.col("run_start") + offset_in_bucket)
        .withColumn("block", F.explode(block_indexes))
        .select(
            "source_no",
            "block",
            "doc_id",
            (span_start - doc_start).alias("start"),
            (span_start - block_start).alias("offset"),
            (span_end - span_start).alias("length"),
        )
    )


def _allocate_shard_counts(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Return the number of slots (`drawn`) allocated to each source in each shard.

    Shards sample without replacement from a pool with one entry per block of each source's quota.
    """
    batch_start = F.col("batch") * SLOTS_AT_ONCE
    batches = index_range(int_div(F.col("quota") + SLOTS_AT_ONCE - 1, SLOTS_AT_ONCE))
    offsets_in_batch = index_range(
        F.least(F.col("quota") - batch_start, F.lit(SLOTS_AT_ONCE))
    )
    global_index = F.col("first_ticket") + batch_start + F.col("number")
    permuted_index = permute_index(
        global_index, F.col("all_slots"), F.lit(settings.seed)
    )
    return (
        sources.withColumn("batch", F.explode(batches))
        .repartition(_get_num_partitions(sources), "source_no", "batch")
        .withColumn("number", F.explode(offsets_in_batch))
        .groupBy(
            int_div(permuted_index, settings.shard_blocks).alias("shard"), "source_no"
        )
        .agg(F.count("*").alias("drawn"))
    )


def _assign_slots(
    counts: DataFrame, sources: DataFrame, settings: MixSettings
) -> DataFrame:
    """Assign each (shard, slot) a source, `epoch`, `block` and remaining token budget (`room`)."""
    slot_count = F.col("drawn")
    block_size = settings.block_tokens
    seed = F.lit(settings.seed)
    counts = counts.withColumns(
        {
            "first_draw": _exclusive_prefix_sum(
                slot_count, Window.partitionBy("source_no").orderBy("shard")
            ),
            "first_slot": _exclusive_prefix_sum(
                slot_count, Window.partitionBy("shard").orderBy("source_no")
            ),
            "shard_size": F.sum(slot_count).over(Window.partitionBy("shard")),
        }
    )
    sample_index = F.col("first_draw") + F.col("number")
    epoch = int_div(sample_index, F.col("blocks"))
    index = sample_index % F.col("blocks")
    # Keep the partial block last in its epoch so the tokens consumed before any sample are known.
    full_blocks = int_div(F.col("source_size"), block_size)
    permuted_index = permute_index(index, full_blocks, F.col("pass_key"))
    consumed_tokens = epoch * F.col("source_size") + index * block_size
    index_in_shard = F.col("first_slot") + F.col("number")
    slot = permute_index(index_in_shard, F.col("shard_size"), F.xxhash64(seed, "shard"))
    return (
        counts.join(sources, "source_no")
        .repartition(_get_num_partitions(counts), "shard", "source_no")
        .withColumn("number", F.explode(index_range(slot_count)))
        .withColumn("pass_key", F.xxhash64(seed, "source_no", epoch))
        .select(
            "shard",
            slot.alias("slot"),
            "source_no",
            "origin",
            epoch.alias("epoch"),
            F.when(index < full_blocks, permuted_index).otherwise(index).alias("block"),
            (F.col("tokens") - consumed_tokens).alias("room"),
        )
    )


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by id, returning the `size` and full `row` of the record `plan_mix` counted."""
    docs_with_sort_key = docs.select(
        "doc_id",
        F.struct(
            _token_count().alias("size"),
            _source_join_key(),
            tie_break_hash(docs, "text"),
        ).alias("order"),
        F.struct("*").alias("row"),
    )
    return docs_with_sort_key.groupBy("doc_id").agg(
        F.max("order.size").alias("size"), F.max_by("row", "order").alias("row")
    )


def _token_count() -> Column:
    return F.regexp_count(sanitize_text("text"), F.lit(WORD_PATTERN)).cast("long")


def _source_join_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def _extract_tokens(pattern: str) -> Column:
    return F.regexp_extract_all(sanitize_text("row.text"), F.lit(pattern), 0)


def _slice_span(tokens: Column, span: Column) -> Column:
    return F.slice(tokens, (span["start"] + 1).cast("int"), span["length"].cast("int"))


def _exclusive_prefix_sum(value: Column, order: Window) -> Column:
    return F.sum(value).over(order.rowsBetween(Window.unboundedPreceding, 0)) - value


def _block_count(num_tokens: Column, settings: MixSettings) -> Column:
    return int_div(num_tokens + settings.block_tokens - 1, settings.block_tokens)


def _get_num_partitions(df: DataFrame) -> int:
    """Return an explicit partition count so Spark won't coalesce partitions before an explode."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
