"""Mix corpus sources with temperature sampling, using only DataFrame operations.

A source's weight is its token share raised to an exponent, then normalised: 1 keeps the natural distribution and 0
makes it uniform. The exponent is found by bisection. Each source is then sampled epoch by epoch, with its document
blocks reshuffled each time, until its quota of the token budget is filled.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log,
    pmod,
    regexp_count,
    sequence,
    struct,
    xxhash64,
)

from nextread.llm.corpus import deduplicate_by_id, store
from nextread.operators.joins import join_lookup
from nextread.operators.ordering import with_sequence

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Each scan of the source totals evaluates every exponent reachable in this many bisection steps.
BISECTIONS_PER_SCAN = 7
N_SCANS = 3


@dataclass(frozen=True)
class MixSettings:
    """Settings for temperature sampling.

    Weights are flattened until their entropy reaches ``target_entropy`` (in bits) or a source would exceed
    ``max_epochs``. The default target is 75% of the way from the entropy of the natural distribution to that of the
    uniform distribution. ``token_budget`` defaults to the size of the corpus.
    """

    target_entropy: float | None = None
    max_epochs: float = 4.0
    token_budget: int | None = None
    block_tokens: int = 65_536
    seed: int = 0


def count_words() -> Column:
    """Return the default token count for a document: its word count plus one end-of-document token."""
    return coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)) + 1


def mix_sources(
    docs: DataFrame,
    settings: MixSettings = MixSettings(),
    n_tokens: Column | None = None,
) -> DataFrame:
    """Return the documents sampled by ``build_mixing_schedule`` with all their columns, one row per sample."""
    docs = deduplicate_by_id(docs)
    return docs.join(
        build_mixing_schedule(docs, settings, n_tokens).select("doc_id"), "doc_id"
    )


def build_mixing_schedule(
    docs: DataFrame,
    settings: MixSettings = MixSettings(),
    n_tokens: Column | None = None,
) -> DataFrame:
    """Build the sampling schedule, with one row for each time a document is sampled.

    The columns are ``doc_id``, ``source``, ``epoch``, ``n_tokens``, ``position``, ``weight`` and ``exponent``.
    ``position`` runs from 0 to 1 within each source, so sorting by it interleaves the sources in proportion to their
    weights. Each source meets its quota to within half a document, and the sample counts of its documents differ by at
    most one. Pass ``n_tokens`` to use counts from a real tokenizer; nulls and values below 1 count as 1.

    A null source is treated as its own source, and null text as empty. Rows are deduplicated with ``deduplicate_by_id``
    and other columns are ignored. Empty input returns no rows. The schedule does not depend on input partitioning.
    """
    token_count = greatest(
        (count_words() if n_tokens is None else n_tokens).cast("bigint"), lit(1)
    )
    doc_sizes = store(
        deduplicate_by_id(docs).select(
            "doc_id", "source", token_count.alias("n_tokens")
        ),
        "sizes",
    )
    sources = store(
        doc_sizes.groupBy("source").agg(F.sum("n_tokens").alias("source_tokens")),
        "sources",
    )
    source_weights = compute_source_weights(sources, settings)

    seed = lit(settings.seed)
    block = pmod(
        xxhash64(seed, "doc_id"), ceil(col("source_tokens") / settings.block_tokens)
    )
    block_window = Window.partitionBy("source", "block").orderBy(
        xxhash64("doc_id", seed), "doc_id"
    )
    block_members = join_lookup(doc_sizes, sources, "source", "inner").select(
        "doc_id", "source", "n_tokens", block.alias("block")
    )
    blocks = block_members.groupBy("source", "block").agg(
        F.sum("n_tokens").alias("block_tokens")
    )
    block_members = block_members.withColumn(
        "skip", F.sum("n_tokens").over(block_window) - col("n_tokens")
    )

    epochs = sequence(lit(0), floor(col("quota") / col("source_tokens")).cast("int"))
    block_epochs = store(
        join_lookup(blocks, source_weights, "source", "inner").withColumn(
            "epoch", explode(epochs)
        ),
        "readings",
    )
    sort_keys = [xxhash64(seed, "source", "epoch", "block"), col("block")]
    block_epochs = with_sequence(
        block_epochs, ["source", "epoch"], sort_keys, weight=col("block_tokens")
    )

    def with_join_key(df: DataFrame) -> DataFrame:
        return df.withColumn("key", struct("source", "block"))

    doc_midpoint = expr("epoch * source_tokens + preceding + skip + n_tokens / 2")
    sampled = (
        with_join_key(block_members)
        .join(with_join_key(block_epochs).drop("source", "block"), "key")
        .where(doc_midpoint < col("quota"))
    )
    position = (doc_midpoint / col("quota")).alias("position")
    return sampled.select(
        "doc_id", "source", "epoch", "n_tokens", position, "weight", "exponent"
    )


def compute_source_weights(
    sources: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Add ``exponent``, ``weight`` and the token ``quota`` to a DataFrame of per-source ``source_tokens`` totals.

    Raises ``ValueError`` if even the natural distribution cannot fill the budget within ``max_epochs``.
    """
    if settings.token_budget is not None and settings.token_budget <= 0:
        raise ValueError("token_budget must be positive")
    candidates = _evaluate_exponents(sources, 0.0, 1.0)
    if not candidates:
        return sources.withColumns(
            dict.fromkeys(("exponent", "weight", "quota"), lit(1.0))
        )
    uniform, natural = candidates[0], candidates[-1]
    budget = settings.token_budget or natural.n_tokens
    if budget > settings.max_epochs * natural.n_tokens:
        raise ValueError(
            f"{natural.n_tokens} tokens cannot fill a budget of {budget} in {settings.max_epochs} epochs"
        )
    target_entropy = settings.target_entropy
    if target_entropy is None:
        target_entropy = natural.entropy + 0.75 * (uniform.entropy - natural.entropy)

    def exceeds_limits(candidate: Row) -> bool:
        return (
            candidate.entropy > target_entropy
            or budget * candidate.epochs_per_token > settings.max_epochs
        )

    low, high = uniform, natural
    for scan in range(N_SCANS):
        if not exceeds_limits(low):
            high = low
        if low is high or exceeds_limits(high):
            break
        candidates = (
            _evaluate_exponents(sources, low.exponent, high.exponent)
            if scan
            else candidates
        )
        left, right = 0, len(candidates) - 1
        while right - left > 1:
            mid = (left + right) // 2
            left, right = (
                (mid, right) if exceeds_limits(candidates[mid]) else (left, mid)
            )
        low, high = candidates[left], candidates[right]
    weight = F.pow("source_tokens", high.exponent) / high.total
    return sources.withColumns(
        {"exponent": lit(high.exponent), "weight": weight, "quota": weight * budget}
    )


def _evaluate_exponents(sources: DataFrame, low: float, high: float) -> list[Row]:
    """Compute mixture statistics for evenly spaced exponents from ``low`` to ``high``.

    Only the per-exponent aggregates are collected to the driver.
    """
    n_steps = 1 << BISECTIONS_PER_SCAN
    step = explode(sequence(lit(0), lit(n_steps)))
    grid = sources.select("source_tokens", step.alias("step"))
    grid = grid.withColumn("exponent", low + (high - low) * col("step") / n_steps)
    raw_weight = F.pow("source_tokens", "exponent")
    total_weight = F.sum(raw_weight)
    mixture_stats = grid.groupBy("exponent").agg(
        total_weight.alias("total"),
        (
            (log(total_weight) - F.sum(raw_weight * log(raw_weight)) / total_weight)
            / math.log(2)
        ).alias("entropy"),
        (F.max(raw_weight / col("source_tokens")) / total_weight).alias(
            "epochs_per_token"
        ),
        F.sum("source_tokens").alias("n_tokens"),
    )
    return sorted(mixture_stats.collect())
