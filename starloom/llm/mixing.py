"""Temperature-based source mixing in pure Spark SQL.

A source's weight is its share of all tokens raised to an exponent: 1 keeps the natural proportions and 0 weights all
sources equally. The exponent is found by bisection. Weights are then converted to token budgets: each source is hashed
into blocks, the blocks are permuted every epoch, and they are sampled in that order until the budget is exhausted.

A block's sort key in a permutation (``turn``) is a hash that can be computed from each document alone. The sampling plan
that documents are joined to can therefore list hash ranges (``stretch``) instead of blocks. Its size depends on the
number of sources and epochs rather than on corpus size, and no text is shuffled as long as it can be broadcast.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.corpus import read_table, sanitise_text
from starloom.operators.joins import lookup_join
from starloom.storage.scratch import materialize

# Each Spark job evaluates every midpoint that the next eight bisection steps could need.
_HALVINGS_PER_JOB, _BISECTION_JOBS = 8, 3
# The high bits of a sort key identify its hash range, and the low bits its offset within that range.
_STRETCH_BITS, _PLACE_BITS = 10, 54


@dataclass(frozen=True)
class MixtureConfig:
    """Size and weighting settings for a data mixture.

    The size is ``token_budget`` tokens or, if unset, a ``corpus_share`` fraction of the corpus. Weights are flattened
    until their entropy reaches ``target_entropy`` times that of uniform weights, or until a source would exceed
    ``max_epochs`` epochs, whichever comes first. Natural proportions that already meet the target are left unchanged.
    """

    target_entropy: float = 0.95
    max_epochs: float = 2.0
    token_budget: int | None = None
    corpus_share: float = 1.0
    block_tokens: int = 2**16
    seed: int = 0


PRETRAINING_CONFIG = MixtureConfig()


@dataclass(frozen=True)
class Mixture:
    """A sampled data mixture.

    ``weights`` holds each source's ``tokens``, ``weight`` and ``budget``. ``rows`` holds one row for each time a document
    is sampled, with the ``document`` struct, its ``n_tokens``, the ``epoch`` and its block's ``position`` from 0 to 1.
    Sorting by position interleaves the sources in proportion to their weights.
    """

    exponent: float
    weights: DataFrame
    rows: DataFrame


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    tokens: Column | None = None,
) -> Mixture:
    """Resample (doc_id, text, source) rows according to ``config``. ``tokens`` defaults to the word count.

    No source exceeds its budget or falls short by more than one document. Within a source, per-document sample counts
    differ by at most one. Sampling depends on the seed, but not on row order or partitioning.

    Null is treated as a regular source. Null or empty texts and null or negative counts contribute zero tokens. Such
    documents are sampled with their block, and sources with no tokens are excluded. Documents are never truncated, and
    rows with the same id and text are sampled together. Other columns are preserved in ``document``. Empty input returns
    no rows. Raises ``ValueError`` if ``max_epochs`` passes over the corpus cannot fill the budget.
    """
    tokens = (
        F.regexp_count(sanitise_text(), F.lit(r"\S+")) if tokens is None else tokens
    )
    df = docs.select(
        F.struct("*").alias("document"),
        F.array(F.col("source").cast("string")).alias("source"),
        F.xxhash64(F.lit(config.seed), "doc_id", sanitise_text()).alias("draw"),
        F.greatest(tokens.cast("long"), F.lit(0)).alias("n_tokens"),
    )
    doc_sizes = materialize(df.drop("document"))
    sources = materialize(
        doc_sizes.groupBy("source")
        .agg(F.sum("n_tokens").alias("tokens"))
        .filter("tokens > 0")
    )
    exponent, weights = _compute_source_weights(sources, config)

    order_df = _assign_sampling_order(doc_sizes, weights, config, skew_of=doc_sizes)
    before_cutoff = F.expr("cut IS NULL OR struct(turn, draw) < cut")
    df = _assign_sampling_order(df, weights, config, skew_of=doc_sizes)
    sampled_df = lookup_join(
        df,
        _allocate_budget(order_df),
        ["source", "stretch"],
        "inner",
        before_cutoff,
        skew_of=order_df,
    )
    position = (
        F.col("start")
        + F.col("span") * F.pmod("turn", F.lit(2**_PLACE_BITS)) / 2**_PLACE_BITS
    )
    return Mixture(
        exponent,
        weights.withColumn("source", F.col("source")[0]),
        sampled_df.select("document", "n_tokens", "epoch", position.alias("position")),
    )


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pretraining mixture, with one row per document for each epoch in which it is sampled."""
    mixture = mix_sources(read_table(spark, data_dir, "documents"), PRETRAINING_CONFIG)
    return mixture.rows.select(
        "document.doc_id",
        "document.source",
        "n_tokens",
        "epoch",
        "position",
        F.lit(mixture.exponent).alias("exponent"),
    )


def _compute_source_weights(
    sources: DataFrame, config: MixtureConfig
) -> tuple[float, DataFrame]:
    """Return the exponent that satisfies ``config``, and the sources with the resulting ``weight`` and ``budget``."""
    n_sources, total_tokens, min_tokens = sources.agg(
        F.count("*"), F.sum("tokens"), F.min("tokens")
    ).first()
    if not n_sources:
        return 1.0, sources.withColumns(
            {"weight": F.lit(0.0), "budget": F.lit(0).cast("long")}
        )
    budget = (
        round(total_tokens * config.corpus_share)
        if config.token_budget is None
        else config.token_budget
    )
    if budget > config.max_epochs * total_tokens:
        raise ValueError(
            f"{config.max_epochs} epochs of {total_tokens} tokens cannot fill a budget of {budget}"
        )
    share = F.col("tokens") / total_tokens

    def meets_constraints(trial: Row) -> bool:
        entropy = math.log(trial.mass) - trial.exponent * trial.log_moment / trial.mass
        required_epochs = (
            budget
            * (min_tokens / total_tokens) ** trial.exponent
            / trial.mass
            / min_tokens
        )
        return (
            entropy <= config.target_entropy * math.log(n_sources)
            and required_epochs <= config.max_epochs
        )

    low, high, steps = 0.0, 1.0, 2**_HALVINGS_PER_JOB
    for _ in range(_BISECTION_JOBS):
        midpoints = F.transform(
            F.sequence(F.lit(1), F.lit(steps)),
            lambda step: low + step * ((high - low) / steps),
        )
        mass = F.pow(share, "exponent")
        trials = sources.withColumn("exponent", F.explode(midpoints)).groupBy(
            "exponent"
        )
        trials = sorted(
            trials.agg(
                F.sum(mass).alias("mass"),
                F.sum(mass * F.log(share)).alias("log_moment"),
            ).collect()
        )
        best_trial = trials[
            bisect_left(trials, True, hi=steps - 1, key=meets_constraints)
        ]
        low, high = best_trial.exponent - (high - low) / steps, best_trial.exponent

    weight = F.pow(share, high) / best_trial.mass
    return high, sources.withColumns(
        {"weight": weight, "budget": F.round(weight * budget).cast("long")}
    )


def _assign_sampling_order(
    docs: DataFrame, weights: DataFrame, config: MixtureConfig, skew_of: DataFrame
) -> DataFrame:
    """Explode documents by ``epoch``, adding each block's sort key (``turn``) and hash range (``stretch``).

    A source's final partial epoch is included. Hash ranges are numbered consecutively across epochs.
    """
    df = lookup_join(
        docs, weights.filter("budget > 0"), "source", "inner", skew_of=skew_of
    )
    df = df.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.expr("int((budget - 1) div tokens)")))
    )
    block_id = F.pmod("draw", F.ceil(F.col("tokens") / config.block_tokens))
    df = df.withColumn(
        "turn", F.xxhash64(F.lit(config.seed), "source", "epoch", block_id)
    )
    epoch_offset = F.shiftleft(F.col("epoch").cast("long"), _STRETCH_BITS)
    return df.withColumn(
        "stretch", epoch_offset + F.shiftrightunsigned("turn", _PLACE_BITS)
    )


def _allocate_budget(order_df: DataFrame) -> DataFrame:
    """Return each sampled (source, stretch) hash range, with ``start`` and ``span`` as fractions of the source's budget.

    At most one range per source crosses the budget, and within it one block and one document. That document's
    (turn, draw) is the range's exclusive cutoff, ``cut``.
    """
    join_keys = ["source", "stretch"]
    hash_ranges = _select_within_budget(
        order_df.withColumn("room", F.col("budget")), ["source", "budget"], "stretch"
    )
    selected_df = hash_ranges
    for order_col in ("turn", "draw"):
        boundary_df = lookup_join(
            order_df,
            selected_df.filter("size > room").select(*join_keys, "room"),
            join_keys,
            "inner",
        )
        selected_df = _select_within_budget(boundary_df, join_keys, order_col)
        join_keys = [*join_keys, order_col]
    cutoffs = selected_df.filter("size > room").select(
        "source", "stretch", F.struct("turn", "draw").alias("cut")
    )
    share_exprs = ("1 - room / budget AS start", "least(room, size) / budget AS span")
    return materialize(
        lookup_join(
            hash_ranges.selectExpr("source", "stretch", *share_exprs),
            cutoffs,
            ["source", "stretch"],
        )
    )


def _select_within_budget(
    order_df: DataFrame, group_cols: list[str], order_col: str
) -> DataFrame:
    """Accumulate each source's tokens by ``order_col`` and keep the groups that start within the budget in ``room``.

    Returns each group's token count as ``size``, and the budget remaining before it as ``room``.
    """
    group_sizes = order_df.groupBy(*group_cols, "room", order_col).agg(
        F.sum("n_tokens").alias("size")
    )
    preceding_tokens = F.sum("size").over(
        Window.partitionBy("source").orderBy(order_col)
    ) - F.col("size")
    return materialize(
        group_sizes.withColumn("room", F.col("room") - preceding_tokens).filter(
            "room >= 0"
        )
    )
