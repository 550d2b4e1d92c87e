"""Temperature mixing of sources, realised as budgeted block permutations.

A source's weight is its share of the tokens raised to an exponent, normalised: 1 keeps the natural
mix and 0 makes all sources equal. Each source is hashed into blocks. Every pass over it, an epoch,
reads the blocks in a new order, and the passes stop at the document where its budget is spent.

All steps are built-in functions. No task sees more of a source than one block of documents or one
shelf of block totals, and the sources themselves are never collected.
"""

from dataclasses import dataclass
from math import ceil, log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmorrow.guards import require_positive
from gridmorrow.llm.expressions import WORD_PATTERN, count_matches
from gridmorrow.llm.frames import restore_input_columns, stash_input_columns
from gridmorrow.session import checkpointed

# The default target closes this part of the gap between the natural entropy and that of equal weights.
DEFAULT_FLATTENING = 0.75
# One aggregate evaluates every midpoint that so many halvings can reach.
HALVINGS_PER_PASS = 7
BISECTION_PASSES = 4
TOLERANCE = 1e-12
MIN_BLOCKS = 1024
# The order of an epoch's blocks is summed up in so many ranges, each in a window of its own.
BUCKET_BITS = 12


@dataclass(frozen=True)
class MixTarget:
    """What the mix should be like.

    ``budget_tokens`` is its size, by default that of the corpus. ``entropy`` is wanted of the weights,
    in nats; a corpus that already has more keeps its natural weights. ``max_epochs`` limits how often
    any source is repeated, and goes before the entropy. ``block_tokens`` bounds the mean size of a
    block, and ``seed`` decides the blocks and their order.
    """

    budget_tokens: int | None = None
    entropy: float | None = None
    max_epochs: float = 4.0
    block_tokens: int = 1 << 20
    seed: int = 0


def mix_sources(
    docs: DataFrame, target: MixTarget = MixTarget(), tokens: Column | None = None
) -> DataFrame:
    """One row for each use of a document, with ``n_tokens``, ``weight``, ``epoch`` and ``position``.

    ``position`` is the part of its source's budget that is spent at the middle of the document, so
    every stretch of the rows sorted by it has the target weights. A source misses its budget by half a
    document at most, and no document is cut. ``tokens`` counts a row's tokens, by default its words.

    A null ``source`` is a source like any other. Rows without tokens, such as null and empty texts,
    add nothing to a mix and are left out. Repeated rows and rows without an id each count as a
    document. The result depends on the rows and the seed only, not on their order or partitioning.
    """
    results = {
        name: F.col(name) for name in ("n_tokens", "weight", "epoch", "position")
    }
    return restore_input_columns(_build_mix_rows(docs, target, tokens), docs, **results)


def mix_in_training_order(
    docs: DataFrame, target: MixTarget = MixTarget(), tokens: Column | None = None
) -> DataFrame:
    """The rows of :func:`mix_sources` with their own columns only, sorted by their position."""
    return restore_input_columns(
        _build_mix_rows(docs, target, tokens).orderBy("position", "lot"), docs
    )


def compute_source_weights(
    sizes: DataFrame, target: MixTarget = MixTarget()
) -> DataFrame:
    """Add ``exponent``, ``weight`` and ``budget`` to one row per ``source`` with its positive ``tokens``.

    A budget that the repetition limit cannot fill at any exponent is an error.
    """
    sizes = checkpointed(sizes.select("source", "tokens"))
    sources, corpus_tokens = sizes.agg(
        F.count("*"), F.zeroifnull(F.sum("tokens"))
    ).first()
    budget = corpus_tokens if target.budget_tokens is None else target.budget_tokens
    if sources and not 0 < budget <= target.max_epochs * corpus_tokens:
        raise ValueError(
            f"{target.max_epochs} epochs of {corpus_tokens} tokens cannot make a mix of {budget}."
        )
    exponent = _bisect_exponent(sizes, sources, budget, target) if sources else 1.0
    raised = F.pow("tokens", exponent)
    weight = raised / F.lit(sizes.agg(F.sum(raised)).first()[0] or 1.0)
    return sizes.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "budget": weight * budget}
    )


def _build_mix_rows(
    docs: DataFrame, target: MixTarget, tokens: Column | None
) -> DataFrame:
    """The rows of the mix, with the input's columns set aside."""
    require_positive(target.block_tokens, "block_tokens")
    text = F.col("text")
    # The default count is costly, so its filter asks the cheaper question of whether there is a word.
    counted = docs.filter(text.rlike(WORD_PATTERN) if tokens is None else tokens > 0)
    rows = stash_input_columns(
        counted,
        # Unlike bare nulls, structs of nulls are equal in a join.
        source=F.struct("source"),
        tokens=(count_matches(text, WORD_PATTERN) if tokens is None else tokens).cast(
            "long"
        ),
        lot=F.xxhash64(F.lit(target.seed), "doc_id", text),
    )
    ledger = checkpointed(rows.select("source", "tokens", "lot"))
    weights = compute_source_weights(
        ledger.groupBy("source").agg(F.sum("tokens").alias("tokens")), target
    )
    largest = weights.agg(F.max("tokens")).first()[0] or 0
    block = F.pmod(
        "lot", F.lit(max(MIN_BLOCKS, ceil(largest / target.block_tokens)))
    ).alias("block")
    visits = _schedule_epoch_blocks(
        ledger.groupBy("source", block).agg(F.sum("tokens").alias("size")),
        weights,
        target.seed,
    )

    placed = rows.select("*", block).withColumn(
        "inside", _exclusive_running_sum("tokens", ["source", "block"], "lot")
    )
    middle = F.col("spent") + F.col("inside") + F.col("tokens") / 2
    taken = placed.join(visits, ["source", "block"]).filter(middle <= F.col("budget"))
    return taken.withColumns(
        {"n_tokens": F.col("tokens"), "position": middle / F.col("budget")}
    )


def _bisect_exponent(
    sizes: DataFrame, sources: int, budget: int, target: MixTarget
) -> float:
    """The least exponent at which neither entropy nor repetition exceeds its target. Both fall as it grows."""
    wanted = target.entropy
    if wanted is None:
        natural = _evaluate_exponents(sizes, [1.0], budget)[1.0][0]
        wanted = natural + DEFAULT_FLATTENING * (log(sources) - natural)
    low, high, points = 0.0, 1.0, 2**HALVINGS_PER_PASS
    for _ in range(BISECTION_PASSES):
        profile = _evaluate_exponents(
            sizes,
            [low + (high - low) * step / points for step in range(1, points)],
            budget,
        )
        for _ in range(HALVINGS_PER_PASS):
            middle = (low + high) / 2
            entropy, epochs = profile[middle]
            too_flat = (
                entropy > wanted + TOLERANCE or epochs > target.max_epochs + TOLERANCE
            )
            low, high = (middle, high) if too_flat else (low, middle)
    return high


def _evaluate_exponents(
    sizes: DataFrame, exponents: list[float], budget: int
) -> dict[float, tuple[float, float]]:
    """For each exponent, the entropy of the weights and the epochs of the most repeated source."""
    raised = F.pow("tokens", "exponent")
    tried = sizes.withColumn("exponent", F.explode(F.lit(exponents))).groupBy(
        "exponent"
    )
    entropy = F.log(F.sum(raised)) - F.sum(raised * F.log(raised)) / F.sum(raised)
    epochs = F.max(raised / F.col("tokens")) / F.sum(raised) * budget
    return {row[0]: (row[1], row[2]) for row in tried.agg(entropy, epochs).collect()}


def _schedule_epoch_blocks(
    blocks: DataFrame, weights: DataFrame, seed: int
) -> DataFrame:
    """The blocks that each epoch reaches, with the tokens that their source has ``spent`` before them."""
    last_epoch = F.floor(F.col("budget") / F.col("tokens")).cast("int")
    visits = (
        blocks.join(weights, "source")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .withColumn("turn", F.xxhash64(F.lit(seed), "source", "epoch", "block"))
        .withColumn("shelf", F.shiftright("turn", 64 - BUCKET_BITS))
        .transform(checkpointed)
    )
    shelf = ["source", "epoch", "shelf"]
    shelves = visits.groupBy(shelf).agg(F.sum("size").alias("size"))
    earlier = shelves.select(
        *shelf,
        _exclusive_running_sum("size", ["source", "epoch"], "shelf").alias(
            "on_earlier_shelves"
        ),
    )
    spent = (
        F.col("epoch") * F.col("tokens")
        + F.col("on_earlier_shelves")
        + _exclusive_running_sum("size", shelf, "turn", "block")
    )
    reached = (
        visits.join(earlier, shelf)
        .withColumn("spent", spent)
        .filter(F.col("spent") < F.col("budget"))
    )
    return checkpointed(
        reached.select("source", "block", "epoch", "weight", "budget", "spent")
    )


def _exclusive_running_sum(value: str, group: list[str], *order: str) -> Column:
    so_far = (
        Window.partitionBy(group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value).over(so_far) - F.col(value)
