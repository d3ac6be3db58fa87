"""Sample a corpus to match target weights over a domain > language > source hierarchy.

A token budget is allocated top-down in proportion to the weights. If a node cannot fill its budget within
the epoch limit, the shortfall is redistributed to its siblings, and to the parent's siblings only once
those are exhausted. Each leaf then samples its documents in seeded epochs until its budget is met.

Budgets are computed in DataFrames with one row per node, so the tree can be arbitrarily large.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankfold.operators.joins import broadcast_if_small
from rankfold.storage import materialize

# Scale weights to integers so that budgets sum exactly.
_WEIGHT_SCALE = 1_000_000


@dataclass(frozen=True)
class Weights:
    """Relative weights of sibling nodes. Unlisted and null names default to ``others``; 0 excludes a name."""

    named: Mapping[str, float] = field(default_factory=dict)
    others: float = 1.0

    def __post_init__(self) -> None:
        if min([self.others, *self.named.values()]) < 0:
            raise ValueError("Weights cannot be negative")

    def of(self, name: Column) -> Column:
        step = max([self.others, *self.named.values()]) / _WEIGHT_SCALE or 1.0
        scaled_weights = {
            key: round(weight / step) for key, weight in self.named.items()
        }
        return _lookup_or_default(name, scaled_weights, round(self.others / step)).cast(
            "decimal(18, 0)"
        )


@dataclass(frozen=True)
class MixtureConfig:
    """Sampling settings. The budget is ``total_tokens`` if set, otherwise ``corpus_share`` of all tokens."""

    domain_of_source: Mapping[str, str] = field(default_factory=dict)
    default_domain: str = "web"
    domains: Weights = Weights()
    languages: Weights = Weights()
    sources: Weights = Weights()
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if self.max_epochs < 1 or self.corpus_share < 0 or (self.total_tokens or 0) < 0:
            raise ValueError(
                "A recipe needs at least one epoch and a budget that is not negative"
            )

    def path(self) -> Column:
        """Return a document's leaf path as an array of its domain, language and source."""
        domain = _lookup_or_default(
            F.col("source"), self.domain_of_source, self.default_domain
        )
        return F.array(
            domain, F.col("lang").cast("string"), F.col("source").cast("string")
        )

    def position(self, doc_id: Column, epoch: Column) -> Column:
        """Return a document's seeded sort position within an epoch, from 0 to 2 ** 63."""
        return F.shiftrightunsigned(
            F.xxhash64(*(x.cast("long") for x in (F.lit(self.seed), epoch, doc_id))), 1
        )


def _lookup_or_default(key: Column, mapping: Mapping, default: object) -> Column:
    if not mapping:
        return F.lit(default)
    return F.coalesce(
        F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))[key],
        F.lit(default),
    )


def count_words(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def measure(docs: DataFrame, token_count: Column | None = None) -> DataFrame:
    """Materialize ``doc_id``, ``lang``, ``source`` and ``n_tokens`` (word count by default) in a single scan."""
    n_tokens = (
        count_words("text")
        if token_count is None
        else F.greatest(token_count.cast("long"), F.lit(0))
    )
    return materialize(
        docs.select("doc_id", "lang", "source", n_tokens.alias("n_tokens"))
    )


class Mixture:
    """A sampling plan built from a ``MixtureConfig`` and the output of ``measure``.

    ``leaves`` has one row per leaf: its ``path``, ``n_docs``, ``n_tokens`` and ``budget``, the number of
    ``full_epochs``, and ``cut``, the last (position, id) sampled in the final partial epoch, if any.

    A null language or source is treated as a regular node. Documents are never truncated, so a leaf's last
    one may exceed its budget. Null and empty texts have zero tokens, and leaves with only those are skipped.
    Duplicate rows each count and are sampled together. Position ties are broken by id. Empty input produces
    an empty mixture.
    """

    def __init__(self, token_counts: DataFrame, recipe: MixtureConfig):
        self.recipe = recipe
        docs = token_counts.select(recipe.path().alias("path"), "doc_id", "n_tokens")
        totals = materialize(
            docs.groupBy("path").agg(
                F.count("*").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
            )
        )
        self._n_leaves = totals.count()
        budgets = totals.join(_compute_leaf_budgets(totals, recipe), "path")
        budgets = materialize(
            budgets.withColumn(
                "full_epochs", F.expr("budget div greatest(n_tokens, 1)")
            )
        )
        self.leaves = materialize(
            budgets.join(self._cuts(docs, budgets), "path", "left")
        )

    def draw(self, docs: DataFrame, epoch_column: str | None = "epoch") -> DataFrame:
        """Return each row once per epoch that samples it, with all its columns and an optional epoch column.

        Selection depends only on a row's id and its leaf's cutoff, so texts need no shuffle or recount.
        """
        plan = broadcast_if_small(
            self.leaves.select("path", "full_epochs", "cut"), self._n_leaves
        )
        joined = docs.select(
            F.struct("*").alias("row"), "doc_id", self.recipe.path().alias("path")
        ).join(plan, "path")
        n_epochs = F.col("full_epochs") + F.coalesce(
            self._place() <= F.col("cut"), F.lit(False)
        ).cast("int")
        epochs = F.when(n_epochs > 0, F.sequence(F.lit(0), (n_epochs - 1).cast("int")))
        sampled = joined.select("row", F.explode(epochs).alias("epoch"))
        row = (
            F.col("row").withField(epoch_column, F.col("epoch"))
            if epoch_column
            else F.col("row")
        )
        return sampled.select(row.alias("row")).select("row.*")

    def _place(self) -> Column:
        return F.struct(
            self.recipe.position(F.col("doc_id"), F.col("full_epochs")).alias(
                "position"
            ),
            "doc_id",
        )

    def _cuts(self, docs: DataFrame, budgets: DataFrame) -> DataFrame:
        """Find the cutoff of each leaf's partial epoch.

        A leaf's n documents are bucketed into about sqrt(n) position ranges. A running sum over the buckets
        finds the one where the budget is reached, so only that bucket needs sorting.
        """
        partial = budgets.selectExpr(
            "path",
            "full_epochs",
            "budget - full_epochs * n_tokens AS wanted",
            "63 - int(log2(n_docs) / 2) AS shift",
        ).filter("wanted > 0")
        positioned = docs.join(
            broadcast_if_small(partial, self._n_leaves), "path"
        ).withColumn("place", self._place())
        positioned = positioned.withColumn(
            "span", F.expr("shiftright(place.position, shift)")
        )
        cutoff_buckets = broadcast_if_small(
            _find_budget_cutoffs(positioned, "span"), self._n_leaves
        )
        cutoff_docs = _find_budget_cutoffs(
            positioned.drop("wanted").join(cutoff_buckets, ["path", "span"]), "place"
        )
        return cutoff_docs.select("path", F.col("place").alias("cut"))


def _find_budget_cutoffs(docs: DataFrame, order_column: str) -> DataFrame:
    """Per leaf, return the ``order_column`` value where cumulative tokens reach ``wanted`` and the budget left for it."""
    totals = docs.groupBy("path", "wanted", order_column).agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    preceding_tokens = F.sum("n_tokens").over(
        Window.partitionBy("path").orderBy(order_column)
    ) - F.col("n_tokens")
    remaining = totals.withColumn("wanted", F.col("wanted") - preceding_tokens)
    return remaining.filter("wanted BETWEEN 1 AND n_tokens").select(
        "path", order_column, "wanted"
    )


def _compute_leaf_budgets(totals: DataFrame, recipe: MixtureConfig) -> DataFrame:
    levels = (recipe.domains, recipe.languages, recipe.sources)
    weights = [level.of(F.col("path")[depth]) for depth, level in enumerate(levels)]
    capacity = F.when(
        F.least(*weights) > 0, F.col("n_tokens") * recipe.max_epochs
    ).otherwise(0)
    total_budget = recipe.total_tokens
    if total_budget is None:
        total_budget = round(
            recipe.corpus_share * (totals.agg(F.sum("n_tokens")).first()[0] or 0)
        )

    budgets = None
    for depth, weight in enumerate(weights):
        nodes = totals.groupBy(F.slice("path", 1, depth + 1).alias("path")).agg(
            F.sum(capacity).alias("supply")
        )
        nodes = nodes.withColumns(
            {"parent": F.slice("path", 1, depth), "weight": weight}
        )
        if budgets is None:
            with_parent_budget = nodes.withColumn(
                "budget", F.lit(total_budget).cast("long")
            )
        else:
            with_parent_budget = nodes.join(
                budgets.withColumnRenamed("path", "parent"), "parent"
            )
        budgets = _allocate_budgets(with_parent_budget)
    return budgets


def _allocate_budgets(nodes: DataFrame) -> DataFrame:
    """Split each parent's ``budget`` among its children by ``weight``, capping each at its ``supply``.

    Sorting by supply per unit of weight puts the capped children first. They are allocated their full supply,
    and the others split the remainder, rounding on cumulative weight so that no tokens are lost.
    """
    by_parent = "PARTITION BY parent"
    running = f"{by_parent} ORDER BY try_divide(double(supply), double(weight)), path ROWS UNBOUNDED PRECEDING"
    remaining_budget = f"budget - sum(supply) OVER ({running}) + supply"
    remaining_weight = (
        f"sum(weight) OVER ({by_parent}) - sum(weight) OVER ({running}) + weight"
    )
    flagged = nodes.selectExpr(
        "*", f"supply * ({remaining_weight}) <= ({remaining_budget}) * weight AS short"
    )
    shares = flagged.selectExpr(
        "*",
        f"budget - sum(IF(short, supply, 0)) OVER ({by_parent}) AS rest",
        f"sum(IF(short, 0, weight)) OVER ({running}) AS through",
        f"sum(IF(short, 0, weight)) OVER ({by_parent}) AS whole",
    )
    share = "(rest * through) div whole - (rest * (through - weight)) div whole"
    return shares.selectExpr(
        "path", f"IF(short, supply, least(supply, {share})) AS budget"
    )
