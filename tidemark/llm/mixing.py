"""Mixing sources to target weights: a token budget shared out down a tree.

The tree has domains, their languages, and the sources of each language.  A
budget is shared among the children of a node by weight; a child with fewer
tokens than its share leaves the rest to its siblings, and only what a whole
node can't use goes to the siblings of that node.  Each source then gives
its documents in a seeded order until its budget is reached, and begins the next
epoch in another order when it runs out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.text import stored

LEVELS = ("domain", "lang", "source")
#: Weights by level and name; a name that isn't listed weighs 1.
TARGETS = {
    "domain": {"group 0": 4.0, "group 1": 3.0, "group 2": 2.0, "group 3": 1.0},
    "lang": {"en": 3.0, "de": 1.0, "es": 1.0, "fr": 1.0},
}
#: Parts into which each source's order is cut to find where its budget ends.
PARTS = 4096


def by_number(source: str) -> Column:
    """A domain for sources that name none: five sources each, by the number at the end of the name."""
    number = F.try_to_number(F.regexp_extract(F.coalesce(source, F.lit("")), "([0-9]{1,9})$", 1), F.lit("999999999"))
    return F.coalesce(F.concat(F.lit("group "), F.floor(number / 5).cast("string")), F.lit("other"))


def _leaf(docs: DataFrame, domain: Column) -> dict[str, Column]:
    """The names of each document's domain, language and source; a missing one is empty."""
    return {f"leaf_{level}": F.coalesce(column, F.lit(""))
            for level, column in zip(LEVELS, (domain, docs["lang"], docs["source"]))}


def _place(seed: int) -> Column:
    """Where a document stands in the order of its epoch: a hash from 0 to 2**62 - 1."""
    return F.xxhash64(F.lit(seed), F.col("last_epoch"), F.col("doc_id")).bitwiseAND(F.lit((1 << 62) - 1))


def share_out(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Add each node's ``budget``: its part of ``given`` by ``weight``, at most its ``room``.

    Nodes that agree in the ``parent`` columns are siblings with the same
    ``given``.  Those that fill up first, by room for their weight, are settled first.
    """
    siblings = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
    filling = siblings.orderBy(F.when(F.col("weight") > 0, F.col("room") / F.col("weight")).asc_nulls_last(), *nodes.columns)
    before = F.coalesce(F.sum("room").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    settled = nodes.withColumn(
        "full", (F.col("weight") > 0) & (F.col("room") * weight_left <= F.col("weight") * (F.col("given") - before)))
    used = F.sum(F.when(F.col("full"), F.col("room")).otherwise(0.0)).over(siblings)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(siblings)
    part = F.coalesce(F.try_divide(F.col("weight") * (F.col("given") - used), open_weight), F.lit(0.0))
    return settled.withColumn("budget", F.when(F.col("full"), F.col("room")).otherwise(F.greatest(part, F.lit(0.0)))).drop("full")


def leaf_budgets(leaves: DataFrame, weights: dict[str, dict[str, float]], share: float, most_epochs: int) -> DataFrame:
    """The token ``budget`` of each leaf, given its ``tokens``.

    All budgets together are ``share`` of all tokens, as far as the tree has
    them in ``most_epochs`` epochs.
    """
    names = [f"leaf_{level}" for level in LEVELS]
    given = leaves.agg((F.sum("tokens") * share).cast("double").alias("given"))
    for depth, level in enumerate(LEVELS):
        path = names[:depth + 1]
        nodes = leaves.groupBy(*path).agg((F.sum("tokens") * most_epochs).cast("double").alias("room"))
        listed = weights.get(level) or {"": 1.0}
        known = F.map_from_arrays(F.array(*map(F.lit, listed)), F.array(*(F.lit(float(w)) for w in listed.values())))
        nodes = nodes.withColumn("weight", F.coalesce(F.try_element_at(known, F.col(path[-1])), F.lit(1.0)))
        # The total is one row.
        nodes = nodes.join(given, path[:-1]) if depth else nodes.join(F.broadcast(given))
        shared = share_out(nodes, path[:-1])
        given = shared.select(*path, F.col("budget").alias("given"))
    return leaves.join(given.withColumnRenamed("given", "budget"), names)


def plan(docs: DataFrame, domain: Column, weights: dict[str, dict[str, float]], share: float = 1.0,
         most_epochs: int = 4, seed: int = 0) -> DataFrame:
    """What to take of each leaf: all of ``last_epoch`` epochs, then the documents placed up to ``cut`` in one more.

    Tokens are words.  There is a row for each leaf, with its ``tokens`` and ``budget``.
    """
    names = [f"leaf_{level}" for level in LEVELS]
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    sized = stored(docs.select("doc_id", *(c.alias(n) for n, c in _leaf(docs, domain).items()), words.alias("n")), "mixing")
    leaves = leaf_budgets(sized.groupBy(*names).agg(F.sum("n").alias("tokens")), weights, share, most_epochs)
    whole = F.coalesce(F.floor(F.try_divide(F.col("budget"), F.col("tokens"))), F.lit(0)).cast("long")
    leaves = stored(leaves.withColumn("last_epoch", whole).withColumn(
        "rest", F.col("budget") - F.col("last_epoch") * F.col("tokens")), "mixing")
    placed = sized.join(leaves.where("rest > 0").select(*names, "last_epoch", "rest"), names).withColumn("place", _place(seed))
    placed = placed.withColumn("part", F.shiftrightunsigned("place", 50))
    # The part of the order in which the budget of a leaf runs out, and then the place in it.
    so_far = Window.partitionBy(*names).orderBy("part")
    parts = placed.groupBy(*names, "part", "rest").agg(F.sum("n").alias("n")).withColumn("until", F.sum("n").over(so_far))
    edge = parts.where("until >= rest and until - n < rest").select(*names, "part", (F.col("until") - F.col("n")).alias("before"))
    near = placed.join(edge, [*names, "part"])
    until = F.col("before") + F.sum("n").over(Window.partitionBy(*names).orderBy("place"))
    cuts = near.withColumn("until", until).where("until >= rest").groupBy(*names).agg(F.min("place").alias("cut"))
    return stored(leaves.join(cuts, names, "left").withColumn("cut", F.coalesce("cut", F.lit(-1))), "mixing")


def take(docs: DataFrame, planned: DataFrame, domain: Column, seed: int = 0) -> DataFrame:
    """The documents of a plan with their columns, their ``domain`` and the ``epoch`` they are taken in.

    A document comes once for every epoch.  Columns of these two names are
    replaced.  A leaf without words gives nothing, a missing language or source
    is a name of its own, and rows that repeat a ``doc_id`` are taken together.
    """
    leaf = _leaf(docs, domain)
    kept = [c for c in docs.columns if c not in ("domain", "epoch")]
    # The document's own columns stay together, whatever their names.
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), "doc_id", *(c.alias(n) for n, c in leaf.items()))
    chosen = rows.join(planned.select(*leaf, "last_epoch", "cut"), list(leaf))
    last = F.col("last_epoch") - F.when(_place(seed) <= F.col("cut"), 0).otherwise(1)
    epochs = F.when(last >= 0, F.sequence(F.lit(0).cast("long"), last.cast("long")))
    return chosen.select("row", "leaf_domain", F.explode(epochs).alias("epoch")).select(
        *(F.col("row")[c].alias(c) for c in kept), F.col("leaf_domain").alias("domain"), "epoch")
