"""Mix sources to target weights along a domain, language and source tree."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.llm.common import beside_any_columns, documents, stored
from farelake.llm.ordering import plain_key, running_total

#: Share of each node among its siblings; nodes not named here weigh 1.
WEIGHTS = {
    ("web",): 0.4, ("curated",): 0.6,
    ("web", "en"): 3.0, ("curated", "en"): 3.0,
}


def source_tree() -> dict[str, Column]:
    """The tree's levels: crawled or curated, then language, then source."""
    return {
        "domain": F.when(F.col("source") == "src0", "web").otherwise("curated"),
        "lang": F.col("lang"), "source": F.col("source"),
    }


def word_count(text_col: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"\S+")), F.lit(0)).cast("long")


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: Mapping[tuple, float], budget: Column, epochs: int) -> DataFrame:
    """Add ``_budget``, the tokens each leaf should give.

    From the root down, a node's budget is split among its children by weight.
    A child whose whole subtree holds less gives all it has, and its siblings
    share what is missing by their weights; only when all siblings are used up
    does the shortage reach their parent's siblings. ``leaves`` has the key
    columns ``levels`` and ``_tokens``; a leaf can give its tokens ``epochs`` times.
    """
    nodes, share = leaves.withColumn("_most", F.col("_tokens") * epochs), budget
    named = {"/".join(f"={p}" for p in path): float(w) for path, w in weights.items()}
    table = F.create_map(*(F.lit(x) for pair in named.items() for x in pair)) if named else None
    for depth in range(1, len(levels) + 1):
        path = F.concat_ws("/", *levels[:depth])
        nodes = nodes.withColumn(f"_w{depth}", F.coalesce(table[path], F.lit(1.0)) if named else F.lit(1.0))
        nodes = nodes.withColumn("_most", F.when(F.col(f"_w{depth}") > 0, F.col("_most")).otherwise(0))
    nodes = nodes.withColumn("_budget", F.least(share, F.sum("_most").over(Window.partitionBy())).cast("double"))
    for depth in range(1, len(levels) + 1):
        keys, up, weight = levels[:depth], levels[:depth - 1], F.col("_w")
        children = nodes.groupBy(*keys).agg(
            F.sum("_most").cast("double").alias("_cap"), F.first("_budget").alias("_up"), F.first(f"_w{depth}").alias("_w")
        ).where("_w > 0")
        family = Window.partitionBy(*up)
        upto = family.orderBy(F.col("_cap") / weight, *keys).rowsBetween(Window.unboundedPreceding, 0)
        children = (
            children.withColumn("_cap_left", F.col("_up") - F.sum("_cap").over(upto) + F.col("_cap"))
            .withColumn("_w_left", F.sum("_w").over(family) - F.sum("_w").over(upto) + weight)
            .withColumn("_all", F.col("_cap") * F.col("_w_left") <= weight * F.col("_cap_left"))
            .withColumn("_rest", F.col("_up") - F.sum(F.when(F.col("_all"), F.col("_cap")).otherwise(0)).over(family))
            .withColumn("_rest_w", F.sum(F.when(F.col("_all"), 0).otherwise(weight)).over(family))
            .select(*keys, F.when(F.col("_all"), F.col("_cap")).otherwise(F.try_divide(weight * F.col("_rest"), F.col("_rest_w"))).alias("_budget"))
        )
        nodes = nodes.drop("_budget").join(children, keys)
    return nodes.select(*leaves.columns, "_budget")


@beside_any_columns
def mix_sources(
    docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[tuple, float], share: float = 0.5, epochs: int = 1,
    id_col: str = "doc_id", text_col: str = "text", seed: int = 23,
) -> DataFrame:
    """Pick documents so that the tokens taken follow the weights; ``_epoch`` is added.

    The mixture's size is ``share`` of all tokens (white-space separated words).
    Each leaf of the tree is read in seeded epochs: whole ones first, then the
    beginning of one more, shuffled anew, up to the budget. The document at its
    end is taken if at least half of it fits. A document taken in several epochs
    has a row for each; none has more than ``epochs``.

    Null keys form nodes of their own. Texts without words cost nothing and are
    taken with the documents around them. Rows repeated with one id go together.
    """
    names = list(levels)
    keys = [f"_k{i}" for i in range(len(names))]
    keyed = docs.withColumns({k: plain_key(levels[n]) for k, n in zip(keys, names, strict=True)})
    sizes = stored(keyed.select(*keys, F.col(id_col).alias("_id"), word_count(text_col).alias("_n")), "mix-sizes")
    leaves = sizes.groupBy(*keys).agg(F.sum("_n").alias("_tokens"))
    whole = F.sum("_tokens").over(Window.partitionBy()) * F.lit(share)
    epochs_taken = F.try_divide("_budget", "_tokens")
    plan = leaf_budgets(leaves.withColumn("_wanted", whole), keys, weights, F.col("_wanted"), epochs).select(
        *keys, F.when(F.col("_tokens") > 0, F.floor(epochs_taken)).otherwise(1).alias("_full"),
        (F.col("_budget") - F.floor(epochs_taken) * F.col("_tokens")).alias("_part"),
    )
    plan = stored(plan, "mix-plan")
    order = F.xxhash64(F.lit(seed), "_full", "_id")
    line = running_total(sizes.join(plan, keys).withColumn("_order", order), keys, "_order", "_order", F.col("_n"))
    ends = line.where((F.col("_part") > 0) & (F.col("_before") + F.col("_n") / 2 <= F.col("_part"))).groupBy(*keys).agg(F.max("_order").alias("_end"))
    chosen = stored(plan.join(ends, keys, "left").drop("_part"), "mix-ends")
    place = F.xxhash64(F.lit(seed), "_full", F.col(id_col))
    times = F.col("_full") + F.when(place <= F.col("_end"), 1).otherwise(0)
    return (
        keyed.join(chosen, keys).withColumn("_times", times.cast("int")).where("_times > 0")
        .withColumn("_epoch", F.explode(F.sequence(F.lit(0), F.col("_times") - 1)))
        .drop(*keys, "_full", "_end", "_times")
    )


def mixture_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Half of all tokens, mixed by domain, language and source, with at most two epochs of any source."""
    levels = source_tree()
    mixed = mix_sources(documents(spark, tables_dir), levels, WEIGHTS, share=0.5, epochs=2)
    return mixed.select("doc_id", levels["domain"].alias("domain"), "lang", "source", word_count().alias("n_tokens"), F.col("_epoch").alias("epoch"))
