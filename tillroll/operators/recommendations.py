"""Products that customers have not bought yet but that fit their purchases."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.baskets import numbered_pair_counts
from tillroll.operators.products import product_catalog
from tillroll.session import stable

# Similarities of one block of products to all products, and purchases of one bucket of
# customers: what one task holds at a time. A purchase takes a quarter of the memory of a
# similarity, and every bucket is sent all similarities, so buckets are the larger ones.
BLOCK_SIMILARITIES = 2_000_000
BUCKET_PURCHASES = 8_000_000


def numbered_products(bought: DataFrame, block_similarities: int = BLOCK_SIMILARITIES) -> DataFrame:
    """StockCode, buyers and item: the product's block in the upper 32 bits, and below them its
    place (from 0) among the block's codes in order."""
    products = bought.groupBy("StockCode").agg(F.count(F.lit(1)).alias("buyers"))
    blocks = products.count() ** 2 // block_similarities + 1
    products = products.withColumn("block", F.pmod(F.xxhash64("StockCode"), F.lit(blocks)))
    place = F.row_number().over(Window.partitionBy("block").orderBy("StockCode")) - 1
    return stable(products.select("StockCode", "buyers", (F.shiftleft("block", 32) + place).alias("item")))


def product_similarities(baskets: DataFrame, products: DataFrame) -> DataFrame:
    """Both ways round for every two products with a common buyer: item, other, and the number of
    common buyers over the square root of the product of both numbers of buyers."""
    pairs = numbered_pair_counts(baskets)
    for side in ("a", "b"):
        pairs = pairs.join(products.select(F.col("item").alias(f"item_{side}"), F.col("buyers").alias(f"buyers_{side}")), f"item_{side}")
    similarity = (F.col("Count") / F.sqrt(F.col("buyers_a") * F.col("buyers_b"))).alias("similarity")
    ways = F.array(*[F.struct(F.col(x).alias("item"), F.col(y).alias("other")) for x, y in (("item_a", "item_b"), ("item_b", "item_a"))])
    return pairs.select(F.explode(ways).alias("way"), similarity).select("way.item", "way.other", "similarity")


def _best_of_block(baskets: pa.Table, similar: pa.Table, n: int) -> pa.Table:
    """The ``n`` best products of one block for each customer of one bucket."""
    customers, found, scores = [], [], []
    if baskets.num_rows and similar.num_rows:
        known, row = np.unique(similar["item"].to_numpy(), return_inverse=True)
        other = similar["other"].to_numpy()
        first = other[0] >> 32 << 32
        table = np.zeros((len(known), int(other.max() - first) + 1))
        table[row, other - first] = similar["similarity"].to_numpy()
        for customer, basket in zip(baskets["CustomerID"].to_pylist(), baskets["items"], strict=True):
            items = basket.values.to_numpy()
            at = np.minimum(np.searchsorted(known, items), len(known) - 1)
            score = table[at[known[at] == items]].sum(axis=0)
            own = items - first
            score[own[(own >= 0) & (own < len(score))]] = 0
            score = np.floor(score * 1e6 + 0.5) / 1e6
            best = np.argsort(-score, kind="stable")[:n]  # of equal ones, the smaller code
            best = best[score[best] > 0]
            customers.append(np.full(len(best), customer))
            found.append(best + first)
            scores.append(score[best])
    columns = [np.concatenate([np.zeros(0, t), *c]) for t, c in ((np.int64, customers), (np.int64, found), (np.float64, scores))]
    return pa.table(dict(zip(("CustomerID", "item", "score"), columns, strict=True)))


def product_recommendations(clean: DataFrame, n: int = 10, block_similarities: int = BLOCK_SIMILARITIES,
                            bucket_purchases: int = BUCKET_PURCHASES) -> DataFrame:
    """Per customer, the ``n`` products not bought yet that are most similar to those bought.

    Two products are similar when the same customers buy them; a product's score is the sum of
    its similarities to all that the customer bought. Products are codes that start with a digit.

    Scores are the purchases times the matrix of similarities. Both are cut into blocks of
    bounded size, by products and by customers; each task multiplies one block of each and keeps
    its n best products per customer, so that scores of all products never become rows.
    """
    bought = stable(clean.where(F.col("StockCode").rlike("^[0-9]")).select("CustomerID", "StockCode").distinct())
    products = numbered_products(bought, block_similarities)
    baskets = stable(bought.join(products, "StockCode").groupBy("CustomerID").agg(F.array_sort(F.collect_list("item")).alias("items")))
    buckets = (baskets.agg(F.sum(F.size("items"))).first()[0] or 0) // bucket_purchases + 1

    blocks = products.select(F.shiftright("item", 32).alias("block")).distinct()
    asked = baskets.withColumn("bucket", F.pmod(F.xxhash64("CustomerID"), F.lit(buckets))).crossJoin(F.broadcast(blocks))
    similar = product_similarities(baskets, products).select(
        "*", F.shiftright("other", 32).alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(buckets - 1).cast("long"))).alias("bucket"))
    best = asked.groupBy("block", "bucket").cogroup(similar.groupBy("block", "bucket")).applyInArrow(
        lambda left, right: _best_of_block(left, right, n), "CustomerID long, item long, score double")

    # Much recommended products are much repeated here, so the names are joined in one step that
    # Spark can broadcast or split.
    names = products.join(product_catalog(clean), "StockCode").select("item", "StockCode", "Description")
    rank = F.row_number().over(Window.partitionBy("CustomerID").orderBy(F.desc("score"), "StockCode"))
    return best.join(names, "item").withColumn("rank", rank).where(F.col("rank") <= n).select(
        "CustomerID", "rank", "StockCode", "Description", "score")
