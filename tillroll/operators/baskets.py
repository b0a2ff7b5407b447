"""Market baskets: the products bought together on an invoice, and pair counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import stable

# Pairs of one basket are generated in slices of this many first items, so a very large
# basket is spread over several tasks instead of one.
PAIR_SLICE = 512

# Pairs of numbered items are counted in shelves of 2 ** SHELF_BITS first items, which are dealt
# over this many tasks.
SHELF_BITS = 6
SHELF_TASKS = 128


def invoice_baskets(clean: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Distinct descriptions per invoice (or per ``by`` + invoice), sorted by code point.

    Descriptions are compared exactly; null invoices and null descriptions are left out.
    """
    keys = [*(by or []), "InvoiceNo"]
    lines = clean.where(F.col("InvoiceNo").isNotNull() & F.col("Description").isNotNull())
    return lines.groupBy(*keys).agg(F.array_sort(F.collect_set("Description")).alias("items"))


def basket_pairs(baskets: DataFrame, by: list[str] | None = None,
                 slice_size: int = PAIR_SLICE, tasks: int | None = None) -> DataFrame:
    """Every unordered pair (item_a < item_b) of each basket: k(k-1)/2 rows per basket.

    A basket of k items is cut into ceil(k / slice_size) slices of first items; slices are
    redistributed by (invoice, slice) and each slice pairs its items with all later ones.
    Spark merges tasks by the size of the baskets, not of their pairs; ``tasks`` fixes their
    number where that is far smaller.
    """
    keys = [*(by or []), "InvoiceNo"]
    multi = baskets.where(F.size("items") >= 2)
    sliced = multi.select(
        *keys, "items",
        F.explode(F.sequence(F.lit(0), F.floor((F.size("items") - 2) / slice_size).cast("int"))).alias("_slice"),
    ).repartition(*([tasks] if tasks else []), *[F.col(k) for k in keys], F.col("_slice"))
    firsts = sliced.select(
        *keys, "items", "_slice",
        F.posexplode(F.slice("items", F.col("_slice") * slice_size + 1, slice_size)).alias("_pos", "item_a"),
    )
    return firsts.select(
        *keys, "item_a",
        F.explode(F.slice("items", F.col("_slice") * slice_size + F.col("_pos") + 2,
                          F.size("items"))).alias("item_b"),
    )


def pair_counts(pairs: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Number of invoices holding each pair (no minimum support)."""
    return pairs.groupBy(*(by or []), "item_a", "item_b").agg(F.count(F.lit(1)).alias("Count"))


def numbered_pair_counts(baskets: DataFrame, by: list[str] | None = None, tasks: int = SHELF_TASKS) -> DataFrame:
    """Number of baskets holding each pair, for baskets whose ``items`` are ascending long numbers.

    Numbers are put on shelves of consecutive ones. A basket goes to every shelf that it has an
    item of, with its items from there on, and all pairs whose first item is of a shelf are made
    and counted in one place. So what is shuffled are baskets, of which there are far fewer than
    pairs, and not the pairs that each task has found.
    """
    keys = by or []

    def shelf(item):
        return F.shiftright(item, SHELF_BITS)

    each = baskets.select(*keys, "items", F.posexplode("items").alias("_pos", "_item"))
    new_shelf = (F.col("_pos") == 0) | (shelf(F.col("items")[F.greatest(F.col("_pos") - 1, F.lit(0))]) != shelf(F.col("_item")))
    rest = F.slice("items", F.col("_pos") + 1, F.size("items"))
    dealt = (each.where(new_shelf & (F.col("_pos") < F.size("items") - 1))
             .select(*keys, shelf(F.col("_item")).alias("_shelf"), rest.alias("items")).repartition(tasks, *keys, "_shelf"))
    firsts = dealt.select(*keys, "_shelf", "items", F.posexplode("items").alias("_pos", "item_a")).where(
        shelf(F.col("item_a")) == F.col("_shelf"))
    pairs = firsts.select(*keys, "_shelf", "item_a", F.explode(F.slice("items", F.col("_pos") + 2, F.size("items"))).alias("item_b"))
    return pairs.groupBy(*keys, "_shelf", "item_a", "item_b").agg(F.count(F.lit(1)).alias("Count")).drop("_shelf")


def _numbered_descriptions(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lines with a number for their description, and the descriptions by ``item``, their
    number. Numbers are shorter to shuffle and have the order of the descriptions."""
    found = clean.where(F.col("InvoiceNo").isNotNull() & F.col("Description").isNotNull()).select("Description").distinct()
    names = stable(found.orderBy("Description").select("Description", F.monotonically_increasing_id().alias("item")))
    return clean.join(names, "Description").withColumn("Description", F.col("item")).drop("item"), names


def _with_descriptions(pairs: DataFrame, names: DataFrame) -> DataFrame:
    for item in ("item_a", "item_b"):
        named = names.select(F.col("item").alias(item), F.col("Description").alias("_name"))
        pairs = pairs.join(named, item).withColumn(item, F.col("_name")).drop("_name")
    return pairs


def invoice_pair_counts(clean: DataFrame) -> DataFrame:
    """Number of invoices holding each pair of products (no minimum support)."""
    numbered, names = _numbered_descriptions(clean)
    return _with_descriptions(numbered_pair_counts(invoice_baskets(numbered)), names).select("item_a", "item_b", "Count")


def frequent_pair_counts(baskets: DataFrame, n: int = 15, probes: int = 200) -> DataFrame:
    """Counts of the ``n`` most frequent pairs, those tied with the last of them, and some more.

    A pair is never on more invoices than its rarer item. So the pairs of the ``probes`` most
    frequent items are counted first; the n-th of these counts is one that any better pair must
    reach, and items on fewer invoices are left out before the rest is paired.
    """
    lines = stable(baskets.select("InvoiceNo", F.explode("items").alias("item")))
    items = stable(lines.groupBy("item").agg(F.count(F.lit(1)).alias("invoices")))

    def counted(some: DataFrame) -> DataFrame:
        rows = lines.join(some.select("item"), "item", "left_semi")
        return pair_counts(basket_pairs(rows.groupBy("InvoiceNo").agg(F.array_sort(F.collect_list("item")).alias("items"))))

    probed = counted(items.orderBy(F.desc("invoices"), "item").limit(probes)).orderBy(F.desc("Count")).limit(n)
    found, least = probed.agg(F.count(F.lit(1)), F.min("Count")).first()
    return counted(items.where(F.col("invoices") >= (least if found == n else 0)))


def _label(a, b):
    return F.concat(a, F.lit(" + "), b)


def product_bundles(counts: DataFrame, n: int = 15) -> DataFrame:
    """The n most frequent pairs (ties by item_a, item_b), labelled 'A + B', ranked."""
    order = [F.col("Count").desc(), F.col("item_a").asc(), F.col("item_b").asc()]
    top = counts.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        _label(F.col("item_a"), F.col("item_b")).alias("ProductPair"),
        "Count",
    )


def country_bundles(clean: DataFrame, n: int = 5) -> DataFrame:
    """Per country, the n pairs bought together most often on that country's invoices."""
    numbered, names = _numbered_descriptions(clean)
    counts = numbered_pair_counts(invoice_baskets(numbered, ["Country"]), ["Country"])
    w = Window.partitionBy("Country").orderBy(F.col("Count").desc(), "item_a", "item_b")
    best = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return _with_descriptions(best, names).select(
        "Country", "rank", _label(F.col("item_a"), F.col("item_b")).alias("ProductPair"), "Count")
