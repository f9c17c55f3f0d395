"""Item co-occurrence across baskets, without enumerating every pair in a very large basket."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.workspace import materialize

BLOCK_ITEMS = 512


def find_cooccurring_pairs(basket_items: DataFrame) -> DataFrame:
    """Find pairs ``item_a`` < ``item_b`` that share at least two baskets, given (``basket``, ``item``) rows.

    Each pair includes its ``shared`` basket count, each item's basket count, and its ``lift``.

    Uses prefix filtering, as in set similarity joins. With baskets ordered by size, the smallest basket a
    qualifying pair shares cannot be either item's largest. Each item's largest basket can therefore be excluded
    from candidate generation without losing any pair. The largest basket overall then yields no candidates, and
    the second largest yields only qualifying pairs. One lookup per candidate restores the exact count.
    """
    memberships = materialize(basket_items.distinct(), "basket-members")
    basket_sizes = materialize(
        memberships.groupBy("basket").agg(F.expr("count(1) AS size")), "basket-sizes"
    )
    with_size = memberships.join(basket_sizes, "basket")
    items = with_size.groupBy("item").agg(
        F.expr("count(1) AS baskets"), F.expr("max(struct(size, basket)) AS largest")
    )
    items = materialize(items, "basket-items")
    prefixes = (
        with_size.filter("size > 1")
        .join(items, "item")
        .filter("basket != largest.basket")
    )

    # Of the two baskets excluded for a pair's items, only the smaller can contain both items.
    candidates = _count_pairs(prefixes).selectExpr(
        "*",
        "least(a.largest, b.largest).basket AS basket",
        "if(a.largest < b.largest, b.item, a.item) AS item",
    )
    return (
        candidates.join(
            memberships.selectExpr("*", "1 AS in_largest"), ["basket", "item"], "left"
        )
        .selectExpr(
            "a.item AS item_a",
            "b.item AS item_b",
            "in_prefixes + coalesce(in_largest, 0) AS shared",
            "a.baskets AS baskets_a",
            "b.baskets AS baskets_b",
        )
        .filter("shared >= 2")
        .selectExpr(
            "*",
            f"double(shared) * {basket_sizes.count()} / (double(baskets_a) * baskets_b) AS lift",
        )
    )


def _count_pairs(prefixes: DataFrame) -> DataFrame:
    """Count baskets per pair (``a``, ``b``). Large baskets are salted into a grid with one join key per block."""
    num_blocks_expr = f"(size DIV {BLOCK_ITEMS} + 1)"

    def build_join_side(
        alias: str, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        return prefixes.selectExpr(
            "basket",
            f"struct(item, baskets, largest) AS {alias}",
            f"pmod(xxhash64(item), {num_blocks_expr}) AS {hashed_axis}",
            f"explode(sequence(0L, {num_blocks_expr} - 1)) AS {replicated_axis}",
        )

    return (
        build_join_side("a", "grid_row", "grid_column")
        .join(
            build_join_side("b", "grid_column", "grid_row"),
            ["basket", "grid_row", "grid_column"],
        )
        .filter("a.item < b.item")
        .groupBy("a", "b")
        .agg(F.expr("count(1) AS in_prefixes"))
    )
