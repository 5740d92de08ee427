"""Block-partitioned co-author graph for iterative message passing.

Every author and paper has a ``slot`` in a ``block``, and a block's values form one array. Both
sides know the order of the links between two blocks, so each step shuffles values without ids, and
all messages for a node arrive in one task. A hot author or paper gets its own block, and its links
are salted. Author pairs are never generated, so the cost is linear in the number of links.
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citeloom.operators.skew import (
    SALT_COLUMN,
    replicate_per_salt,
    rows_per_slice,
    add_salt,
    salted_join,
)
from citeloom.sources.scratch import delete_materialized, materialize

# SLOT_KEY identifies an author or paper; RECEIVER_KEY is the grouping key for its messages.
SLOT_KEY = ["slot", "block"]
RECEIVER_KEY = [*SLOT_KEY, "hot_links", SALT_COLUMN]

# Approximate maximum number of link slices per block, regardless of graph size.
SLICES_PER_BLOCK = 16

_PARTITION_KEY = ["block", SALT_COLUMN]
_PAPER_SLOT_KEY = ["paper_slot", "paper_block"]
_OPPOSITE_SIDE = {"author": "paper", "paper": "author"}


class TeamBlocks:
    """The links of co-authored papers, cached by both author block and paper block.

    ``papers`` includes ``team_size``. ``authors`` includes ``degree`` and ``own_part``, the sum of
    1 / (team_size - 1) over the author's papers. The caches derive from a materialized table, from
    which Spark recomputes their partitions after an executor is lost.
    """

    def __init__(self, links: DataFrame):
        spark = links.sparkSession
        links = links.select("paper_id", "author_id")
        num_slices = 1 + links.count() // rows_per_slice(spark)
        # Spark does not coalesce cached partitions, so start with few for a small graph.
        parallelism = spark.sparkContext.defaultParallelism
        self._blocks = max(
            min(num_slices, 4 * parallelism), num_slices // SLICES_PER_BLOCK
        )
        self.papers = self._seated(
            links.groupBy("paper_id")
            .agg(F.count("*").alias("team_size"), F.count("author_id").alias("named"))
            .filter("paper_id IS NOT NULL AND team_size > 1 AND named > 0")
            .drop("named")
        )
        coauthor_links = materialize(
            salted_join(
                links, self.papers, ["paper_id"], ["author_id"], "team_size"
            ).selectExpr(
                "author_id",
                "team_size",
                *(f"{name} AS paper_{name}" for name in RECEIVER_KEY[:3]),
            )
        )
        self.authors = self._seated(
            coauthor_links.groupBy("author_id").agg(
                F.count("*").alias("degree"),
                F.expr("sum(1 / (team_size - 1)) AS own_part"),
            )
        )
        self._tiles = _tiles(
            salted_join(
                coauthor_links, self.authors, ["author_id"], _PAPER_SLOT_KEY, "degree"
            )
        )
        delete_materialized(coauthor_links)
        self._homes = {
            side: self._arranged(side, other) for side, other in _OPPOSITE_SIDE.items()
        }
        max_hot_links = (
            F.max(f"{side}.hot_links").alias(side) for side in _OPPOSITE_SIDE
        )
        self._has_hot = self._tiles.agg(*max_hot_links).first()
        self._inboxes: dict[str, DataFrame] = {}

    def __enter__(self) -> "TeamBlocks":
        return self

    def __exit__(self, *error) -> None:
        for cached in (*self._inboxes.values(), *self._homes.values()):
            cached.unpersist()
        delete_materialized(self._tiles, self.authors, self.papers)

    def to_papers(self, authors: DataFrame) -> list[DataFrame]:
        """Send all authors' values (from ``pack_blocks``) to their papers, one row per link.

        Group each returned DataFrame by ``RECEIVER_KEY`` separately, so that only the rows for hot
        receivers, if any, are shuffled.
        """
        return self._delivered(authors, "paper")

    def to_authors(self, papers: DataFrame) -> list[DataFrame]:
        """Send all papers' values (from ``pack_blocks``) to their authors. See ``to_papers``."""
        return self._delivered(papers, "author")

    def _delivered(self, blocks: DataFrame, side: str) -> list[DataFrame]:
        value_cols = [name for name in blocks.columns if name not in RECEIVER_KEY]
        gather_sql = ", ".join(
            f"transform(tile.slots, at -> {name}[at]) AS {name}" for name in value_cols
        )
        messages = (
            self._homes[_OPPOSITE_SIDE[side]]
            .join(replicate_per_salt(blocks, "hot_links").hint("merge"), _PARTITION_KEY)
            .select(
                F.struct(*_PARTITION_KEY).alias("sender"),
                F.expr(
                    f"inline(transform(tiles, tile -> struct(tile.other AS other, {gather_sql})))"
                ),
            )
            .select("other.*", "sender", *value_cols)
            .repartition(self._blocks, *_PARTITION_KEY)
            .groupBy(*_PARTITION_KEY)
            .agg(
                F.sort_array(F.collect_list(F.struct("sender", *value_cols))).alias(
                    "inbox"
                )
            )
        )
        if self._has_hot[side]:
            # Cache the latest messages, or the hot and non-hot outputs would each recompute them.
            if side in self._inboxes:
                self._inboxes[side].unpersist()
            self._inboxes[side] = messages.persist()
        values = (F.flatten(f"inbox.{name}").alias(name) for name in value_cols)
        links = F.inline(F.arrays_zip(F.flatten("tiles.slots").alias("slot"), *values))
        rows = (
            self._homes[side]
            .join(messages.hint("merge"), _PARTITION_KEY)
            .select(*RECEIVER_KEY[1:], links)
        )
        if not self._has_hot[side]:
            return [rows]
        hot_rows = rows.filter("hot_links > 0").withColumn(
            SALT_COLUMN, F.lit(0).cast("long")
        )
        return [rows.filter("hot_links = 0"), hot_rows]

    def _seated(self, nodes: DataFrame) -> DataFrame:
        """Assign a block and slot to rows of (id, degree, ...). A null id gets no block."""
        node_id, degree = map(F.col, nodes.columns[:2])
        is_hot = degree > rows_per_slice(nodes.sparkSession)
        bucket = F.when(
            node_id.isNotNull(), F.pmod(F.xxhash64(node_id), F.lit(self._blocks))
        )
        row_num = F.row_number().over(
            Window.partitionBy("block", "is_hot").orderBy(node_id)
        )
        numbered = nodes.withColumns({"block": bucket, "is_hot": is_hot}).withColumn(
            "slot", row_num
        )
        return materialize(
            numbered.select(
                *nodes.columns,
                F.expr("if(is_hot, 0, slot - 1) AS slot"),
                F.expr(f"if(is_hot, block + slot * {self._blocks}L, block) AS block"),
                F.when(is_hot, degree).otherwise(0).alias("hot_links"),
            )
        )

    def _arranged(self, side: str, other_side: str) -> DataFrame:
        """Cache one row per block and salt, with its ``tiles`` sorted by the opposite block."""
        tile = F.struct(
            F.col(f"{other_side}.home").alias("other"), f"{side}.slots"
        ).alias("tile")
        return (
            self._tiles.select(f"{side}.home.*", f"{side}.hot_links", tile)
            .repartition(self._blocks, *_PARTITION_KEY)
            .groupBy(*_PARTITION_KEY, "hot_links")
            .agg(F.sort_array(F.collect_list("tile")).alias("tiles"))
            .persist()
        )


def pack_blocks(dfs: Iterable[DataFrame], *value_cols: str) -> DataFrame:
    """Pack each block into one row with an array per column. Requires one row for every slot."""
    slot_values = F.sort_array(F.collect_list(F.struct("slot", *value_cols))).alias(
        "seats"
    )

    def collect_by_block(df: DataFrame) -> DataFrame:
        blocks = df.groupBy(
            *(name for name in RECEIVER_KEY[1:] if name in df.columns)
        ).agg(slot_values)
        return blocks.select(
            "block", "hot_links", *(f"seats.{name}" for name in value_cols)
        )

    return reduce(DataFrame.union, map(collect_by_block, dfs))


def unpack_blocks(blocks: DataFrame, *value_cols: str) -> DataFrame:
    """Explode the given array columns from ``pack_blocks`` into one row per slot."""
    slot_values = F.posexplode(F.arrays_zip(*value_cols)).alias("slot", "values")
    return blocks.select("block", slot_values).select(*SLOT_KEY, "values.*")


def _tiles(links: DataFrame) -> DataFrame:
    """Group links into one tile per ``author``/``paper`` block pair, with each side's ``slots``."""
    prefixes = {"author": "", "paper": "paper_"}
    key = [
        f"{prefix}{name}"
        for prefix in prefixes.values()
        for name in ("block", "hot_links")
    ]
    pairs = F.expr("collect_list(shiftleft(bigint(slot), 32) | paper_slot) AS pairs")
    tiles = links.groupBy(*key).agg(pairs).withColumn("pairs", F.sort_array("pairs"))
    slot_exprs = {"author": "shiftright(pair, 32)", "paper": f"pair & {2**32 - 1}"}
    for side, prefix in prefixes.items():
        tiles = add_salt(
            tiles, f"{prefix}hot_links", [f"{prefixes[_OPPOSITE_SIDE[side]]}block"]
        ).withColumn(
            side,
            F.struct(
                F.struct(F.col(f"{prefix}block").alias("block"), SALT_COLUMN).alias(
                    "home"
                ),
                F.col(f"{prefix}hot_links").alias("hot_links"),
                F.expr(f"transform(pairs, pair -> int({slot_exprs[side]}))").alias(
                    "slots"
                ),
            ),
        )
    return materialize(tiles.select(*prefixes))
