"""Even shards that keep linked documents together, by balanced label propagation.

Linked documents start on random shards. In every round each link looks where most of its
documents are, and its other documents ask to move there. A shard admits as many as it has
places for, those of large groups first, and the rest ask again in the next round. When few
still move, the documents without links fill the shards up, so that the numbers of documents
differ by one at most.

Only a few numbers for each shard reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerozone.llm.frames import stored
from aerozone.operators.ordinal import with_ordinal

SHARDS = 40
MAX_ROUNDS = 8
# A group of equal rows is linked in parts, of which a shard holds this many.
PART_OF_SHARD = 2
# Those who ask to enter a shard are admitted by size of group, then in this many lots.
_LOTS = 64
_ROWS_PER_TASK = 1_000_000
# The keys that get several hubs are at most this many, or two for each shard.
_MOST_LARGE_KEYS = 10_000


def _each(values: Sequence[int], shard: Column | str) -> Column:
    """The value of a shard."""
    return F.get(F.array(*[F.lit(v).cast("long") for v in values]), shard)


def link_equal(rows: DataFrame, key_col: str, most: int) -> DataFrame:
    """Links ``(row, hub, members)`` between the rows that share a key.

    Rows are not linked in pairs but through a common hub. A key of more than ``most`` rows gets
    several hubs, so no hub gathers an unbounded group.
    """
    parts = F.ceil(F.col("count") / most).cast("int").alias("_parts")
    # There are at most rows / most such keys.
    large = rows.groupBy(key_col).count().where(F.col("count") > most).select(key_col, parts)
    told = rows.select("row", key_col).join(F.broadcast(large), key_col, "left")
    hubs = told.select("row", F.xxhash64(key_col, F.pmod(F.xxhash64("row"), F.coalesce("_parts", F.lit(1)))).alias("hub"))
    shared = hubs.groupBy("hub").agg(F.count("*").alias("members")).where("members > 1")
    return hubs.join(shared, "hub").select("row", "hub", "members")


def _per_shard(rows: DataFrame, shard: str, shards: int) -> list[int]:
    counts = dict(rows.groupBy(shard).count().collect())
    return [counts.get(n, 0) for n in range(shards)]


def propagate_labels(links: DataFrame, capacity: int, shards: int = SHARDS, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``(row, hub, shard)`` of every linked row, with most rows beside those they are linked to.

    ``links`` has a row for each row and hub that belong together, and the number of the
    hub's ``members``. A row with several hubs follows the one whose members agree most.
    A shard takes rows as long as it expects to hold at most ``capacity``.
    """
    labels = links.groupBy("row").agg(F.min("hub").alias("hub")).withColumn("shard", F.pmod(F.xxhash64("row"), shards).cast("int"))
    labels = stored(labels, "first_labels")
    linked = labels.count()
    for _ in range(max_rounds):
        load = _per_shard(labels, "shard", shards)
        here = links.join(labels.select("row", "shard"), "row")
        votes = here.groupBy("hub", "members", "shard").agg(F.count("*").alias("votes"))
        # A shard that has room for all comes first; chance decides between equals.
        fits = F.col("members") - F.col("votes") <= _each([capacity - n for n in load], "shard")
        choice = F.max(F.struct(fits.alias("fits"), "votes", F.xxhash64("hub", "shard").alias("chance"), "shard"))
        choices = votes.groupBy("hub").agg(choice.alias("best")).select("hub", "best.votes", F.col("best.shard").alias("to"))
        turn = (64 - F.ceil(F.log2("members"))) * _LOTS + F.pmod(F.xxhash64(F.lit(1), "hub"), _LOTS)
        follow = F.max(F.struct("votes", "hub", "to", turn.cast("long").alias("turn"))).alias("follow")
        asked = here.join(choices, "hub").groupBy("row", "shard").agg(follow).select("row", "shard", "follow.*")
        asked = stored(asked, "wishes")

        moves = asked.where("to <> shard")
        leaving = _per_shard(moves, "shard", shards)
        places = [max(0, capacity - n + gone) for n, gone in zip(load, leaving, strict=True)]
        queue = moves.groupBy("to", "turn").count()
        ahead = F.sum("count").over(Window.partitionBy("to").orderBy("turn"))
        admitted = queue.withColumn("ahead", ahead).where(F.col("ahead") <= _each(places, "to"))
        last = {r["to"]: (r["turn"], r["ahead"]) for r in admitted.groupBy("to").agg(F.max("turn").alias("turn"), F.max("ahead").alias("ahead")).collect()}
        enters = F.col("turn") <= _each([last.get(n, (-1, 0))[0] for n in range(shards)], "to")
        labels = asked.select("row", "hub", F.when(enters, F.col("to")).otherwise(F.col("shard")).alias("shard"))
        if sum(moved for _, moved in last.values()) * 1000 <= linked:
            break
    return labels


def place_rows(rows: DataFrame, labels: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``rows`` with their ``shard`` and ``slot``, the place in it, counted from 0.

    The numbers of rows differ by one at most. Labelled rows stay where they are while there
    is room; what is left over moves on side by side, and rows without a label fill the gaps.
    """
    columns = [c for c in rows.columns if c not in ("shard", "slot")]
    placed = rows.select(*columns).join(labels.select("row", F.col("hub").alias("_hub"), F.col("shard").alias("_shard")), "row", "left")
    placed = stored(placed, "labelled_rows")
    total, held = placed.count(), _per_shard(placed, "_shard", shards)
    want = [total // shards + (n < total % shards) for n in range(shards)]
    tasks = max(placed.sparkSession.sparkContext.defaultParallelism, total // _ROWS_PER_TASK)
    ranked = with_ordinal(placed, [F.col("_shard").asc_nulls_last(), F.col("_hub"), F.col("row")], "_rank", tasks)

    before = lambda values: [0, *accumulate(values)][:shards]
    spare = [max(0, have - full) for have, full in zip(held, want, strict=True)]
    stay = [min(have, full) for have, full in zip(held, want, strict=True)]
    gaps = [full - have for full, have in zip(want, stay, strict=True)]
    place = F.col("_rank") - _each(before(held), "_shard")
    stays = place < _each(stay, "_shard")
    # All others are numbered through and take the gaps in order.
    number = F.when(F.col("_shard").isNull(), F.col("_rank") - sum(held) + sum(spare)).otherwise(
        _each(before(spare), "_shard") + place - _each(stay, "_shard")
    )
    ends = F.array(*[F.lit(n).cast("long") for n in accumulate(gaps)])
    gap = F.size(F.filter(ends, lambda end: end <= F.col("_number")))
    return (
        ranked.withColumn("_number", number)
        .withColumn("shard", F.when(stays, F.col("_shard")).otherwise(gap).cast("int"))
        .withColumn("slot", F.when(stays, place).otherwise(_each(stay, "shard") + F.col("_number") - _each(before(gaps), "shard")))
        .select(*columns, "shard", "slot")
    )


def shard_equal_texts(docs: DataFrame, shards: int = SHARDS, text_col: str = "text", keep: Sequence[str | Column] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every document with its ``shard`` and ``slot``.

    Equal texts share a shard as far as even shards allow; a null text equals an empty one.
    Each row counts as a document, also one that repeats another or has no id. With fewer
    documents than shards some shards stay empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.xxhash64(text).alias("_text_key"), *keep), "rows_to_place")
    total = rows.count()
    capacity = -(-total // shards)
    # In a large corpus half a shard would be too much for one task.
    most = min(capacity // PART_OF_SHARD, max(total // _MOST_LARGE_KEYS, _ROWS_PER_TASK // 10))
    links = stored(link_equal(rows, "_text_key", max(1, most)), "links_of_equal_texts")
    return place_rows(rows, propagate_labels(links, capacity, shards), shards).drop("row", "_text_key")
