"""Even shards that keep linked documents together, by balanced label propagation.

Documents start on random shards. In each round those with links, here equal
texts, look at where their neighbours are and ask to move together to the shard
that holds most of them and has room for all. A shard admits as many as fit. A
group that is refused asks for its next choice in the following round, and for
any shard with room once it has tried its own. Documents without links then fill
what is left, so that the shards' row counts differ by one at most.

Groups that take a good part of a shard go first, largest first, while there is
room for them. A group that is larger than a shard fills whole shards, so it is
on one more than the fewest that can hold it at most.

Links are never expanded into pairs: a group of linked documents is one row
with the shards it is on.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewflow.operators.ordering import global_rank
from crewflow.session import ensure_checkpoint_dir

ROUNDS = 6
SEED = 31
# Groups of more than this part of a shard are placed one by one; there are few.
LARGE_PARTS = 16
# Parts in which a shard admits the groups that ask for it.
LOTS = 256


def _unit(*key: Column | int) -> Column:
    """A number in [0, 1) from the hash of the key."""
    return F.shiftrightunsigned(F.xxhash64(*(F.lit(k) if isinstance(k, int) else k for k in key)), 11) * 2.0 ** -53


def _place_large(groups: DataFrame, room: np.ndarray, smallest: float, largest: int) -> dict[int, int]:
    """Shards of the groups of more than ``smallest`` rows that fit on one; takes their room."""
    large = groups.where((F.col("members") > smallest) & (F.col("members") <= largest)).collect()
    placed = {}
    for group in sorted(large, key=lambda group: (-group.members, group.link)):
        shard = next((home for home in group.homes if room[home] >= group.members), int(room.argmax()))
        if room[shard] >= group.members:
            placed[group.link] = shard
            room[shard] -= group.members
    return placed


def _admitted(asked: list, room: np.ndarray) -> np.ndarray:
    """How many of its lots each shard admits, from rows of ``target, lot, rows``; takes their room."""
    lots = np.zeros((len(room), LOTS), np.int64)
    for row in asked:
        lots[row.target, row.lot] = row.rows
    sums = lots.cumsum(axis=1)
    fits = (sums <= room[:, None]).sum(axis=1)
    room -= np.where(fits > 0, sums[np.arange(len(room)), fits - 1], 0)
    return fits


def _propagate(groups: DataFrame, capacity: np.ndarray, rounds: int) -> DataFrame:
    """One shard for each group of ``link, members, homes``, as ``link, turn, shard``.

    The shard is null for groups that no shard can take whole. They get the
    free slots in order of ``turn``, those larger than a shard first.
    """
    largest = int(capacity.max())
    smallest = largest / LARGE_PARTS
    oversize = groups.where(F.col("members") > largest).agg(F.sum("members")).first()[0] or 0
    # Groups larger than a shard get the first slots of all.
    room = capacity - np.clip(oversize - (np.cumsum(capacity) - capacity), 0, capacity)
    placed = _place_large(groups, room, smallest, largest)
    large = groups.sparkSession.createDataFrame(list(placed.items()), "link long, shard int")
    done = [groups.where(F.col("members") > smallest).join(F.broadcast(large), "link", "left")
            .select("link", F.when(F.col("shard").isNotNull(), 0).when(F.col("members") > largest, 1).otherwise(2)
                    .alias("turn"), "shard")]
    waiting = groups.where(F.col("members") <= smallest)
    for number in range(rounds):
        if not room.any():
            break
        free, ends = F.lit(room.tolist()), F.lit(np.cumsum(room).tolist())
        own = F.get(F.filter("homes", lambda home: F.get(free, home) >= F.col("members")), F.lit(0))
        spot = F.pmod(F.xxhash64("link", F.lit(SEED + number)), F.lit(int(room.sum())))
        other = F.size(F.filter(ends, lambda end: end <= spot))
        lot = F.pmod(F.xxhash64("link", F.lit(SEED - 1 - number)), F.lit(LOTS)).cast("int")
        asking = waiting.withColumns({"target": F.coalesce(own, other), "lot": lot}).checkpoint()
        asked = asking.groupBy("target", "lot").agg(F.sum("members").alias("rows")).collect()
        if not asked:
            return reduce(DataFrame.unionByName, done)
        admitted = F.col("lot") < F.get(F.lit(_admitted(asked, room).tolist()), F.col("target"))
        done.append(asking.where(admitted).select("link", F.lit(0).alias("turn"), F.col("target").alias("shard")))
        waiting = (asking.where(~admitted)
                   .select("link", "members", F.array_remove("homes", F.col("target")).alias("homes")))
    done.append(waiting.select("link", F.lit(2).alias("turn"), F.lit(None).cast("int").alias("shard")))
    return reduce(DataFrame.unionByName, done)


def _seat(counts: np.ndarray, capacity: np.ndarray) -> Column:
    """Final ``shard`` and ``slot`` of a row with its ``shard`` (null: none yet) and ``rank``.

    Ranks follow the shard, rows without one last. A shard keeps its first
    rows up to its capacity. What it cannot keep and the rows without a shard
    are dealt to the free slots in order.
    """
    held = np.minimum(counts, capacity)
    ends = np.cumsum(capacity - held)

    def of_own(values: np.ndarray) -> Column:
        return F.get(F.lit(values.tolist()), F.coalesce(F.col("shard"), F.lit(len(counts))))

    slot = F.col("rank") - 1 - of_own(np.append(0, np.cumsum(counts)))
    limit = of_own(np.append(held, 0))
    waiting = of_own(np.append(0, np.cumsum(counts - held))) + slot - limit
    free = F.array(*[F.struct(F.lit(shard).alias("shard"), F.lit(int(end)).cast("long").alias("end"),
                              F.lit(int(size - end)).cast("long").alias("shift"))
                     for shard, (end, size) in enumerate(zip(ends, capacity))])
    dealt = F.get(F.filter(free, lambda span: span["end"] > waiting), F.lit(0))
    return (F.when(slot < limit, F.struct("shard", slot.alias("slot")))
            .otherwise(F.struct(dealt["shard"].alias("shard"), (waiting + dealt["shift"]).alias("slot"))))


def shard_documents(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                    rounds: int = ROUNDS) -> DataFrame:
    """Shard and slot of every document: ``id, size, text_crc32, shard, slot``.

    ``size`` is the text's UTF-8 length plus 16 bytes of overhead, and a null
    text has length 0 and no links. ``shard`` counts from 0 and ``slot`` from
    0 without gaps within a shard. Shards differ by one row at most. Repeated
    rows are placed like different ones, other columns are ignored, and an
    empty table stays empty. Texts are read once: only these narrow rows are
    shuffled and stored between the steps.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.col(text_col)
    rows = docs.select(F.col(id_col).alias("id"),
                       (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long").alias("size"),
                       F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
                       F.when(text.isNotNull(), F.xxhash64(text)).alias("link")).checkpoint()
    total = rows.count()
    capacity = np.full(shards, total // shards) + (np.arange(shards) < total % shards)
    start = F.floor(_unit(F.col("id"), F.col("size"), SEED) * shards).cast("int")
    pieces = (rows.where(F.col("link").isNotNull()).groupBy("link", start.alias("home"))
              .agg(F.count(F.lit(1)).alias("held")))
    # The shards that hold most of the group first, ties by hash.
    order = F.struct(-F.col("held"), F.xxhash64("link", "home"), F.col("home").alias("home"))
    groups = (pieces.groupBy("link")
              .agg(F.sum("held").alias("members"), F.array_sort(F.collect_list(order)).alias("homes"))
              .where(F.col("members") > 1).select("link", "members", F.col("homes.home").alias("homes")).checkpoint())
    placed = (rows.join(_propagate(groups, capacity, rounds), "link", "left")
              .withColumn("turn", F.coalesce("turn", F.lit(3))))
    ranked = global_rank(placed, ["turn", "shard", "link", "id"], "rank")
    counts = np.zeros(shards, np.int64)
    for row in ranked.where(F.col("shard").isNotNull()).groupBy("shard").count().collect():
        counts[row["shard"]] = row["count"]
    return (ranked.withColumn("seat", _seat(counts, capacity))
            .select(F.col("id").alias(id_col), "size", "text_crc32", "seat.shard", "seat.slot"))
