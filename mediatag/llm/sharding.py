"""Even shards that keep linked documents together, by balanced label propagation.

Documents with equal texts are linked. All start in a shard picked by a hash of
their id. In each round linked documents look where most of their neighbours
are and move there as far as that shard's quota allows; what finds no room
looks among the other shards in the next round. At last, unlinked documents,
which cut no link wherever they are, move from fuller to emptier shards until
all counts are equal or one apart.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RECORD_BYTES = 16
# Propagation ends when this many rounds in a row have moved nothing.
IDLE_ROUNDS = 4
# A link may join a third of all rows: its rows are dealt to this many tasks.
LINK_PARTS = 32
ROWS_PER_BUCKET = 50_000
FRACTION = 1 << 20


def _spread(*columns: str | Column) -> Column:
    """A number from 0 to 1 that depends on the columns alone."""
    return F.pmod(F.xxhash64(*columns), F.lit(FRACTION)) / FRACTION


def _from_list(values: list[int], at: Column) -> Column:
    return F.get(F.lit(values), at.cast("int"))


def _by_shard(counts: DataFrame, shards: int) -> list[int]:
    """A count per shard (at most ``shards`` rows) as a list."""
    found = {row[0]: row[1] for row in counts.collect()}
    return [found.get(shard, 0) for shard in range(shards)]


def _of_link(rows: DataFrame, links: DataFrame) -> DataFrame:
    """Rows joined with what ``links`` says of their link, however many share one."""
    part = F.pmod(F.xxhash64("row_id"), F.lit(LINK_PARTS)).cast("int")
    copies = links.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(LINK_PARTS - 1))))
    return rows.withColumn("part", part).join(copies, ["link", "part"]).drop("part")


def propagate(linked: DataFrame, shards: int, capacity: int) -> DataFrame:
    """Shards of linked documents: ``linked`` (``row_id, link``) with a column ``shard``.

    No shard takes in more than about ``capacity`` documents. A group that does
    not fit into one shard fills the next one in the following round. Rounds go on
    until all are placed, no shard has room or nothing moves any more.
    """
    state = linked.select("row_id", "link", F.lit(False).alias("settled"), F.pmod(
        F.xxhash64("row_id"), F.lit(shards)).cast("int").alias("shard")).checkpoint()
    before, idle = -1, 0
    for number in count():
        taken = _by_shard(state.where("settled").groupBy("shard").count(), shards)
        room = [max(0, capacity - held) for held in taken]
        idle = idle + 1 if sum(taken) == before else 0
        before = sum(taken)
        if not any(room) or idle == IDLE_ROUNDS:
            break
        moving = state.where("not settled")
        votes = moving.groupBy("link", "shard").count()
        # The votes for a shard without room do not count, but a group all of
        # whose members sit in full shards still needs a place to go to.
        free = [shard for shard in range(shards) if room[shard]]
        anywhere = _from_list(free, F.pmod(F.xxhash64("link", F.lit(number)), F.lit(len(free))))
        vote = F.struct(F.when(_from_list(room, F.col("shard")) > 0, F.col("count")).otherwise(0),
                        F.xxhash64("link", "shard"), F.col("shard"))
        goals = votes.groupBy("link").agg(F.max(vote).alias("best"), F.sum("count").alias("size"))
        goals = goals.select("link", "size", F.when(F.col("best.col1") > 0, F.col("best.shard"))
                             .otherwise(anywhere).alias("goal")).checkpoint()
        asked = _by_shard(goals.groupBy("goal").agg(F.sum("size")), shards)
        if not any(asked):
            break
        # Small groups are let in whole; a group that asks for much of the room
        # is let in document by document.
        share = F.col("room") / F.greatest(F.col("asked"), F.lit(1))
        whole = F.col("size") * 8 <= F.col("room")
        chance = F.when(whole, _spread("link", F.lit(number))).otherwise(_spread("row_id", F.lit(number)))
        moved = _of_link(moving, goals).withColumns({
            "room": _from_list(room, F.col("goal")), "asked": _from_list(asked, F.col("goal"))})
        let_in = (F.col("room") >= F.col("asked")) | (chance < share)
        state = state.where("settled").union(moved.select(
            "row_id", "link", let_in.alias("settled"),
            F.when(let_in, F.col("goal")).otherwise(F.col("shard")).alias("shard"))).checkpoint()
    return state.select("row_id", "link", "shard")


def _numbered(rows: DataFrame, total: int) -> DataFrame:
    """A number from 0 within each shard, linked documents first.

    Rows are numbered within buckets of bounded size, and buckets are put one
    after the other, so no task orders a whole shard.
    """
    buckets = max(1, total // ROWS_PER_BUCKET)
    dealt = rows.withColumn("bucket", F.pmod(F.xxhash64("row_id"), F.lit(buckets)))
    keys = ["shard", "alone", "bucket"]
    sizes = dealt.groupBy(*keys).count()
    before = Window.partitionBy("shard").orderBy("alone", "bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = sizes.select(*keys, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy(*keys).orderBy("row_id"))
    return dealt.withColumn("within", within).join(starts, keys).withColumn(
        "number", F.col("start") + F.col("within") - 1)


def assign_shards(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Deal all documents into ``shards`` shards whose row counts are at most one apart.

    Returns ``doc_id, size`` (UTF-8 bytes of the text and 16 for the record),
    ``text_crc32, law`` (always ``rows``), ``shard, slot`` (a number from 0
    without gaps within the shard) and ``grown_shard`` (always NULL: adding a
    shard deals anew). Documents with equal texts share a shard as far as it
    has room. A NULL text has no bytes and is linked to nothing; every row
    counts, repeated ones too. An empty table gives no rows.
    """
    text = F.col("text").cast("string")
    rows = docs.select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.when(text.isNotNull(), F.struct(F.xxhash64(text).alias("a"),
                                          F.xxhash64(F.lit(1), text).alias("b"))).alias("link"),
        F.monotonically_increasing_id().alias("row_id")).checkpoint()
    total = rows.count()
    links = rows.where("link is not null").groupBy("link").count().where("count > 1").select("link")
    linked = propagate(_of_link(rows.select("row_id", "link").where("link is not null"), links), shards, total // shards)
    placed = rows.drop("link").join(linked.drop("link"), "row_id", "left").select(
        "*", F.col("shard").isNull().alias("alone")).withColumn("shard", F.coalesce(
            "shard", F.pmod(F.xxhash64("row_id"), F.lit(shards)).cast("int")))
    numbered = _numbered(placed, total).checkpoint()

    goal = [total // shards + (shard < total % shards) for shard in range(shards)]
    counts = _by_shard(numbered.groupBy("shard").count(), shards)
    surplus = [max(0, count - most) for count, most in zip(counts, goal, strict=True)]
    surplus_before = [sum(surplus[:shard]) for shard in range(shards)]
    # Where the rows beyond each shard's goal go: ends of the runs that fill the others.
    gaps = [max(0, most - count) for count, most in zip(counts, goal, strict=True)]
    ends = [sum(gaps[:shard + 1]) for shard in range(shards)]
    over = F.col("number") - _from_list(goal, F.col("shard"))
    at = _from_list(surplus_before, F.col("shard")) + over
    new = F.size(F.filter(F.lit(ends), lambda end: end <= F.col("at")))
    slot = _from_list(counts, F.col("new")) + F.col("at") - (
        _from_list(ends, F.col("new")) - _from_list(gaps, F.col("new")))
    return numbered.withColumn("over", over).withColumn("at", at).withColumn("new", new).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"),
        F.when(F.col("over") < 0, F.col("shard")).otherwise(F.col("new")).cast("int").alias("shard"),
        F.when(F.col("over") < 0, F.col("number")).otherwise(slot).cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
