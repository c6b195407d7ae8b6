"""Interleave sources at target weights using proportionate-fair scheduling (Baruah et al., 1996).

For a source with weight w, block j (zero-based) is released at slot floor(j / w) and is due before slot
ceil((j + 1) / w). Earliest-deadline-first scheduling of the released blocks meets every deadline, so after any number
of slots each source is less than one block from its target share. The blocks pending at any slot can be derived from
release times alone, so frames of slots are scheduled in parallel. With integer shares the schedule repeats with a
period equal to their sum, and only one period is computed. The implementation uses only built-in Spark functions.

Sources of equal weight have equal deadlines, so they can be scheduled as one pool with slots assigned round-robin.
Each source still stays less than one block from its share, and the cost does not grow with the pool size.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hallwatch.operators.joins import attach, join_groups, with_totals
from hallwatch.operators.ranking import with_row_position
from hallwatch.operators.sampling import SEED, lottery
from hallwatch.runtime import materialize, materialize_with_metrics, task_count

BLOCK_DOCUMENTS = 4
MAX_PERIOD = 20_000

# Fractional shares are rounded up to fixed-point numbers so that release times and deadlines are exact.
_FIXED_POINT_SCALE = 1 << 48
_FRAME_SLOTS = 256
_COMPARISONS_PER_TASK = 200_000


def compute_tempered_shares(
    documents: DataFrame,
    exponent: float = 0.5,
    max_lift: float = 1.5,
    resolution: int = 2000,
) -> DataFrame:
    """Compute a ``share`` per ``source`` from its document count raised to ``exponent``, upweighting small sources.

    Shares are positive, unrounded and expressed out of ``resolution``. Each is capped at ``max_lift`` times the
    source's fraction of the documents; otherwise a tiny source would be exhausted immediately and end the mix.
    Sources with a share below 1 are grouped by document count into a ``pool`` and report the pool's combined share.
    """
    source_counts = materialize(documents.groupBy("source").count()).withColumn(
        "tempered", F.pow("count", exponent)
    )
    target_share = resolution * F.col("tempered") / F.col("all_tempered")
    max_share = resolution * max_lift * F.col("count") / F.col("all_documents")
    # Sum as decimals so that the result does not depend on row order.
    tempered_total = F.sum(F.col("tempered").cast("decimal(38, 15)")).cast("double")
    source_shares = materialize(
        with_totals(
            source_counts, all_tempered=tempered_total, all_documents=F.sum("count")
        )
        .withColumn("share", F.least(target_share, max_share))
        .withColumn("pool", F.when(F.col("share") < 1, F.col("count")))
    )
    pooled_shares = with_totals(
        source_shares, ["pool"], together=F.count("*") * F.min("share")
    )
    return pooled_shares.selectExpr(
        "source", "if(pool IS NULL, share, together) AS share", "pool"
    )


def mix_sources(
    documents: DataFrame,
    shares: DataFrame,
    block_documents: int = BLOCK_DOCUMENTS,
    epochs: int = 1,
    seed: int = SEED,
) -> DataFrame:
    """Assign each ``doc_id`` a slot so that every ``source`` tracks its ``share`` throughout the schedule.

    Each source's documents are shuffled by a hash of their id and split into blocks; the last block may be partial.
    Returns one row per document and ``epoch``, with its ``source``, ``target_weight``, ``block``, ``place`` in the
    block, and the block's ``release``, ``deadline`` and ``slot``. Deadline ties are broken by source sort order.
    ``in_mix`` flags the slots before the first one that a source cannot fill: the longest mix at the target weights
    that uses no document more than ``epochs`` times.

    ``shares`` may assign a source to a ``pool``. Sources with the same pool and share split that share equally, and
    it counts once toward the total. On deadline ties, pools are scheduled after individual sources.

    Null is treated as a regular source. Sources without a positive share get no slots, and shares of sources without
    documents are ignored. Rows with a null id are dropped, and the rest are deduplicated by id, keeping the smallest
    source. Shares may be fractional, are summed per source, and must total at most ``MAX_PERIOD``.
    """
    if block_documents < 1 or epochs < 1:
        raise ValueError("A block needs a document, and a mix an epoch.")
    unique_docs = (
        documents.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.min("source").alias("source"))
    )
    shuffled_docs = with_row_position(
        unique_docs,
        [lottery("doc_id", seed=seed, purpose="mix"), "doc_id"],
        by=["source"],
    )
    assignments, metrics = materialize_with_metrics(
        _assign_lanes(unique_docs, shares, block_documents),
        lanes=F.expr("count_if(seat = 0)"),
        total=F.expr("coalesce(sum(if(seat = 0, lane.share, 0)), 0)"),
        fractions=F.expr("count_if(lane.share % 1 > 0)"),
        periods=F.expr(
            f"coalesce(max((blocks * {epochs} + 1) * seats / lane.share), 0)"
        ),
    )
    total_share = metrics["total"]
    if total_share > MAX_PERIOD:
        raise ValueError(
            f"The shares add up to {total_share}. Use coarser ones that add up to {MAX_PERIOD} at most."
        )
    scale = _FIXED_POINT_SCALE if metrics["fractions"] else 1
    lanes, scaled_metrics = materialize_with_metrics(
        assignments.filter("seat = 0")
        .agg(F.sort_array(F.collect_list("lane")).alias("lanes"))
        .selectExpr("posexplode(lanes) AS (number, lane)")
        .withColumn("share", F.ceil(F.col("lane.share") * scale)),
        period=F.coalesce(F.sum("share"), F.lit(1)),
    )
    period = scaled_metrics["period"]
    slot_count = (
        math.ceil(metrics["periods"] * period / scale) + 1
        if metrics["fractions"]
        else period
    )
    schedule = materialize(
        _schedule_earliest_deadline(lanes, metrics["lanes"], period, slot_count)
    )

    def with_slot(df: DataFrame, block_sql: str) -> DataFrame:
        turn_sql = f"({block_sql} * seats + seat)"
        scheduled = attach(
            df.withColumn("turn", F.expr(f"{turn_sql} % share")),
            schedule,
            ["number", "turn"],
        )
        return scheduled.withColumn(
            "slot", F.expr(f"{turn_sql} DIV share * {period} + slot")
        )

    assignments = join_groups(assignments, lanes, ["lane"])
    first_unfilled_slot = (
        with_slot(assignments, f"blocks * {epochs}").agg(F.min("slot")).scalar()
    )
    doc_blocks = (
        join_groups(shuffled_docs, assignments, ["source"])
        .withColumn("epoch", F.expr(f"explode(sequence(0, {epochs - 1}))"))
        .withColumn(
            "block",
            F.expr(
                f"epoch * ceil(group_size / {block_documents}) + position DIV {block_documents}"
            ),
        )
    )
    return with_slot(doc_blocks, "block").select(
        "doc_id",
        "source",
        F.expr(f"coalesce(share / (double(seats) * {period}), 0) AS target_weight"),
        "epoch",
        "block",
        F.expr(f"position % {block_documents} AS place"),
        F.expr(_mul_div_floor("block * seats", period, "share")).alias("release"),
        F.expr(_mul_div_ceil("(block + 1) * seats", period, "share")).alias("deadline"),
        "slot",
        F.coalesce(F.col("slot") < first_unfilled_slot, F.lit(False)).alias("in_mix"),
    )


def _assign_lanes(
    documents: DataFrame, shares: DataFrame, block_documents: int
) -> DataFrame:
    """Count each source's ``blocks`` and assign it a ``lane``, the scheduling unit for one source or pool.

    ``seat`` is the source's round-robin index within the lane, and ``seats`` is the number of sources in the lane.
    """
    block_counts = documents.groupBy("source").agg(
        F.ceil(F.count("*") / block_documents).alias("blocks")
    )
    pool = F.min("pool") if "pool" in shares.columns else F.lit(None)
    target_shares = shares.groupBy("source").agg(
        F.expr("double(sum(share)) AS share"), pool.cast("string").alias("pool")
    )
    sources = join_groups(block_counts, target_shares, ["source"]).filter("share > 0")
    source_lanes = sources.selectExpr(
        "source",
        "blocks",
        "(pool, if(pool IS NULL, source, NULL) AS source, share) AS lane",
    )
    ranked_sources = with_row_position(source_lanes, ["source"], by=["lane"])
    return ranked_sources.withColumnsRenamed(
        {"position": "seat", "group_size": "seats"}
    )


def _mul_div_floor(value: str, multiplier: int | str, divisor: int | str) -> str:
    """Return SQL for ``value * multiplier / divisor`` rounded down. The product may exceed 64 bits."""
    return f"(CAST({value} AS decimal(38, 0)) * {multiplier} DIV {divisor})"


def _mul_div_ceil(value: str, multiplier: int | str, divisor: int | str) -> str:
    """Return SQL for ``value * multiplier / divisor`` rounded up."""
    return f"((CAST({value} AS decimal(38, 0)) * {multiplier} + {divisor} - 1) DIV {divisor})"


def _schedule_earliest_deadline(
    lanes: DataFrame, lane_count: int, period: int, slot_count: int
) -> DataFrame:
    """Assign a lane ``number`` and ``turn`` to at least the first ``slot_count`` slots, earliest deadline first."""
    spark = lanes.sparkSession
    frame_size = max(_FRAME_SLOTS, lane_count)
    num_partitions = task_count(spark, slot_count * lane_count, _COMPARISONS_PER_TASK)
    shares = lanes.agg(
        F.expr("sort_array(collect_list(struct(number, share))).share AS shares")
    )
    frames = (
        spark.range(0, slot_count, frame_size, num_partitions)
        .toDF("start")
        .crossJoin(F.broadcast(shares))
    )

    def build_head_sql(turn_sql: str) -> str:
        return f"""named_struct(
            'due', {_mul_div_ceil(f"{turn_sql} + 1", period, "lane.share")}, 'number', lane.number,
            'release', {_mul_div_floor(turn_sql, period, "lane.share")}, 'turn', {turn_sql}, 'share', lane.share
        )"""

    # The turns still pending at the start of a frame are those with the latest deadlines that jointly fit the backlog.
    heads_sql = f"""
        aggregate(
            latest,
            slice(latest, 1, 0),
            (waiting, lane) -> IF(
                array_min(transform(sort_array(array_append(waiting.room, lane.room)), (room, n) -> room - n)) > 0,
                array_append(waiting, lane),
                waiting
            ),
            waiting -> concat(
                transform(waiting, lane -> {build_head_sql("lane.turn")}),
                transform(array_except(latest, waiting), lane -> {build_head_sql("lane.turn + 1")})
            )
        )"""
    # The single-element transform binds the winner to a name so that it is evaluated only once per slot.
    winners_sql = f"""
        aggregate(
            sequence(start, start + {frame_size - 1}),
            named_struct('heads', heads, 'winners', slice(heads, 1, 0)),
            (so_far, slot) -> transform(
                array(array_min(filter(so_far.heads, lane -> lane.release <= slot))),
                winner -> named_struct(
                    'heads', transform(so_far.heads, lane -> IF(
                        lane.number = winner.number, {build_head_sql("lane.turn + 1")}, lane
                    )),
                    'winners', array_append(so_far.winners, winner)
                )
            )[0]
        ).winners"""
    return (
        _get_latest_turns(frames, frame_size, period)
        .repartition(num_partitions, "start")
        .groupBy("start")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(due, number, turn, share, room)), false) AS latest"
            )
        )
        .selectExpr("start", f"{heads_sql} AS heads")
        .selectExpr("start", f"posexplode_outer({winners_sql}) AS (step, winner)")
        .selectExpr("winner.number", "winner.turn", "start + step AS slot")
    )


def _get_latest_turns(frames: DataFrame, frame_size: int, period: int) -> DataFrame:
    """Return each lane's last ``turn`` released before a frame's ``start`` (-1 if none) and its deadline, ``due``.

    Each slot serves one turn, so the backlog at a slot is the number of turns released before it minus the slot index.
    A turn's ``room`` is the minimum backlog since its release.
    """
    prev_count, curr_count = (
        _mul_div_ceil(slot, "share", period)
        for slot in (f"greatest(start - {frame_size}, 0)", "start")
    )
    releases_sql = f"transform(sequence({prev_count}, {curr_count}), turn -> least({_mul_div_floor('turn', period, 'share')}, start))"
    latest_sql = f"""named_struct(
        'number', number, 'share', share, 'turn', {curr_count} - 1,
        'release', {_mul_div_floor(f"{curr_count} - 1", period, "share")}, 'due', {_mul_div_ceil(curr_count, period, "share")}
    )"""
    min_frame_backlog = F.expr(
        "earlier + array_min(transform(releases, (slot, n) -> IF(slot > release, n - slot, NULL)))"
    )
    return (
        frames.selectExpr(
            "*",
            f"aggregate(shares, 0L, (so_far, share) -> so_far + {prev_count}) AS earlier",
            f"sort_array(flatten(transform(shares, share -> {releases_sql}))) AS releases",
        )
        .selectExpr(
            "start",
            "earlier",
            "releases",
            f"inline(transform(shares, (share, number) -> {latest_sql}))",
        )
        .withColumn(
            "room",
            F.min(min_frame_backlog).over(
                Window.partitionBy("number", "turn").orderBy("start")
            ),
        )
    )
