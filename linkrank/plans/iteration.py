"""The driver-side loop of a ranking method: one Catalyst plan per iteration, one small result back.

Each iteration is one Spark job. The edges stay persisted and hash-partitioned by source. The new
state is written as a table bucketed by node id, under the session's checkpoint folder, while the
largest change per graph is observed in the same job. Read back, it still has its partitioning and its
true size, so the next iteration shuffles nothing but partial sums, the plan and its size estimates
stay constant however many iterations run, and a lost executor costs one iteration. A state is deleted
once the next one is written. With ``state_path`` every state is kept there, and a later call with the
same path resumes after the last finished iteration.

A single graph is iterated over packed links (:mod:`linkrank.plans.blocks`) in the same way, with its state as arrays.
"""

from __future__ import annotations

import logging
import os
import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrank.plans.blocks import Blocks, LinkBlocks, next_changes, next_ranks, pack_state, ranks_by_page, unpacked
from linkrank.plans.layout import EdgeLayout, propagate
from linkrank.session import checkpoint_dir, path_exists, remove_path

log = logging.getLogger(__name__)


@dataclass
class RankRun:
    """Ranks of one run plus how it got there.

    ``ranks`` has ``(group?, id, rank)``; ``trace`` has ``(group?, iteration, error)`` with
    iteration counted from 0; ``iterations`` maps each graph (``None`` for a single graph) to the
    number of updates done.
    """

    ranks: DataFrame
    trace: DataFrame
    iterations: dict
    snapshots: dict = field(default_factory=dict)

    @property
    def num_iterations(self) -> int:
        return max(self.iterations.values(), default=0)


def trace_frame(spark: SparkSession, rows: list, group: str | None, group_type=None) -> DataFrame:
    """Build the small trace table from the scalars collected by the loop."""
    fields = []
    if group:
        fields.append(T.StructField(group, group_type or T.StringType()))
    fields += [T.StructField("iteration", T.IntegerType(), False),
               T.StructField("error", T.DoubleType())]
    return spark.createDataFrame(rows, T.StructType(fields))


def _load_progress(spark, state_path, group):
    """Return (finished iterations, trace rows, state) saved under ``state_path``, if any."""
    if not path_exists(spark, os.path.join(state_path, "trace")):
        return 0, [], None
    trace = spark.read.parquet(os.path.join(state_path, "trace")).collect()
    if not trace:
        return 0, [], None
    done = max(r["iteration"] for r in trace) + 1
    rows = sorted(((r[group],) if group else ()) + (r["iteration"], r["error"]) for r in trace)
    state = spark.read.parquet(os.path.join(state_path, f"step={done:06d}"))
    return done, rows, state


class StoredState:
    """A rank state in files, bucketed by node so that a join on the node finds it partitioned.

    Buckets need a table name, which lasts until :meth:`forget`; the files stay readable without it.
    """

    def __init__(self, rows: DataFrame, path: str, partitions: int, keys: list[str]):
        self.spark, self.path, self.schema = rows.sparkSession, path, rows.schema
        self.name = f"linkrank_state_{uuid.uuid4().hex}"
        rows.write.mode("overwrite").option("path", path).option("compression", "uncompressed").bucketBy(partitions, *keys, "id").saveAsTable(self.name)

    @property
    def bucketed(self) -> DataFrame:
        return self.spark.table(self.name)

    @property
    def rows(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def forget(self, delete: bool) -> None:
        """Drop the table name, and the files too if ``delete``."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        if delete:
            remove_path(self.spark, self.path)


def updated(layout: EdgeLayout, state: DataFrame, frozen: Column) -> DataFrame:
    """One update of ``state(group?, id, rank, base, w)``, with the change of each rank as ``delta``."""
    keys = layout.keys
    messages = state.where(F.col("w").isNotNull() & ~frozen).select(
        *keys, F.col("id").alias("src"), (F.col("rank") * F.col("w")).alias("m"))
    new_rank = F.when(frozen, F.col("rank")).otherwise(F.col("base") + F.coalesce(F.col("inflow"), F.lit(0.0)))
    return state.join(propagate(layout, messages), [*keys, "id"], "left").select(
        *keys, "id", new_rank.alias("rank"), "base", "w",
        F.when(frozen, F.lit(None)).otherwise(F.abs(new_rank - F.col("rank"))).alias("delta"))


def _packed_progress(spark: SparkSession, state_path: str) -> tuple[int, list, DataFrame | None]:
    """Like :func:`_load_progress`, for the states of :func:`iterate_packed`."""
    done, rows, ranks = _load_progress(spark, state_path, None)
    if ranks is None:
        return done, rows, None
    # The session that wrote the last state began at the latest stored start before it.
    began = next(k for k in range(done - 1, -1, -1) if path_exists(spark, os.path.join(state_path, f"start={k:06d}", "_SUCCESS")))
    start = spark.read.parquet(os.path.join(state_path, f"start={began:06d}")).drop("rank")
    return done, rows, unpacked(start.join(ranks, "block"), {"rank": "double", "base": "double", "w": "double"})


def iterate_packed(layout: LinkBlocks, state: DataFrame, eps: float, max_iter: int | None,
                   state_path: str | None = None, keep: tuple = (), measure: str = "max") -> RankRun:
    """:func:`iterate` for a single graph whose links are packed in blocks."""
    spark, count = state.sparkSession, len(layout.names)
    k, trace_rows, saved = _packed_progress(spark, state_path) if state_path else (0, [], None)
    folder = state_path or os.path.join(checkpoint_dir(spark), f"ranks-{uuid.uuid4().hex}")
    start = pack_state(layout, state if saved is None else saved, os.path.join(folder, f"start={k:06d}"))
    error = {"max": F.max("largest"), "sum": F.sum("total")}[measure]
    ranks, snapshots = start, {}
    converged = bool(trace_rows) and trace_rows[-1][-1] is not None and trace_rows[-1][-1] < eps
    while not converged and (max_iter is None or k < max_iter):
        started = time.monotonic()
        # The error is observed while the ranks are written: one job per iteration.
        observed = Observation(f"error-{k}")
        new = next_ranks(layout, start.rows, ranks.rows).observe(observed, error.alias("error")).select("block", "rank")
        written = Blocks(new, count, os.path.join(folder, f"step={k + 1:06d}"))
        change = observed.get["error"]
        trace_rows.append((k, change))
        log.info("iteration %d: %s (%.2fs)", k, change, time.monotonic() - started)
        if state_path:
            trace_frame(spark, trace_rows[-1:], None).write.mode("append").parquet(os.path.join(state_path, "trace"))
        k += 1
        converged = change is None or change < eps
        if ranks is not start:
            ranks.forget(delete=not state_path)
        ranks = written
        if k in keep:
            snapshots[k] = ranks_by_page(start.rows, ranks.rows)
    final = ranks_by_page(start.rows, ranks.rows)
    if ranks is not start:
        ranks.forget(delete=not state_path)
    start.forget(delete=not state_path)
    snapshots |= {m: final for m in keep if m > k}
    return RankRun(final, trace_frame(spark, trace_rows, None), {None: k} if trace_rows else {}, snapshots)


def iterate_dampings(layout: LinkBlocks, state: DataFrame, alphas: tuple[float, ...], eps: float, max_iter: int | None) -> dict[float, RankRun]:
    """Power iteration from the same start for several teleport probabilities, at the cost of the longest run.

    ``state(id, rank, base, w)`` holds the start ranks and undamped weights. Update ``k`` changes the ranks of a run by
    ``(1 - alpha)^(k + 1)`` times what the links alone make of the first change after ``k`` more steps. That part is the
    same for all runs, so it is passed along the links once.
    """
    spark, count = state.sparkSession, len(layout.names)
    folder = os.path.join(checkpoint_dir(spark), f"ranks-{uuid.uuid4().hex}")
    start = pack_state(layout, state, os.path.join(folder, "start"))
    names = {a: f"rank_{i}" for i, a in enumerate(alphas)}
    active, k, changes, stored = list(names), 0, start.rows, None
    traces: dict = {a: [] for a in names}
    final: dict = {}
    while active:
        columns = [names[a] for a in active]
        if stored is None:
            changes = changes.select("block", "rank", *[F.col("rank").alias(c) for c in columns])
        damping = {names[a]: (1.0 - a) ** (k + 1) for a in active}
        observed = Observation(f"change-{k}")
        new = next_changes(layout, start.rows, changes, damping, first=stored is None).observe(observed, F.max("largest").alias("change"))
        written = Blocks(new.drop("largest"), count, os.path.join(folder, f"step={k + 1:06d}"))
        change = observed.get["change"]
        if stored is not None:
            stored.forget()
        stored, changes = written, written.rows
        for a in active:
            traces[a].append((k, None if change is None else damping[names[a]] * change))
        k += 1
        log.info("iteration %d: %s", k - 1, {a: traces[a][-1][1] for a in active})
        ended = [a for a in active if change is None or traces[a][-1][1] < eps or k == max_iter]
        for a in ended:
            final[a] = ranks_by_page(start.rows, changes.select("block", F.col(names[a]).alias("rank")))
        active = [a for a in active if a not in ended]
    if stored is not None:
        stored.forget()
    start.forget()
    return {a: RankRun(final[a], trace_frame(spark, traces[a], None), {None: len(traces[a])}) for a in names}


def iterate(layout: EdgeLayout | LinkBlocks, state: DataFrame, eps: float, max_iter: int | None,
            state_path: str | None = None, keep: tuple = (), measure: str = "max",
            cut_every: int = 1) -> RankRun:
    """Run ``rank' = base + sum(rank * w)`` over the layout's edges until every graph converges.

    ``state`` holds ``(group?, id, rank, base, w)`` for the iterated nodes, partitioned like
    ``layout.nodes``; ``w`` is the damped weight a node gives each out-edge (NULL for none). A graph
    stops after the first update whose largest change is below ``eps``; its ranks are then frozen
    while other graphs go on. ``max_iter`` caps the number of updates (``None``: unlimited).
    ``measure`` is the error per iteration: ``"max"`` (largest change per node) or ``"sum"``
    (total absolute change). ``keep`` lists update counts whose ranks are returned in
    ``snapshots`` (the final ranks stand in for counts the run did not reach).

    ``cut_every`` sets how often the state is written. In between it stays persisted; each persisted
    state carries the previous one's plan, so writing every state (the default) suits all but clusters
    where reliable writes are very slow.
    """
    if isinstance(layout, LinkBlocks):
        return iterate_packed(layout, state, eps, max_iter, state_path, keep, measure)
    spark = state.sparkSession
    group, keys, parts = layout.group, layout.keys, layout.partitions
    group_type = state.schema[group].dataType if group else None
    cols = [*keys, "id", "rank", "base", "w"]
    trace_rows: list = []
    start = 0
    if state_path:
        start, trace_rows, saved = _load_progress(spark, state_path, group)
        if saved is not None:
            state = saved.select(*cols)
    if state_path and start:
        state = state.select(*cols).repartition(parts, *keys, "id")
    else:
        state = state.select(*cols)
    folder = state_path or os.path.join(checkpoint_dir(spark), f"ranks-{uuid.uuid4().hex}")

    def gkey(row):
        return row[group] if group else None

    done = {(r[0] if group else None) for r in trace_rows if r[-1] is not None and r[-1] < eps}
    iterations: dict = {}
    for r in trace_rows:
        g = r[0] if group else None
        iterations[g] = max(iterations.get(g, 0), r[-2] + 1)
    k = start
    all_done = False
    if start:
        pending = state.select(*keys).distinct().collect() if group else [None]
        all_done = all((gkey(p) if group else None) in done for p in pending) or (
            max_iter is not None and k >= max_iter)
    agg = {"max": F.max, "sum": F.sum}[measure]
    snapshots: dict = {}
    cached = stored = stored_at = None
    while not all_done and (max_iter is None or k < max_iter):
        started = time.monotonic()
        frozen = F.col(group).isin(sorted(done)) if (group and done) else F.lit(False)
        new = updated(layout, state, frozen)
        cut_now = bool(state_path) or (k + 1 - start) % cut_every == 0
        observed = None
        if cut_now and not group:
            # A single graph's error is observed while the state is written: one job per iteration.
            observed = Observation(f"error-{k}")
            new = new.observe(observed, agg("delta").alias("error"))
        if cut_now:
            written = StoredState(new, os.path.join(folder, f"step={k + 1:06d}"), parts, keys)
            cut = written.bucketed
        else:
            cut = new.persist()
        if observed is not None:
            errors = [observed.get]
        else:
            # Over a persisted state this aggregate is also the job that builds the cache.
            errors = cut.groupBy(*keys).agg(agg("delta").alias("error")).collect()
        if cached is not None:
            cached.unpersist()
        cached = None if cut_now else cut
        active = [e for e in errors if gkey(e) not in done]
        for e in active:
            g = gkey(e)
            trace_rows.append(((g,) if group else ()) + (k, e["error"]))
            iterations[g] = k + 1
            if e["error"] is None or e["error"] < eps:
                done.add(g)
        log.info("iteration %d: %s (%.2fs)", k, ", ".join(
            f"{gkey(e)}={e['error']}" if group else str(e["error"]) for e in active), time.monotonic() - started)
        if state_path:
            fresh = trace_frame(spark, [r for r in trace_rows if r[-2] == k], group, group_type)
            fresh.write.mode("append").parquet(os.path.join(state_path, "trace"))
        k += 1
        all_done = not active or all(gkey(e) in done for e in errors)
        state = cut.select(*cols)
        if k in keep:
            snapshots[k] = (written.rows if cut_now else cut.checkpoint(eager=True)).select(*keys, "id", "rank")
        if cut_now:
            if stored is not None:
                stored.forget(delete=not state_path and stored_at not in keep)
            stored, stored_at = written, k
    if cached is not None:
        state = cached.select(*cols).checkpoint(eager=True)
        cached.unpersist()
    elif stored is not None:
        state = stored.rows
    if stored is not None:
        stored.forget(delete=False)
    ranks = state.select(*keys, "id", "rank")
    for k_keep in keep:
        if k_keep > k:
            snapshots[k_keep] = ranks
    return RankRun(ranks, trace_frame(spark, trace_rows, group, group_type), iterations, snapshots)
