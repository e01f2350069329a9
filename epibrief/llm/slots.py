"""Parallel priority scheduling in Spark SQL only: assign each slot to the highest-priority job that has been released.

Assigning slots one by one is sequential. However, the set of slots occupied by the top k jobs depends only on their
release times: they occupy every slot at which one of them is pending. One is pending unless the cumulative slot count
minus their cumulative release count has just reached a new maximum. A running sum and a running maximum are therefore
enough to split the slots between the higher-priority jobs and the rest.

This resolves the job rank for each slot one hexadecimal digit at a time. Jobs and slots that share a rank prefix form
an independent group (`family`). Large groups are partitioned by time range, and each partition derives its initial
backlog from one summary row per preceding partition. Small groups resolve all remaining digits in a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epibrief.operators.ordering import number_rows
from epibrief.sources.workspace import Save

_DIGIT_BITS = 4
_MIN_RANGE, _MAX_RANGE = 1 << 8, 1 << 17


def fill_slots(jobs: DataFrame, priority_cols: Sequence[str], save: Save) -> DataFrame:
    """Assign each job a `slot` at or after its `release`, scheduling pending jobs in `priority_cols` order.

    A slot stays empty only if no job is pending. Each window partition is bounded: it holds either one range of slots
    and their releases, or one summary row per range.
    """
    ranked = number_rows(jobs, priority_cols, "rank").withColumn(
        "rank", F.col("rank") - 1
    )
    n_jobs = ranked.count()
    n_partitions = int(jobs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_size = min(max(n_jobs // (4 * n_partitions), _MIN_RANGE), _MAX_RANGE)
    digits = [
        _RadixDigit(max(top - _DIGIT_BITS, 0), top)
        for top in range(max(n_jobs - 1, 1).bit_length(), 0, -_DIGIT_BITS)
    ]

    # Each event row holds the number of `jobs` released at `time`. A row with jobs = 0 represents a slot.
    slots = _find_occupied_slots(ranked.select("release"), range_size).selectExpr(
        "0L as rank", "time", "0L as jobs"
    )
    while 1 << digits[0].top > range_size:
        digit = digits.pop(0)
        releases = ranked.groupBy(
            F.col("rank").bitwiseAND(-1 << digit.bottom), "release"
        ).count()
        events = digit.with_balances(
            slots.union(releases).selectExpr("*", f"time div {range_size} as part")
        )
        # Without the hint, Spark would estimate from file sizes that the events are smaller and broadcast them.
        resolved = digit.decide(
            events.join(digit.waiting(events).hint("shuffle_hash"), ["family", "part"])
        )
        slots = save(resolved.filter("jobs = 0").drop("part"))

    events = slots.union(ranked.selectExpr("rank", "release", "1"))
    events = events.withColumn("part", F.shiftright("rank", digits[0].top)).repartition(
        "part"
    )
    for digit in digits:
        events = digit.decide(
            digit.with_balances(events).selectExpr(
                "*", *digit.for_cuts("0 as waiting_{cut}")
            )
        )
    slots = events.filter("jobs = 0").selectExpr("rank", "time as slot")
    return ranked.join(slots.hint("merge"), "rank").drop("rank")


def _find_occupied_slots(releases: DataFrame, range_size: int) -> DataFrame:
    """Return the `time` of every occupied slot. These do not depend on priority, so FIFO order is used to find them."""
    queue = number_rows(releases, ["release"], "turn")
    queue = queue.selectExpr(
        "turn", "release - turn as delay", f"turn div {range_size} as part"
    )
    preceding_window = (
        Window.partitionBy("all")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partition_delays = queue.groupBy("part").agg(
        F.max("delay").alias("delay"), F.max(F.lit(0)).alias("all")
    )
    carryover = partition_delays.select(
        "part", F.max("delay").over(preceding_window).alias("carried")
    )
    delays = queue.withColumn(
        "delay", F.max("delay").over(Window.partitionBy("part").orderBy("turn"))
    )
    return delays.join(carryover.hint("shuffle_hash"), "part").selectExpr(
        "turn + greatest(delay, carried) as time"
    )


@dataclass(frozen=True)
class _RadixDigit:
    """Bits [`bottom`, `top`) of a rank. Each digit value except the largest is a high/low priority cutoff."""

    bottom: int
    top: int

    def for_cuts(self, *templates: str) -> list[str]:
        """Render the SQL templates for each cutoff. `{cut}` is the largest digit value that counts as high priority."""
        return [
            template.format(cut=cut)
            for template in templates
            for cut in range(self._greatest)
        ]

    def with_balances(self, events: DataFrame) -> DataFrame:
        """Add each cutoff's running slot surplus (`spare`) and its prior maximum (`high`), per group and partition."""
        digit_sql = f"shiftright(rank, {self.bottom}) & {self._greatest}"
        step_sql = f"case when jobs = 0 then 1 when {digit_sql} <= {{cut}} then -jobs else 0 end as step_{{cut}}"
        window_prefix = "over (partition by part, family order by time, jobs desc rows between unbounded preceding and"
        return (
            events.selectExpr(
                "*", f"shiftright(rank, {self.top}) as family", *self.for_cuts(step_sql)
            )
            .selectExpr(
                "*",
                *self.for_cuts(
                    f"sum(step_{{cut}}) {window_prefix} current row) as spare_{{cut}}"
                ),
            )
            .selectExpr(
                "*",
                *self.for_cuts(
                    f"max(spare_{{cut}}) {window_prefix} 1 preceding) as high_{{cut}}"
                ),
            )
        )

    def waiting(self, balances: DataFrame) -> DataFrame:
        """Return the initial high-priority backlog per group and partition: prior peak minus opening balance."""
        agg_exprs = self.for_cuts(
            "sum(step_{cut}) as gain_{cut}", "max(spare_{cut}) as high_{cut}"
        )
        window = "over (partition by family order by part rows between unbounded preceding and 1 preceding)"
        backlog_sql = f"greatest(max(start_{{cut}} + high_{{cut}}) {window}, 0) - start_{{cut}} as waiting_{{cut}}"
        return (
            balances.groupBy("family", "part")
            .agg(*map(F.expr, agg_exprs))
            .selectExpr(
                "*",
                *self.for_cuts(
                    f"coalesce(sum(gain_{{cut}}) {window}, 0) as start_{{cut}}"
                ),
            )
            .selectExpr("family", "part", *self.for_cuts(backlog_sql))
        )

    def decide(self, events: DataFrame) -> DataFrame:
        """Set this digit of each slot's rank to the number of cutoffs with no high-priority job pending."""
        digit_sql = " + ".join(
            self.for_cuts("bigint(spare_{cut} > greatest(high_{cut}, waiting_{cut}))")
        )
        return events.selectExpr(
            f"rank + shiftleft({digit_sql}, {self.bottom}) as rank",
            "time",
            "jobs",
            "part",
        )

    @property
    def _greatest(self) -> int:
        return (1 << self.top - self.bottom) - 1
