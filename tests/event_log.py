"""Read executed plans and task metrics from the Spark event log. Unlike `explain`, this covers a job's eager steps."""

import json
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import takewhile
from pathlib import Path
from threading import Lock
from uuid import uuid4

from pyspark.sql import SparkSession

_LABEL = "tests.recording"


@dataclass
class ExecutionStats:
    """Physical plans and task metrics recorded for a block of code."""

    plans: list[dict] = field(default_factory=list)
    tasks: list[dict] = field(default_factory=list)

    def operators(self, prefix: str) -> list[dict]:
        return [
            node
            for plan in self.plans
            for node in _walk_plan(plan)
            if node["nodeName"].startswith(prefix)
        ]

    def records_scanned(self) -> int:
        return sum(task["Input Metrics"]["Records Read"] for task in self.tasks)

    def rows_read(self, location: str) -> int:
        """Return the total number of rows output by Parquet scans whose path contains `location`."""
        scans = [
            scan
            for scan in self.operators("Scan parquet")
            if location in scan["metadata"]["Location"]
        ]
        metrics = (
            metric
            for scan in scans
            for metric in scan["metrics"]
            if metric["name"] == "number of output rows"
        )
        accumulator_ids = {metric["accumulatorId"] for metric in metrics}
        return sum(
            int(acc["Update"])
            for task in self.tasks
            for acc in task["Counters"]
            if acc["ID"] in accumulator_ids
        )

    def records_written(self) -> int:
        return sum(task["Output Metrics"]["Records Written"] for task in self.tasks)

    def bytes_shuffled(self) -> int:
        return sum(
            task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
            for task in self.tasks
        )

    def most_records_shuffled_to_one_task(self) -> int:
        return max(
            task["Shuffle Read Metrics"]["Total Records Read"] for task in self.tasks
        )

    def records_shuffled_by_stage(self) -> list[list[int]]:
        """Return each task's shuffle read record count, grouped by stage."""
        counts_by_stage = defaultdict(list)
        for task in self.tasks:
            counts_by_stage[task["Stage"]].append(
                task["Shuffle Read Metrics"]["Total Records Read"]
            )
        return list(counts_by_stage.values())

    def single_task_windows(self) -> list[dict]:
        """Return the window operators whose input was shuffled into a single partition."""

        def has_single_partition_input(window: dict) -> bool:
            source = next(
                (
                    n
                    for n in _walk_plan(window)
                    if n["nodeName"].endswith(("Exchange", "Aggregate"))
                ),
                None,
            )
            return source is not None and "SinglePartition" in source["simpleString"]

        return list(filter(has_single_partition_input, self.operators("Window")))


class EventLog:
    """Tails the session's event log and attributes jobs to the code block that started them, even under concurrency."""

    def __init__(self, spark: SparkSession):
        self._context = spark.sparkContext
        (self._path,) = Path(spark.conf.get("spark.eventLog.dir")).glob(
            f"{self._context.applicationId}*"
        )
        self._offset = self._path.stat().st_size
        self._lock = Lock()
        self._jobs = defaultdict(list)
        self._plans = defaultdict(list)
        self._tasks = defaultdict(list)

    @contextmanager
    def recorded(self) -> Iterator[ExecutionStats]:
        """Record the jobs started inside the `with` block. The yielded stats are populated when the block exits."""
        label, stats = uuid4().hex, ExecutionStats()
        self._context.setLocalProperty(_LABEL, label)
        yield stats
        self._context._jsc.sc().listenerBus().waitUntilEmpty(120_000)
        with self._lock:
            self._catch_up()
            for execution_id in {
                job["Properties"].get("spark.sql.execution.id")
                for job in self._jobs[label]
            }:
                stats.plans += self._plans.pop(execution_id, [])
            for stage_id in {
                stage_id
                for job in self._jobs.pop(label)
                for stage_id in job["Stage IDs"]
            }:
                stats.tasks += self._tasks.pop(stage_id, [])
        assert stats.plans and stats.tasks

    def _catch_up(self) -> None:
        with self._path.open("rb") as file:
            file.seek(self._offset)
            lines = list(takewhile(lambda line: line.endswith(b"\n"), file))
        self._offset += sum(map(len, lines))
        for event in (
            json.loads(line) for line in lines if line.startswith(b'{"Event"')
        ):
            if "Stage IDs" in event:
                self._jobs[event["Properties"].get(_LABEL)].append(event)
            elif "sparkPlanInfo" in event:
                self._plans[str(event["executionId"])].append(event["sparkPlanInfo"])
            elif "Task Metrics" in event:
                details = {
                    "Stage": event["Stage ID"],
                    "Counters": event["Task Info"]["Accumulables"],
                }
                self._tasks[event["Stage ID"]].append(event["Task Metrics"] | details)


def _walk_plan(plan: dict) -> Iterator[dict]:
    yield plan
    for child in plan["children"]:
        yield from _walk_plan(child)
