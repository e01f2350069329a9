import heapq
import math
import random
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from epibrief.llm.mixing import mix_sources, schedule_sources, compute_tempered_shares
from epibrief.llm.queries import source_schedule
from epibrief.llm.slots import fill_slots
from epibrief.sources.workspace import scratch_tables
from tests.event_log import EventLog
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    assert_input_columns_preserved,
    assert_no_python_udfs,
    documents,
    make_edge_case_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_df, rows_of


def corpus(spark, sizes: dict[str | None, int]):
    sources = (source for source, size in sizes.items() for _ in range(size))
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(n, "x" * (1 + n % 7), None, source) for n, source in enumerate(sources)],
    )


def earliest_deadline_first(shares: dict[str, int], n_slots: int) -> list[str]:
    weights = {
        source: Fraction(share, sum(shares.values()))
        for source, share in shares.items()
    }
    slot_counts, order = Counter(), []
    for slot in range(n_slots):
        released = [
            source
            for source, weight in weights.items()
            if slot_counts[source] // weight <= slot
        ]
        order.append(
            min(
                released,
                key=lambda source: math.ceil(
                    (slot_counts[source] + 1) / weights[source]
                ),
            )
        )
        slot_counts[order[-1]] += 1
    return order


def compute_max_lag(order: list[str], weights: dict[str, float]) -> float:
    slot_counts, lags = Counter(), []
    for n_slots, scheduled_source in enumerate(order, start=1):
        slot_counts[scheduled_source] += 1
        lags += [
            abs(slot_counts[source] - weight * n_slots)
            for source, weight in weights.items()
        ]
    return max(lags)


def assign_slots_sequentially(releases: list[int]) -> list[int]:
    """Return each job's slot, given release times in priority order (highest first)."""
    pending = sorted(zip(releases, range(len(releases))), reverse=True)
    ready = []
    slots = {}
    slot = 0
    while pending or ready:
        slot = slot if ready else max(slot, pending[-1][0])
        while pending and pending[-1][0] <= slot:
            heapq.heappush(ready, pending.pop()[1])
        slots[heapq.heappop(ready)] = slot
        slot += 1
    return [slots[job] for job in range(len(releases))]


def compute_temperature_targets(
    sizes: dict[str | None, int],
) -> dict[str | None, Fraction]:
    """Return each source's target size to 28 significant digits."""
    sorted_sizes = sorted(sizes.values())
    size_cutoff = next(
        size
        for n, size in enumerate(sorted_sizes, start=1)
        if 10 * sum(sorted_sizes[:n]) >= sum(sorted_sizes)
    )
    return {
        source: Fraction(Decimal(size * min(size, size_cutoff)).sqrt())
        for source, size in sizes.items()
    }


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "sizes",
    [
        {f"site {n}": 300 + 2 * n for n in range(300)},
        {"hot": 3_001, None: 40, **{f"site {n}": 1 + n % 11 for n in range(1_000)}},
    ],
)
def test_many_sources_stay_within_one_block_of_unrounded_targets(spark, sizes):
    docs = corpus(spark, sizes)
    targets = compute_temperature_targets(sizes)
    total = sum(targets.values())
    weights = {source: target / total for source, target in targets.items()}
    columns = ("deadline", "source", "block", "release", "weight", "slot", "in_mix")
    rows = rows_of(schedule_sources(docs, compute_tempered_shares(docs)), *columns)
    rows.sort(key=lambda row: (row[0], row[1] is None, row[1]))
    assert [row[5] for row in rows] == assign_slots_sequentially(
        [row[3] for row in rows]
    ) and len(rows) == sum(sizes.values())

    mix_slots = defaultdict(list)
    for deadline, source, block, release, weight, slot, in_mix in rows:
        exact_weight = weights[source]
        assert (release, deadline) == (
            block // exact_weight,
            math.ceil((block + 1) / exact_weight),
        ) and math.isclose(weight, exact_weight)
        assert (
            exact_weight * slot - block < 1
            and block + 1 - exact_weight * (slot + 1) < 1
        )
        mix_slots[source] += [slot] * in_mix
    assert sorted(slot for slots in mix_slots.values() for slot in slots) == list(
        range(math.ceil(total))
    )
    assert all(
        abs(len(mix_slots[source]) - weights[source] * math.ceil(total)) < 1
        for source in sizes
    )
    assert all(
        len(mix_slots[source]) == size
        for source, size in sizes.items()
        if targets[source] == size
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("n_jobs", [1, 256, 257, 5_000])
def test_fill_slots_matches_sequential_reference_with_bursts_and_idle_gaps(
    spark, n_jobs
):
    rng = random.Random(n_jobs)
    releases = [
        rng.choice([7, rng.randrange(n_jobs), rng.randrange(n_jobs) * 10**9])
        for _ in range(n_jobs)
    ]
    with scratch_tables(spark) as save, EventLog(spark).recorded() as metrics:
        scheduled = fill_slots(
            make_df(spark, "job bigint, release bigint", enumerate(releases)),
            ["job"],
            save,
        )
        assert_same_rows(
            scheduled.select("job", "slot"),
            enumerate(assign_slots_sequentially(releases)),
        )
    assert not any(
        metrics.operators(name)
        for name in ("ArrowEval", "BatchEval", "MapIn", "FlatMap")
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "shares",
    [
        {"a": 5, "b": 3, "c": 2},
        {"heavy": 20, **{f"light {n}": 2 for n in range(9)}, "it's": 1},
        {"only": 4},
    ],
)
def test_schedule_is_earliest_deadline_first_with_lag_below_one_block(spark, shares):
    docs = corpus(
        spark,
        {source: 12 * share + n for n, (source, share) in enumerate(shares.items())},
    )
    scheduled = schedule_sources(docs, shares)
    assert_no_python_udfs(scheduled)
    mix = scheduled.filter("in_mix").sort("slot").collect()
    order = [row.source for row in mix]
    assert len(mix) >= 12 * sum(shares.values()) and [row.slot for row in mix] == list(
        range(len(mix))
    )
    assert order == earliest_deadline_first(shares, len(mix))
    assert all(row.release <= row.slot < row.deadline for row in mix)
    assert compute_max_lag(order, {row.source: row.weight for row in mix}) < 1


@pytest.mark.side_by_side
def test_blocks_support_custom_size_units(spark):
    scheduled = schedule_sources(
        corpus(spark, {"a": 300, "b": 300}), {"a": 1, "b": 3}, F.length("text"), 20
    )
    rows = scheduled.filter("in_mix").collect()
    assert all(row.block == row.offset // 20 for row in rows)
    char_counts = {
        source: sum(len(row.text) for row in rows if row.source == source)
        for source in "ab"
    }
    assert abs(char_counts["a"] - sum(char_counts.values()) / 4) < 20 + 7


@pytest.mark.side_by_side
def test_mix_ends_when_major_source_is_exhausted(spark):
    docs = corpus(
        spark, {"big": 900, "small": 297, "tiny": 1, "unwanted": 5, "unnamed": 5}
    )
    shares = {"big": 100, "small": 99, "tiny": 1, "unwanted": 0, "absent": 500}
    mix = [source for (source,) in rows_of(mix_sources(docs, shares), "source")]
    assert (
        Counter(mix) == {"big": 300, "small": 297, "tiny": 1}
        and mix[:4] == ["big", "small"] * 2
    )


@pytest.mark.side_by_side
def test_order_depends_on_seed_but_not_partitioning(spark):
    docs = corpus(spark, {"a": 40, "b": 40})
    shares = {"a": 1, "b": 1}
    baseline = rows_of(mix_sources(docs, shares))
    assert (
        rows_of(mix_sources(docs.repartition(5), shares))
        == baseline
        != rows_of(mix_sources(docs, shares, seed=1))
    )


@pytest.mark.side_by_side
def test_tempering_downsamples_only_large_sources_and_ignores_duplicate_rows(spark):
    sizes = {
        "hot": 1_600,
        "a": 400,
        "b": 100,
        None: 7,
        **{f"tiny {n}": 1 for n in range(50)},
    }
    docs = corpus(spark, sizes)
    assert_same_rows(
        compute_tempered_shares(docs.union(docs.filter("source = 'b'"))),
        (sizes | {"hot": 800}).items(),
    )


@pytest.mark.side_by_side
def test_mix_keeps_and_interleaves_long_tail_while_downsampling_hot_source(spark):
    tail_sizes = {f"site {n}": 4 if n < 450 else 1 for n in range(650)}
    docs = corpus(spark, {"hot": 1_024, **tail_sizes})
    mix = [
        source
        for (source,) in rows_of(
            mix_sources(docs, compute_tempered_shares(docs)), "source"
        )
    ]
    assert Counter(mix) == {"hot": 64, **tail_sizes}
    assert (
        70 < sum(tail_sizes.get(source) == 1 for source in mix[: len(mix) // 2]) < 130
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("hot", ["hot", None])
def test_small_sources_are_downsampled_by_individual_size(spark, hot):
    small_sources = [f"small {n}" for n in range(1_500)]
    medium_sources = [f"medium {n}" for n in range(100)]
    docs = corpus(
        spark,
        {
            hot: 1_800,
            **dict.fromkeys(small_sources, 2),
            **dict.fromkeys(medium_sources, 8),
        },
    )
    targets = {
        hot: 60,
        **dict.fromkeys(small_sources, 2),
        **dict.fromkeys(medium_sources, 4),
    }
    scheduled = schedule_sources(docs, compute_tempered_shares(docs))
    assert_no_python_udfs(scheduled)
    rows = scheduled.sort("slot").collect()
    mix = [row for row in rows if row.in_mix]
    assert len({row.slot for row in rows}) == len(rows) == 5_600 and [
        row.slot for row in mix
    ] == list(range(len(mix)))
    mix_counts, first_half_counts = (
        Counter(row.source for row in prefix) for prefix in (mix, mix[: len(mix) // 2])
    )
    assert mix_counts == targets
    assert all(
        abs(first_half_counts[source] - target / 2) < 1
        for source, target in targets.items()
    )


@pytest.mark.side_by_side
def test_handles_edge_case_rows_and_clashing_columns(spark):
    docs = with_clashing_columns(
        make_df(spark, DOCUMENTS_SCHEMA, make_edge_case_rows())
    )
    shares = {"web": 7, "books": 0, None: 2}
    scheduled = schedule_sources(docs, shares)
    assert_input_columns_preserved(
        scheduled,
        docs,
        "weight",
        "offset",
        "block",
        "release",
        "deadline",
        "slot",
        "in_mix",
    )
    expected = (
        [("web", 7 / 9, True)] * 7
        + [(None, 2 / 9, True)] * 2
        + [("books", None, False)] * 2
    )
    assert_same_rows(scheduled.select("source", "weight", "in_mix"), expected)
    assert_input_columns_preserved(mix_sources(docs, shares), docs)


@pytest.mark.side_by_side
@pytest.mark.parametrize("shares", [None, {}, {"web": 1}])
def test_handles_empty_input(spark, shares):
    empty_df = documents(spark, [])
    assert (
        schedule_sources(
            empty_df, compute_tempered_shares(empty_df) if shares is None else shares
        ).collect()
        == []
    )


@pytest.mark.side_by_side
def test_supports_fractional_and_highly_skewed_shares(spark):
    scheduled = schedule_sources(corpus(spark, {"a": 2, "b": 2}), {"a": 3e6, "b": 1e-6})
    assert_same_rows(
        scheduled.select("source", "slot"),
        [("a", 0), ("a", 1), ("b", 2), ("b", 3 * 10**12 + 1)],
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("shares", [{"a": math.nan}, {"a": -1}])
def test_rejects_invalid_shares(spark, shares):
    with pytest.raises(ValueError, match="shares"):
        schedule_sources(corpus(spark, {"a": 1, "b": 1}), shares)


@pytest.mark.side_by_side
def test_source_schedule_includes_every_document(spark, sample):
    rows = source_schedule(spark, sample).sort("slot").collect()
    assert len({row.doc_id for row in rows}) == len({row.slot for row in rows}) == 1_000
    assert (
        compute_max_lag(
            [row.source for row in rows if row.in_mix],
            {row.source: row.weight for row in rows},
        )
        < 1
    )
