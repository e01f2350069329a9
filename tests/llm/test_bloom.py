import pytest

from epibrief.llm.bloom import BloomFilter, bloom_filter_join, deduplicate_by_verdict
from tests.event_log import EventLog
from tests.llm.corpus import assert_no_python_udfs
from tests.support import CLUSTER_LIKE_CONF, assert_same_rows, configured, make_df

pytestmark = pytest.mark.side_by_side


def test_filter_has_no_false_negatives_and_few_false_positives(spark):
    might_contain = BloomFilter(spark.range(0, 100_000, 2), "id").may_hold("id")
    matches = spark.range(100_000).filter(might_contain)
    assert_no_python_udfs(matches)
    assert (
        matches.filter("id % 2 = 0").count() == 50_000
        and matches.filter("id % 2 = 1").count() < 50
    )


def test_saturated_filter_has_no_false_negatives(spark):
    values = make_df(
        spark, "word string", [(None,), ("",), *((str(n),) for n in range(500))]
    )
    assert (
        values.filter(BloomFilter(values, "word", max_words=3).may_hold("word")).count()
        == 502
    )


def test_empty_filter_matches_nothing(spark):
    assert (
        spark.range(100)
        .filter(~BloomFilter(spark.range(0), "id").may_hold("id"))
        .count()
        == 100
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_bloom_filter_join_matches_regular_join(spark, how):
    large_df = spark.range(5_000).selectExpr("id % 2500 as key", "id")
    small_df = spark.range(0, 4_000, 7).selectExpr("id as key", "-id as value")
    assert_same_rows(
        bloom_filter_join(large_df, small_df, how), large_df.join(small_df, "key", how)
    )


def test_deduplication_avoids_shuffling_retained_and_dropped_rows(spark):
    df = spark.range(20_000).union(spark.range(3)).selectExpr("id as key")
    verdicts = spark.range(20_000).selectExpr(
        "id as key", "id % 3 != 1 as kept", "if(id < 3, 2, 1) as copies"
    )
    with configured(spark, CLUSTER_LIKE_CONF):
        deduplicated = deduplicate_by_verdict(df, verdicts)
        with EventLog(spark).recorded() as stats:
            assert_same_rows(deduplicated, [(n,) for n in range(20_000) if n % 3 != 1])
    assert max(map(sum, stats.records_shuffled_by_stage())) < 100
