import pytest

from fleetvitals.llm.columns import unit_hash
from fleetvitals.llm.sampling import sample_by_hash


@pytest.mark.parametrize("limit", [1, 100, 5000])
def test_duplicates_do_not_change_sample(spark, limit):
    distinct_ids = spark.range(2000)
    duplicated_ids = spark.range(400_000).selectExpr("IF(id < 2000, id, id % 3) AS id")
    expected = distinct_ids.orderBy(unit_hash("id")).limit(limit).collect()
    assert sample_by_hash(duplicated_ids, limit).collect() == expected
    assert sample_by_hash(distinct_ids, limit).collect() == expected


def test_handles_empty_input(spark):
    assert sample_by_hash(spark.range(0), 10).collect() == []
