"""Test that operators that materialize and number intermediate rows are deterministic under task retries."""

import pytest
from pyspark.sql.functions import col

from fleetlake.llm.cross_entropy import cross_entropy_difference
from fleetlake.llm.jaccard_join import similarity_classes
from fleetlake.llm.queries import packing_plan
from tests.faults import fail_first_task_attempt
from tests.llm.corpus import documents, prose
from tests.records import collect_sorted


def likeness_to_the_first_ten(docs):
    return cross_entropy_difference(docs, col("doc_id") < 10)


@pytest.mark.parametrize(
    "operator", [similarity_classes, packing_plan, likeness_to_the_first_ten]
)
def test_task_retries_do_not_change_results(spark, operator):
    docs = documents(spark, [prose(200 + i, seed=i % 9) for i in range(30)])
    assert collect_sorted(operator(fail_first_task_attempt(docs))) == collect_sorted(
        operator(docs)
    )
