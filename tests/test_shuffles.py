"""Steps over all contacts or pixels shuffle them no more often than they have to."""

import datetime as dt

import pytest
from chromaloop.operators import matrix as mx
from chromaloop.schemas import CONTACTS_SCHEMA


@pytest.fixture(scope="module")
def matrix(spark):
    """Made-up contacts: one delivered twice, one with its ends the other way round, one in a cell of its own."""
    now = dt.datetime(2024, 1, 1)
    ends = [(1000, 12000), (1000, 12000), (12000, 1000), (7000, 12000), (1000, 90000)]
    contacts = spark.createDataFrame([("s", "chr1", a, "chr1", b, 2.0, 7, now) for a, b in ends], CONTACTS_SCHEMA)
    sizes = spark.createDataFrame([("chr1", 100000)], "chrom string, length long")
    return mx.contact_matrix(contacts, sizes)


def test_contacts_are_shuffled_once_for_all_resolutions(matrix):
    plan = matrix._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(sample") == 1
    assert {(r.res, r.bin1, r.bin2): r.value for r in matrix.collect()} == {
        (5000, 0, 2): 4.0, (5000, 1, 2): 2.0, (5000, 0, 18): 2.0,
        (10000, 0, 1): 6.0, (10000, 0, 9): 2.0,
        (25000, 0, 0): 6.0, (25000, 0, 3): 2.0,
    }
