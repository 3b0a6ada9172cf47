"""Compare exact queries that cannot be expressed in SQL with a brute-force Python implementation."""

from functools import cache

import pytest

from courseloom.queries.registry import QUERIES
from tests.brute_force import BruteForce
from tests.support import assert_same_rows, assert_scalable, get_physical_plan

get_brute_force = cache(BruteForce)


@pytest.mark.parametrize(
    "name", [name for name in vars(BruteForce) if not name.startswith("_")]
)
def test_query_matches_brute_force(spark, data_dir, name, written_plans):
    result = QUERIES[name](spark, data_dir)
    assert_same_rows(result, getattr(get_brute_force(data_dir), name)())
    assert_scalable(get_physical_plan(result), *written_plans)
