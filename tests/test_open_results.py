"""Test the invariants of jobs with no exact expected output on realistic, messy, tiny and empty tables."""

from __future__ import annotations

import pytest
from tests.open_results import CHECKS


@pytest.mark.parametrize(
    "shop", ["larger_shop", "messy_shop", "corner_shop", "empty_shop"]
)
@pytest.mark.parametrize("name", CHECKS)
def test_job_output_satisfies_invariants(job_results, request, name, shop):
    CHECKS[name](request.getfixturevalue(shop), job_results[name, shop].result())
