"""Test helpers: comparisons, synthetic inputs and brute-force reference implementations."""

import pytest

pytest.register_assert_rewrite("tests.support.checks", "tests.support.compare")
