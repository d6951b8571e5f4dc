"""Tests for the wardwatch package."""

import pytest

pytest.register_assert_rewrite("tests.support")
