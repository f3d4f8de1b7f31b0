"""Tests for the tagloom library."""

import pytest

pytest.register_assert_rewrite("tests.comparison")
