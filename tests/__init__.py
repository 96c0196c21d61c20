"""Tests for the comptoir package."""

import pytest

pytest.register_assert_rewrite("tests.comparing")
