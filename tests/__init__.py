"""Library tests. ``TEST_DATA_DIR`` must point to the sample data directory."""

import pytest

pytest.register_assert_rewrite("tests.comparison")
