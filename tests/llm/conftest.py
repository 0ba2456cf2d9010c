"""Fixtures for the corpus tests."""

import pytest

from loanloom.operators.skew import HOT_KEY_SETTING
from tests.support import setting


@pytest.fixture
def at_scale(spark):
    """Force large-table code paths by disabling automatic broadcast joins and lowering the hot key threshold."""
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1), setting(
        spark, HOT_KEY_SETTING, 10
    ):
        yield
