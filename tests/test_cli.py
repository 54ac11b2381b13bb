"""Test the CLI in the shared Spark session. The hits and the truncated line are synthetic test data."""

import pytest

from faretrail.cli import main


def test_unknown_query_lists_available_queries(spark, tmp_path):
    with pytest.raises(SystemExit, match="funnel_conversion"):
        main(["query", "nothing", str(tmp_path)])
