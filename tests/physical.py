"""Helpers for inspecting Spark physical plans."""

import io
from contextlib import redirect_stdout

from pyspark.sql import DataFrame

from fleetframe.session import session_settings


def plan_of(result: DataFrame) -> str:
    """Return the DataFrame's physical plan as an untruncated string."""
    no_truncation_conf = {
        "spark.sql.maxMetadataStringLength": "100000",
        "spark.sql.debug.maxToStringFields": "1000",
    }
    with session_settings(result.sparkSession, no_truncation_conf), redirect_stdout(
        io.StringIO()
    ) as buffer:
        result.explain()
    return buffer.getvalue()
