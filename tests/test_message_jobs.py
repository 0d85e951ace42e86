"""Topic-message jobs against their reference SQL."""

from __future__ import annotations

import os

import pytest

from tests.conftest import scale_dir
from tests.oracle import check
from trendlens.plans import messages as ms

CASES = [
    (ms.decode_browse_messages, ms.DECODE_BROWSE_MESSAGES_SQL),
    (ms.decode_search_messages, ms.DECODE_SEARCH_MESSAGES_SQL),
    (ms.topic_offset_gaps, ms.TOPIC_OFFSET_GAPS_SQL),
    (ms.latency_by_batch, ms.LATENCY_BY_BATCH_SQL),
    (ms.run_latency_percentiles, ms.RUN_LATENCY_PERCENTILES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, scale, job, sql):
    data_dir = scale_dir(data_root, scale)
    check(job(spark, data_dir), sql, data_dir)
