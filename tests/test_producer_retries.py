"""Producer retries: a payload sent again at the next offset of its partition."""

from __future__ import annotations

import os

from compare import assert_same_rows
from soakwin.plans import partitions, reference_sql


def test_retries_match_their_sql(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        if os.path.exists(f"{folder}/topic_messages.parquet"):
            assert_same_rows(partitions.producer_retry_duplicates(spark, folder), folder, reference_sql.PRODUCER_RETRY_DUPLICATES)
