"""Inputs at the edges of what jobs accept: spaces in URLs, early last days, slow rates, repeated JSON keys."""

import time
from sluice.plans import backfill_jobs, snapshot_jobs
from tests.conftest import data_dir


def test_coverage_gaps_before_the_first_fetch(spark):
    assert snapshot_jobs.collection_coverage_gaps(spark, data_dir("sf0.001"), last_day="2020-01-01").count() == 0


def test_published_requests_are_the_encoded_ones(spark):
    sent = backfill_jobs.message_encode(spark, data_dir("sf0.001"))
    published = backfill_jobs.request_publish(spark, data_dir("sf0.001")).select(*sent.columns)
    assert published.exceptAll(sent).count() == sent.exceptAll(published).count() == 0


class Answers:
    """A transport for the test that tries every call twice."""

    def get(self, url):
        for _ in range(2):
            self.pace()
        return 200, url

    pace = None
