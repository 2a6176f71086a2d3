"""The stem extraction on hand-written reports with hand-computed results."""

from __future__ import annotations

import pytest
from timberline.plans import analytics, extraction


LOG_JOBS = [
    extraction.log_dataset,
    extraction.log_volumes,
    extraction.bark_measures,
    extraction.stem_taper,
    analytics.log_length_distribution,
    analytics.log_diameter_classes,
]


@pytest.mark.parametrize("job", LOG_JOBS, ids=lambda job: job.__name__)
def test_log_jobs_shuffle_no_whole_stems(spark, sf0001, job):
    nodes, sent = [job(spark, sf0001)._jdf.queryExecution().optimizedPlan()], []
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if "Repartition" in node.nodeName():
            sent.append(node.schema().catalogString())
    assert sent and not any("StemCoordinates" in columns for columns in sent)
