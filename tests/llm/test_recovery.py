"""Test that each job returns the same rows when shuffle output is partly lost and recomputed."""

import pytest

import corpus_pipeline
from stargauge.llm import jobs
from tests.helpers import (
    NO_COALESCE_SETTINGS,
    losing_shuffle_output,
    collect_sorted_rows,
    settings,
)

# The quality report is excluded because it has no shuffle.
JOBS = [
    jobs.archive_pages,
    jobs.benchmark_overlap,
    jobs.simhash_groups,
    jobs.pack_documents,
    jobs.store_token_ids,
    jobs.personal_data_spans,
    jobs.strip_boilerplate,
    jobs.repeated_passages,
    jobs.shard_documents,
    jobs.top_collocations,
    jobs.language_model_scores,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("job", JOBS)
def test_result_is_unchanged_after_shuffle_output_loss(spark, small_dir, job):
    expected = collect_sorted_rows(job(spark, small_dir))
    with settings(spark, NO_COALESCE_SETTINGS), losing_shuffle_output(spark) as losses:
        actual = collect_sorted_rows(job(spark, small_dir))
    assert losses and actual == expected
