"""How often the jobs read the rating dump, the largest table."""

import pytest

from reelscope.plans import catalog, estimates, history, ingest, inputs, reports


@pytest.mark.parametrize("job", [
    ingest.assign_block_headers, ingest.ingest_file_metrics, ingest.catalog_ratings_left, catalog.average_ratings, catalog.catalog_overlap,
    catalog.average_ratings_series, estimates.heavy_hitter_films, estimates.approx_distinct_users_per_film, estimates.approx_catalog_jaccard,
    history.rating_biases, reports.year_conflicts, reports.late_ratings, reports.film_rating_stats,
], ids=lambda job: job.__name__)
def test_few_scans_of_the_dump(spark, data_root, job):
    plan = job(spark, f"{data_root}/sf0.01")._jdf.queryExecution().sparkPlan().toString()
    # One more scan finds the headers that enter each chunk, before the plan is made.
    assert plan.count("rating_lines.parquet") <= 2, plan


def test_lines_are_split_once(spark, data_root):
    plan = inputs.block_ratings(spark, f"{data_root}/sf0.01")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(line") == 1, plan
