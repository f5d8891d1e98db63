"""Verify that every job with a reference SQL statement returns exactly that statement's result."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from featureloom.plans import quality
from featureloom.plans import sql as quality_sql
from featureloom.plans.clicks import log_files, modelling
from featureloom.plans.clicks import profiles as click_profiles
from featureloom.plans.clicks import sql as click_sql
from featureloom.plans.passengers import (
    classification,
    features,
    files,
    profiles,
    steps,
)
from featureloom.plans.passengers import sql as passenger_sql
from featureloom.plans.posts import exports, tags, terms, text
from featureloom.plans.posts import sql as post_sql
from featureloom.streaming import backfills
from featureloom.streaming import sql as stream_sql
from featureloom.workspace import get_shared_folder
from tests.support import CLUSTER_LIKE_SETTINGS, assert_matches_sql, settings_changed

JOB_MODULES = {
    quality_sql: [quality],
    passenger_sql: [files, steps, features, profiles, classification],
    post_sql: [exports, text, terms, tags],
    click_sql: [log_files, click_profiles, modelling],
    stream_sql: [backfills],
}
STATEMENTS = {
    job: getattr(sql_module, name.upper())
    for sql_module, job_modules in JOB_MODULES.items()
    for module in job_modules
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and hasattr(sql_module, name.upper())
    if not name.startswith("_")
}
JOBS_REQUIRING_TRAINING_VALUES = {
    features.assemble_features,
    features.impute_mean,
    features.impute_mode,
    features.prepare_scoring_features,
    features.prepare_training_features,
}

pytestmark = pytest.mark.parametrize("job", STATEMENTS, ids=lambda job: job.__name__)


def submit_all_jobs(spark, warehouse):
    """Return a future per job. Jobs run concurrently since they mostly wait on query planning."""
    get_shared_folder(spark)
    with ThreadPoolExecutor(4) as pool:
        return {
            job: pool.submit(lambda job=job: job(spark, warehouse).toArrow())
            for job in STATEMENTS
        }


@pytest.fixture(scope="module")
def on_sample(spark, small_warehouse):
    return submit_all_jobs(spark, small_warehouse)


@pytest.fixture(scope="module")
def on_awkward(spark, awkward_warehouse):
    with settings_changed(spark, CLUSTER_LIKE_SETTINGS):
        return submit_all_jobs(spark, awkward_warehouse)


@pytest.fixture(scope="module")
def on_empty(spark, empty_warehouse):
    return submit_all_jobs(spark, empty_warehouse)


def test_job_matches_sql_on_sample_tables(on_sample, small_warehouse, job):
    assert_matches_sql(on_sample[job].result(), small_warehouse, STATEMENTS[job])


def test_job_matches_sql_on_edge_case_tables(on_awkward, awkward_warehouse, job):
    assert_matches_sql(on_awkward[job].result(), awkward_warehouse, STATEMENTS[job])


def test_job_matches_sql_or_raises_on_empty_tables(on_empty, empty_warehouse, job):
    if job in JOBS_REQUIRING_TRAINING_VALUES:
        with pytest.raises(ValueError, match="training rows have no known"):
            on_empty[job].result()
    else:
        assert_matches_sql(on_empty[job].result(), empty_warehouse, STATEMENTS[job])
