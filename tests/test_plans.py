"""Physical plan properties that matter at scale: partition pruning, no Python on the batch
path, no window over a whole table, and page bodies dropped before any shuffle."""

from __future__ import annotations

import os
import re

import pytest

from vitrine.plans import common, lake_jobs, market, page_jobs, version_jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_raw_scan_prunes_partitions(spark, folder):
    text = plan_text(lake_jobs.scan_raw(spark, folder))
    filters = re.findall(r"PartitionFilters: \[([^\]]*)\]", text)
    assert filters and all("spider" in f and "dt" in f and "region" in f for f in filters)


@pytest.mark.parametrize(
    "job",
    [version_jobs.municipality_price_summary, version_jobs.detect_changes, page_jobs.project_details,
     version_jobs.mark_scraped, version_jobs.latest_versions],
)
def test_batch_path_has_no_python_and_no_global_window(spark, folder, job):
    text = plan_text(job(spark, folder))
    assert "EvalPython" not in text and "FlatMapGroupsInPandas" not in text
    # An unpartitioned window (or global sort into one task) shows as a single-partition exchange.
    assert "SinglePartition" not in text


def shuffle_outputs(df) -> list[list[str]]:
    """Output column names of every shuffle in the physical plan."""
    root = df._jdf.queryExecution().executedPlan()
    if root.nodeName() == "AdaptiveSparkPlan":
        root = root.executedPlan()
    found, stack = [], [root]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            out = node.output()
            found.append([out.apply(i).name() for i in range(out.size())])
        children = node.children()
        stack.extend(children.apply(i) for i in range(children.size()))
    return found


def parsed_encounters(spark, folder):
    return common.encounters(common.tables(spark, folder))


@pytest.mark.parametrize("job", [parsed_encounters, page_jobs.project_details, page_jobs.run_stats])
def test_page_bodies_never_shuffled(spark, folder, job):
    shuffles = shuffle_outputs(job(spark, folder))
    assert shuffles
    for columns in shuffles:
        assert "html" not in columns


def first_result_pages(spark, folder):
    return market.first_pages(common.tables(spark, folder))


@pytest.mark.parametrize(
    "job", [page_jobs.fingerprint_state, page_jobs.explode_listings, page_jobs.project_details, page_jobs.next_page_urls, first_result_pages]
)
def test_each_page_is_parsed_once(spark, folder, job):
    """The embedded text is searched for and parsed in one place of the plan, not once for each use."""
    text = job(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("from_json(") == 1
    assert text.count("regexp_extract_all(") <= 1 and text.count("</(?i:script)") <= 1
