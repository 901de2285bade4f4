"""Compare each plan with its reference SQL query on sample, edge-case and empty datasets."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from pulsekeep.plans import sql
from pulsekeep.plans.catalog import PLANS
from pulsekeep.primitives.joins import BROADCAST_LIMIT_SETTING
from pulsekeep.primitives.ordered import SINGLE_CHUNK_SETTING
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.comparison import assert_same_rows, run_sql

# Force the edge-case dataset through the large-data code paths, in a non-UTC session time zone.
LARGE_DATA_SETTINGS = {
    BROADCAST_LIMIT_SETTING: "0",
    SINGLE_CHUNK_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


@pytest.fixture(scope="module")
def folders(data_dir, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": data_dir,
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def runs(request, spark, folders) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since a single case leaves most cores idle."""

    def run_plan(name: str, dataset: str):
        session = spark.newSession()
        for key, value in LARGE_DATA_SETTINGS.items() if dataset == "awkward" else ():
            session.conf.set(key, value)
        return PLANS[name](session, folders[dataset]).toArrow()

    selected_items = [
        item for item in request.session.items if "runs" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected_items
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {case: pool.submit(run_plan, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", sql.list_sql_plans())
def test_plan_matches_reference_sql(runs, folders, name, tables):
    assert_same_rows(
        runs[name, tables].result(), run_sql(sql.render_sql(name), folders[tables])
    )


@pytest.mark.parametrize("tables", ["awkward", "empty"])
@pytest.mark.parametrize("name", sorted(set(PLANS) - set(sql.list_sql_plans())))
def test_plan_without_reference_sql_returns_rows_only_for_non_empty_input(
    runs, name, tables
):
    assert (runs[name, tables].result().num_rows > 0) == (tables != "empty")


def test_every_reference_sql_query_has_a_plan():
    assert set(sql.list_sql_plans()) <= set(PLANS)
