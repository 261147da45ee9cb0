"""Tests for physical plan properties that determine whether a query scales on a cluster."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame

from tests.support import capacity_row, sample_folder, build_feed_tables, week
from wardline.catalog import QUERIES
from wardline.plans.feeds import cleaning
from wardline.schema import CAPACITY, STORED_TABLES
from wardline.sources.store import open_tables, create_working_copy

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_LIMIT = 8000

# Columns that identify explicitly broadcast relations. Each is bounded by the calendar or by the
# number of hash slots, partitions or files in a batch, or has been counted beforehand (spatial
# search levels and graphs).
BOUNDED_COLUMN_PATTERN = (
    r"\b(\w*week\w*|radius|_into|next_root|_slot|_word|_range|offending_rows)#"
)


@pytest.fixture
def explain(capsys):
    def capture_plan(df: DataFrame, mode: str = "formatted") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture(scope="module")
def sample() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="module")
def stored(spark, sample) -> str:
    return create_working_copy(open_tables(spark, sample), *STORED_TABLES).root


def test_plans_have_no_python_udfs_cross_joins_or_unbounded_broadcasts(
    spark, sample, configure, intermediate
):
    """Check the plans of all query results and intermediate tables written to scratch space."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    with ThreadPoolExecutor(max_workers=6) as pool:
        results = list(pool.map(lambda query: query(spark, sample), QUERIES.values()))
    forbidden_nodes, broadcast_inputs = [], []
    for df in results + intermediate:
        plan = spark._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "formatted"
        )
        forbidden_nodes += re.findall(
            "Python|Pandas|Cartesian|NestedLoop", plan.partition("\n\n")[0]
        )
        broadcast_inputs += re.findall(r"BroadcastExchange\nInput \[\d+\]: (.*)", plan)
    unbounded = [
        cols
        for cols in broadcast_inputs
        if "hospital_pk" in cols or not re.search(BOUNDED_COLUMN_PATTERN, cols)
    ]
    assert not forbidden_nodes + unbounded, forbidden_nodes + unbounded


def test_five_week_filter_is_pushed_down_to_unpartitioned_scan(spark, sample, explain):
    plan = explain(QUERIES["bed_summary_5_weeks"](spark, sample))
    (weeks,) = re.findall(r"PushedFilters: .*In\(collection_week, \[(.*?)\]", plan)
    assert len(weeks.split(",")) == 5 and plan.count("weekly_logs") == 1


def test_store_lists_weeks_without_reading_facts(spark, sample, stored, monkeypatch):
    store = open_tables(spark, stored)
    monkeypatch.setattr(store, "read", None)
    assert store.weeks() == open_tables(spark, sample).weeks()


@pytest.mark.parametrize(
    "name",
    ["bed_summary_5_weeks", "beds_fraction_by_quality", "beds_by_emergency_services"],
)
@pytest.mark.parametrize("chosen", [None, week(0)])
def test_report_prunes_partitions_by_week(spark, stored, explain, name, chosen):
    plan = explain(QUERIES[name](spark, stored, week=chosen))
    scans = [
        node for node in plan.split("\n\n") if re.search(r"ReadSchema: .*_avg", node)
    ]
    assert scans and all(
        re.search(r"PartitionFilters: .*collection_week", scan) for scan in scans
    )


def test_raw_scan_prunes_unused_columns(spark, sample, explain):
    plan = explain(QUERIES["frequent_zips"](spark, sample))
    assert set(re.findall(r"ReadSchema: (.*)", plan)) == {"struct<zip:string>"}


def test_top_n_limit_is_applied_before_shuffle(spark, sample, explain):
    plan = explain(QUERIES["top_strained_hospitals"](spark, sample), "simple")
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_codegen_parses_each_field_once_and_stays_under_jit_limit(
    spark, sample, explain, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    raw_df = open_tables(spark, sample).read(CAPACITY.raw)
    code = explain(cleaning.get_valid_rows(CAPACITY, raw_df), "codegen")
    # One regex match per parsed field: eight measures, the collection week and the geocoded point.
    assert code.count(".matcher(") == 10
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < JIT_LIMIT


def test_profiling_parallelism_scales_with_feed_size(spark, folder, monkeypatch):
    monkeypatch.setattr("wardline.operators.skew.ROWS_PER_TASK", 10)
    data_dir = folder(**build_feed_tables([capacity_row(f"h{i}") for i in range(400)]))
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "profile")
    try:
        profile = QUERIES["feed_column_profile"](session, data_dir).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("profile"))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) >= 40
    assert {row.column_name: row.distinct_values for row in profile}[
        "hospital_pk"
    ] == 400
