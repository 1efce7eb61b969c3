"""Plan shape and whole-table laws at sf0.01."""

import os
import re

from pyspark.sql import functions as F

from ludoteca import jobs
from ludoteca.plans.usage import current_library, playtime_deltas
from ludoteca.sources.tables import read_table


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def jobs_started(spark, build):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("plan-check", "building only")
    before = set(tracker.getJobIdsForGroup("plan-check"))
    df = build()
    after = set(tracker.getJobIdsForGroup("plan-check"))
    spark.sparkContext.setJobGroup("", "")
    return df, after - before


def test_silver_details_scans_documents_once(spark, sf001):
    plan = executed_plan(jobs.silver_details(spark, sf001))
    assert plan.count("Scan parquet") == 1


def test_gold_playtime_and_prices_start_no_job_while_built(spark, sf001):
    for build in (lambda: jobs.gold_playtime(spark, sf001),
                  lambda: jobs.gold_prices(spark, sf001)):
        _, started = jobs_started(spark, build)
        assert not started


def test_scans_read_only_needed_columns(spark, sf001):
    plan = executed_plan(jobs.platform_hours(spark, sf001))
    assert "ReadSchema" in plan and "landed_at" not in plan
    cat = executed_plan(jobs.language_coverage(spark, sf001))
    assert "supported_languages" in cat and "detailed_description" not in cat


def test_shares_sum_to_100_per_account(spark, sf001):
    gp = jobs.gold_playtime(spark, sf001)
    sums = gp.groupBy("account_id").agg(F.sum("proporcao_tempo").alias("s"),
                                        F.count("*").alias("n")).collect()
    assert sums and all(abs(r.s - 100) <= 0.01 * r.n + 1e-9 for r in sums)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    def rows():
        return sorted(map(str, jobs.gold_genres(spark, sf001).collect()))
    default = spark.conf.get("spark.sql.shuffle.partitions")
    first = rows()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert rows() == first
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", default)


def test_every_table_job_runs_on_odd_rows(spark, data_dir):
    odd = os.path.join(data_dir, "odd")
    names = ["silver_details", "hardware_requirements", "stringify_details",
             "html_to_text_pages", "approx_owners_per_game", "approx_daily_players",
             "approx_top_owned_games", "approx_hours_quantiles_by_genre", "gold_bigtable",
             "gold_dim", "memory_requirement_hours", "co_owned_games"]
    for name in names:
        getattr(jobs, name)(spark, odd).write.format("noop").mode("overwrite").save()


def rows_sorted_in_scan(df) -> bool:
    """Whether rows are sorted before any shuffle."""
    lines = executed_plan(df).splitlines()
    return any("- Sort [" in line and not re.search("Exchange|ShuffleQueryStage", below)
               for line, below in zip(lines, lines[1:]))


def test_newest_captures_sort_no_usage_rows(spark, sf001):
    for build in (jobs.account_backlog, jobs.approx_top_owned_games, jobs.missing_documents):
        assert not rows_sorted_in_scan(build(spark, sf001))


def file_names_grouped_in_scan(df) -> bool:
    """Whether rows are grouped by file name before any shuffle."""
    return any("Scan parquet" in stage and re.search(r"Aggregate\(keys=\[[^\]]*snapshot_file", stage)
               for stage in executed_plan(df).split("Exchange "))


def test_candidates_are_listed_with_their_account_together(spark, sf001):
    stages = executed_plan(jobs.game_recommendations(spark, sf001)).split("Exchange ")
    listing = [stage for stage in stages if "Generate explode(concat(" in stage]
    assert len(listing) == 1 and "Join" not in listing[0]


def test_quality_report_shuffles_once(spark, sf001):
    assert executed_plan(jobs.snapshot_quality_report(spark, sf001)).count("Exchange ") == 1


def test_small_groups_of_estimates_take_little_memory(spark, sf001):
    assert "hll_sketch_agg" in executed_plan(jobs.approx_owners_per_game(spark, sf001))


def test_two_files_of_one_capture_are_one_capture(spark):
    day = "inbound/playtime/7/2025-09-%02d_03-00-00%s.json"
    rows = [(7, 1, day % (1, ""), 10), (7, 1, day % (2, ""), 30), (7, 1, day % (2, "-copy"), 40)]
    deltas = playtime_deltas(spark.createDataFrame(
        rows, "account_id long, appid long, snapshot_file string, playtime_forever long")).collect()
    assert [(r.prev_minutes, r.minutes) for r in deltas] == [(10, 40)]
