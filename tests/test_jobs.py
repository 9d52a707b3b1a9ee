"""Command-line jobs: argument checks, outputs written where asked, no overwrite."""

import pytest
from pyspark.sql import functions as F

from quarry.jobs import (
    ad_ctr_scoring_job,
    ad_ctr_training_job,
    ad_feature_job,
    ad_report_job,
    ad_stream_job,
    passenger_cleaning_job,
    passenger_survival_job,
    stratified_sets_job,
    word_count_job,
)
from quarry.plans.passengers import CLEANED_SCHEMA
from quarry.session import fresh_dir
from quarry.sources.tables import read_table, table_path


@pytest.mark.parametrize(
    "job,args",
    [
        (ad_feature_job, ["only-one"]),
        (ad_feature_job, ["a", "b", "c"]),
        (passenger_cleaning_job, []),
        (word_count_job, ["x"]),
        (ad_report_job, ["a", "2021-03-01"]),
        (stratified_sets_job, ["a"]),
        (passenger_survival_job, ["score", "a", "b"]),
        (ad_ctr_training_job, ["a", "b"]),
        (ad_ctr_scoring_job, ["a"]),
        (ad_stream_job, ["daily_activity", "a", "b"]),
        (ad_stream_job, ["no_such_report", "a", "b", "c"]),
    ],
)
def test_wrong_argument_count_exits_with_usage(job, args, capsys):
    assert job.main(args) == 2
    assert "usage" in capsys.readouterr().err


def test_feature_job_writes_both_splits_and_refuses_existing_target(spark, data_root):
    target = fresh_dir(spark, "t-features")
    src = table_path(f"{data_root}/odd", "ad_events")
    assert ad_feature_job.main([src, target]) == 0
    train = spark.read.parquet(f"{target}/train")
    test = spark.read.parquet(f"{target}/test")
    ads = read_table(spark, f"{data_root}/odd", "ad_events").select("ad_id").distinct()
    assert train.count() + test.count() == ads.count()
    assert train.join(test, "ad_id").count() == 0
    with pytest.raises(Exception):
        ad_feature_job.run(spark, src, target)


def test_word_count_job_reads_text_folders(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_text("Data data  data,\tdata\n\nüber data\n")
    out = str(tmp_path / "out")
    assert word_count_job.main([str(tmp_path / "in"), out]) == 0
    counts = {r["word"]: r["count"] for r in word_count_job.read_counts(spark, out).collect()}
    assert counts == {"Data": 1, "data": 3, "data,": 1, "über": 1}


def test_stream_job_catches_up(spark, data_root):
    landing = fresh_dir(spark, "t-job-landing")
    read_table(spark, f"{data_root}/sf0.001", "ad_events").write.parquet(landing)
    checkpoint, result = fresh_dir(spark, "t-job-state"), fresh_dir(spark, "t-job-result")
    assert ad_stream_job.main(["daily_activity", landing, checkpoint, result]) == 0
    total = spark.read.parquet(result).agg(F.sum("count_events")).first()[0]
    assert total == read_table(spark, f"{data_root}/sf0.001", "ad_events").count()
