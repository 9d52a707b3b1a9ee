"""Staff queries and ad reports on small tables with known answers."""

import datetime as dt

import pytest

from quarry.jobs import sql_report_job
from quarry.plans import ads, staff
from quarry.session import fresh_dir


@pytest.fixture(scope="module")
def tables(spark):
    people = [(1, "Anna", "A", 10.0), (2, "Anna", None, 30.0), (3, "Tom", "B", 50.0), (4, "Bertil", "C", None), (5, "Anna", "D", 20.0)]
    folder = fresh_dir(spark, "t-staff")
    made = {
        "employee": spark.createDataFrame(people, "id long, name string, surname string, salary double"),
        "company": spark.createDataFrame([(1, "Acme"), (2, "Birch"), (3, "Empty")], "id long, name string"),
        "office": spark.createDataFrame([(1, "DE"), (1, "DE"), (2, "FR"), (9, "US"), (None, "SE")], "company_id long, country string"),
    }
    for name, df in made.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df):
    return [tuple(row) for row in df.collect()]


def test_names_and_salaries(spark, tables):
    assert rows(staff.employee_name_counts_query(spark, tables)) == [("Anna", 3), ("Bertil", 1)]
    assert rows(staff.employee_frequent_names_query(spark, tables)) == []
    assert rows(staff.employee_top_names_query(spark, tables)) == [("Anna", 3), ("Bertil", 1), ("Tom", 1)]
    # The average of the four known salaries is 27.5.
    assert set(rows(staff.employee_above_average_salary_query(spark, tables))) == {("Anna", None), ("Tom", "B")}


def test_offices(spark, tables):
    assert sorted(rows(staff.company_office_pairs_query(spark, tables))) == [("Acme", "DE"), ("Acme", "DE"), ("Birch", "FR")]
    assert rows(staff.company_office_countries_query(spark, tables)) == [("Acme", "DE"), ("Birch", "FR")]


def event(hour, kind, ad=1, platform="ios", cost_type="CPM", cost=1000.0, day=1):
    return (dt.date(2021, 3, day), dt.datetime(2021, 3, day, hour), kind, platform, ad, 1, 1, cost_type, cost, 0, 10)


@pytest.fixture(scope="module")
def log(spark):
    made = [event(1, "click"), event(2, "view"), event(3, "view", 2), event(4, "click", 2), event(4, "click", 2), event(5, "click", 3, day=2, cost_type="CPC", cost=7.0)]
    made += [event(6, "view", 4, None)] + [event(h % 24, "view", 5, day=3) for h in range(120)] + [event(1, "view", ad, day=3) for ad in (6, 7)]
    columns = "date date, time timestamp, event string, platform string, ad_id long, client_union_id long, campaign_union_id long"
    return spark.createDataFrame(made, columns + ", ad_cost_type string, ad_cost double, has_video int, target_audience_count long")


def test_order_of_clicks_and_views(log):
    assert [r.ad_id for r in ads.click_before_view(log).collect()] == [1]


def test_repeats_spikes_and_hours(log):
    repeats = {r[0].day: tuple(r)[1:] for r in ads.duplicate_events(log).collect()}
    assert repeats[1] == (6, 5, 1) and repeats[2] == (1, 1, 0)
    assert [(r.ad_id, r.events, r.day_median_events) for r in ads.spike_days(log).collect()] == [(5, 120, 1.0)]
    hours = {r.hour: tuple(r)[1:] for r in ads.hourly_activity(log).collect()}
    assert hours[4] == (7, 5, 2) and sum(h[0] for h in hours.values()) == log.count()


def test_sql_text_sees_only_its_own_names(spark, tables):
    spark.range(3).createOrReplaceTempView("people")
    target = fresh_dir(spark, "t-sql")
    text = "select p.name, c.name as company from people p join firms c on p.id = c.id"
    got = sql_report_job.run(spark, text, {"people": f"{tables}/employee.parquet", "firms": f"{tables}/company.parquet"}, target)
    assert sorted(rows(got)) == [("Anna", "Acme"), ("Anna", "Birch"), ("Tom", "Empty")]
    assert spark.table("people").count() == 3 and not spark.catalog.tableExists("firms")
    with pytest.raises(Exception, match="nowhere"):
        sql_report_job.run(spark, "select * from nowhere", {}, fresh_dir(spark, "t-sql"))
