"""Attribute history, dashboard cube, lateness, shifts and search index on small hand-built rows."""

import datetime as dt

from quarry.operators.stats import exact_quantile
from quarry.plans import ad_tables, text, trips

DAY = dt.datetime(2021, 3, 2)
EVENTS = (
    "ad_id long, date date, time timestamp, event string, platform string, client_union_id long, campaign_union_id long, "
    "ad_cost_type string, ad_cost double, has_video int, target_audience_count long"
)


def event(day, hour, audience=10, event="view", platform="web", ad=1):
    time = DAY + dt.timedelta(days=day, hours=hour)
    return (ad, time.date(), time, event, platform, 5, 6, "CPM", 100.0, 0, audience)


def test_attributes_that_return_start_a_new_version(spark):
    rows = [event(0, 1), event(1, 1, 99), event(1, 2), event(4, 1, 20), event(6, 1), event(6, 1)]
    found = ad_tables.attribute_history(spark.createDataFrame(rows, EVENTS)).orderBy("version").collect()
    day = DAY.date()
    assert [(r.version, r.target_audience_count, r.valid_from, r.valid_to, r.mixed_days) for r in found] == [
        (1, 10, day, day + dt.timedelta(days=3), 1),
        (2, 20, day + dt.timedelta(days=4), day + dt.timedelta(days=5), 0),
        (3, 10, day + dt.timedelta(days=6), None, 0),
    ]


def test_cube_tells_missing_platform_from_total(spark):
    rows = [event(0, 1, platform=None), event(0, 2, event="click"), event(0, 3, ad=2)]
    found = ad_tables.dashboard_cube(spark.createDataFrame(rows, EVENTS)).collect()
    by_platform = {r.platform: (r.views, r.clicks, r.ads, r.ctr) for r in found if r.level == 11}
    assert by_platform == {None: (1, 0, 1, 0.0), "web": (1, 1, 2, 1.0)}
    (total,) = [r for r in found if r.level == 15]
    assert (total.views, total.clicks, total.ads, total.ctr, total.revenue) == (2, 1, 2, 0.5, 0.2)


def test_lateness_follows_arrival_order(spark):
    at = [0, 50, 40, 50, 10]  # seconds of the events, in order of arrival
    rows = [(i, DAY + dt.timedelta(seconds=i // 2), DAY.date(), DAY + dt.timedelta(seconds=s)) for i, s in enumerate(at)]
    arrivals = spark.createDataFrame(rows[::-1], "arrival_no long, received_at timestamp, date date, time timestamp")
    (row,) = ad_tables.arrival_lateness(arrivals).collect()
    assert tuple(row) == (DAY.date(), 5, 2, 25.0, 40.0, 40.0)


def test_discrete_quantile_is_a_value_of_the_group(spark):
    for size in (1, 100, 101, 5000):
        values = spark.range(1, size + 1).selectExpr("cast(id as double) as v")
        assert exact_quantile(values, [], "v", 0.99, "q", interpolate=False).first().q == -(-size * 99 // 100)


def test_shift_lasts_while_gaps_are_short(spark):
    def trip(start, end, taxi=1):
        return (taxi, DAY + dt.timedelta(hours=start), None if end is None else DAY + dt.timedelta(hours=end), 60, 2.0)

    rows = [trip(0, 6), trip(1, 2), trip(10, None), trip(14.25, 14), trip(14.25, 15), trip(0, 1, None)]
    schema = "taxi_id long, trip_start_timestamp timestamp, trip_end_timestamp timestamp, trip_seconds long, trip_total double"
    found = trips.shifts(spark.createDataFrame(rows, schema)).orderBy("shift_start").collect()
    hours = [((r.shift_start - DAY).total_seconds() / 3600, (r.shift_end - DAY).total_seconds() / 3600) for r in found]
    assert hours == [(0, 10), (14.25, 15)]
    assert [(r.trips, r.driving_seconds, r.takings) for r in found] == [(3, 180, 6.0), (2, 120, 4.0)]


def test_search_index_of_mixed_scripts(spark):
    rows = [("a", 1, "Data, data! Año_2٣"), ("a", 2, "data"), ("b", 1, "DATA"), ("c", 1, "...")]
    index = text.search_index(spark.createDataFrame(rows, "path string, line_no long, value string"))
    found = {(r.word, r.path): (r.occurrences, r.lines, r.first_line, round(r.score, 4)) for r in index.collect()}
    assert found == {
        ("data", "a"): (3, 2, 1, 1.2164),
        ("data", "b"): (1, 1, 1, 0.4055),
        ("año", "a"): (1, 1, 1, 1.0986),
        ("2٣", "a"): (1, 1, 1, 1.0986),
    }
