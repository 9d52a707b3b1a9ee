"""Property tests: random small inputs against brute-force Python versions."""

import datetime as dt
from collections import Counter, defaultdict
from zoneinfo import ZoneInfo

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.functions.columns import fixed_offset_seconds, local_date, local_hour
from quarry.plans import ads, text
from quarry.sources.roundtrip import compare_multiset

COLUMNS = (
    "date date, time timestamp, event string, platform string, ad_id bigint, client_union_id bigint, "
    "campaign_union_id bigint, ad_cost_type string, ad_cost double, has_video int, target_audience_count bigint"
)
T0 = dt.datetime(2021, 3, 1)

# Made-up events for the tests: few ads, platforms and minutes, so ties and repeats are common.
event_rows = st.lists(
    st.tuples(
        st.integers(1, 4),
        st.sampled_from(["view", "click"]),
        st.sampled_from(["ios", "android", None]),
        st.integers(0, 5),
    ),
    min_size=1,
    max_size=25,
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def to_df(spark, rows):
    data = []
    for ad, event, platform, minute in rows:
        t = T0 + dt.timedelta(minutes=minute)
        data.append((t.date(), t, event, platform, ad, 1, 1, "CPM", 1.0, 0, 10))
    return spark.createDataFrame(data, COLUMNS)


def brute_first_click(rows):
    groups = defaultdict(list)
    for ad, event, platform, minute in rows:
        groups[(ad, platform)].append((minute, 0 if event == "click" else 1))
    return {k for k, v in groups.items() if min(v)[1] == 0}


@SETTINGS
@given(rows=event_rows)
def test_first_event_click_matches_brute_force(spark, rows):
    got = {(r["ad_id"], r["platform"]) for r in ads.first_event_click(to_df(spark, rows)).collect()}
    assert got == brute_first_click(rows)


@SETTINGS
@given(rows=event_rows)
def test_click_before_view_and_flags_match_brute_force(spark, rows):
    clicks, views = defaultdict(list), defaultdict(list)
    for ad, event, _, minute in rows:
        (clicks if event == "click" else views)[ad].append(minute)
    expected_cbv = {ad for ad in clicks if ad in views and min(clicks[ad]) < min(views[ad])}
    df = to_df(spark, rows)
    assert {r["ad_id"] for r in ads.click_before_view(df).collect()} == expected_cbv
    first = Counter(ad for ad, _ in brute_first_click(rows))
    all_ads = {r[0] for r in rows}
    expected = {
        ad: (ad not in views, ad in expected_cbv, first.get(ad, 0))
        for ad in all_ads
        if ad not in views or ad in expected_cbv or first.get(ad, 0) > 0
    }
    got = {
        r["ad_id"]: (r["never_viewed"], r["click_before_view"], r["first_click_platforms"])
        for r in ads.anomaly_flags(df).collect()
    }
    assert got == expected


words_alphabet = st.sampled_from(["a", "B", "c,", "ü", " ", "  ", "\t", "x."])


@SETTINGS
@given(lines=st.lists(st.lists(words_alphabet, max_size=12).map("".join), min_size=1, max_size=8))
def test_word_count_matches_python_split(spark, lines):
    df = spark.createDataFrame([(line,) for line in lines], "value string")
    got = {r["word"]: r["count"] for r in text.word_count(df).collect()}
    expected = Counter(w for line in lines for w in line.replace("\t", " ").split(" ") if w)
    assert got == dict(expected)


instants = st.lists(
    st.datetimes(min_value=dt.datetime(2017, 1, 1), max_value=dt.datetime(2019, 12, 31)),
    min_size=1,
    max_size=20,
)


@SETTINGS
@given(times=instants, tz=st.sampled_from(["+03:00", "-05:30", "UTC", "Europe/Moscow", "America/New_York"]))
def test_local_hour_and_date_match_python_zoneinfo(spark, times, tz):
    rows = [(t.replace(tzinfo=dt.timezone.utc),) for t in times]
    df = spark.createDataFrame(rows, "ts timestamp")
    got = [(r["h"], r["d"]) for r in df.select(local_hour("ts", tz).alias("h"), local_date("ts", tz).alias("d")).collect()]
    offset = fixed_offset_seconds(tz)
    zone = dt.timezone(dt.timedelta(seconds=offset)) if offset is not None else ZoneInfo(tz)
    expected = [(t.astimezone(zone).hour, t.astimezone(zone).date()) for (t,) in rows]
    assert got == expected


@SETTINGS
@given(
    left=st.lists(st.tuples(st.integers(0, 3), st.sampled_from(["a", "b", None])), max_size=12),
    right=st.lists(st.tuples(st.integers(0, 3), st.sampled_from(["a", "b", None])), max_size=12),
)
def test_compare_multiset_matches_counter(spark, left, right):
    schema = "k int, s string"
    row = compare_multiset(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema)).first()
    assert row["same"] == (Counter(left) == Counter(right))
    assert row["rows"] == len(right)


@SETTINGS
@given(rows=event_rows)
def test_daily_top_ad_matches_brute_force(spark, rows):
    per_pair = Counter()
    clicks = Counter()
    for ad, event, _, minute in rows:
        day = (T0 + dt.timedelta(minutes=minute)).date()
        per_pair[(day, ad)] += 1
        clicks[(day, ad)] += event == "click"
    expected = {}
    for day in {d for d, _ in per_pair}:
        pairs = [(n, -ad, ad) for (d, ad), n in per_pair.items() if d == day]
        n, _, ad = max(pairs)
        expected[day] = (ad, n, clicks[(day, ad)], n / sum(p[0] for p in pairs))
    got = {r["date"]: (r["ad_id"], r["events"], r["clicks"], r["share"]) for r in ads.daily_top_ad(to_df(spark, rows)).collect()}
    assert got == expected
