"""DuckDB SQL for the tables behind ad reports, over views ``ad_events`` and ``ad_arrivals``."""

ATTRIBUTE_HISTORY = """
with rows as (
    select ad_id, date, time, row(client_union_id, campaign_union_id, ad_cost_type, ad_cost, has_video,
                                  target_audience_count) as held
    from ad_events),
days as (
    select ad_id, date, max(row(time, held)) as latest, count(distinct held) > 1 as mixed from rows group by ad_id, date),
marked as (
    select ad_id, date, latest[2] as held, mixed,
           lag(latest[2]) over (partition by ad_id order by date) is distinct from latest[2] as changed
    from days),
numbered as (
    select *, (sum(changed::int) over (partition by ad_id order by date))::int as version from marked),
versions as (
    select ad_id, version, any_value(held) as held, min(date) as valid_from, count(*) filter (where mixed) as mixed_days
    from numbered group by ad_id, version)
select ad_id, version, held[1] as client_union_id, held[2] as campaign_union_id, held[3] as ad_cost_type,
       held[4] as ad_cost, held[5] as has_video, held[6] as target_audience_count, valid_from,
       lead(valid_from) over (partition by ad_id order by version) - 1 as valid_to, mixed_days
from versions
"""

DASHBOARD_CUBE = """
select date, platform, ad_cost_type, has_video,
       grouping_id(date, platform, ad_cost_type, has_video)::int as level,
       count(*) filter (where event = 'view') as views, count(*) filter (where event = 'click') as clicks,
       count(distinct ad_id) as ads,
       count(*) filter (where event = 'click') / nullif(count(*) filter (where event = 'view'), 0) as ctr,
       sum(case when event = 'view' and ad_cost_type = 'CPM' then ad_cost / 1000
                when event = 'click' and ad_cost_type = 'CPC' then ad_cost else 0 end) as revenue
from ad_events group by cube (date, platform, ad_cost_type, has_video)
"""

ARRIVAL_LATENESS = """
with seen as (
    select date, time, max(time) over (order by received_at, arrival_no
                                       rows between unbounded preceding and 1 preceding) as newest
    from ad_arrivals),
lags as (select date, case when time < newest then (epoch_us(newest) - epoch_us(time)) / 1e6 end as lag from seen)
select date, count(*) as events, count(lag) as late_events, avg(lag) as mean_lag, max(lag) as max_lag,
       quantile_disc(lag, 0.99) as p99_lag
from lags group by date
"""

DAILY_REPORT = """
with events as (
    select date, time, event, platform, ad_id, client_union_id, campaign_union_id, ad_cost_type, ad_cost, has_video,
           target_audience_count, min(received_at)::date as run_date
    from ad_arrivals group by all)
select date, count(*) as events, count(*) filter (where event = 'view') as views,
       count(*) filter (where event = 'click') as clicks,
       sum(case when event = 'view' and ad_cost_type = 'CPM' then ad_cost / 1000
                when event = 'click' and ad_cost_type = 'CPC' then ad_cost else 0 end) as revenue,
       count(distinct run_date) as runs, max(run_date) as last_run
from events group by date
"""
