"""DuckDB SQL stating what each ad query returns.

Each constant reads a view named ``ad_events``.  Tests compare its rows with
those of the DataFrame query in :mod:`quarry.plans.ads`.
"""

DAILY_ACTIVITY = """
select date,
       count(*) as count_events,
       count(*) filter (where event = 'view') as count_views,
       count(*) filter (where event = 'click') as count_clicks
from ad_events group by date
"""

UNIQUE_COUNTS = """
select count(distinct ad_id) as ad_id_uniqueCount,
       count(distinct campaign_union_id) as campaign_id_uniqueCount
from ad_events
"""

ACTIVITY_ON_DAY = """
select ad_id,
       count(*) as total_interactions,
       count(*) filter (where event = 'view') as total_views,
       count(*) filter (where event = 'click') as total_clicks
from ad_events where date = date '2021-03-19'
group by ad_id
order by total_interactions desc, ad_id
"""

PLATFORM_DAILY = """
select date, platform,
       count(*) filter (where event = 'view') as count_views,
       count(*) filter (where event = 'click') as count_clicks
from ad_events group by date, platform
"""

DRILLDOWN = """
select date, platform,
       count(*) filter (where event = 'click') as count_clicks,
       count(*) filter (where event = 'view') as count_views
from ad_events where ad_id = 70417
group by date, platform
"""

TOP_CLICKED_HISTORY = """
select date, ad_id, count(*) as count_events
from ad_events
where ad_id in (
    select ad_id from ad_events
    where date = date '2021-03-19' and event = 'click'
    group by ad_id
    order by count(*) desc, ad_id
    limit 10)
group by date, ad_id
"""

TOP_CTR = """
select ad_id, count_clicks, count_views, count_clicks / count_views as CTR
from (select ad_id,
             count(*) filter (where event = 'click') as count_clicks,
             count(*) filter (where event = 'view') as count_views
      from ad_events group by ad_id)
where count_clicks > 0 and count_views > 0
order by CTR desc, ad_id
limit 10
"""

CTR_SUMMARY = """
select avg(ctr) as ctr_mean, quantile_cont(ctr, 0.5) as ctr_median
from (select count(*) filter (where event = 'click') / count(*) filter (where event = 'view') as ctr
      from ad_events group by ad_id
      having count(*) filter (where event = 'click') > 0
         and count(*) filter (where event = 'view') > 0)
"""

NEVER_VIEWED = """
select ad_id, coalesce(list(distinct platform order by platform) filter (where platform is not null), []) as platforms_list,
       count(*) as number_misclicks
from ad_events group by ad_id having count(*) filter (where event = 'view') = 0
"""

NEVER_VIEWED_EVENTS = """
select time at time zone 'UTC' as time, ad_cost, ad_cost_type, platform, target_audience_count,
       client_union_id, campaign_union_id, has_video
from ad_events qualify count(*) filter (where event = 'view') over (partition by ad_id) = 0
"""

_GROUP_CTR = """
(select ad_id, has_video, platform,
        count(*) filter (where event = 'click') / count(*) filter (where event = 'view') as ctr
 from ad_events group by ad_id, has_video, platform
 having count(*) filter (where event = 'view') > 0)
"""

CTR_BY_VIDEO = f"""
select has_video, avg(ctr) as ctr_avg, quantile_cont(ctr, 0.5) as ctr_median
from {_GROUP_CTR} group by has_video
"""

CTR_BY_VIDEO_PLATFORM = f"""
select has_video, platform, avg(ctr) as ctr_avg, quantile_cont(ctr, 0.5) as ctr_median
from {_GROUP_CTR} group by has_video, platform
"""

CTR_QUANTILE = """
select quantile_cont(ctr, 0.95) as q95
from (select count(*) filter (where event = 'click') / count(*) filter (where event = 'view') as ctr
      from ad_events where date = date '2021-03-19'
      group by ad_id
      having count(*) filter (where event = 'view') > 0)
"""

DAILY_REVENUE = """
select date,
       sum(case when event = 'view' and ad_cost_type = 'CPM' then ad_cost / 1000
                when event = 'click' and ad_cost_type = 'CPC' then ad_cost
                else 0 end) as profit
from ad_events group by date
order by profit desc, date
"""

_SHARES = """
       count(*) filter (where platform = 'ios') / nullif(count(platform), 0) as ios,
       count(*) filter (where platform = 'android') / nullif(count(platform), 0) as android,
       count(*) filter (where platform = 'web') / nullif(count(platform), 0) as web
"""

PLATFORM_SHARE = f"""
select ios, android, web, ios + android + web as checkTotal
from (select {_SHARES} from ad_events where event = 'view')
"""

PLATFORM_SHARE_DAILY = f"""
select date, ios, android, web, ios + android + web as checkTotal
from (select date, {_SHARES} from ad_events where event = 'view' group by date)
"""

FIRST_EVENT_CLICK = """
select ad_id, platform, 'click' as first_event
from ad_events
group by ad_id, platform
having arg_min(event, (time, case event when 'click' then 0 when 'view' then 1 else 2 end, event)) = 'click'
"""

FIRST_EVENT_CLICK_COUNT = f"""
select count(distinct ad_id) as countBugs from ({FIRST_EVENT_CLICK})
"""

CAMPAIGN_CTR_RANK = """
select campaign_union_id, views, clicks, clicks / views as ctr
from (select campaign_union_id,
             count(*) filter (where event = 'view') as views,
             count(*) filter (where event = 'click') as clicks
      from ad_events group by campaign_union_id)
where views >= 1000
order by ctr desc, campaign_union_id
limit 20
"""

DAILY_TOP_AD = """
with per_pair as (
    select date, ad_id, count(*) as events,
           count(*) filter (where event = 'click') as clicks
    from ad_events group by date, ad_id),
ranked as (
    select *, row_number() over (partition by date order by events desc, ad_id) as rn,
           sum(events) over (partition by date) as day_events
    from per_pair)
select date, ad_id, events, clicks, events / day_events as share
from ranked where rn = 1
"""

_REVENUE = """case when event = 'view' and ad_cost_type = 'CPM' then ad_cost / 1000
                    when event = 'click' and ad_cost_type = 'CPC' then ad_cost else 0 end"""

CAMPAIGN_DAILY_SUMMARY = f"""
select date, campaign_union_id,
       count(*) filter (where event = 'view') as views,
       count(*) filter (where event = 'click') as clicks,
       count(*) filter (where event = 'click') / nullif(count(*) filter (where event = 'view'), 0) as ctr,
       sum({_REVENUE}) as revenue
from ad_events group by date, campaign_union_id
"""

CLIENT_REVENUE = f"""
select client_union_id, count(distinct ad_id) as ads, count(distinct date) as days,
       sum({_REVENUE}) as revenue
from ad_events group by client_union_id
"""

EVENTS = """
select date, time at time zone 'UTC' as time, event, platform, ad_id, client_union_id, campaign_union_id,
       ad_cost_type, ad_cost, has_video, target_audience_count
from ad_events
"""

REVENUE_BY_DATE = f"""
select date, sum({_REVENUE}) as profit from ad_events group by date
"""

DUPLICATE_EVENTS = """
select date, sum(copies) as events, count(*) as distinct_events, sum(copies) - count(*) as repeated_rows
from (select date, time, event, platform, ad_id, client_union_id, campaign_union_id,
             ad_cost_type, ad_cost, has_video, target_audience_count, count(*) as copies
      from ad_events group by all)
group by date
"""

HOURLY_ACTIVITY = """
select hour(time at time zone 'UTC') as hour,
       count(*) as count_events,
       count(*) filter (where event = 'view') as count_views,
       count(*) filter (where event = 'click') as count_clicks
from ad_events group by 1
"""

PLATFORM_CTR_DAILY = """
select date, platform,
       count(*) filter (where event = 'view') as count_views,
       count(*) filter (where event = 'click') as count_clicks,
       count(*) filter (where event = 'click') / nullif(count(*) filter (where event = 'view'), 0) as ctr
from ad_events group by date, platform
"""

LOGGING_DATE_MISMATCH = """
select date, count(*) as events,
       count(*) filter (where cast(time at time zone 'UTC' as date) <> date) as mismatched,
       max(case when date > cast(time at time zone 'UTC' as date)
                then (epoch_us(cast(date as timestamp)) - epoch_us(time at time zone 'UTC')) // 1000000
           end)::bigint as max_delay_seconds
from ad_events group by date
"""

SPIKE_DAYS = """
with per_pair as (
    select date, ad_id, count(*) as events, count(*) filter (where event = 'click') as clicks
    from ad_events group by date, ad_id),
medians as (select date, quantile_cont(events, 0.5) as day_median_events from per_pair group by date)
select p.date, p.ad_id, p.events, p.clicks, m.day_median_events, p.events / m.day_median_events as ratio
from per_pair p join medians m on p.date = m.date
where p.events >= 20 * m.day_median_events and p.events >= 100
"""

VIEW_MILESTONES = """
with views as (
    select ad_id, time, row_number() over (partition by ad_id order by time) as milestone,
           min(time) over (partition by ad_id) as first_view
    from ad_events where event = 'view')
select ad_id, milestone::int as milestone, time at time zone 'UTC' as reached_at, (epoch_us(time) - epoch_us(first_view)) / 1e6 as seconds,
       (select count(*) from ad_events c where c.ad_id = v.ad_id and event = 'click' and c.time <= v.time) as clicks
from views v where milestone in (1, 10, 100, 1000)
"""
