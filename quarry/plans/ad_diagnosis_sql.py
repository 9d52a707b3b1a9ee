"""DuckDB SQL stating what the queries of :mod:`quarry.plans.ad_diagnosis` return."""

CHANGE_DRIVERS = """
with days as (select date, lag(date) over (order by date) as earlier from (select distinct date from ad_events)),
fields as (
    select date, event, unnest(['platform', 'ad_id', 'campaign_union_id', 'client_union_id', 'ad_cost_type', 'has_video']) as dimension,
           unnest([platform, ad_id::varchar, campaign_union_id::varchar, client_union_id::varchar, ad_cost_type, has_video::varchar]) as value
    from ad_events),
compared as (
    select days.date, metric, dimension, value,
           count(*) filter (where fields.date = earlier and event || 's' = metric) as before,
           count(*) filter (where fields.date = days.date and event || 's' = metric) as after
    from days join fields on fields.date = days.date or fields.date = earlier
         cross join (values ('views'), ('clicks')) as metrics(metric)
    where earlier is not null
    group by all)
select *, sum(before) over same::bigint as total_before, sum(after) over same::bigint as total_after
from compared
window same as (partition by date, metric, dimension)
qualify row_number() over (partition by date, metric, dimension order by abs(after - before) desc, value nulls last) = 1
"""

FAULT_TRAITS = """
with ads as (
    select ad_id, count(*) filter (where event = 'view') = 0 and count(*) filter (where event = 'click') > 0 as faulty
    from ad_events group by ad_id),
names as (
    select place, name from (values (1, 'date'), (2, 'platform'), (3, 'campaign_union_id'), (4, 'client_union_id'),
                                    (5, 'ad_cost_type'), (6, 'has_video')) as v(place, name)),
chosen as (
    select place as place_1, name as column_1, null as place_2, null as column_2 from names
    union all select a.place, a.name, b.place, b.name from names a join names b on a.place < b.place),
log as (
    select distinct ad_id, [date::varchar, platform, campaign_union_id::varchar, client_union_id::varchar,
                            ad_cost_type, has_video::varchar] as held
    from ad_events),
traits as (
    select distinct ad_id, column_1, held[place_1] as value_1, column_2,
           case when place_2 is not null then held[place_2] end as value_2
    from log cross join chosen)
select column_1, value_1, column_2, value_2, count(*) filter (where faulty) as faulty_ads,
       count(*) filter (where not faulty) as sound_ads,
       (faulty_ads / (select count(*) from ads where faulty)) / (count(*) / (select count(*) from ads)) as lift
from traits join ads using (ad_id) group by all having faulty_ads > 0
"""
