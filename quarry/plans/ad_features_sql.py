"""DuckDB SQL for the per-ad feature rows, over view ``ad_events``."""

_FIRST = "(time, target_audience_count)"

AD_FEATURES_SPLIT = f"""
select ad_id,
       arg_min(target_audience_count, {_FIRST}) as target_audience_count,
       arg_min(has_video, {_FIRST}) as has_video,
       cast(arg_min(ad_cost_type, {_FIRST}) = 'CPM' as integer) as is_cpm,
       cast(arg_min(ad_cost_type, {_FIRST}) = 'CPC' as integer) as is_cpc,
       arg_min(ad_cost, {_FIRST}) as ad_cost,
       count(distinct date) as day_count,
       count(*) filter (where event = 'click') / nullif(count(*) filter (where event = 'view'), 0) as ctr,
       case when cast(concat('0x', substr(md5(concat('42:', cast(ad_id as varchar))), 1, 8)) as bigint)
                 / 4294967296 < 0.75 then 'train' else 'test' end as split
from ad_events group by ad_id
"""
