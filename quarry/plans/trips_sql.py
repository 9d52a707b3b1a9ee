"""DuckDB SQL for the trip queries, over views ``taxi_trips`` and
``taxi_cars``.  Local times use the fixed UTC+3 offset of the defaults."""

_LOCAL_START = "((trip_start_timestamp at time zone 'UTC') + interval 3 hour)"
_LOCAL_END = "((trip_end_timestamp at time zone 'UTC') + interval 3 hour)"

TRIP_COUNT = "select count(*) as count from taxi_trips"

MILES_TOTAL_CORRELATION = """
select case when stddev_samp(trip_miles) > 0 and stddev_samp(trip_total) > 0
            then covar_samp(trip_miles, trip_total) / (stddev_samp(trip_miles) * stddev_samp(trip_total)) end as corr,
       covar_samp(trip_miles, trip_total) as cov
from taxi_trips where trip_miles is not null and trip_total is not null
"""

DESCRIBE = """
select 'trip_total' as "column", count(trip_total) as count, avg(trip_total) as mean,
       stddev_samp(trip_total) as stddev, min(trip_total) as min, max(trip_total) as max
from taxi_trips
union all
select 'trip_miles', count(trip_miles), avg(trip_miles), stddev_samp(trip_miles),
       min(trip_miles), max(trip_miles)
from taxi_trips
"""

RAREST_PAYMENT = """
select payment_type, count(*) as count from taxi_trips group by payment_type
order by count, payment_type nulls last limit 1
"""

BUSIEST_TAXI = """
select taxi_id, count(*) as count from taxi_trips group by taxi_id
order by count desc, taxi_id nulls last limit 1
"""

PAYMENT_AVERAGES = """
select avg(trip_seconds) as avg_trip_seconds, avg(trip_miles) as avg_trip_miles,
       avg(fare) as avg_fare, avg(tips) as avg_tips, avg(trip_total) as avg_trip_total
from taxi_trips where payment_type = 'Cash'
"""

HIGH_MILEAGE_TAXIS = """
select count(*) as count from (
    select taxi_id, sum(trip_miles) as miles from taxi_trips group by taxi_id)
where miles > 1000
"""

LONGEST = """
select trip_seconds, trip_miles from taxi_trips where trip_seconds is not null
order by trip_seconds desc, trip_miles desc nulls last limit 1
"""

MEAN_TAXI_REVENUE = """
select avg(total) as avg_taxi_total from (
    select taxi_id, sum(trip_total) as total from taxi_trips
    where taxi_id is not null group by taxi_id)
"""

PEAK_HOUR = f"""
select hour({_LOCAL_START}) as hour, count(*) as count from taxi_trips
group by 1 order by count desc, hour nulls last limit 1
"""

COUNT_IN_HOURS = f"""
select count(*) as count from taxi_trips
where hour({_LOCAL_START}) >= 6 and hour({_LOCAL_START}) < 12
"""

TOP_TIP_DATES = f"""
select cast({_LOCAL_END} as date) as date, sum(tips) as tips_total from taxi_trips
group by 1 order by tips_total desc nulls last, date nulls last limit 3
"""

BUSIEST_DATE = f"""
select cast({_LOCAL_START} as date) as date, count(*) as count from taxi_trips
group by 1 order by count desc, date nulls last limit 1
"""

HOURLY_PROFILE = f"""
select cast({_LOCAL_START} as date) as date, hour({_LOCAL_START}) as hour,
       count(*) as trips, sum(trip_total) as trip_total
from taxi_trips group by 1, 2
"""

EARNINGS_SUMMARY = """
select taxi_id, count(*) as trips, coalesce(sum(trip_miles), 0) as miles,
       sum(fare) as fare_total, coalesce(sum(tips), 0) as tips, sum(trip_total) as trip_total
from taxi_trips group by taxi_id
"""

TOP_MAKE = """
select case when strpos(car_model, ' ') > 0 then substr(car_model, 1, strpos(car_model, ' ') - 1)
            else car_model end as make,
       count(*) as count
from taxi_cars group by 1 order by count desc, make nulls last limit 1
"""

TOP_CAR_MODEL = """
select c.car_model, count(*) as count
from taxi_trips t join taxi_cars c on t.taxi_id = c.taxi_id
group by c.car_model order by count desc, c.car_model nulls last limit 1
"""

MAKE_SHARE = """
select make, trips, trips / sum(trips) over () as share from (
    select case when strpos(c.car_model, ' ') > 0
                then substr(c.car_model, 1, strpos(c.car_model, ' ') - 1)
                else c.car_model end as make,
           count(*) as trips
    from taxi_trips t join taxi_cars c on t.taxi_id = c.taxi_id
    group by 1)
"""

QUALITY_FLAGS = """
select * from (
    select taxi_id, count(*) as trips,
           count(*) filter (where trip_seconds = 0) as zero_seconds,
           count(*) filter (where trip_end_timestamp is null) as missing_end,
           count(*) filter (where trip_miles > 1000) as absurd_miles
    from taxi_trips group by taxi_id)
where zero_seconds + missing_end + absurd_miles > 0
"""

CAR_MODEL_NORMALISED = """
select lower(trim(c.car_model)) as model, count(*) as trips, count(distinct c.car_model) as spellings
from taxi_trips t join taxi_cars c on t.taxi_id = c.taxi_id
group by 1
"""

SHIFTS = """
with trips as (
    select taxi_id, trip_start_timestamp as s, greatest(trip_start_timestamp, trip_end_timestamp) as e,
           trip_seconds, trip_total
    from taxi_trips where taxi_id is not null),
marked as (
    select *, max(e) over (partition by taxi_id order by s
                           range between unbounded preceding and interval 1 microsecond preceding) as free_since
    from trips),
numbered as (
    select *, count(distinct case when free_since is null or s > free_since + interval 4 hour then s end)
              over (partition by taxi_id order by s) as shift
    from marked)
select taxi_id, min(s) as shift_start, max(e) as shift_end, count(*) as trips,
       coalesce(sum(trip_seconds), 0)::bigint as driving_seconds, sum(trip_total) as takings
from numbered group by taxi_id, shift
"""

INTAKE = """
with numbered as (
    select *, row_number() over (partition by taxi_id, trip_start_timestamp, trip_end_timestamp, trip_seconds, trip_miles,
                                              fare, tips, trip_total, payment_type) as copy
    from taxi_trips)
select * exclude (copy),
       list_filter([
           case when copy > 1 then 'repeated' end,
           case when taxi_id is null then 'no_taxi' end,
           case when taxi_id is not null and not exists (from taxi_cars c where c.taxi_id = t.taxi_id) then 'unknown_taxi' end,
           case when trip_start_timestamp is null or trip_end_timestamp is null or trip_seconds is null or trip_miles is null
                     or fare is null or tips is null or trip_total is null or payment_type is null then 'incomplete' end,
           case when trip_end_timestamp < trip_start_timestamp then 'ends_early' end,
           case when trip_miles * 3600 > trip_seconds * 100 then 'too_fast' end], lambda x: x is not null) as faults
from numbered t
"""
