"""DuckDB SQL for the passenger queries, over view ``passengers``."""

SURVIVAL_COUNTS = "select Survived, count(*) as count from passengers group by Survived"

DESCRIBE = """
select 'Age' as "column", count(Age) as count, avg(Age) as mean, stddev_samp(Age) as stddev,
       min(Age) as min, max(Age) as max
from passengers
union all
select 'Fare', count(Fare), avg(Fare), stddev_samp(Fare), min(Fare), max(Fare) from passengers
"""

FEATURES = """
select PassengerId, Survived, Pclass, Sex,
       coalesce(Age, (select round_even(avg(Age), 0) from passengers)) as Age,
       SibSp, Parch, Fare, coalesce(Embarked, 'S') as Embarked,
       SibSp + Parch as Family_Size,
       case when SibSp + Parch = 0 then 1 else 0 end as Alone
from passengers
"""

CATEGORY_INDEX = """
with long as (
    select 'Sex' as "column", Sex as value from passengers
    union all
    select 'Embarked', coalesce(Embarked, 'S') from passengers),
counts as (select "column", value, count(*) as count from long group by 1, 2)
select "column", value, count,
       cast(row_number() over (partition by "column" order by count desc, value) - 1 as double) as index
from counts
"""

CLEANED = """
select PassengerId, Survived, Pclass,
       coalesce(Age, (select avg(Age) from passengers)) as Age,
       SibSp, Parch, Embarked, SibSp + Parch + 1 as FamilySize,
       Sex = 'male' as M, Sex = 'female' as W
from passengers
"""

STRATIFIED_SETS = """
with placed as (
    select PassengerId, Survived, count(*) over (partition by Survived) as n,
           row_number() over (partition by Survived order by md5('42:' || PassengerId)[:8], PassengerId) - 1 as position
    from passengers)
select PassengerId, Survived, case when position < n * 7 // 10 then 'train' else 'test' end as split,
       case when position < n * 7 // 10 then (position % 3)::int end as fold
from placed
"""
