"""DuckDB SQL for the staff queries, over views ``employee``,
``company`` and ``office``."""

FULL_NAME = "select id, concat(name, ' ', coalesce(surname, '')) as fio from employee"

SALARY_STATS = """
select count(*) as count, max(salary) as max_salary, min(salary) as min_salary,
       avg(salary) as avg_salary
from employee
"""

SALARY_BAND_COUNTS = """
select count(*) filter (where salary > 5000) as above_5000,
       count(*) filter (where salary > 5000 and salary < 8000) as between_5000_8000,
       count(*) filter (where salary >= 8000 or salary <= 5000) as outside_5000_8000
from employee
"""

NAME_FILTER_COUNTS = """
select count(*) filter (where name = 'Tom') as name_tom,
       count(*) filter (where name in ('Tom', 'Mark', 'Kate')) as name_in_list,
       count(*) filter (where name like 'A%') as starts_with_a,
       count(*) filter (where name like 'A___') as a_four_letters,
       count(*) filter (where length(name) = 4) as four_chars
from employee
"""
