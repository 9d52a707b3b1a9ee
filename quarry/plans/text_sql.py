"""DuckDB SQL for word counts and the search index, over view ``text_lines``."""

WORD_COUNT = r"""
select word, count(*) as count
from (select unnest(regexp_split_to_array(value, '[ \t\n\r\f]+')) as word from text_lines)
where word <> ''
group by word
"""

SEARCH_INDEX = r"""
with words as (
    select path, line_no, lower(unnest(regexp_extract_all(value, '[\p{L}\p{Nd}]+'))) as word from text_lines),
files as (select word, count(distinct path) as files from words group by word)
select word, path, count(*) as occurrences, count(distinct line_no) as lines, min(line_no) as first_line,
       count(*) * ln((select count(distinct path) from text_lines) / any_value(files)) as score
from words join files using (word) group by word, path
"""
