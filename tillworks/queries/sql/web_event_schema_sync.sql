with copies as (select *, loaded_at < '2025-05-01' as is_first_load from ${_event_copies})
select event_id, session_id, event_type, if(is_first_load, null, search_query) as search_query,
    occurred_at, event_date
from copies
where is_first_load
    or coalesce(occurred_at > (select max(occurred_at) from copies where is_first_load), true)
qualify row_number() over (partition by event_id order by place) = 1
