-- After a load, the table's newest time is that of all copies which the load could see. So a copy
-- is taken exactly if it occurred after every copy of the earlier loads.
with copies as (
    select *,
        (loaded_at >= '2025-04-01')::int + (loaded_at >= '2025-05-01')::int
        + (loaded_at >= '2025-06-01')::int as load_number
    from ${_event_copies}
)
select * exclude (loaded_at, place, load_number)
from copies c
where coalesce(
    occurred_at > (select max(occurred_at) from copies e where e.load_number < c.load_number), true
)
qualify row_number() over (partition by event_id order by place) = 1
