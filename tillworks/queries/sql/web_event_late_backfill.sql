with merged as ${web_event_incremental_merge},
differing as (select * from ${web_event_full_refresh} except select * from merged)
select d.event_id, if(m.event_id is null, 'missing', 'stale') as problem,
    m.occurred_at as stored_occurred_at, d.occurred_at, d.event_date
from differing d
left join merged m on m.event_id = d.event_id
