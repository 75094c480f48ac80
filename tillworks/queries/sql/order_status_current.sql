select order_id, status as current_status, count(*) over log as status_change_count,
    min(occurred_at) over log as first_status_at, max(occurred_at) over log as last_status_at,
    status = 'cancelled' as is_cancelled
from (select id, order_status.* from raw_records where kind = 'order_status')
where order_id in (select id from raw_orders)
window log as (partition by order_id)
qualify row_number() over (partition by order_id order by occurred_at desc nulls last, id desc) = 1
