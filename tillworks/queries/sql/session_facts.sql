select s.id as session_id, nullif(customer_id, '') as customer_id,
    nullif(device_id, '') as device_id,
    started_at, referrer_source, is_authenticated,
    date_sub('second', started_at, ended_at) as duration_seconds, count(e.id) as event_count,
    count(*) filter (event_type = 'product_view') > 0 as has_product_view,
    count(*) filter (event_type = 'search') > 0 as has_search,
    count(*) filter (event_type = 'add_to_cart') > 0 as has_add_to_cart
from raw_sessions s
left join raw_web_events e on e.session_id = s.id
group by all
