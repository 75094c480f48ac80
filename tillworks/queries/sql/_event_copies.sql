-- Each delivery of an event in the shape of the fact. The copy with the lowest place wins.
select e.id as event_id, e.session_id, nullif(s.customer_id, '') as customer_id,
    nullif(e.product_sku, '') as product_id, e.event_type, e.page_url,
    nullif(e.search_query, '') as search_query, e.occurred_at, e.occurred_at::date as event_date,
    s.is_authenticated, e.loaded_at,
    row_number() over (
        partition by e.id
        order by e.occurred_at desc, e.loaded_at desc, e.session_id desc nulls last,
            e.product_sku desc nulls last, e.event_type desc nulls last,
            e.page_url desc nulls last, e.search_query desc nulls last
    ) as place
from raw_web_events e
left join raw_sessions s on s.id = e.session_id
