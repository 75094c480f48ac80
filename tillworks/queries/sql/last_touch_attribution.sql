select c.id as checkout_id, c.customer_id, campaign_id, channel, occurred_at as touch_at,
    started_at as checkout_started_at, date_sub('hour', occurred_at, started_at) as hours_to_convert
from raw_checkouts c
join (select id, marketing_event.* from raw_records where kind = 'marketing_event') t
    on t.customer_id = c.customer_id
    and occurred_at between started_at - interval 168 hour and started_at
where status = 'completed' and c.customer_id <> '' and event_type in ('click', 'clicked')
qualify row_number() over (partition by c.id order by occurred_at desc, t.id desc) = 1
