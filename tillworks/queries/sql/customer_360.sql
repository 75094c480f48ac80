with states as (
    select * from raw_extracts
    where kind = 'account' and warehouse_id = '' and updated_at is not null
    qualify row_number() over (partition by entity_id order by updated_at desc, extracted_at) = 1
),
accounts as (
    select * from states qualify entity_id = min(entity_id) over (partition by customer_id)
),
reviews as (select review.* from raw_records where kind = 'review')
select c.id as customer_id, c.name as customer_name, acquisition_channel, account_status,
    account_type, orders as count_lifetime_orders, (spend * 0.01)::decimal(16, 2) as lifetime_spend,
    (round(spend / orders) / 100)::decimal(16, 2) as avg_order_value,
    date '2025-06-16' - last_date as days_since_last_order,
    (select count(*) from raw_records r where r.kind = 'ticket' and r.ticket.customer_id = c.id)
        as support_ticket_count,
    (select count(*) from reviews r where r.customer_id = c.id) as review_count,
    (
        select round(100 * sum(rating) / nullif(count(rating), 0)) / 100
        from reviews r where r.customer_id = c.id
    )::decimal(16, 2) as avg_rating_given
from ${_customer_spend} c
left join accounts a on a.customer_id = c.id
