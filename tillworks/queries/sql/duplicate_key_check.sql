with keyed(check_name, key_value, second_value) as (
    select 'order_unique', id, null::varchar from raw_orders
    union all select 'item_unique', id, null from raw_items
    union all select 'event_unique', id, null from raw_web_events
    union all
    select 'loyalty_customer_unique', loyalty_account.customer_id, null from raw_records
    where kind = 'loyalty_account'
    union all
    select 'checkout_coupon_unique', id, r.coupon_id from raw_checkouts, unnest(redemptions) u(r)
    union all
    select 'review_voter_unique', id, v.customer_id from raw_records, unnest(review.votes) u(v)
    where kind = 'review'
)
select *, count(*) as occurrences
from keyed
where key_value is not null
group by all
having count(*) > 1
