with s as (select id, date_trunc('hour', started_at) as batch_hour from raw_sessions),
c as (
    select r.id, batch_hour from raw_records r left join s on s.id = r.cart.session_id
    where kind = 'cart'
),
k as (select r.id, batch_hour from raw_checkouts r left join c on c.id = r.cart_id),
placed as (
    select batch_hour, 'session' as what from s
    union all select batch_hour, 'event' from raw_web_events e left join s on s.id = e.session_id
    union all select batch_hour, 'cart' from c
    union all select batch_hour, 'checkout' from k
    union all
    select batch_hour, 'attempt' from raw_payment_attempts a left join k on k.id = a.checkout_id
    union all
    select batch_hour, 'paid' from k
    where id in (select checkout_id from raw_payment_attempts where status = 'captured')
)
select batch_hour,
    count(*) filter (what = 'session') as sessions,
    count(*) filter (what = 'event') as web_events,
    count(*) filter (what = 'cart') as carts,
    count(*) filter (what = 'checkout') as checkouts,
    count(*) filter (what = 'attempt') as payment_attempts,
    count(*) filter (what = 'paid') as paid_checkouts,
    100 * paid_checkouts / nullif(checkouts, 0) as conversion_pct
from placed
group by batch_hour
