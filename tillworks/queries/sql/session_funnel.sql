with chains as (
    select r.cart.session_id as session_id, k.id as checkout_id, a.status
    from raw_records r
    left join raw_checkouts k on k.cart_id = r.id
    left join raw_payment_attempts a on a.checkout_id = k.id
    where r.kind = 'cart'
),
known_devices as (select d.id, d.device_type from raw_customers, unnest(devices) u(d))
select session_id, referrer_source,
    coalesce((select max(d.device_type) from known_devices d where d.id = s.device_id), 'unknown')
        as device_type,
    has_product_view, has_search, has_add_to_cart,
    exists (select 1 from chains c where c.session_id = s.session_id) as has_cart,
    exists (select 1 from chains c where c.session_id = s.session_id and checkout_id is not null)
        as has_checkout,
    exists (select 1 from chains c where c.session_id = s.session_id and status = 'captured')
        as is_paid
from ${session_facts} s
