with records as ${_feed_records},
placed as (
    select id as order_id, try_cast(doc ->> 'subtotal' as bigint) as subtotal_cents
    from records
    where target = 'orders'
),
baskets as (
    select doc ->> 'order_id' as order_id, count(*) as items, coalesce(sum(p.price), 0) as cents
    from records
    left join raw_products p on p.sku = (doc ->> 'sku')
    where target = 'items' and (doc ->> 'order_id') is not null
    group by 1
)
select coalesce(o.order_id, b.order_id) as order_id, coalesce(items, 0) as item_count,
    coalesce(cents, 0)::bigint as items_cents, subtotal_cents,
    case
        when o.order_id is null then 'without_order'
        when b.order_id is null then 'without_items'
        when cents = subtotal_cents then 'matched'
        else 'mismatch'
    end as state
from placed o
full join baskets b on b.order_id = o.order_id
