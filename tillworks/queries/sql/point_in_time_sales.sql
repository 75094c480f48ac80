select i.id as order_item_id, i.order_id, i.sku as product_id, o.customer as customer_id,
    o.ordered_at, p.valid_from as product_valid_from, p.product_price as price_at_sale,
    (i.price * 0.01)::decimal(16, 2) as current_price,
    (current_price - p.product_price)::decimal(16, 2) as price_change,
    a.account_id, a.account_status, a.account_type
from ${_items} i
join ${_orders} o on o.id = i.order_id
left join ${products_snapshot} p
    on p.product_id = i.sku and p.valid_from <= o.ordered_at
    and o.ordered_at < coalesce(p.valid_to, 'infinity')
left join ${customer_accounts_snapshot} a
    on a.customer_id = o.customer and a.valid_from <= o.ordered_at
    and o.ordered_at < coalesce(a.valid_to, 'infinity')
qualify row_number() over (partition by i.id order by a.account_id) = 1
