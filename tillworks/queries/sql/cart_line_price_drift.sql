select cart_id, line_number::int as line_number, l.sku as product_id, l.quantity,
    (l.unit_price_cents * 0.01)::decimal(16, 2) as unit_price_at_add,
    (p.price * 0.01)::decimal(16, 2) as current_unit_price,
    ((p.price - l.unit_price_cents) * 0.01)::decimal(16, 2) as price_drift,
    (l.quantity * l.unit_price_cents * 0.01)::decimal(16, 2) as line_total,
    l.removed_at is not null as is_removed, l.is_saved_for_later,
    p.sku is not null as is_still_in_catalogue
from (
    select id as cart_id, unnest(cart.line_items) as l,
        generate_subscripts(cart.line_items, 1) as line_number
    from raw_records
    where kind = 'cart'
)
left join raw_products p on p.sku = l.sku
