select c.id as checkout_id, shipping_region, subtotal as items_subtotal_cents,
    r.tax_region.tax_rate::decimal(16, 4) as tax_rate,
    coalesce(round(subtotal * tax_rate), 0)::bigint as tax_amount_cents
from ${_checkouts} c
left join raw_lookups r on r.kind = 'tax_region' and r.id = c.shipping_region
