select checkout_id, items_subtotal_cents, tax_amount_cents, shipping_cost_cents,
    discount as discount_amount_cents, refunded as refunded_amount_cents,
    fees as processing_fee_cents, gross as gross_revenue_cents, gross - fees as net_revenue_cents
from ${_checkouts}
join ${checkout_tax} on checkout_id = id
where status = 'completed'
