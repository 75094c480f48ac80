select date_trunc('month', completed_at)::date as month, count(*) as checkout_count,
    (sum(subtotal) * 0.01)::decimal(16, 2) as items_subtotal,
    (sum(discount) * 0.01)::decimal(16, 2) as discount_amount,
    (sum(refunded) * 0.01)::decimal(16, 2) as refunded_amount,
    (sum(fees) * 0.01)::decimal(16, 2) as processing_fee,
    (sum(gross) * 0.01)::decimal(16, 2) as gross_revenue,
    (sum(gross - fees) * 0.01)::decimal(16, 2) as net_revenue,
    (round(10000 * sum(gross - fees) / nullif(sum(gross), 0)) / 10000)::decimal(16, 4)
        as net_margin_pct
from ${_checkouts}
where status = 'completed'
group by 1
