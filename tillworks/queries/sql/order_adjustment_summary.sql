select order_id, count(*) as adjustment_count, sum(amount_cents)::bigint as total_adjustment_cents,
    (sum(amount_cents) * 0.01)::decimal(16, 2) as total_adjustment,
    count(*) filter (adjustment_type in ('discount', 'goodwill_credit')) as credit_count,
    count(*) filter (adjustment_type in ('price_correction', 'tax_correction')) as correction_count
from (select order_adjustment.* from raw_records where kind = 'order_adjustment')
group by order_id
