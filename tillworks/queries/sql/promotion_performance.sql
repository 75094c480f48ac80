select promotion_id, promotion.name as promotion_name, promotion.promotion_type as promotion_type,
    count(*) as redemption_count, count(distinct nullif(customer_id, '')) as redeeming_customers,
    (sum(redemption.discount_amount_cents) * 0.01)::decimal(16, 2) as total_discount_given,
    (coalesce(sum(gross) filter (status = 'completed'), 0) * 0.01)::decimal(16, 2)
        as attributed_revenue
from ${_redemptions}
group by all
