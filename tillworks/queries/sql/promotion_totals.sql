select count(*) as promotions, coalesce(sum(redemption_count), 0)::bigint as redemptions,
    coalesce(sum(total_discount_given), 0)::decimal(16, 2) as discount_given,
    coalesce(sum(attributed_revenue), 0)::decimal(16, 2) as promotion_revenue
from ${promotion_performance}
