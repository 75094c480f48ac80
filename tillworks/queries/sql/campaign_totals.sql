select count(*) as campaigns, count(*) filter (is_active) as active_campaigns,
    coalesce(sum(budget), 0)::decimal(16, 2) as campaign_budget,
    coalesce(sum(attributed_revenue), 0)::decimal(16, 2) as campaign_revenue,
    avg(roas) filter (is_active) as avg_active_roas
from ${campaign_performance}
