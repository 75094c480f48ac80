select c.id as campaign_id, name as campaign_name, is_active,
    (budget_cents * 0.01)::decimal(16, 2) as budget, count(checkout_id) as attributed_checkouts,
    count(distinct a.customer_id) as attributed_customers,
    (coalesce(sum(gross), 0) * 0.01)::decimal(16, 2) as attributed_revenue,
    (round(10000 * coalesce(sum(gross), 0) / nullif(budget_cents, 0)) / 10000)::decimal(16, 4)
        as roas
from (select id, campaign.* from raw_lookups where kind = 'campaign') c
left join ${last_touch_attribution} a on a.campaign_id = c.id
left join ${_checkouts} k on k.id = a.checkout_id
group by c.id, name, is_active, budget_cents
