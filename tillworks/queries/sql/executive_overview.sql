with fulfillments as ${fulfillment_performance}
select
    (select avg(is_shipped::int) from fulfillments) as shipped_rate,
    (select avg(hours_to_ship) from fulfillments where is_shipped) as avg_hours_to_ship,
    (select avg((not was_late)::int) from ${shipment_delivery} where is_delivered) as on_time_rate,
    count(*) filter (is_active) as active_campaigns,
    avg(roas) filter (is_active) as avg_active_roas,
    coalesce(sum(attributed_revenue), 0)::decimal(16, 2) as attributed_revenue
from ${campaign_performance}
