select checkout_id, campaign_id, channel, hours_to_convert,
    (coalesce(gross, 0) * 0.01)::decimal(16, 2) as attributed_revenue
from ${last_touch_attribution}
join ${_checkouts} on id = checkout_id
