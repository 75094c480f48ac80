select dimension, dimension_value, count(*) as attempts, avg(is_successful::int) as success_rate,
    sum(captured_amount)::decimal(16, 2) as captured_amount,
    count(*) filter (has_chargeback) as chargebacks
from (
    select *, unnest(['overall', 'method', 'status', 'decline_reason']) as dimension,
        unnest(['all', method_type, attempt_status, if(is_declined, decline_reason, null)])
            as dimension_value
    from ${payment_facts}
)
where dimension_value is not null
group by all
