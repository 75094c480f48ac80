select dimension, dimension_value, count(*) as checkouts,
    sum(attributed_revenue)::decimal(16, 2) as attributed_revenue,
    avg(hours_to_convert) as avg_hours
from (
    select *, unnest(['overall', 'channel', 'hours_bin']) as dimension,
        unnest(['all', channel, least(1 + hours_to_convert * 20 // 168, 20)::varchar])
            as dimension_value
    from ${attributed_checkouts}
)
where dimension_value is not null
group by all
