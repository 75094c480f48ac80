with counts as (
    select dimension, dimension_value, count(*) as total, count(*) as sessions,
        count(*) filter (has_product_view) as product_views, count(*) filter (has_cart) as carts,
        count(*) filter (has_checkout) as checkouts, count(*) filter (is_paid) as paid
    from (
        select *, unnest(['overall', 'device', 'channel']) as dimension,
            unnest(['all', device_type, referrer_source]) as dimension_value
        from ${session_funnel}
    )
    where dimension_value is not null
    group by all
)
select dimension, dimension_value, stage, session_count,
    (round_even(1000 * session_count / total, 0) / 10)::decimal(4, 1) as pct_of_sessions
from counts
unpivot (session_count for stage in (sessions, product_views, carts, checkouts, paid))
