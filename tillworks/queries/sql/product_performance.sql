with sold as (
    select sku as product_id, name as product_name, count(distinct order_id) as order_count,
        count(*) as units_sold, (sum(price) * 0.01)::decimal(16, 2) as revenue,
        (sum(cost) * 0.01)::decimal(16, 2) as total_supply_cost,
        (round(10000 * (sum(price) - sum(cost)) / nullif(sum(price), 0)) / 10000)::decimal(16, 4)
            as margin_pct
    from ${_items}
    group by all
)
select * from sold left join ${product_ratings} using (product_id)
