select row_number() over (order by sum(price) desc, sku) as revenue_rank, sku as product_id,
    name as product_name, count(*) as units_sold, (sum(price) * 0.01)::decimal(16, 2) as revenue,
    (round(10000 * sum(price) / nullif(sum(sum(price)) over (), 0)) / 10000)::decimal(16, 4)
        as revenue_share
from ${_items}
where price is not null
group by sku, name
qualify revenue_rank <= 20
