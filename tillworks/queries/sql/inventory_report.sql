select warehouse_name, region, count(distinct product_id) as skus,
    coalesce(sum(quantity_on_hand), 0)::bigint as on_hand,
    coalesce(sum(available_quantity), 0)::bigint as available,
    count(*) filter (is_below_reorder_point) as below_reorder,
    below_reorder / count(*) as alert_share
from ${inventory_position}
where warehouse_name is not null and region is not null
group by warehouse_name, region
