with levels as (
    select * from raw_extracts
    where kind = 'stock_level'
    qualify extracted_at = max(extracted_at) over (partition by warehouse_id, entity_id)
),
held as (
    select warehouse_id, sku, sum(quantity) as quantity
    from (select reservation.* from raw_records where kind = 'reservation')
    where status = 'held'
    group by all
)
select l.warehouse_id, entity_id as product_id, p.name as product_name,
    w.warehouse.name as warehouse_name, w.warehouse.region as region, quantity_on_hand,
    reorder_point, coalesce(h.quantity, 0)::bigint as held_quantity,
    quantity_on_hand - held_quantity as available_quantity,
    quantity_on_hand <= reorder_point as is_below_reorder_point
from levels l
left join held h on h.warehouse_id = l.warehouse_id and h.sku = l.entity_id
left join raw_products p on p.sku = l.entity_id
left join raw_lookups w on w.kind = 'warehouse' and w.id = l.warehouse_id
