with orders as (
    select distinct on (purchase_order.id) purchase_order.* from raw_side_records
    where kind = 'purchase_order' and purchase_order.id is not null
    order by record_id
),
suppliers as (
    select distinct on (supplier.id) supplier.* from raw_side_lookups
    where kind = 'supplier' and supplier.id is not null
    order by record_id
),
arrivals as (
    select goods_receipt.purchase_order_id, min(goods_receipt.received_at) as arrived_at
    from raw_records
    where kind = 'goods_receipt'
    group by all
)
select o.supplier_id, s.name as supplier_name, count(distinct o.id) as purchase_orders,
    count(l.purchase_order_item_id) as line_count,
    coalesce(sum(l.quantity_ordered), 0)::bigint as quantity_ordered,
    coalesce(sum(l.quantity_received), 0)::bigint as quantity_received,
    coalesce(sum(l.ordered_value_cents), 0)::bigint as ordered_value_cents,
    coalesce(sum(l.quality_issue_count), 0)::bigint as quality_issue_count,
    sum(l.quantity_received) / nullif(sum(l.quantity_ordered), 0) as fill_rate,
    count(distinct o.id) filter (arrived_at is not null) as arrived_orders,
    count(distinct o.id) filter (arrived_at > o.expected_at) as late_orders
from orders o
left join suppliers s on s.id = o.supplier_id
left join ${purchase_line_fill} l on l.purchase_order_id = o.id
left join arrivals a on a.purchase_order_id = o.id
group by o.supplier_id, s.name
