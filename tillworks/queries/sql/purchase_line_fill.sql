select l.id as purchase_order_item_id, l.purchase_order_id, l.sku as product_id, quantity_ordered,
    quantity_ordered * unit_cost_cents as ordered_value_cents,
    coalesce(sum(r.quantity_received), 0)::bigint as quantity_received,
    (quantity_ordered - coalesce(sum(r.quantity_received), 0))::bigint as quantity_outstanding,
    count(*) filter (r.condition <> 'good') as quality_issue_count,
    coalesce(sum(r.quantity_received), 0) / nullif(quantity_ordered, 0) as fill_rate
from (select id, purchase_line.* from raw_records where kind = 'purchase_line') l
left join (select goods_receipt.* from raw_records where kind = 'goods_receipt') r
    on r.purchase_order_id = l.purchase_order_id and r.sku = l.sku
group by l.id, l.purchase_order_id, l.sku, quantity_ordered, unit_cost_cents
