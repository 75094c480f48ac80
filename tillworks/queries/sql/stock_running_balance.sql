with recursive moves as materialized (
    select id, warehouse_id, sku, occurred_at, coalesce(quantity_delta, 0) as delta,
        row_number() over (partition by warehouse_id, sku order by occurred_at, id) as step,
        count(*) over (partition by warehouse_id, sku) as steps
    from (select id, stock_move.* from raw_records where kind = 'stock_move')
    where warehouse_id is not null and sku is not null and occurred_at is not null
),
replayed as (
    select *, 0::bigint as previous, greatest(delta, 0) as balance from moves where step = 1
    union all
    select m.*, r.balance, greatest(r.balance + m.delta, 0)
    from replayed r
    join moves m on m.warehouse_id = r.warehouse_id and m.sku = r.sku and m.step = r.step + 1
)
select id as move_id, warehouse_id, sku as product_id, occurred_at,
    balance - previous as applied_delta, balance, step = steps as is_latest
from replayed
