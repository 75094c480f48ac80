with changes as (
    select * from raw_extracts
    where kind = 'stock_level'
    window copies as (partition by warehouse_id, entity_id order by extracted_at)
    qualify row_number() over copies = 1
        or quantity_on_hand is distinct from lag(quantity_on_hand) over copies
        or reorder_point is distinct from lag(reorder_point) over copies
)
select warehouse_id, entity_id as product_id, quantity_on_hand, reorder_point,
    extracted_at as valid_from,
    lead(extracted_at) over (partition by warehouse_id, entity_id order by extracted_at)
        as valid_to,
    valid_to is null as is_current
from changes
